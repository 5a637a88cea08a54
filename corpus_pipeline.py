"""The corpus pipeline: from raw documents to token pieces ready for language-model training.

Every stage takes (spark, docs, folder of input tables) and returns the documents it keeps, with
their columns. ``run`` writes each stage's result to the shared folder and hands it to the next.

Decisions are joined back on a row number and not on the document's id, so documents with a NULL id
or with the same id are judged, dropped and masked each by itself. Equal texts are near duplicates,
so of repeated documents one stays. NULL and empty texts count as equal texts. Every stage takes an
empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_refinery.llm import mixing, piece_sampling, quality, secret_scan, simhash
from corpus_refinery.llm.batches import staged
from corpus_refinery.llm.queries import table, tokenizer_file


ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs`` whose rows have a number of their own."""
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rows = numbered(docs)
    labels = rows.select(ROW, "doc_id").join(table(spark, folder, "labels"), "doc_id").select(ROW, "quality")
    scored = quality.score_quality(rows, labels, doc_id=ROW, label_id=ROW)
    rejected = scored.where("predicted = 0").select(F.col("doc_id").alias(ROW))
    return rows.join(rejected, ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, or one without an id if none has any."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, doc_id=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace confirmed secrets in the texts by a mask; every document stays."""
    rows = numbered(docs)
    masked = secret_scan.mask_secrets(rows, secret_scan.scan_secrets(rows, doc_id=ROW), doc_id=ROW)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics weigh a little more."""
    described = docs.withColumns({"_topic": mixing.topic_of(), "_words": mixing.n_words()})
    small = staged(described.select("source", "lang", "_topic", "_words"), "described")
    targets = {c: mixing.tempered_targets(small, c, F.col("_words"), power=0.95) for c in ("source", "lang", "_topic")}
    cells = mixing.sampling_probabilities(small, targets, F.col("_words"))
    return mixing.sample_to_targets(described, targets, F.col("_words"), probabilities=cells).where("sampled").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text as a sampled sequence of pieces, which decodes to the exact text."""
    return piece_sampling.encode(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_found_secrets),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "pipeline")
    return docs
