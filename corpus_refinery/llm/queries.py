"""Named queries of the corpus operators: each takes a session and a folder of input tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_refinery.llm import backoff_lm, bpe_trie, mixing, piece_sampling, quality, secret_scan, simhash, token_files, url_filter, vector_search, whitening
from corpus_refinery.llm.batches import id_bucket, staged
from corpus_refinery.session import new_run_dir

# (verdict, host, path) of the site list applied to crawled pages.
SITE_LIST = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches, by integer inner product, of every 50th vector among all others."""
    return vector_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a language model that has not seen a tenth of them."""
    return backoff_lm.score_texts(table(spark, folder, "documents"), id_bucket("doc_id", 10) == 0)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret candidate of all documents with the forest's verdict."""
    return secret_scan.scan_secrets(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and fate of every document, for a mix in which small groups weigh more."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "lang", mixing.topic_of().alias("topic"), mixing.n_words().alias("n_words"))
    described = staged(docs, "described")
    targets = {c: mixing.tempered_targets(described, c, F.col("n_words")) for c in ("source", "lang", "topic")}
    return mixing.sample_to_targets(described, targets, F.col("n_words"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the site list lets each crawled page in, and by which rule."""
    return url_filter.judge_urls(table(spark, folder, "pages"), [url_filter.Entry(*x) for x in SITE_LIST])


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_sampling.encode(table(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = piece_sampling.decode(encoded, model)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))


def token_table_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token table, read it back, and give each one's place and check sum."""
    path = new_run_dir(spark, "token-table")
    tokens = staged(token_files.tokenize(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID), "tokens")
    token_files.write_token_table(tokens, path)
    n_tokens = (F.length("ids") / 4).cast("long")
    return token_files.read_token_table(spark, path).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    held_out = id_bucket("doc_id", 3) == 1
    labels = table(spark, folder, "labels").where(~held_out)
    scored = quality.score_quality(table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary, decode them, and give the digests of ids and texts."""
    definition = Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    encoded = bpe_trie.encode(table(spark, folder, "documents").select("doc_id", "text"), definition)
    shared = spark.sparkContext.broadcast(definition)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = bpe_trie.token_bytes(shared.value)
        decimals = [b"%d," % k for k in range(len(tokens))]
        for batch in batches:
            found, texts = [], []
            for ids in (np.frombuffer(x.as_buffer(), "<u4") for x in batch["ids"]):
                found.append(hashlib.sha256(b"".join(map(decimals.__getitem__, ids.tolist()))[:-1]).hexdigest())
                texts.append(hashlib.sha256(bpe_trie.decode_ids(ids, tokens).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_tokens"], pa.array(found, pa.string()), pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of every embedding on its 16 leading components, one row for each."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whitening.fixed_point("embedding").alias("x"))
    offsets = F.zip_with("x", "sums", lambda x, total: F.col("n") * x - total)
    deviation = F.aggregate(offsets, F.lit(0).cast("long"), lambda done, d: done + d * d)
    rows = whitening.whiten(vectors, components=16).withColumn("deviation", deviation)
    places = rows.select("*", F.posexplode("coordinates").alias("place", "whitened"))
    explained = F.element_at("explained", F.col("place") + 1)
    return places.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", explained.alias("explained"), "identity_error")
