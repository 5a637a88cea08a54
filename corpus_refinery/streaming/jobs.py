"""Streaming refinement, profiles, counters and deduplication with restartable progress.

Every sink is idempotent per micro-batch: a batch writes into its own ``epoch=<id>`` partition
with dynamic partition overwrite, so a batch replayed after a failure replaces what it wrote
instead of adding it again, and the checkpoint records which batches are done. Aggregating
streams emit updated groups per batch; readers take each group's latest emission.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpus_refinery.functions.text import approx_tokens, url_domain
from corpus_refinery.functions.timeparse import utc_date
from corpus_refinery.operators import gate
from corpus_refinery.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, MIN_AVG_CHAR_LENGTH, MIN_AVG_QUALITY, SILVER_COLUMNS
from corpus_refinery.sources.lake import path_exists

log = logging.getLogger(__name__)


def read_bronze_stream(spark: SparkSession, path: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze Parquet files under ``path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(BRONZE_SCHEMA).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``sink`` and stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stored_schema(df: DataFrame) -> T.StructType:
    """Schema of the rows an epoch-partitioned sink stores for ``df``."""
    return T.StructType([*df.schema.fields, T.StructField("epoch", T.LongType())])


def _stored(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """What a sink stored under ``path``; empty, with ``schema``, if no batch ever left a row."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Store one batch's rows under ``epoch=<id>``, replacing what an earlier attempt wrote."""
    (
        df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def _updates_to(path: str) -> Callable[[DataFrame, int], None]:
    """Sink for an update-mode aggregate: store each batch's updated groups under its epoch.

    A batch without updates leaves no files. The batch is used once, as each use aggregates anew.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch, path, epoch_id)

    return sink


# Refinement --------------------------------------------------------------------------------


def refine_stream(stream: DataFrame, silver_path: str, dead_letter_path: str, checkpoint: str) -> T.StructType:
    """Normalize and gate each arriving batch; append its accepted rows to silver and its rejects
    to the dead-letter table. No watermark: a row is never dropped for arriving late. Returns
    the schema of the stored silver rows."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        refined = gate.refine(batch, with_failed_rules=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_epoch(refined.filter(F.col("accepted")).select(*SILVER_COLUMNS), silver_path, epoch_id)
            _write_epoch(gate.rejected_rows(refined), dead_letter_path, epoch_id)
        finally:
            refined.unpersist()

    _run(stream, sink, checkpoint)
    return _stored_schema(gate.refine(stream).select(*SILVER_COLUMNS))


def read_epochs(spark: SparkSession, path: str, columns: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Rows appended by an epoch-partitioned sink, without the epoch column."""
    return _stored(spark, path, schema).select(*columns)


# Domain profile ----------------------------------------------------------------------------


def domain_profile_stream(stream: DataFrame, profile_path: str, checkpoint: str, min_docs: int = 2) -> T.StructType:
    """Keep the gold domain profile current: each batch stores the domains that it changed.

    Domains only grow, so one that has reached ``min_docs`` documents stays in the profile. Read it
    with ``latest_per_key``.
    """
    silver = gate.refine(stream).filter(F.col("verdict"))
    running = (
        silver.select("id", url_domain("url").alias("domain"), approx_tokens("cleaned_text").alias("approx_tokens"), "int_score")
        .groupBy("domain")
        .agg(
            F.count("id").alias("total_documents"),
            F.avg("approx_tokens").alias("avg_tokens_per_doc"),
            F.avg("int_score").alias("avg_educational_score"),
        )
    )

    def sink(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch.filter(F.col("total_documents") >= min_docs), profile_path, epoch_id)

    _run(running, sink, checkpoint, output_mode="update")
    return _stored_schema(running)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Each key's values from the newest epoch that emitted it (update-mode sinks)."""
    stored = _stored(spark, path, schema)
    values = [c for c in stored.columns if c not in keys and c != "epoch"]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# Hourly landing counts ---------------------------------------------------------------------


def hourly_counts_stream(stream: DataFrame, out_path: str, checkpoint: str) -> T.StructType:
    """Rows per UTC landing hour with accepted and rejected counts; rows count in their
    hour however late they land: the state is one row for each hour."""
    refined = gate.refine(stream).select("landed_at", "accepted")
    counts = (
        refined.groupBy(F.window("landed_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("accepted")).alias("accepted"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "rows",
            "accepted",
            (F.col("rows") - F.col("accepted")).alias("rejected"),
        )
    )
    _run(counts, _updates_to(out_path), checkpoint, output_mode="update")
    return _stored_schema(counts)


# Daily drift monitor -----------------------------------------------------------------------


def daily_drift_stream(
    stream: DataFrame,
    out_path: str,
    alerts_path: str,
    checkpoint: str,
    min_quality: float = MIN_AVG_QUALITY,
    min_length: float = MIN_AVG_CHAR_LENGTH,
) -> T.StructType:
    """Per UTC landing day: accepted documents, their mean int_score and cleaned length, and
    whether each meets its minimum. Days that fail are also written to ``alerts_path`` and logged."""
    refined = gate.refine(stream).select("landed_at", "accepted", "int_score", "cleaned_length")
    ok = F.col("accepted")
    daily = (
        refined.groupBy(F.window("landed_at", "1 day").alias("w"))
        .agg(
            F.count_if(ok).alias("documents"),
            F.avg(F.when(ok, F.col("int_score"))).alias("_q"),
            F.avg(F.when(ok, F.col("cleaned_length"))).alias("_l"),
        )
        .select(
            utc_date(F.col("w.start")).alias("day"),
            "documents",
            F.coalesce(F.col("_q"), F.lit(0.0)).alias("avg_quality"),
            F.coalesce(F.col("_l"), F.lit(0.0)).alias("avg_char_length"),
        )
        .withColumn("quality_passed", F.col("avg_quality") >= min_quality)
        .withColumn("length_passed", F.col("avg_char_length") >= min_length)
    )

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            _write_epoch(batch, out_path, epoch_id)
            failing = batch.filter(~F.col("quality_passed") | ~F.col("length_passed"))
            _write_epoch(failing, alerts_path, epoch_id)
            if days := failing.count():
                log.warning("drift minimums missed on %d days, listed in %s", days, alerts_path)
        finally:
            batch.unpersist()

    _run(daily, sink, checkpoint, output_mode="update")
    return _stored_schema(daily)


# Deduplication by id ------------------------------------------------------------------------


PLACE = ("file", "row")


def _placed(rows: DataFrame) -> DataFrame:
    """Rows read from Parquet files with the file and the row number at which each one lies."""
    return rows.withColumns({"file": F.col("_metadata.file_path"), "row": F.col("_metadata.row_index")})


def dedupe_stream(stream: DataFrame, out_path: str, checkpoint: str) -> T.StructType:
    """Find, per non-null id, the row with the least landed_at seen so far.

    The state store and ``out_path`` hold each id's time and the place of its row; texts stay in the
    streamed files, which have to be kept. The choice survives restarts. A row that arrives later
    but landed earlier replaces it, so the result does not depend on the order of arrival.
    """
    order = F.struct("landed_at", *PLACE)
    firsts = _placed(stream.filter(F.col("id").isNotNull())).groupBy("id").agg(F.min(order).alias("first")).select("id", "first.*")
    _run(firsts, _updates_to(out_path), checkpoint, output_mode="update")
    return _stored_schema(firsts)


def read_dedupe(bronze: DataFrame, out_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of ``bronze``, read from the streamed files, that ``dedupe_stream`` chose.

    The places of all other rows are found first. They are few, so texts need no shuffle.
    """
    stored = _stored(bronze.sparkSession, out_path, schema)
    chosen = stored.groupBy("id").agg(F.min(F.struct("landed_at", *PLACE)).alias("first")).select("first.file", "first.row")
    rows = _placed(bronze)
    others = rows.select(*PLACE).join(chosen, [*PLACE], "left_anti")
    return rows.join(others, [*PLACE], "left_anti").select(*BRONZE_COLUMNS)


# Landing shard files ------------------------------------------------------------------------


def land_files_stream(spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint: str) -> None:
    """Land each new file in ``landing_dir`` once into bronze, partitioned by shard.

    Files are read with the declared schema. The file sink's commit log and the checkpoint make
    each file land exactly once across stops and restarts; an unreadable file fails the query.
    """
    stream = read_bronze_stream(spark, landing_dir)
    query = (
        stream.writeStream.format("parquet")
        .partitionBy("shard")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
