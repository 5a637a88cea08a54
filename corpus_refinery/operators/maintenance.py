"""File compaction: plans from a file listing, and rewrites of a table's small files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpus_refinery.schema import TARGET_FILE_BYTES
from corpus_refinery.sources.lake import GATE_RECORD, qualified_path


def files_after(total_bytes: F.Column, target_bytes: int = TARGET_FILE_BYTES) -> F.Column:
    """Files needed for ``total_bytes`` at the target size, never fewer than one."""
    return F.greatest(F.lit(1), F.ceil(total_bytes / F.lit(target_bytes))).cast("bigint")


def compaction_plan(table_files: DataFrame, target_bytes: int = TARGET_FILE_BYTES, only_changes: bool = True) -> DataFrame:
    """Per (table, partition), NULL partition a group: files before and after compaction, and bytes."""
    groups = table_files.groupBy("table_name", "partition_value").agg(
        F.count(F.lit(1)).alias("files_before"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    plan = groups.select(
        "table_name",
        "partition_value",
        "files_before",
        files_after(F.col("total_bytes"), target_bytes).alias("files_after"),
        "total_bytes",
    )
    return plan.filter(F.col("files_after") < F.col("files_before")) if only_changes else plan


def compaction_metrics(table_files: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Per table: files a compaction removes and adds, summed over its compacted partitions."""
    plan = compaction_plan(table_files, target_bytes, only_changes=False)
    compacted = F.col("files_after") < F.col("files_before")
    return plan.groupBy("table_name").agg(
        F.sum(F.when(compacted, F.col("files_before")).otherwise(F.lit(0))).cast("bigint").alias("files_removed"),
        F.sum(F.when(compacted, F.col("files_after")).otherwise(F.lit(0))).cast("bigint").alias("files_added"),
    )


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Parquet data files under ``path`` with their sizes; file contents are never read."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("length").alias("size_bytes"))
    )


@dataclass(frozen=True)
class CompactionResult:
    """Where the table now lives and how many files were removed and added."""

    path: str
    files_removed: int
    files_added: int


def _file_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    row = list_data_files(spark, path).agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    target_bytes: int = TARGET_FILE_BYTES,
    cluster_by: tuple[str, ...] | None = None,
) -> CompactionResult:
    """Rewrite ``source`` into ``target`` as about-``target_bytes`` files; never writes over ``source``.

    When the file count would not fall, nothing is written and the source stays current
    (0 removed, 0 added). With ``cluster_by``, rows are range-partitioned and sorted on those
    columns, so each file covers one contiguous key range and filtered reads can skip files; a
    per-row tiebreak lets a single hot key spread over several files.
    """
    files, size = _file_stats(spark, source)
    wanted = max(1, -(-size // target_bytes))
    if not cluster_by and wanted >= files:
        return CompactionResult(source, 0, 0)
    df = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(source).drop(*GATE_RECORD)
    if cluster_by:
        keys = [*cluster_by, "_tiebreak"]
        out = (
            df.withColumn("_tiebreak", F.monotonically_increasing_id())
            .repartitionByRange(wanted, *keys)
            .sortWithinPartitions(*keys)
            .drop("_tiebreak")
        )
    else:
        out = df.coalesce(wanted)
    out.write.mode("errorifexists").parquet(target)
    added, _ = _file_stats(spark, target)
    return CompactionResult(target, files, added)


def lake_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """The data files of the tables under ``root`` in the listing shape the plans read.

    Columns: path, table_name (first folder under the root), partition_value (the innermost
    ``key=value`` folder, NULL for an unpartitioned file), size_bytes and modified_at. File
    contents are never read; version folders (``v-...``) count as part of their table.
    """
    qualified = qualified_path(spark, root.rstrip("/"))
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(qualified)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    relative = F.substring(F.col("path"), len(qualified) + 2, 1 << 30)
    partition = F.regexp_extract(relative, r"([^/=]+=[^/]*)/[^/]*$", 1)
    return files.select(
        "path",
        F.regexp_replace(F.regexp_extract(relative, r"^([^/]+)/", 1), "_versions$", "").alias("table_name"),
        F.when((partition != "") & ~partition.startswith("accepted="), partition).alias("partition_value"),
        "size_bytes",
        "modified_at",
    ).filter(~F.col("table_name").startswith("_") & ~F.col("path").contains("/accepted=false/"))


def compact_partitioned(
    spark: SparkSession,
    source: str,
    target: str,
    partition_col: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> CompactionResult:
    """Rewrite a table partitioned by ``partition_col`` into ``target`` with about-``target_bytes``
    files per partition; never writes over ``source``.

    Each partition's file count comes from its bytes on disk (one small row per partition from
    the file listing). Rows are spread over that many hash buckets within their partition, so a
    partition holding much of the table is written by many tasks, one file per bucket, and a
    small partition becomes one file. Nothing is written when no partition's file count falls.
    """
    listing = list_data_files(spark, source).withColumn(
        partition_col, F.regexp_extract("path", rf"/{partition_col}=([^/]*)/[^/]*$", 1)
    )
    per_part = listing.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("files_before"), F.sum("size_bytes").alias("total_bytes")
    ).withColumn("buckets", files_after(F.col("total_bytes"), target_bytes))
    totals = per_part.agg(
        F.sum("files_before").alias("before"),
        F.sum("buckets").alias("after"),
        F.count_if(F.col("buckets") < F.col("files_before")).alias("shrinking"),
    ).first()
    if not totals or not totals["shrinking"]:
        return CompactionResult(source, 0, 0)
    # Partition values stay text: a guessed type would turn 001 and 01 into the same value.
    guessed = spark.read.parquet(source).schema
    declared = T.StructType([T.StructField(f.name, T.StringType() if f.name == partition_col else f.dataType) for f in guessed])
    rows = spark.read.schema(declared).parquet(source)
    buckets = per_part.select(F.col(partition_col).alias("_part"), "buckets")
    keyed = rows.join(buckets, rows[partition_col].cast("string") == F.col("_part"), "left").withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.coalesce(F.col("buckets"), F.lit(1)))
    )
    (
        keyed.repartition(int(totals["after"]), partition_col, "_bucket")
        .drop("_part", "buckets", "_bucket")
        .write.mode("errorifexists")
        .partitionBy(partition_col)
        .parquet(target)
    )
    added, _ = _file_stats(spark, target)
    return CompactionResult(target, int(totals["before"]), added)
