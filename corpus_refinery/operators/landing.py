"""Landing-log summaries: per shard, per run, and what a restart must still land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _latest(*fields: str) -> Column:
    """The attempt with the greatest started_at, ties to the greater attempt_id.

    ``max_by`` is a mergeable aggregate, so a shard with many attempts is combined map-side.
    """
    return F.max_by(F.struct(*fields), F.struct("started_at", "attempt_id"))


def _outcomes() -> list[Column]:
    return [
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "STARTED").alias("stopped"),
    ]


def attempt_summary(landing_log: DataFrame) -> DataFrame:
    """Per shard: attempts by outcome and the state of its latest attempt."""
    agg = landing_log.groupBy("shard").agg(
        F.count(F.lit(1)).alias("attempts"),
        *_outcomes(),
        _latest("status", "started_at", "finished_at").alias("_last"),
    )
    return agg.select(
        "shard",
        "attempts",
        "succeeded",
        "failed",
        "stopped",
        F.col("_last.status").alias("last_status"),
        F.col("_last.started_at").alias("last_started_at"),
        F.col("_last.finished_at").alias("last_finished_at"),
        (F.col("_last.status") == "SUCCEEDED").alias("landed"),
    )


def run_summary(landing_log: DataFrame) -> DataFrame:
    """Per landing run: distinct shards, outcomes, time span and bytes read."""
    return landing_log.groupBy("run_id").agg(
        F.count_distinct("shard").alias("shards"),
        *_outcomes(),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.sum("bytes_read").alias("bytes_read"),
    )


def shards_to_land(manifest: DataFrame, landing_log: DataFrame) -> DataFrame:
    """Listed shards with no attempt, or whose latest attempt did not succeed."""
    listed = manifest.select("shard").distinct()
    per_shard = landing_log.groupBy("shard").agg(
        F.count(F.lit(1)).alias("attempts"),
        _latest("status", "started_at").alias("_last"),
    )
    return (
        listed.join(per_shard, "shard", "left")
        .select(
            "shard",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            F.col("_last.status").alias("last_status"),
            F.col("_last.started_at").alias("last_started_at"),
        )
        .filter(F.col("last_status").isNull() | (F.col("last_status") != "SUCCEEDED"))
    )
