"""Drift checks: corpus means against minimums, and per-landing-day series against their history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_refinery.functions.timeparse import utc_date
from corpus_refinery.schema import MIN_AVG_CHAR_LENGTH, MIN_AVG_QUALITY, SCORE_MAX, SCORE_MIN


class DriftGateError(RuntimeError):
    """Raised when a corpus mean falls below its minimum; carries the failing metric."""

    def __init__(self, metric: str, observed: float, minimum: float):
        super().__init__(f"drift gate failed: {metric} = {observed} is below the minimum {minimum}")
        self.metric = metric
        self.observed = observed
        self.minimum = minimum


@dataclass(frozen=True)
class Minimums:
    """Lowest acceptable corpus means."""

    avg_quality: float = MIN_AVG_QUALITY
    avg_char_length: float = MIN_AVG_CHAR_LENGTH


def drift_report(profile: DataFrame, minimums: Minimums = Minimums()) -> DataFrame:
    """Two rows (metric, observed, minimum, passed) from a corpus profile; NULL means count as 0.0.

    The quality metric comes first, which is also the order in which the gate raises.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.coalesce(F.col(name), F.lit(0.0)).cast("double").alias("observed"),
                F.lit(float(minimum)).alias("minimum"),
            )
            for name, minimum in (("avg_quality", minimums.avg_quality), ("avg_char_length", minimums.avg_char_length))
        ]
    )
    return profile.select(F.inline(rows)).withColumn("passed", F.col("observed") >= F.col("minimum"))


def enforce(report: DataFrame) -> list[tuple[str, float, float, bool]]:
    """Collect the two-row report and raise DriftGateError on the first failing metric."""
    rows = [(r["metric"], r["observed"], r["minimum"], r["passed"]) for r in report.collect()]
    order = {"avg_quality": 0, "avg_char_length": 1}
    for metric, observed, minimum, passed in sorted(rows, key=lambda r: order.get(r[0], 2)):
        if not passed:
            raise DriftGateError(metric, observed, minimum)
    return rows


def daily_profile(silver: DataFrame) -> DataFrame:
    """Per UTC landing date of silver: documents, mean int_score, mean cleaned length.

    The result has one row per calendar day, so windows over it stay small.
    """
    return silver.groupBy(utc_date("landed_at").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg("int_score").alias("avg_quality"),
        F.avg("cleaned_length").alias("avg_char_length"),
    )


def drift_vs_history(silver: DataFrame, days: int = 7) -> DataFrame:
    """Each landing day's means beside the plain mean of the previous ``days`` landing days."""
    w = Window.orderBy("batch_date").rowsBetween(-days, -1)
    return daily_profile(silver).select(
        "batch_date",
        "documents",
        "avg_quality",
        "avg_char_length",
        F.avg("avg_quality").over(w).alias("baseline_quality"),
        F.avg("avg_char_length").over(w).alias("baseline_char_length"),
    )


def drift_distribution(silver: DataFrame, score_min: int = SCORE_MIN, score_max: int = SCORE_MAX) -> DataFrame:
    """Per landing day and integer score: documents, the day's share, and the all-silver share.

    Every score in range appears for every day (zero counts included): the counts are conditional
    aggregates of one group-by, unpacked into rows, instead of a join against a list of scores.
    """
    scores = list(range(score_min, score_max + 1))
    daily = silver.groupBy(utc_date("landed_at").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("day_total"),
        *[F.count_if(F.col("int_score") == s).alias(f"n{s}") for s in scores],
    )
    rows = F.array(*[F.struct(F.lit(s).cast("bigint").alias("int_score"), F.col(f"n{s}").alias("documents")) for s in scores])
    long = daily.select("batch_date", "day_total", F.inline(rows))
    everything = Window.partitionBy()
    by_score = Window.partitionBy("int_score")
    return long.select(
        "batch_date",
        "int_score",
        "documents",
        (F.col("documents") / F.col("day_total")).alias("share"),
        (F.sum("documents").over(by_score) / F.sum("documents").over(everything)).alias("overall_share"),
    )


def _ewma(values: Column, alpha: float) -> Column:
    """Fold an ordered array: e1 = x1, et = alpha * xt + (1 - alpha) * e(t-1)."""
    return F.aggregate(
        values,
        F.lit(None).cast("double"),
        lambda acc, x: F.when(acc.isNull(), x).otherwise(F.lit(alpha) * x + F.lit(1.0 - alpha) * acc),
    )


def drift_ewma_baseline(silver: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted baselines built day by day in date order.

    The recursion is folded on the JVM over each day's ordered prefix of the per-day profile;
    that profile has one row per calendar day, so it stays small however large silver grows.
    """
    prefix = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = daily_profile(silver)
    return daily.select(
        "batch_date",
        "avg_quality",
        _ewma(F.collect_list("avg_quality").over(prefix), alpha).alias("ewma_quality"),
        "avg_char_length",
        _ewma(F.collect_list("avg_char_length").over(prefix), alpha).alias("ewma_char_length"),
    )


def shard_impact(silver: DataFrame) -> DataFrame:
    """Per shard: its means, and the means of all other shards together, NULL if there are none.

    One aggregate gives sums per shard; what is left without a shard is the total less its own sums.
    """
    sums = silver.groupBy("shard").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("int_score").alias("_score"), F.sum("cleaned_length").cast("long").alias("_length")
    )
    everything = Window.partitionBy()
    without = lambda c: F.sum(c).over(everything) - F.col(c)
    return sums.select(
        "shard",
        "documents",
        (F.col("_score") / F.col("documents")).alias("avg_quality"),
        (F.col("_length") / F.col("documents")).alias("avg_char_length"),
        F.try_divide(without("_score"), without("documents")).alias("quality_without"),
        F.try_divide(without("_length"), without("documents")).alias("char_length_without"),
    )
