"""Approximate aggregates: distinct counts, quantiles and heavy hitters, all mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_refinery.functions.text import url_domain

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_domains(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null domains (relative standard deviation ``rsd``)."""
    return silver.agg(F.approx_count_distinct(url_domain("url"), rsd).cast("bigint").alias("distinct_domains"))


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile with its approximate value (rank error at most n / accuracy).

    With no input rows the quantile rows are still there, with NULL values.
    """
    qs = [float(q) for q in quantiles]
    wide = df.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    rows = F.array(*[F.struct(F.lit(q).alias("quantile"), F.get(F.col("_v"), i).alias("value")) for i, q in enumerate(qs)])
    return wide.select(F.inline(rows))


def approx_quantiles_by(df: DataFrame, key: str, column: str, names: dict[str, float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key, approximate quantiles of ``column`` as named columns."""
    qs = list(names.values())
    agg = df.filter(F.col(column).isNotNull()).groupBy(key).agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return agg.select(key, *[F.col("_v")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitter_domains(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Domains holding more than ``min_share`` of all rows, with their counts and shares.

    Counts come from one partially aggregated group-by, so they are exact (a zero-error
    estimate); the table total is a scalar subquery rather than a join or a driver round trip.
    """
    total = bronze.select(F.count(F.lit(1))).scalar()
    counts = (
        bronze.select(url_domain("url").alias("domain"))
        .filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("estimated_rows"))
    )
    return counts.withColumn("share", F.col("estimated_rows") / total).filter(F.col("share") > min_share)
