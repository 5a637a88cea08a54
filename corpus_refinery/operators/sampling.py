"""Row samples for review and capped batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_refinery.functions.text import url_domain


def stored_row() -> Column:
    """Where a scanned row is stored: its file's name and its place there; only on a file scan."""
    return F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))


def review_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 17, row: Column | None = None) -> DataFrame:
    """Bernoulli sample: every row, each repeat separately, is kept with probability ``fraction``.

    With ``row``, a value that tells rows apart, the choice does not depend on how a scan is split.
    """
    if row is None:
        return silver.sample(withReplacement=False, fraction=fraction, seed=seed)
    return silver.filter(F.pmod(F.xxhash64(row, F.lit(seed)), F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30))))


def stratified_sample(
    silver: DataFrame,
    per_group: int = 5,
    seed: int = 17,
    key: str = "domain",
    columns: Sequence[str] = ("id", "cleaned_text"),
    row: Column | None = None,
) -> DataFrame:
    """Up to ``per_group`` rows of every non-null domain, chosen by a seeded random key.

    With ``row``, a value that tells rows apart, the key does not depend on how a scan is split.

    A ``row_number() <= per_group`` filter over the per-domain window lets Spark keep the best
    ``per_group`` rows of each domain inside every map task before the shuffle (a partial window
    group limit), so a domain sends at most ``per_group`` rows per input split however many rows
    it holds, and the final per-domain ranking sees a bounded number of candidates.
    """
    keyed = (
        silver.select(url_domain("url").alias(key), *columns, (F.rand(seed) if row is None else F.xxhash64(row, F.lit(seed))).alias("_pick"))
        .filter(F.col(key).isNotNull())
    )
    ranked = Window.partitionBy(key).orderBy("_pick")
    return keyed.withColumn("_r", F.row_number().over(ranked)).filter(F.col("_r") <= per_group).select(key, *columns)


def capped_batch(df: DataFrame, n: int = 10_000, repeatable: bool = False) -> DataFrame:
    """At most ``n`` rows; with ``repeatable`` the first ``n`` in a fixed order of all columns."""
    if repeatable:
        return df.orderBy(*[F.asc_nulls_first(c) for c in df.columns]).limit(n)
    return df.limit(n)
