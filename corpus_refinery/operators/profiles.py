"""Aggregate profiles of silver and of the gate's outcome.

Every profile is a single hash aggregate: Spark combines partially on the map side, so a hot
domain or shard costs one buffer per task rather than a skewed reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_refinery.functions.text import approx_tokens, url_domain, url_host
from corpus_refinery.functions.timeparse import utc_date
from corpus_refinery.schema import SCORE_MAX, SCORE_MIN


def with_features(df: DataFrame) -> DataFrame:
    """Add ``domain`` and ``approx_tokens`` from url and cleaned_text."""
    return df.withColumns({"domain": url_domain("url"), "approx_tokens": approx_tokens("cleaned_text")})


def domain_profile(silver: DataFrame, min_docs: int = 2, by: Sequence[str] = ("domain",)) -> DataFrame:
    """Per group of silver: documents with an id, mean tokens and mean int_score, unrounded.

    Groups with fewer than ``min_docs`` documents are left out (the gold rule keeps more than one).
    NULL keys form groups of their own.
    """
    feats = silver if "approx_tokens" in silver.columns else with_features(silver)
    return (
        feats.groupBy(*by)
        .agg(
            F.count("id").alias("total_documents"),
            F.avg("approx_tokens").alias("avg_tokens_per_doc"),
            F.avg("int_score").alias("avg_educational_score"),
        )
        .filter(F.col("total_documents") >= min_docs)
    )


def rank_by_documents(profile: DataFrame, count_col: str = "total_documents", key: str = "domain") -> DataFrame:
    """Largest groups first; ties broken by key so the order is repeatable."""
    return profile.orderBy(F.desc(count_col), F.asc_nulls_last(key))


def corpus_profile(silver: DataFrame) -> DataFrame:
    """One row: mean int_score and mean cleaned length over silver; NULL for an empty silver."""
    return silver.agg(
        F.avg("int_score").alias("avg_quality"),
        F.avg("cleaned_length").alias("avg_char_length"),
    )


def dump_profile(silver: DataFrame, crawl_dumps: DataFrame) -> DataFrame:
    """Per known crawl snapshot: silver documents, mean int_score and mean cleaned length.

    Silver is aggregated first, so the join sees one row per dump label; Spark sizes the join
    from statistics and broadcasts the small side only when it is small.
    """
    per_dump = silver.groupBy("dump").agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg("int_score").alias("avg_quality"),
        F.avg("cleaned_length").alias("avg_char_length"),
    )
    return crawl_dumps.select("dump", "crawl_start").join(per_dump, "dump", "left").select(
        "dump",
        "crawl_start",
        F.coalesce(F.col("documents"), F.lit(0)).cast("bigint").alias("documents"),
        "avg_quality",
        "avg_char_length",
    )


def language_profile(silver: DataFrame) -> DataFrame:
    """Per language tag as stored: documents, mean language confidence, mean int_score."""
    return silver.groupBy("language").agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg("language_score").alias("avg_language_score"),
        F.avg("int_score").alias("avg_quality"),
    )


def rejection_rates(refined: DataFrame, key: str | Column, name: str) -> DataFrame:
    """Per key: rows, accepted, rejected and the rejected share, from a refined frame."""
    k = F.col(key) if isinstance(key, str) else key
    return (
        refined.groupBy(k.alias(name))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("accepted")).alias("accepted"))
        .withColumn("rejected", F.col("rows") - F.col("accepted"))
        .withColumn("reject_rate", F.col("rejected") / F.col("rows"))
    )


def score_histogram(bronze: DataFrame) -> DataFrame:
    """Rows per (dump, int_score) as stored, NULLs and out-of-range values included."""
    return bronze.groupBy("dump", "int_score").agg(F.count(F.lit(1)).alias("rows"))


def threshold_sweep(
    normalized: DataFrame,
    lengths: Sequence[int] = (0, 100, 200, 300, 500, 1000),
    score_min: int = SCORE_MIN,
    score_max: int = SCORE_MAX,
) -> DataFrame:
    """For each candidate minimum length: rows the gate would accept and their mean int_score.

    One scan: a conditional count and sum per candidate, then one output row per candidate.
    """
    base = (
        F.col("id").isNotNull()
        & F.col("cleaned_text").isNotNull()
        & F.col("int_score").between(score_min, score_max)
    )
    aggs = []
    for n in lengths:
        ok = base & (F.col("cleaned_length") > n)
        aggs += [
            F.count_if(ok).alias(f"a{n}"),
            F.avg(F.when(ok, F.col("int_score"))).alias(f"q{n}"),
        ]
    wide = normalized.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(n).cast("int").alias("min_length"), F.col(f"a{n}").alias("accepted"), F.col(f"q{n}").alias("avg_quality"))
            for n in lengths
        ]
    )
    return wide.select(F.inline(rows))


def rule_breakdown(refined: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Per rule: rows where it is not TRUE, and rows where it is the only rule not TRUE."""
    aggs = []
    for r in rule_names:
        fails = F.array_contains("failed_rules", r)
        aggs += [
            F.count_if(fails).alias(f"f_{r}"),
            F.count_if(fails & (F.size("failed_rules") == 1)).alias(f"o_{r}"),
        ]
    wide = refined.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.col(f"f_{r}").alias("failed_rows"), F.col(f"o_{r}").alias("only_rule_rows")) for r in rule_names]
    )
    return wide.select(F.inline(rows))


def top_k_domains(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k non-null domains with most silver rows; ties by domain in code-point order.

    The ordered limit runs as a per-task top-k and a merge of k rows per task.
    """
    counts = (
        silver.select(url_domain("url").alias("domain"))
        .filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    top = counts.orderBy(F.desc("documents"), F.asc("domain")).limit(k)
    w = Window.orderBy(F.desc("documents"), F.asc("domain"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "domain", "documents")


def domain_drift_between_dumps(silver: DataFrame, dump_a: str, dump_b: str) -> DataFrame:
    """Domains with silver rows in both snapshots: counts and mean int_score in each, and the change."""
    in_a = F.col("dump") == dump_a
    in_b = F.col("dump") == dump_b
    return (
        silver.filter(F.col("dump").isin(dump_a, dump_b))
        .select(url_domain("url").alias("domain"), "dump", "int_score")
        .filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count_if(in_a).alias("docs_a"),
            F.count_if(in_b).alias("docs_b"),
            F.avg(F.when(in_a, F.col("int_score"))).alias("avg_quality_a"),
            F.avg(F.when(in_b, F.col("int_score"))).alias("avg_quality_b"),
        )
        .filter((F.col("docs_a") > 0) & (F.col("docs_b") > 0))
        .withColumn("delta", F.col("avg_quality_b") - F.col("avg_quality_a"))
    )


def gold_profile_change(refined: DataFrame, before: Column, min_docs: int = 2) -> DataFrame:
    """Domains whose gold values differ between a subset of rows (``before``) and all rows.

    Both golds come out of one aggregate over the refined rows; a domain absent from one gold
    counts there as 0 documents and a NULL score.
    """
    ok = F.col("accepted")
    ok_before = ok & before
    agg = refined.groupBy(url_domain("url").alias("domain")).agg(
        F.count_if(ok_before & F.col("id").isNotNull()).alias("n_before"),
        F.count_if(ok & F.col("id").isNotNull()).alias("n_after"),
        F.avg(F.when(ok_before, F.col("int_score"))).alias("s_before"),
        F.avg(F.when(ok, F.col("int_score"))).alias("s_after"),
    )
    in_before = F.col("n_before") >= min_docs
    in_after = F.col("n_after") >= min_docs
    out = agg.select(
        "domain",
        F.when(in_before, F.col("n_before")).otherwise(F.lit(0)).cast("bigint").alias("docs_before"),
        F.when(in_after, F.col("n_after")).otherwise(F.lit(0)).cast("bigint").alias("docs_after"),
        F.when(in_before, F.col("s_before")).alias("score_before"),
        F.when(in_after, F.col("s_after")).alias("score_after"),
    )
    changed = (F.col("docs_before") != F.col("docs_after")) | ~F.col("score_before").eqNullSafe(F.col("score_after"))
    return out.filter((F.col("docs_before") > 0) | (F.col("docs_after") > 0)).filter(changed)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column of ``df``: its Spark SQL type name and its NULL and non-NULL counts, in one scan."""
    total = F.count(F.lit(1)).alias("_rows")
    filled = [F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(total, *filled)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
                F.col(f"_n{i}").alias("non_null_count"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select(F.inline(rows))


def rule_combinations(refined: DataFrame) -> DataFrame:
    """Rejected rows per combination of failed rules (rule names joined by '+', in rule order)."""
    return (
        refined.filter(~F.col("accepted"))
        .groupBy(F.array_join("failed_rules", "+").alias("failed_rules"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rejection_trend(refined: DataFrame) -> DataFrame:
    """Per UTC landing day of a gated frame: rows, rejects and the set of rules most of them fail.

    Rows are first counted by day and set of rules, so no day is gathered in one task. Ties go to
    the set whose comma-joined names sort first.
    """
    sets = refined.groupBy(utc_date("landed_at").alias("day"), "accepted", F.when(~F.col("accepted"), F.col("failed_rules")).alias("rules")).agg(F.count("*").alias("n"))
    rejected = ~F.col("accepted")
    # A day has at most one row for each set of rules: 15 with four rules.
    most = F.array_sort(F.collect_list(F.when(rejected, F.struct((-F.col("n")).alias("n"), F.concat_ws(",", "rules").alias("names"), "rules"))))
    daily = sets.groupBy("day").agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(rejected, F.col("n"))), F.lit(0)).alias("rejected"), most.alias("sets"))
    top = F.get("sets", 0)
    return daily.select("day", "rows", "rejected", (F.col("rejected") / F.col("rows")).alias("reject_rate"), top["rules"].alias("top_failed_rules"), F.coalesce(-top["n"], F.lit(0)).alias("top_rows"))


def quality_outliers(silver: DataFrame, min_docs: int = 10, min_gap: float = 0.5) -> DataFrame:
    """Domains with at least ``min_docs`` rows whose mean int_score is over ``min_gap`` below the corpus mean."""
    domains = silver.groupBy(url_domain("url").alias("domain")).agg(F.count("*").alias("documents"), F.sum("int_score").alias("total"))
    corpus = domains.agg((F.sum("total") / F.sum("documents")).alias("mean")).first()["mean"]
    rows = domains.select("domain", "documents", (F.col("total") / F.col("documents")).alias("avg_quality"), F.lit(corpus).cast("double").alias("corpus_avg_quality"))
    return rows.filter((F.col("documents") >= min_docs) & (F.col("avg_quality") < F.col("corpus_avg_quality") - min_gap)).withColumn("gap", F.col("corpus_avg_quality") - F.col("avg_quality"))


def token_budget(silver: DataFrame) -> DataFrame:
    """For each minimum int_score from 0 to 5, the documents and tokens that remain."""
    by_score = silver.groupBy("int_score").agg(F.count("*").alias("n"), F.sum(approx_tokens("cleaned_text")).alias("a"), F.sum("token_count").alias("s"))
    # Six rows, one for each score, so this join is of fixed size.
    levels = by_score.select("*", F.explode(F.sequence(F.lit(0), F.col("int_score").cast("int"))).alias("min_score"))
    every = silver.sparkSession.range(6).select(F.col("id").cast("int").alias("min_score"))
    sums = every.join(levels, "min_score", "left").groupBy("min_score")
    return sums.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for c, name in (("n", "documents"), ("a", "approx_tokens"), ("s", "source_tokens"))])


def split_domains(silver: DataFrame) -> DataFrame:
    """Hosts whose pages the domain profile spreads over several spellings, and so undercounts.

    Per host: its documents, the number of domains they are counted under (no domain is one too) and
    the documents of the largest.
    """
    spelled = silver.groupBy(url_host("url").alias("host"), url_domain("url").alias("domain")).agg(F.count(F.lit(1)).alias("n"))
    hosts = spelled.filter(F.col("host") != "").groupBy("host").agg(
        F.sum("n").alias("documents"), F.count(F.lit(1)).alias("domains"), F.max("n").alias("largest_domain_documents")
    )
    return hosts.filter(F.col("domains") > 1)
