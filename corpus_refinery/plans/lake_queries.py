"""Named queries over a folder of lake input tables.

Each function takes a session and the folder holding the input tables (``web_docs.parquet``,
``crawl_dumps.parquet``, ``shard_manifest.parquet``, ``landing_log.parquet``,
``run_audit.parquet``, ``table_files.parquet``) and returns a DataFrame. ``web_docs`` is the
landed bronze table. Queries that write run their jobs in a fresh lake under the session's
shared folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_refinery.functions.text import approx_tokens, url_domain
from corpus_refinery.operators import audit, drift, gate, integrity, landing, maintenance, profiles, sampling, sketches
from corpus_refinery.plans import corrections, jobs, releases
from corpus_refinery.schema import AUDIT_SCHEMA, BRONZE_COLUMNS, DEAD_LETTER_COLUMNS, RULE_NAMES, SILVER_COLUMNS
from corpus_refinery.session import ensure_session_settings, new_run_dir
from corpus_refinery.sources.lake import Lake, is_folder, source_table
from corpus_refinery.streaming import jobs as streams


def _docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """web_docs, for the per-row text work."""
    return _landed(spark, source_dir)


def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    """web_docs in its stored layout, for landing: rows of one shard stay together."""
    ensure_session_settings(spark)
    return source_table(spark, source_dir, "web_docs")


def _lake(spark: SparkSession, label: str) -> Lake:
    """A fresh lake for one run under the session's shared folder."""
    ensure_session_settings(spark)
    return Lake(spark, new_run_dir(spark, label))


def _refined_lake(spark: SparkSession, source_dir: str, label: str, env_mode: str = "DEV") -> tuple[Lake, jobs.RefineResult]:
    """A fresh lake whose silver and dead letters a refine run over web_docs has written."""
    lake = _lake(spark, label)
    return lake, jobs.refine(lake, _docs(spark, source_dir), env_mode=env_mode)


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver as a plan over web_docs, with cleaned_length kept for the profiles."""
    return gate.silver_with_length(_docs(spark, source_dir))


# Landing -----------------------------------------------------------------------------------


def land_bronze_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every shard of web_docs in a bronze table partitioned by shard; bronze read back."""
    lake = _lake(spark, "land")
    lake.land(_landed(spark, source_dir))
    return lake.bronze()


def resume_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published shards a restarted landing must still land; the restart lands them and logs it."""
    lake = _lake(spark, "resume")
    return jobs.resume_landing(
        lake,
        _landed(spark, source_dir),
        source_table(spark, source_dir, "shard_manifest"),
        source_table(spark, source_dir, "landing_log"),
        run_id=f"resume-{lake.root.rsplit('-', 1)[-1]}",
    )


def conform_bronze_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """web_docs read against the declared schema; rows failing a cast are quarantined apart."""
    lake = _lake(spark, "conform")
    ensure_session_settings(spark)
    result = jobs.conform_files(spark, f"{source_dir.rstrip('/')}/web_docs.parquet")
    result.quarantine.write.mode("errorifexists").parquet(lake.path("quarantine", "bronze_schema"))
    return result.rows


def landing_attempt_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shard: attempts by outcome and its latest attempt."""
    return landing.attempt_summary(source_table(spark, source_dir, "landing_log"))


def landing_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing run: shards, outcomes, span and bytes."""
    return landing.run_summary(source_table(spark, source_dir, "landing_log"))


def unlanded_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed shards without rows in bronze."""
    return integrity.unlanded_shards(source_table(spark, source_dir, "shard_manifest"), _docs(spark, source_dir))


def orphan_shard_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed shards missing from the manifest."""
    return integrity.orphan_shard_rows(_docs(spark, source_dir), source_table(spark, source_dir, "shard_manifest"))


# Refining ----------------------------------------------------------------------------------


def refine_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver after a refine run (which also writes dead letters and an audit row)."""
    lake, _ = _refined_lake(spark, source_dir, "refine", env_mode="PROD")
    return lake.read("silver").select(*SILVER_COLUMNS)


def dead_letter_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dead-letter table written by a refine run."""
    lake, _ = _refined_lake(spark, source_dir, "dead-letter")
    return lake.dead_letters().select(*DEAD_LETTER_COLUMNS)


def silver_run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit row a PROD refine run appends."""
    lake, _ = _refined_lake(spark, source_dir, "audit", env_mode="PROD")
    return spark.read.schema(AUDIT_SCHEMA).parquet(lake.audit_path)


def capped_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The capped batch (10,000 rows at most) that a capped refine run gated, wrote and counted."""
    lake = _lake(spark, "capped")
    result = jobs.refine(lake, _docs(spark, source_dir), env_mode="PROD", cap=10_000)
    return spark.read.parquet(result.batch_path).select(*BRONZE_COLUMNS)


def normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed document with its cleaned text and cleaned length."""
    return gate.normalize(_docs(spark, source_dir)).select(
        "id", "text", "cleaned_text", F.col("cleaned_length").cast("int").alias("cleaned_length")
    )


def gate_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-valued verdict and failed rules of every landed document."""
    return gate.refine(_docs(spark, source_dir), with_failed_rules=True).select("id", "shard", "verdict", "failed_rules")


def document_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domain, approximate tokens and cleaned length per landed document."""
    return gate.normalize(_docs(spark, source_dir)).select(
        "id",
        "url",
        url_domain("url").alias("domain"),
        approx_tokens("cleaned_text").alias("approx_tokens"),
        F.col("cleaned_length").cast("bigint").alias("char_length"),
    )


def dedupe_silver_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver with exact repeated rows collapsed (repeats are collapsed before the regex runs)."""
    return gate.silver_rows(integrity.dedupe_rows(_docs(spark, source_dir))).select(*SILVER_COLUMNS)


def _landing_time_edges(docs: DataFrame) -> list[dt.datetime | None]:
    """Window edges over landed_at: the first run from the start to the median, the next to the end."""
    row = docs.agg(F.percentile_approx("landed_at", 0.5, 1000).alias("mid")).first()
    return [None, row["mid"], None]


def _between(lo: dt.datetime | None, hi: dt.datetime | None) -> Column:
    """lo < landed_at <= hi, with an open end where a bound is None."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("landed_at") > F.lit(lo).cast("timestamp"))
    if hi is not None:
        cond = cond & (F.col("landed_at") <= F.lit(hi).cast("timestamp"))
    return cond


def incremental_silver_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver built by two incremental runs over landing time."""
    lake = _lake(spark, "incremental")
    docs = _docs(spark, source_dir)
    hi = docs.agg(F.max("landed_at").alias("hi")).first()["hi"]
    if hi is None:
        return gate.silver_rows(docs).select(*SILVER_COLUMNS)
    mid = _landing_time_edges(docs)[1]
    for cutoff in (mid, hi):
        if cutoff is not None:
            jobs.refine_increment(lake, docs, cutoff)
    return lake.read("silver").select(*SILVER_COLUMNS)


def silver_upsert_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id-keyed silver merged from web_docs in two landing-time batches."""
    lake = _lake(spark, "upsert")
    docs = _docs(spark, source_dir)
    edges = _landing_time_edges(docs)
    batches = [docs.filter(_between(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    for batch in batches:
        jobs.upsert_by_id(lake, batch)
    return lake.read("silver").select(*SILVER_COLUMNS)


def dead_letter_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dead letters that pass the gate with the minimum length lowered to 100, moved back to silver."""
    lake, _ = _refined_lake(spark, source_dir, "replay")
    return jobs.replay_dead_letters(lake, min_length=100).select(*SILVER_COLUMNS)


def silver_shard_refresh(spark: SparkSession, source_dir: str, shard: str = "s000-00001.parquet") -> DataFrame:
    """Silver rows of one shard after re-refining only that shard."""
    lake, _ = _refined_lake(spark, source_dir, "shard-refresh")
    jobs.refresh_shard(lake, _docs(spark, source_dir), shard)
    return lake.read("silver").select(*SILVER_COLUMNS).filter(F.col("shard") == shard)


# Maintenance ---------------------------------------------------------------------------------


def compact_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver read back after compacting its files toward 128 MiB."""
    lake, _ = _refined_lake(spark, source_dir, "compact")
    jobs.compact_silver(lake)
    return lake.read("silver").select(*SILVER_COLUMNS)


def clustered_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver read back after a rewrite range-ordered by int_score, then id."""
    lake, _ = _refined_lake(spark, source_dir, "cluster")
    jobs.compact_silver(lake, cluster_by=("int_score", "id"))
    return lake.read("silver").select(*SILVER_COLUMNS)


def compaction_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table partitions whose file count falls by compacting to 128 MiB files."""
    return maintenance.compaction_plan(source_table(spark, source_dir, "table_files"))


def compaction_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lake table: files a compaction to 128 MiB removes and adds."""
    return maintenance.compaction_metrics(source_table(spark, source_dir, "table_files"))


# Gold and drift ------------------------------------------------------------------------------


def gold_domain_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold built from the silver table a refine run wrote, largest domains first."""
    lake, _ = _refined_lake(spark, source_dir, "gold")
    return jobs.gold(lake)


def publish_gold_table(spark: SparkSession, source_dir: str, table_name: str = "gold_domain_profile") -> DataFrame:
    """Rows loaded into the named gold table (truncated and loaded)."""
    lake, _ = _refined_lake(spark, source_dir, "publish")
    return lake.publish(jobs.gold(lake), table_name)


def drift_gate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift report of a refined silver; raises when a mean is below its minimum."""
    lake, _ = _refined_lake(spark, source_dir, "drift")
    return jobs.drift_check(lake)


def medallion_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold after landing, refining, compacting and the drift gate, in one run."""
    lake = _lake(spark, "medallion")
    return jobs.medallion(lake, _landed(spark, source_dir), env_mode="PROD", gold_table="gold_domain_profile").gold


def corpus_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean int_score and mean cleaned length of silver."""
    return profiles.corpus_profile(_silver(spark, source_dir))


def drift_vs_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day: means beside the average of the previous seven landing days."""
    return drift.drift_vs_history(_silver(spark, source_dir))


def drift_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day and score: documents and shares."""
    return drift.drift_distribution(_silver(spark, source_dir))


def drift_ewma_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day: means and their exponentially weighted baselines."""
    return drift.drift_ewma_baseline(_silver(spark, source_dir))


# Profiles --------------------------------------------------------------------------------------


def bronze_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and NULL counts of every bronze column."""
    return profiles.column_profile(_docs(spark, source_dir))


def rejection_rule_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rule: rows it fails and rows it alone fails."""
    return profiles.rule_breakdown(gate.refine(_docs(spark, source_dir), with_failed_rules=True), RULE_NAMES)


def rejection_rate_by_shard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shard: rows, accepted, rejected and rejected share."""
    return profiles.rejection_rates(gate.refine(_docs(spark, source_dir)), "shard", "shard")


def rejection_rate_by_dump(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot label as landed: rows, accepted, rejected and rejected share."""
    return profiles.rejection_rates(gate.refine(_docs(spark, source_dir)), "dump", "dump")


def domain_rejection_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per URL domain: rows, accepted, rejected and rejected share."""
    return profiles.rejection_rates(gate.refine(_docs(spark, source_dir)), url_domain("url"), "domain")


def lost_row_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shard: rows with an unknown verdict."""
    return integrity.lost_row_check(gate.refine(_docs(spark, source_dir)))


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted rows and their mean score for candidate minimum lengths."""
    return profiles.threshold_sweep(gate.normalize(_docs(spark, source_dir)))


def dump_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per known snapshot: silver documents and means."""
    dumps = source_table(spark, source_dir, "crawl_dumps")
    silver = gate.silver_with_length(_docs(spark, source_dir).join(dumps.select("dump"), "dump", "left_semi"))
    return profiles.dump_profile(silver, dumps)


def domain_dump_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold domain profile split by snapshot label."""
    return profiles.domain_profile(_silver(spark, source_dir), by=("dump", "domain"))


def language_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per language tag of silver: documents and means."""
    return profiles.language_profile(_silver(spark, source_dir))


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per snapshot label and integer score as stored."""
    return profiles.score_histogram(_docs(spark, source_dir))


def top_k_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 domains with most silver documents."""
    return profiles.top_k_domains(_silver(spark, source_dir), 20)


def domain_drift_between_dumps(spark: SparkSession, source_dir: str, dump_a: str = "CRAWL-2023-43", dump_b: str = "CRAWL-2024-43") -> DataFrame:
    """Domains in both snapshots: counts and mean scores in each."""
    return profiles.domain_drift_between_dumps(_silver(spark, source_dir), dump_a, dump_b)


def gold_profile_change(spark: SparkSession, source_dir: str, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    """Domains whose gold values differ between rows landed before the cutoff and all rows."""
    before = F.col("landed_at") < F.to_timestamp(F.lit(cutoff))
    return profiles.gold_profile_change(gate.refine(_docs(spark, source_dir)), before)


def dead_letter_rule_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per combination of failed rules, to see which rules a bad crawl trips."""
    return profiles.rule_combinations(gate.refine(_docs(spark, source_dir), with_failed_rules=True))


def shard_text_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed shard: rows, text volume in UTF-8 bytes, and the publisher's listed file size."""
    return integrity.shard_text_volume(_docs(spark, source_dir), source_table(spark, source_dir, "shard_manifest"))


# Integrity -------------------------------------------------------------------------------------


def duplicate_id_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids in more than one landed row."""
    return integrity.duplicate_id_report(_docs(spark, source_dir))


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shard: exact copies."""
    return integrity.exact_duplicate_rows(_docs(spark, source_dir))


def late_landed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows landed more than 24 hours after their shard's first row."""
    return integrity.late_landed_rows(_docs(spark, source_dir))


def crawl_date_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a missing or malformed crawl date, written to a quarantine table apart from bronze."""
    lake = _lake(spark, "date-quarantine")
    target = lake.path("quarantine", "crawl_date")
    integrity.crawl_date_quarantine(_docs(spark, source_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def dump_window_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with an unknown snapshot or a crawl date outside its window."""
    return integrity.dump_window_check(_docs(spark, source_dir), source_table(spark, source_dir, "crawl_dumps"))


def score_rounding_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose int_score disagrees with the real score."""
    return integrity.score_rounding_check(_docs(spark, source_dir))


def malformed_url_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose URL gives no usable host."""
    return integrity.malformed_url_rows(_docs(spark, source_dir))


# Audit -----------------------------------------------------------------------------------------


def audit_log_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned audit log, written with unreadable rows quarantined apart."""
    lake = _lake(spark, "audit-conform")
    clean, quarantine = audit.conform_audit_log(source_table(spark, source_dir, "run_audit"))
    clean.write.mode("errorifexists").parquet(lake.path("audit_clean"))
    quarantine.write.mode("errorifexists").parquet(lake.path("quarantine", "audit"))
    return spark.read.parquet(lake.path("audit_clean"))


def audit_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job, mode and day: runs and record totals."""
    return audit.run_history(source_table(spark, source_dir, "run_audit"))


def audit_latest_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest run per job and mode."""
    return audit.latest_runs(source_table(spark, source_dir, "run_audit"))


# Sketches and samples --------------------------------------------------------------------------


def approx_distinct_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct silver domains."""
    return sketches.approx_distinct_domains(_silver(spark, source_dir))


def approx_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of silver's cleaned length."""
    return sketches.approx_quantiles(_silver(spark, source_dir), "cleaned_length", [0.5, 0.9, 0.99]).select(
        "quantile", F.col("value").cast("bigint").alias("value")
    )


def approx_score_quantiles_by_dump(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per known snapshot: approximate median and p90 of silver's real score."""
    known = source_table(spark, source_dir, "crawl_dumps").select("dump")
    # Keeping known snapshots is a per-row filter, so it runs before the gate's text work.
    silver = gate.silver_with_length(_docs(spark, source_dir).join(known, "dump", "left_semi")).select("dump", "score")
    return sketches.approx_quantiles_by(silver, "dump", "score", {"median_score": 0.5, "p90_score": 0.9})


def heavy_hitter_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domains holding more than 1% of landed rows."""
    return sketches.heavy_hitter_domains(_docs(spark, source_dir), 0.01)


def review_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable 1% sample of silver.

    Each row is kept independently with probability 0.01 and the gate is a per-row function,
    so sampling the landed rows and then gating gives the same distribution over silver rows
    as gating first, while normalizing only the sampled 1%.
    """
    sampled = sampling.review_sample(_landed(spark, source_dir), 0.01, seed=17, row=sampling.stored_row())
    return gate.silver_rows(sampled).select("id", "shard", "url", "cleaned_text")


def stratified_domain_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five silver documents per domain."""
    rows = _landed(spark, source_dir).withColumn("_stored_row", sampling.stored_row())
    return sampling.stratified_sample(gate.silver_with_length(rows), per_group=5, seed=17, row=F.col("_stored_row"))


# Streams -----------------------------------------------------------------------------------------


def _web_docs_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """web_docs read as a stream of arriving files, whether it is one file or a folder of files."""
    ensure_session_settings(spark)
    table = f"{source_dir.rstrip('/')}/web_docs.parquet"
    if is_folder(spark, table):
        return streams.read_bronze_stream(spark, table)
    return streams.read_bronze_stream(spark, source_dir, glob="web_docs.parquet")


def stream_refine_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver built by the streaming refiner over web_docs."""
    lake = _lake(spark, "stream-refine")
    stored = streams.refine_stream(
        _web_docs_stream(spark, source_dir), lake.path("silver"), lake.path("dead_letter"), lake.path("_checkpoints", "refine")
    )
    return streams.read_epochs(spark, lake.path("silver"), SILVER_COLUMNS, stored)


def stream_domain_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The streaming gold domain profile after all of web_docs has arrived."""
    lake = _lake(spark, "stream-profile")
    stored = streams.domain_profile_stream(_web_docs_stream(spark, source_dir), lake.path("gold"), lake.path("_checkpoints", "profile"))
    return streams.latest_per_key(spark, lake.path("gold"), ["domain"], stored)


def stream_hourly_landing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per landing hour with gate outcomes, from the stream."""
    lake = _lake(spark, "stream-hourly")
    stored = streams.hourly_counts_stream(_web_docs_stream(spark, source_dir), lake.path("hourly"), lake.path("_checkpoints", "hourly"))
    return streams.latest_per_key(spark, lake.path("hourly"), ["window_start"], stored).select(
        "window_start", "window_end", "rows", "accepted", "rejected"
    )


def stream_daily_drift_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day of the stream: means and whether they meet their minimums."""
    lake = _lake(spark, "stream-daily")
    stored = streams.daily_drift_stream(
        _web_docs_stream(spark, source_dir), lake.path("daily"), lake.path("alerts"), lake.path("_checkpoints", "daily")
    )
    return streams.latest_per_key(spark, lake.path("daily"), ["day"], stored).select(
        "day", "documents", "avg_quality", "avg_char_length", "quality_passed", "length_passed"
    )


def stream_dedupe_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """First landed row per id from the bronze stream."""
    lake = _lake(spark, "stream-dedupe")
    stored = streams.dedupe_stream(_web_docs_stream(spark, source_dir), lake.path("firsts"), lake.path("_checkpoints", "dedupe"))
    return streams.read_dedupe(source_table(spark, source_dir, "web_docs"), lake.path("firsts"), stored)


# Monitoring and review ---------------------------------------------------------------------------


def rejection_trend_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day: rows, rejected share and the most frequent set of failed rules."""
    return profiles.rejection_trend(gate.refine(_docs(spark, source_dir), with_failed_rules=True))


def domain_quality_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domains with 10 silver documents or more whose mean score lies over 0.5 below the corpus mean."""
    return profiles.quality_outliers(_silver(spark, source_dir), min_docs=10, min_gap=0.5)


def token_budget_by_min_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each minimum integer score, the silver documents and tokens that remain."""
    return profiles.token_budget(_silver(spark, source_dir))


def landing_log_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shards on which the landing log and bronze disagree."""
    return integrity.landing_mismatches(_landed(spark, source_dir), source_table(spark, source_dir, "landing_log"))


# Corrections and releases --------------------------------------------------------------------------


def quarantine_drifted_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver without the landing days whose mean score or mean text length is below its minimum."""
    lake = _lake(spark, "release-days")
    corrections.release_days(lake, _docs(spark, source_dir))
    return lake.read("silver").select(*SILVER_COLUMNS)


def silver_change_feed(spark: SparkSession, source_dir: str, since: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Documents inserted or updated in silver since a consumer's last copy, in their current version."""
    lake, _ = _refined_lake(spark, source_dir, "change-feed")
    return corrections.change_feed(lake.read("silver"), since)


def remove_host_from_lake(spark: SparkSession, source_dir: str, host: str = "www.studyhall.example.org") -> DataFrame:
    """Per table: rows of one host that a removal takes out, and rows that remain."""
    lake = _lake(spark, "remove-host")
    lake.land(_landed(spark, source_dir))
    jobs.refine(lake, lake.bronze())
    return corrections.remove_host(lake, host)


def close_resolved_dead_letters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dead letters that stay open because silver has no version of their document."""
    lake, _ = _refined_lake(spark, source_dir, "close-letters")
    corrections.close_resolved(lake)
    return lake.dead_letters().select(*SILVER_COLUMNS)


def failed_run_audit(spark: SparkSession, source_dir: str, min_quality: float = 5.1) -> DataFrame:
    """Audit rows of a run that the drift check ends, as no corpus reaches its minimum score."""
    lake = _lake(spark, "failed-run")
    try:
        jobs.medallion(lake, _landed(spark, source_dir), env_mode="PROD", minimums=drift.Minimums(avg_quality=min_quality))
    except drift.DriftGateError:
        pass  # the audit log tells
    return spark.read.schema(AUDIT_SCHEMA).parquet(lake.audit_path)


def medallion_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every table after two runs, the second of which a scheduler has retried."""
    lake = _lake(spark, "rerun")
    for run_id in ("run-1", "run-2", "run-2"):
        jobs.medallion(lake, _landed(spark, source_dir), env_mode="PROD", run_id=run_id)
    tables = {"bronze": lake.bronze(), "silver": lake.read("silver"), "dead_letter": lake.dead_letters(), "gold": lake.read("gold")}
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionAll, counts)


def drift_shard_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shard: silver's means with and without it, to find the shards behind a failed drift check."""
    return drift.shard_impact(_silver(spark, source_dir))


def dead_letter_score_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents rejected only for their integer score, recovered with one derived from the real-valued score."""
    lake, _ = _refined_lake(spark, source_dir, "score-repair")
    return jobs.repair_scores(lake)


def split_gold_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites whose pages gold counts under several spellings of their domain."""
    return profiles.split_domains(_silver(spark, source_dir))


def job_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job and mode: each unbroken series of failed runs, and when it ended."""
    return audit.outages(source_table(spark, source_dir, "run_audit"))


# Past states of silver -------------------------------------------------------------------------------


def corpus_release(spark: SparkSession, source_dir: str, name: str = "release-1") -> DataFrame:
    """Manifest of a named release of silver: per shard its documents, tokens and check sum."""
    lake, _ = _refined_lake(spark, source_dir, "release")
    return releases.freeze_release(lake, name)


def silver_version_history(spark: SparkSession, source_dir: str, since: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Every accepted version of each document with the time at which a later one replaced it.

    The history is built in two steps: the rows landed since a date first, then all older ones, as late rows.
    """
    lake, docs = _lake(spark, "history"), _docs(spark, source_dir)
    recent = F.coalesce(F.col("landed_at") >= F.lit(since).cast("timestamp"), F.lit(False))
    for rows in (docs.filter(recent), docs.filter(~recent)):
        releases.extend_history(lake, rows)
    return releases.version_history(lake)
