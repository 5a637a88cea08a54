"""Audit-log cleaning and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpus_refinery.functions.timeparse import parse_audit_time, utc_date
from corpus_refinery.schema import AUDIT_COLUMNS


def parse_audit_log(audit: DataFrame) -> DataFrame:
    """Distinct audit rows (exact repeats from retried writes collapsed) with ``executed_at``."""
    return audit.select(*AUDIT_COLUMNS).dropDuplicates().withColumn("executed_at", parse_audit_time("execution_timestamp"))


def conform_audit_log(audit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): distinct rows with a readable run time, and those without one."""
    parsed = parse_audit_log(audit)
    return parsed.filter(F.col("executed_at").isNotNull()), parsed.filter(F.col("executed_at").isNull()).drop("executed_at")


def run_history(audit: DataFrame) -> DataFrame:
    """Per job, mode and UTC day: runs, failed runs, record totals and the rejected share."""
    clean, _ = conform_audit_log(audit)
    both = F.col("records_processed_clean").isNotNull() & F.col("records_rejected_dlq").isNotNull()
    agg = clean.groupBy("job_name", "env_mode", utc_date("executed_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILED").alias("failed_runs"),
        F.sum("records_processed_clean").alias("records_clean"),
        F.sum("records_rejected_dlq").alias("records_rejected"),
        F.sum(F.when(both, F.col("records_processed_clean"))).alias("_clean_both"),
        F.sum(F.when(both, F.col("records_rejected_dlq"))).alias("_rejected_both"),
    )
    total = F.col("_clean_both") + F.col("_rejected_both")
    share = F.when(total > 0, F.col("_rejected_both") / total)
    return agg.withColumn("reject_share", share.cast("double")).drop("_clean_both", "_rejected_both")


def latest_runs(audit: DataFrame) -> DataFrame:
    """For each job and mode, the run with the greatest execution time."""
    clean, _ = conform_audit_log(audit)
    last = F.max_by(
        F.struct("executed_at", "status", "records_processed_clean", "records_rejected_dlq"),
        F.col("executed_at"),
    )
    return clean.groupBy("job_name", "env_mode").agg(last.alias("_l")).select(
        "job_name",
        "env_mode",
        F.col("_l.executed_at").alias("executed_at"),
        F.col("_l.status").alias("status"),
        F.col("_l.records_processed_clean").alias("records_processed_clean"),
        F.col("_l.records_rejected_dlq").alias("records_rejected_dlq"),
    )


def outages(audit: DataFrame) -> DataFrame:
    """Each unbroken series of failed runs of a job in one mode, with its length and recovery.

    Runs with an unreadable time are left out and exact repeats count once. All failures with the
    same next success form one series; of runs at the same time the failed ones come first.
    """
    at, failed = F.col("executed_at"), F.col("status") == "FAILED"
    runs, _ = conform_audit_log(audit)
    # Read backwards, the earliest success so far is the next one.
    backwards = Window.partitionBy("job_name", "env_mode").orderBy(at.desc(), failed).rowsBetween(Window.unboundedPreceding, 0)
    with_next = runs.select("job_name", "env_mode", "status", at, F.min(F.when(~failed, at)).over(backwards).alias("recovered_at"))
    series = with_next.filter(failed).groupBy("job_name", "env_mode", "recovered_at").agg(
        F.min(at).alias("failed_since"), F.max(at).alias("last_failed_at"), F.count(F.lit(1)).alias("failed_runs")
    )
    return series.select("job_name", "env_mode", "failed_since", "last_failed_at", "failed_runs", "recovered_at")
