"""Jobs that hold back, correct or hand on parts of the lake after or beside the regular run."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_refinery.functions.text import url_host
from corpus_refinery.functions.timeparse import utc_date
from corpus_refinery.operators import drift
from corpus_refinery.plans import jobs
from corpus_refinery.schema import SILVER_COLUMNS
from corpus_refinery.sources.lake import REFINED_AT, Lake

log = logging.getLogger(__name__)


# Batches ----------------------------------------------------------------------------------------


def batch_record(lake: Lake) -> DataFrame:
    """Rows that silver and the dead-letter table hold of every finished landing day.

    Counted from the tables themselves, so the record is right after any rewrite. Days after the
    last finished incremental window are left out. Columns: batch_date, silver_rows, dead_letter_rows.
    """
    held = lake.read("silver").select("landed_at", F.lit(1).alias("silver"), F.lit(0).alias("dead"))
    turned_down = lake.dead_letters().select("landed_at", F.lit(0).alias("silver"), F.lit(1).alias("dead"))
    finished = jobs.last_watermark(lake)
    rows = held.unionAll(turned_down)
    if finished is not None:
        rows = rows.filter(F.col("landed_at") <= F.lit(finished).cast("timestamp"))
    return rows.groupBy(utc_date("landed_at").alias("batch_date")).agg(
        F.sum("silver").cast("long").alias("silver_rows"), F.sum("dead").cast("long").alias("dead_letter_rows")
    )


@dataclass(frozen=True)
class DayRelease:
    """Outcome of a release by landing day; ``held_back`` has the means of the days in quarantine."""

    refine: jobs.RefineResult
    held_back: DataFrame
    quarantine: DataFrame


def release_days(lake: Lake, bronze: DataFrame, minimums: drift.Minimums = drift.Minimums()) -> DayRelease:
    """Refine bronze and give silver only the landing days whose means reach their minimums.

    Each day is judged by itself: a failing one goes to the quarantine table whole, with its two
    means in the report table, and the others are released. A run replaces silver and writes a quarantine of
    its own, so running it again over the same rows gives the same tables. Texts are gated once; without
    a failing day the gated rows become silver as they are.
    """
    refined = jobs.refine(lake, bronze, commit=False)
    rows = lake.spark.read.parquet(refined.silver_path)
    rows = rows.select(*SILVER_COLUMNS, REFINED_AT)
    day = utc_date("landed_at")
    narrow = rows.select("landed_at", "int_score", F.char_length("cleaned_text").alias("cleaned_length"))
    passes = (F.col("avg_quality") >= minimums.avg_quality) & (F.col("avg_char_length") >= minimums.avg_char_length)
    stamp = refined.executed_at.strftime("%Y%m%dT%H%M%S%f")
    report, held = lake.path("quarantine", "drifted_days", f"report-{stamp}"), lake.path("quarantine", "drifted_days", f"rows-{stamp}")
    drift.daily_profile(narrow).filter(~passes).write.parquet(report)
    failing = lake.spark.read.parquet(report)
    # One row for each failing calendar day.
    days = [r["batch_date"] for r in failing.select("batch_date").collect()]
    rows.filter(day.isin(days) if days else F.lit(False)).select(*SILVER_COLUMNS).write.parquet(held)
    if days:
        log.warning("%d landing days are held back, listed in %s", len(days), report)
        lake.replace("silver", rows.filter(~day.isin(days)))
    else:
        lake.commit("silver", refined.silver_path)
    return DayRelease(refined, failing, lake.spark.read.schema(rows.select(*SILVER_COLUMNS).schema).parquet(held))


# Changes for consumers -----------------------------------------------------------------------------


def change_feed(silver: DataFrame, since: dt.datetime) -> DataFrame:
    """Documents whose current version landed at or after ``since``, one row per id.

    Adds ``previous_landed_at``, the landing time of the version before ``since`` (NULL if there was
    none), and ``change``, 'inserted' or 'updated'. Only ids and times of older rows are read, and
    of the newer rows each id's latest is picked while they are still in their tasks.
    """
    bound = F.lit(since).cast("timestamp")
    fresh = jobs.latest_by_id(silver.filter(F.col("landed_at") >= bound).select(*SILVER_COLUMNS))
    before = silver.filter(F.col("landed_at") < bound).groupBy(F.col("id").alias("_id")).agg(F.max("landed_at").alias("previous_landed_at"))
    return (
        fresh.join(before, F.col("id") == F.col("_id"), "left")
        .drop("_id")
        .withColumn("change", F.when(F.col("previous_landed_at").isNull(), "inserted").otherwise("updated"))
    )


# Deletions -----------------------------------------------------------------------------------------


def remove_host(lake: Lake, host: str, gold_table: str | None = None) -> DataFrame:
    """Remove all pages of one host from bronze, silver and the dead-letter table, then rebuild gold.

    The host is compared without case; its subdomains are other hosts. Returns one row per table:
    table_name, removed_rows, remaining_rows. A second removal finds nothing and writes nothing. Earlier versions
    of the tables still hold the pages until the lake's retention clears them.
    """
    gone = url_host("url") == F.lit(host.lower())
    removed = {table: lake.delete(table, gone) for table in ("bronze", "silver", "dead_letter")}
    if removed["silver"] or not lake.has("gold"):
        rows = jobs.gold(lake)
        if gold_table:
            lake.publish(rows, gold_table)
    left = {"bronze": lake.bronze().count(), "silver": lake.read("silver").count(), "dead_letter": lake.dead_letters().count()}
    return lake.spark.createDataFrame([(t, n, left[t]) for t, n in removed.items()], "table_name string, removed_rows long, remaining_rows long")


def close_resolved(lake: Lake) -> int:
    """Remove the dead letters whose id has an accepted version in silver; returns how many.

    Ids compare exactly; dead letters without an id stay open. Silver does not change.
    """
    letters = lake.dead_letters()
    known = lake.read("silver").select("id").join(letters.select("id"), "id", "left_semi").distinct()
    resolved = letters.join(known.withColumnRenamed("id", "_known"), F.col("id") == F.col("_known"), "left")
    target = lake.new_version("dead_letter")
    closed = resolved.filter(F.col("_known").isNotNull()).count()
    if closed:
        resolved.filter(F.col("_known").isNull()).drop("_known").write.partitionBy("run_id").parquet(target)
        lake.commit("dead_letter", target)
        log.info("%d dead letters were closed", closed)
    return closed
