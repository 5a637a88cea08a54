"""Jobs that keep past states of silver: frozen releases, and the history of each document's versions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpus_refinery.functions.text import approx_tokens
from corpus_refinery.operators import gate, integrity
from corpus_refinery.schema import SILVER_COLUMNS, SILVER_SCHEMA
from corpus_refinery.sources.lake import Lake

CLOSED_SCHEMA = T.StructType([*[SILVER_SCHEMA[c] for c in ("id", "landed_at")], T.StructField("valid_to", T.TimestampType())])


# Releases ------------------------------------------------------------------------------------------


class ReleaseMismatchError(RuntimeError):
    """The stored rows of a release are not those that its manifest lists."""


def manifest(silver: DataFrame) -> DataFrame:
    """Per shard: documents, approximate tokens and a check sum that does not depend on the rows' order.

    The check sum adds up the first 32 bits of the SHA-256 of each row's id and cleaned text, so a
    repeated row counts each time.
    """
    digest = F.sha2(F.concat("id", F.lit("\n"), "cleaned_text"), 256)
    return silver.groupBy("shard").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(approx_tokens("cleaned_text")).alias("approx_tokens"),
        F.sum(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")).alias("checksum"),
    )


def _release_table(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(f"a release name has letters, digits, '.', '_' and '-' only, not {name!r}")
    return f"release-{name}"


def freeze_release(lake: Lake, name: str) -> DataFrame:
    """Copy silver under the release's name with a manifest, and return the manifest.

    Readers find the release only after its stored rows were read again and match the manifest
    taken from silver; else ReleaseMismatchError is raised. A release never changes: freezing the same name
    again is a ValueError. A job that stopped before the end left no release and can be repeated.
    """
    table = _release_table(name)
    if lake.has(table):
        raise ValueError(f"release {name!r} exists")
    silver, target = lake.read("silver"), lake.new_version(table)
    silver.write.parquet(f"{target}/rows")
    manifest(silver).write.parquet(f"{target}/manifest")
    listed = _manifest_at(lake, target)
    found = manifest(lake.spark.read.schema(silver.schema).parquet(f"{target}/rows"))
    # One row for each shard on both sides.
    sides = listed.withColumn("_side", F.lit(1)).unionByName(found.withColumn("_side", F.lit(-1)))
    wrong = sides.groupBy(listed.columns).agg(F.sum("_side").alias("_side")).filter("_side <> 0").select("shard").head(1)
    if wrong:
        raise ReleaseMismatchError(f"release {name!r}: stored rows of shard {wrong[0]['shard']!r} differ from the manifest")
    lake.commit(table, target)
    return listed


def _manifest_at(lake: Lake, target: str) -> DataFrame:
    return lake.spark.read.schema("shard string, documents long, approx_tokens long, checksum long").parquet(f"{target}/manifest")


def release_manifest(lake: Lake, name: str) -> DataFrame:
    """The manifest of a frozen release; KeyError if there is none of that name."""
    return _manifest_at(lake, lake.location(_release_table(name)))


def release_rows(lake: Lake, name: str) -> DataFrame:
    """The documents of a frozen release; KeyError if there is none of that name."""
    return lake.spark.read.parquet(f"{lake.location(_release_table(name))}/rows")


# Version history -------------------------------------------------------------------------------------


def closing_times(versions: DataFrame) -> DataFrame:
    """Per id and landing time that a later version follows: ``valid_to``, the next landing time.

    The next time is looked up inside the same minute first, then among the first times of the id's
    later minutes. So the clock bounds every sorted group, however many versions an id has.
    """
    times = versions.select("id", "landed_at").filter("landed_at IS NOT NULL").distinct().withColumn("_minute", F.date_trunc("minute", "landed_at"))
    minutes = times.groupBy("id", "_minute").agg(F.min("landed_at").alias("_first"))
    minutes = minutes.withColumn("_later", F.lead("_first").over(Window.partitionBy("id").orderBy("_minute"))).drop("_first")
    inside = times.withColumn("_next", F.lead("landed_at").over(Window.partitionBy("id", "_minute").orderBy("landed_at")))
    closed = inside.join(minutes, ["id", "_minute"]).withColumn("valid_to", F.coalesce("_next", "_later"))
    return closed.filter("valid_to IS NOT NULL").select("id", "landed_at", "valid_to")


def extend_history(lake: Lake, bronze: DataFrame) -> int:
    """Add the accepted versions among ``bronze`` to the history and close those they replace; returns how many.

    Stored texts are never rewritten: new versions are appended, and a narrow table of closing times
    is made anew from all ids and landing times. Late rows may so fall between older versions. Rows
    that the history holds already are left out, so a stopped or repeated step can run again. Until it
    does, versions stored by a stopped step show beside those they replace.
    """
    path = lake.path("staging", lake.new_version("history").rsplit("/", 1)[1])
    integrity.dedupe_rows(gate.silver_rows(bronze).select(SILVER_COLUMNS)).write.parquet(path)
    fresh, before = lake.spark.read.schema(SILVER_SCHEMA).parquet(path), 0
    if lake.has("history"):
        stored = lake.read("history", SILVER_SCHEMA)
        before = stored.count()
        # Only rows that share id and landing time with a stored version are compared whole.
        again = _matching(fresh, stored, "left_semi")
        fresh = _matching(fresh, stored, "left_anti").unionByName(again.subtract(_matching(stored, again, "left_semi")))
    lake.append("history", fresh)
    versions = lake.read("history", SILVER_SCHEMA)
    lake.replace("history_closed", closing_times(versions))
    return versions.count() - before


def _matching(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """``rows`` with (``left_semi``) or without (``left_anti``) a row of the same id and landing time in ``others``."""
    keys = others.select(F.col("id").alias("_id"), F.col("landed_at").alias("_at"))
    return rows.join(keys, (F.col("id") == F.col("_id")) & F.col("landed_at").eqNullSafe(F.col("_at")), how)


def version_history(lake: Lake, at: dt.datetime | None = None) -> DataFrame:
    """Every accepted version with ``valid_to``, the time from which a later one is current (NULL: still current).

    With ``at``, only the versions that were current at that time: the corpus of a past date.
    """
    rows, closed = lake.read("history", SILVER_SCHEMA), lake.read("history_closed", CLOSED_SCHEMA)
    if at is not None:
        rows = rows.filter(F.col("landed_at") <= F.lit(at).cast("timestamp"))
    history = rows.join(closed, ["id", "landed_at"], "left").select(*SILVER_COLUMNS, "valid_to")
    return history if at is None else history.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at).cast("timestamp")))
