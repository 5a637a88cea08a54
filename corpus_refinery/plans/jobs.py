"""Lake jobs: refine bronze to silver, profile gold, check drift, compact, and their compositions."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpus_refinery.functions.rules import Rule, default_rules, verdict
from corpus_refinery.operators import drift, gate, landing, maintenance, profiles
from corpus_refinery.operators.sampling import capped_batch
from corpus_refinery.schema import BRONZE_SCHEMA, SCORE_MAX, SCORE_MIN, SILVER_COLUMNS, TARGET_FILE_BYTES
from corpus_refinery.sources.lake import GATE_RECORD, REFINED_AT, Lake, in_bronze_order, path_exists, read_merged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefineResult:
    """Outcome of one refine run."""

    silver_path: str
    dead_letter_path: str
    accepted: int
    rejected: int
    unknown: int
    executed_at: dt.datetime
    audit_written: bool
    batch_path: str | None = None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _stamp(at: dt.datetime) -> Column:
    """The time a job began, as stored with each row that it refines."""
    return F.lit(at).cast("timestamp").alias(REFINED_AT)


def refine(
    lake: Lake,
    bronze: DataFrame,
    env_mode: str = "DEV",
    rules: list[Rule] | None = None,
    on_unknown: str = "reject",
    run_id: str | None = None,
    dead_letter_mode: str | None = None,
    cap: int | None = None,
    repeatable_cap: bool = False,
    audit: bool | None = None,
    job_name: str = "silver_refine",
    replace_silver: bool = True,
    commit: bool = True,
) -> RefineResult:
    """Normalize and gate bronze; replace silver, store dead letters, count, and audit.

    Bronze is read once and the gated rows are written once, apart by outcome: the accepted part
    becomes silver as it is, and only the rejects are copied to the dead-letter table. Silver
    switches last, so a failure before that leaves the old one live. A cap is evaluated once, by
    writing the capped batch; ``repeatable_cap`` takes the first rows in a fixed order of all
    columns. The audit row is appended in PROD (or when ``audit`` is set). Without ``commit`` the
    accepted rows are written, but do not become silver.
    """
    executed_at = _now()
    batch = in_bronze_order(bronze)
    staged = None
    if cap is not None:
        staged = lake.path("staging", f"capped-{executed_at.strftime('%Y%m%dT%H%M%S%f')}")
        capped_batch(batch, cap, repeatable=repeatable_cap).write.mode("errorifexists").parquet(staged)
        batch = lake.spark.read.parquet(staged)
    refined = gate.refine(batch, rules, with_failed_rules=True)
    counts = Observation("gate_counts")
    observed = refined.observe(
        counts,
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("verdict").isNull()).alias("unknown"),
    )
    stored = observed.select(*gate.silver_columns(refined), *GATE_RECORD, _stamp(executed_at), "accepted")
    target = lake.new_version("silver")
    stored.write.partitionBy("accepted").parquet(target)
    metrics = counts.get
    parts = {}
    for accepted in ("true", "false"):
        parts[accepted] = f"{target}/accepted={accepted}"
        if not path_exists(lake.spark, parts[accepted]):
            lake.spark.createDataFrame([], stored.drop("accepted").schema).write.parquet(parts[accepted])
    schema = stored.drop("accepted").schema
    turned_down = lake.spark.read.schema(schema).parquet(parts["false"]).drop(REFINED_AT).withColumn("accepted", F.lit(False))
    rejects = gate.rejected_rows(turned_down, on_unknown=on_unknown, rejected_at=F.lit(executed_at).cast("timestamp"))
    mode = dead_letter_mode or ("overwrite" if env_mode.upper() == "DEV" else "append")
    dlq_path = lake.write_dead_letters(rejects, mode=mode, run_id=run_id)
    if not commit:
        silver_path = parts["true"]
    elif replace_silver:
        silver_path = lake.commit("silver", parts["true"])
    else:
        silver_path = lake.append("silver", lake.spark.read.schema(schema).parquet(parts["true"]).drop(*GATE_RECORD))
    accepted, rejected, unknown = int(metrics["accepted"]), int(metrics["rejected"]), int(metrics["unknown"])
    if on_unknown == "drop":
        rejected -= unknown
    write_audit = audit if audit is not None else env_mode.upper() == "PROD"
    audit_written = lake.append_audit(job_name, env_mode.upper(), accepted, rejected, executed_at) if write_audit else False
    return RefineResult(silver_path, dlq_path, accepted, rejected, unknown, executed_at, audit_written, staged)


def gold(lake: Lake, min_docs: int = 2) -> DataFrame:
    """Profile current silver by domain and replace gold; returns gold read back, largest first."""
    silver = lake.read("silver")
    profile = profiles.domain_profile(silver.select("id", "url", "int_score", "cleaned_text"), min_docs)
    lake.replace("gold", profile)
    return profiles.rank_by_documents(lake.read("gold"))


def drift_check(lake: Lake, minimums: drift.Minimums = drift.Minimums()) -> DataFrame:
    """Compare current silver's means with their minimums; raise DriftGateError on a breach.

    Returns the two-row report. One aggregate reads silver's two needed columns.
    """
    silver = lake.read("silver").select("int_score", F.char_length("cleaned_text").alias("cleaned_length"))
    report = drift.drift_report(profiles.corpus_profile(silver), minimums)
    rows = drift.enforce(report)
    return lake.spark.createDataFrame(rows, report.schema)


def compact_silver(lake: Lake, target_bytes: int = TARGET_FILE_BYTES, cluster_by: tuple[str, ...] | None = None) -> maintenance.CompactionResult:
    """Compact current silver into a new version and switch to it only after the rewrite succeeded."""
    source = lake.location("silver")
    result = maintenance.compact(lake.spark, source, lake.new_version("silver"), target_bytes, cluster_by)
    if result.path != source:
        lake.commit("silver", result.path)
    log.info("compacted silver: %d files removed, %d added", result.files_removed, result.files_added)
    return result


def compact_dead_letters(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> maintenance.CompactionResult:
    """Compact the dead-letter table partition by partition (per run) into a new version."""
    source = lake.dead_letter_path
    result = maintenance.compact_partitioned(lake.spark, source, lake.new_version("dead_letter"), "run_id", target_bytes)
    if result.path != source:
        lake.commit("dead_letter", result.path)
    return result


def compact_bronze(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> maintenance.CompactionResult:
    """Compact bronze shard by shard into a new version; later landings replace shards there."""
    source = lake.bronze_path
    result = maintenance.compact_partitioned(lake.spark, source, lake.new_version("bronze"), "shard", target_bytes)
    if result.path != source:
        lake.commit("bronze", result.path)
    return result


@dataclass(frozen=True)
class MedallionResult:
    """Outcome of a bronze-to-gold run."""

    refine: RefineResult
    compaction: maintenance.CompactionResult
    drift_report: DataFrame
    gold: DataFrame
    rows_loaded: DataFrame | None


def medallion(
    lake: Lake,
    source: DataFrame,
    env_mode: str = "DEV",
    gold_table: str | None = None,
    minimums: drift.Minimums = drift.Minimums(),
    drift_before_gold: bool = True,
    run_id: str | None = None,
) -> MedallionResult:
    """Land, refine, compact, check drift, then build and publish gold, stopping at the first failure.

    The drift gate runs before gold is replaced, so a failing corpus leaves the earlier gold
    current. Each stage raises on failure and later stages do not run. ``drift_before_gold=False``
    publishes gold first and checks drift last, for deployments that keep that older order.

    A retry under the same ``run_id`` replaces the run's dead letters instead of adding them again.
    In PROD every stage leaves an audit row; a stage that fails leaves one with status FAILED in any
    mode, before its error is raised.
    """
    mode = env_mode.upper()

    def stage(job_name: str, work: Callable[[], Any]) -> Any:
        began = _now()
        try:
            done = work()
        except Exception:
            lake.append_audit(job_name, mode, None, None, began, status="FAILED")
            raise
        if mode == "PROD":
            counts = (done.accepted, done.rejected) if isinstance(done, RefineResult) else (None, None)
            lake.append_audit(job_name, mode, *counts, began)
        return done

    def build_gold() -> tuple[DataFrame, DataFrame | None]:
        rows = gold(lake)
        return rows, lake.publish(rows, gold_table) if gold_table else None

    stage("bronze_landing", lambda: lake.land(source))
    refined = stage("silver_refine", lambda: refine(lake, lake.bronze(), env_mode=env_mode, run_id=run_id, audit=False))
    compaction = stage("silver_compaction", lambda: compact_silver(lake))
    if drift_before_gold:
        report = stage("drift_check", lambda: drift_check(lake, minimums))
    gold_rows, loaded = stage("gold_profile", build_gold)
    if not drift_before_gold:
        report = stage("drift_check", lambda: drift_check(lake, minimums))
    return MedallionResult(refined, compaction, report, gold_rows, loaded)


# Resuming a landing ------------------------------------------------------------------------

LANDING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("bytes_read", T.LongType()),
    ]
)


def resume_landing(lake: Lake, source: DataFrame, manifest: DataFrame, landing_log: DataFrame, run_id: str) -> DataFrame:
    """Land the listed shards whose latest attempt did not succeed, and log this run's attempts.

    The shards to land are fixed first (one row per shard, stored in the run's folder), so the
    list does not change while the run proceeds. Their rows are landed in one bronze write;
    shards whose latest attempt succeeded are not touched. One attempt per shard is appended to
    the lake's landing log: SUCCEEDED for shards found in bronze after the write, FAILED for those
    without source rows, and FAILED for all, with the error, before an error is raised again. Returns the list of shards that were to be landed.
    """
    todo_path = lake.path("staging", f"resume-{run_id}")
    landing.shards_to_land(manifest, landing_log).write.mode("errorifexists").parquet(todo_path)
    todo = lake.spark.read.parquet(todo_path)
    started = _now()
    first_id = landing_log.agg(F.coalesce(F.max("attempt_id"), F.lit(0)).alias("m")).first()["m"] + 1

    def log_attempts(shards: DataFrame, error: Column) -> None:
        attempts = shards.select(
            (F.lit(first_id) + F.monotonically_increasing_id()).cast("bigint").alias("attempt_id"),
            F.lit(run_id).alias("run_id"),
            "shard",
            F.lit(started).cast("timestamp").alias("started_at"),
            F.lit(_now()).cast("timestamp").alias("finished_at"),
            F.when(error.isNull(), "SUCCEEDED").otherwise("FAILED").alias("status"),
            error.alias("error_message"),
            F.lit(None).cast("bigint").alias("bytes_read"),
        )
        attempts.write.mode("append").parquet(lake.path("landing_log"))

    try:
        lake.land(source.join(todo.select("shard"), "shard", "left_semi"))
    except Exception as exc:
        log_attempts(todo, F.lit(str(exc)))
        raise
    landed = lake.bronze().select(F.col("shard").alias("_landed")).distinct()
    outcome = todo.join(landed, F.col("shard") == F.col("_landed"), "left")
    log_attempts(outcome, F.when(F.col("_landed").isNull(), "the source holds no rows of this shard"))
    return todo


# Incremental refinement --------------------------------------------------------------------

WATERMARK_SCHEMA = T.StructType(
    [T.StructField("window_from", T.TimestampType()), T.StructField("window_to", T.TimestampType()), T.StructField("committed_at", T.TimestampType())]
)


def last_watermark(lake: Lake) -> dt.datetime | None:
    """Upper bound of the last successful incremental run, or None before the first."""
    path = lake.path("_state", "incremental_watermark")
    if not path_exists(lake.spark, path):
        return None
    row = lake.spark.read.schema(WATERMARK_SCHEMA).parquet(path).agg(F.max("window_to").alias("w")).first()
    return row["w"] if row else None


def _window_name(low: dt.datetime | None) -> str:
    """Name of the window that starts after ``low``."""
    return "window-" + ("start" if low is None else low.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f"))


def _gated_once(lake: Lake, rows: DataFrame, label: str, executed_at: dt.datetime) -> tuple[DataFrame, dict[str, int]]:
    """Gate rows and store them, so that several writes share one pass over the texts; also the counts."""
    refined = gate.refine(in_bronze_order(rows), with_failed_rules=True)
    counts = Observation("gate_counts")
    observed = refined.observe(counts, F.count_if(F.col("accepted")).alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    staged = lake.path("staging", f"{label}-{executed_at.strftime('%Y%m%dT%H%M%S%f')}")
    observed.write.parquet(staged)
    return lake.spark.read.schema(refined.schema).parquet(staged), counts.get


def write_window(lake: Lake, bronze: DataFrame, cutoff: dt.datetime) -> RefineResult:
    """Refine rows with W < landed_at <= cutoff, W the last stored watermark, into silver.

    The window's accepted rows land in a silver batch named by its lower bound, and its
    rejects in a dead-letter partition of the same name. A window that an earlier attempt left
    unfinished is replaced, wherever other jobs have moved its rows meanwhile: all rows of the
    window that were refined since that attempt began go first.
    """
    low = last_watermark(lake)
    ts = F.col("landed_at")
    window = ts <= F.lit(cutoff).cast("timestamp")
    if low is not None:
        window = window & (ts > F.lit(low).cast("timestamp"))
    name = _window_name(low)
    if earlier := lake.attempts(name):
        begun = F.lit(earlier[0][0]).cast("timestamp")
        leftovers = window & (F.col(REFINED_AT) >= begun)
        # The retry overwrites its own folder, so silver is rewritten only if another job moved rows out of it.
        own = F.contains(F.col("_metadata.file_path"), F.lit(f"/{name}/"))
        if lake.has("silver") and not lake.read("silver", stamped=True).filter(leftovers & ~own).isEmpty():
            lake.delete("silver", leftovers)
        lake.delete("dead_letter", window & (F.col("rejected_at") >= begun) & (F.col("run_id") != name))
    executed_at = lake.begin(name)
    refined, metrics = _gated_once(lake, bronze.filter(window), name, executed_at)
    silver = refined.filter(F.col("accepted")).select(*gate.silver_columns(refined), _stamp(executed_at))
    silver_path = lake.append("silver", silver, batch=name)
    rejects = gate.rejected_rows(refined, rejected_at=F.lit(executed_at).cast("timestamp"))
    dlq = lake.write_dead_letters(rejects, run_id=name)
    return RefineResult(silver_path, dlq, int(metrics["accepted"]), int(metrics["rejected"]), 0, executed_at, False)


def store_watermark(lake: Lake, low: dt.datetime | None, cutoff: dt.datetime) -> None:
    """Record a finished window; the next run starts after ``cutoff``."""
    values = (low, cutoff, _now())
    state = lake.spark.range(1, numPartitions=1).select(
        *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, WATERMARK_SCHEMA.fields, strict=True)]
    )
    state.write.mode("append").parquet(lake.path("_state", "incremental_watermark"))


def refine_increment(lake: Lake, bronze: DataFrame, cutoff: dt.datetime) -> RefineResult:
    """One incremental run: refine the next window and append it to silver, then store the
    watermark. The watermark is stored only after silver and dead letters were written, so a
    run that stops midway is redone from the same lower bound and adds nothing twice."""
    low = last_watermark(lake)
    result = write_window(lake, bronze, cutoff)
    store_watermark(lake, low, cutoff)
    return result


# Upsert by id ------------------------------------------------------------------------------


def latest_by_id(rows: DataFrame) -> DataFrame:
    """One row per id: the greatest landed_at, ties broken by a content hash so reruns agree."""
    cols = [c for c in rows.columns if c != "id"]
    # Of equal rows the one refined first stays, so that merging the same rows again changes nothing.
    age = [-F.unix_micros(REFINED_AT)] if REFINED_AT in cols else []
    order = F.struct(F.col("landed_at"), F.xxhash64(*[c for c in rows.columns if c != REFINED_AT]), *age)
    picked = rows.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return picked.select("id", *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*rows.columns)


def upsert_by_id(lake: Lake, batch: DataFrame) -> str:
    """Merge a bronze batch into an id-keyed silver: new ids are inserted, newer versions replace.

    Only accepted rows take part, so a later rejected version never removes an accepted one.
    Like a MERGE, only ids present in the batch are re-decided: current silver rows whose id
    the batch does not touch pass through an anti-join unchanged, and the touched ids are
    re-aggregated together with the batch (max_by combines map-side, so a hot id is not a
    skewed reducer). The batch is gated and reduced to one row for each id once, and stored; its
    ids are the small side of both joins, which Spark broadcasts when their measured size
    allows. The result is written as a new silver version.
    """
    began = _now()
    latest = latest_by_id(gate.silver_rows(in_bronze_order(batch)).select(*SILVER_COLUMNS, _stamp(began)))
    if not lake.has("silver"):
        return lake.replace("silver", latest)
    staged = lake.path("staging", f"upsert-{began.strftime('%Y%m%dT%H%M%S%f')}")
    latest.write.mode("errorifexists").parquet(staged)
    fresh = lake.spark.read.schema(latest.schema).parquet(staged)
    current = lake.read("silver", stamped=True).select(*SILVER_COLUMNS, REFINED_AT)
    touched = fresh.select("id")
    untouched = current.join(touched, "id", "left_anti")
    contested = current.join(touched, "id", "left_semi").unionByName(fresh)
    return lake.replace("silver", untouched.unionByName(latest_by_id(contested)))


# Shard refresh -----------------------------------------------------------------------------


def refresh_shard(lake: Lake, bronze: DataFrame, shard: str, run_id: str | None = None) -> str:
    """Re-refine one shard and replace only that shard's silver and dead-letter rows.

    Silver and dead letters are rewritten into new versions holding the other shards' rows as
    they were plus the shard's new rows; readers switch to them once both writes succeeded.
    """
    executed_at = _now()
    refined, _ = _gated_once(lake, bronze.filter(F.col("shard") == shard), "refresh", executed_at)
    other = ~F.col("shard").eqNullSafe(F.lit(shard))
    fresh = refined.filter(F.col("accepted")).select(*SILVER_COLUMNS, _stamp(executed_at))
    kept = lake.read("silver", stamped=True).select(*SILVER_COLUMNS, REFINED_AT).filter(other)
    silver_target = lake.new_version("silver")
    kept.unionByName(fresh).write.mode("errorifexists").parquet(silver_target)
    run = run_id or f"refresh-{executed_at.strftime('%Y%m%dT%H%M%S%f')}"
    rejects = gate.rejected_rows(refined, rejected_at=F.lit(executed_at).cast("timestamp")).withColumn("run_id", F.lit(run))
    dlq_target = lake.new_version("dead_letter")
    lake.dead_letters().filter(other).unionByName(rejects).write.partitionBy("run_id").mode("errorifexists").parquet(dlq_target)
    lake.commit("dead_letter", dlq_target)
    return lake.commit("silver", silver_target)


# Dead-letter replay ------------------------------------------------------------------------


RETURN_LETTERS = "return-dead-letters"


def return_letters(lake: Lake, passes: Column, mended: dict[str, Column] | None = None) -> DataFrame:
    """Move the dead letters for which ``passes`` is true to silver, with the ``mended`` columns.

    They are appended to current silver, and the dead-letter table is rewritten into a new version
    without them, which ends the move. What an earlier move that stopped before that point left in
    silver goes first, wherever it lies by now. Returns the moved rows with silver's columns and any
    column that ``mended`` adds.
    """
    finished = lake.committed("dead_letter")
    if stopped := [begun for begun, target in lake.attempts(RETURN_LETTERS) if target not in finished]:
        lake.delete("silver", F.col(REFINED_AT).isin(stopped))
    dlq_target = lake.new_version("dead_letter")
    begun = lake.begin(RETURN_LETTERS, dlq_target)
    name = begun.strftime("%Y%m%dT%H%M%S%f")
    # Dead letters are never changed in place, so both reads see the same rows.
    letters, passes = lake.dead_letters(), F.coalesce(passes, F.lit(False))
    added = [c for c in mended or {} if c not in SILVER_COLUMNS]
    moved_path = lake.path("returned", name)
    letters.filter(passes).withColumns(mended or {}).select(*SILVER_COLUMNS, *added).write.mode("errorifexists").parquet(moved_path)
    moved = lake.spark.read.parquet(moved_path)
    lake.append("silver", moved.select(*SILVER_COLUMNS, F.lit(begun).cast("timestamp").alias(REFINED_AT)), batch=f"{RETURN_LETTERS}/{name}")
    letters.filter(~passes).write.partitionBy("run_id").mode("errorifexists").parquet(dlq_target)
    lake.commit("dead_letter", dlq_target)
    return moved


def replay_dead_letters(lake: Lake, min_length: int = 100) -> DataFrame:
    """Re-gate dead letters under a lower minimum length; move the rows that now pass to silver and return them."""
    return return_letters(lake, verdict(default_rules(min_length=min_length, length_col=None)))


def repair_scores(lake: Lake) -> DataFrame:
    """Move dead letters that only lack a valid integer score to silver, with one derived anew.

    The real-valued score is clamped to the valid range and rounded, halves up. Returns the repaired
    rows with ``old_int_score``; rows without a real-valued score stay dead letters.
    """
    score = F.col("score")
    repairable = (F.col("failed_rules") == F.array(F.lit("score_range"))) & score.isNotNull() & ~F.isnan(score)
    derived = F.floor(F.greatest(F.least(score, F.lit(float(SCORE_MAX))), F.lit(float(SCORE_MIN))) + 0.5)
    return return_letters(lake, repairable, {"int_score": derived.cast("long"), "old_int_score": F.col("int_score")})


# Schema conformance ------------------------------------------------------------------------


@dataclass(frozen=True)
class Conformed:
    """Rows that fit the declared schema, rows that do not, and both schemas."""

    rows: DataFrame
    quarantine: DataFrame
    inferred: T.StructType
    declared: T.StructType


def conform(df: DataFrame, declared: T.StructType = BRONZE_SCHEMA) -> Conformed:
    """Cast to the declared types; a missing column reads as a typed NULL, extra columns follow.

    A value that fails its cast sends the whole row to quarantine with the failing columns.
    """
    casts: dict[str, Column] = {}
    failures = []
    for f in declared.fields:
        if f.name in df.columns:
            src = F.col(f.name)
            same = df.schema[f.name].dataType == f.dataType
            cast = src if same else src.try_cast(f.dataType)
            if isinstance(df.schema[f.name].dataType, T.FractionalType) and isinstance(f.dataType, T.IntegralType):
                cast = F.when(src == cast, cast)  # 3.7 must not become 3
            casts[f.name] = cast
            if not same:
                failures.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f.name)))
        else:
            casts[f.name] = F.lit(None).cast(f.dataType)
    extra = [c for c in df.columns if c not in casts]
    failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    typed = df.select(*[casts[f.name].alias(f.name) for f in declared.fields], *extra, failed.alias("_failed_columns"))
    ok = F.size("_failed_columns") == 0
    names = [f.name for f in declared.fields] + extra
    log.info("conforming schema %s to declared %s", df.schema.simpleString(), declared.simpleString())
    quarantine = df.select(
        *[F.col(c).cast("string").alias(c) for c in df.columns], failed.alias("failed_columns")
    ).filter(F.size("failed_columns") > 0)
    return Conformed(typed.filter(ok).select(*names), quarantine, df.schema, declared)


def conform_files(spark: SparkSession, path: str, declared: T.StructType = BRONZE_SCHEMA) -> Conformed:
    """``conform`` for a folder whose files may store one column with different types.

    Files are grouped by the types they store, and each group is cast by itself. Extra columns that
    differ in type between groups become text.
    """
    try:
        return conform(read_merged(spark, path), declared)
    except Py4JJavaError as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
    log.info("files under %s store a column with different types; they are read by schema", path)
    files = [r["path"] for r in maintenance.list_data_files(spark, path).select("path").collect()]
    with ThreadPoolExecutor(32) as pool:
        schemas = list(pool.map(lambda file: spark.read.parquet(file).schema, files))
    groups: dict[str, list[str]] = {}
    for file, schema in zip(files, schemas, strict=True):
        groups.setdefault(schema.json(), []).append(file)
    parts = [conform(spark.read.option("basePath", path).parquet(*group), declared) for group in groups.values()]
    names = {f.name for f in declared.fields}
    kinds: dict[str, set[str]] = {}
    for f in (f for part in parts for f in part.rows.schema.fields if f.name not in names):
        kinds.setdefault(f.name, set()).add(f.dataType.simpleString())
    mixed = {name: F.col(name).cast("string") for name, types in kinds.items() if len(types) > 1}
    rows = [part.rows.withColumns({k: v for k, v in mixed.items() if k in part.rows.columns}) for part in parts]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return Conformed(reduce(union, rows), reduce(union, [part.quarantine for part in parts]), parts[0].inferred, declared)
