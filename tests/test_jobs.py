"""Lake jobs: refine, dead letters, audit, landing, caps, merges, refreshes, replays and gold."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_refinery.operators import drift
from corpus_refinery.plans import jobs
from corpus_refinery.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from corpus_refinery.sources.lake import Lake
from tests.helpers import LONG, bronze, doc, sample_bronze


def rows_of(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_refine_counts_cover_input(spark, scratch):
    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    result = jobs.refine(lake, src, env_mode="PROD")
    assert result.accepted + result.rejected == src.count()
    assert result.unknown == 1
    silver = lake.read("silver")
    assert silver.count() == result.accepted
    assert silver.columns == SILVER_COLUMNS
    dlq = spark.read.parquet(lake.dead_letter_path)
    assert dlq.count() == result.rejected
    assert set(rows_of(silver, ["id"])) | set(rows_of(dlq, ["id"])) == set(rows_of(src, ["id"]))
    audit = spark.read.parquet(lake.audit_path).collect()
    assert len(audit) == 1
    assert (audit[0]["records_processed_clean"], audit[0]["records_rejected_dlq"]) == (result.accepted, result.rejected)
    assert audit[0]["env_mode"] == "PROD" and audit[0]["status"] == "SUCCESS"


def test_drop_mode_loses_unknown_verdicts(spark, scratch):
    lake = Lake(spark, scratch)
    result = jobs.refine(lake, sample_bronze(spark), on_unknown="drop")
    assert result.accepted + result.rejected == sample_bronze(spark).count() - 1


def test_dead_letter_run_partition_replaced_on_retry(spark, scratch):
    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    first = jobs.refine(lake, src, env_mode="PROD", run_id="run-1")
    jobs.refine(lake, src, env_mode="PROD", run_id="run-1")
    assert spark.read.parquet(lake.dead_letter_path).count() == first.rejected
    jobs.refine(lake, src, env_mode="PROD")
    assert spark.read.parquet(lake.dead_letter_path).count() == 2 * first.rejected


def test_failed_audit_write_only_warns(spark, scratch):
    lake = Lake(spark, scratch)
    assert lake.append_audit("silver_refine", "PROD", 1, 2, dt.datetime(2026, 1, 1), status="SUCCESS")
    broken = Lake(spark, "\x00not-a-path")
    assert broken.append_audit("silver_refine", "PROD", 1, 2, dt.datetime(2026, 1, 1)) is False


def test_capped_run_uses_one_set_of_rows(spark, scratch):
    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    result = jobs.refine(lake, src, cap=5)
    batch = spark.read.parquet(result.batch_path)
    assert batch.count() == 5
    assert result.accepted + result.rejected == 5
    silver_ids = rows_of(lake.read("silver"), ["id", "landed_at"])
    dlq_ids = rows_of(spark.read.parquet(lake.dead_letter_path), ["id", "landed_at"])
    assert silver_ids + dlq_ids == rows_of(batch, ["id", "landed_at"])
    assert not rows_of(batch, BRONZE_COLUMNS) - rows_of(src, BRONZE_COLUMNS)


def test_landing_twice_equals_once_and_partial_reland(spark, scratch):
    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    lake.land(src)
    lake.land(src)
    assert rows_of(lake.bronze(), BRONZE_COLUMNS) == rows_of(src, BRONZE_COLUMNS)
    lake.land(src.filter(F.col("shard") == "s-a.parquet").limit(1))
    after = lake.bronze()
    assert after.filter(F.col("shard") == "s-a.parquet").count() == 1
    assert rows_of(after.filter(F.col("shard") == "s-b.parquet"), BRONZE_COLUMNS) == rows_of(
        src.filter(F.col("shard") == "s-b.parquet"), BRONZE_COLUMNS
    )


def test_landing_unreadable_input_fails(spark, scratch):
    bad = f"{scratch}/bad"
    spark.sparkContext.parallelize(["not parquet"]).saveAsTextFile(bad)
    lake = Lake(spark, f"{scratch}/lake")
    with pytest.raises(Exception):
        lake.land(spark.read.option("pathGlobFilter", "part-*").parquet(bad))


def test_upsert_keeps_latest_accepted_version(spark, scratch):
    lake = Lake(spark, scratch)
    t0 = dt.datetime(2026, 3, 1)
    rows = [
        doc(id="a", int_score=2, landed_at=t0),
        doc(id="a", int_score=4, landed_at=t0 + dt.timedelta(days=1)),
        doc(id="a", text="short", landed_at=t0 + dt.timedelta(days=2)),
        doc(id="b", landed_at=t0),
        doc(id="b", landed_at=t0),
        doc(id="c", int_score=None, landed_at=t0),
        doc(id=" a", landed_at=t0),
    ]
    src = bronze(spark, rows)
    for batch in (src.filter(F.col("landed_at") <= t0), src.filter(F.col("landed_at") > t0)):
        jobs.upsert_by_id(lake, batch)
    first = rows_of(lake.read("silver"), SILVER_COLUMNS)
    jobs.upsert_by_id(lake, src)
    silver = lake.read("silver")
    assert rows_of(silver, SILVER_COLUMNS) == first
    got = {r["id"]: r["int_score"] for r in silver.collect()}
    assert got == {"a": 4, "b": 3, " a": 3}


def test_incremental_windows_rerun_adds_nothing(spark, scratch):
    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    jobs.refine_increment(lake, src, t0)
    jobs.refine_increment(lake, src, t0 + dt.timedelta(days=1, hours=6))
    jobs.refine_increment(lake, src, t0 + dt.timedelta(days=5))
    jobs.refine_increment(lake, src, t0 + dt.timedelta(days=5))
    full = Lake(spark, f"{scratch}-full")
    jobs.refine(full, src)
    assert rows_of(lake.read("silver").select(*SILVER_COLUMNS), SILVER_COLUMNS) == rows_of(full.read("silver"), SILVER_COLUMNS)


def test_incremental_rerun_after_stop_replaces_window(spark, scratch):
    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    first_cut = dt.datetime(2026, 3, 1, 12, 0, 0)
    jobs.refine_increment(lake, src, first_cut)
    # A run that wrote its window and stopped before storing the watermark, then a full rerun.
    jobs.write_window(lake, src, dt.datetime(2026, 3, 5))
    assert jobs.last_watermark(lake) == first_cut
    jobs.refine_increment(lake, src, dt.datetime(2026, 3, 5))
    full = Lake(spark, f"{scratch}-full")
    jobs.refine(full, src)
    assert rows_of(lake.read("silver").select(*SILVER_COLUMNS), SILVER_COLUMNS) == rows_of(full.read("silver"), SILVER_COLUMNS)
    dead = spark.read.parquet(lake.dead_letter_path)
    assert dead.count() == spark.read.parquet(full.dead_letter_path).count()


def test_shard_refresh_replaces_only_that_shard(spark, scratch):
    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    jobs.refine(lake, src)
    other_before = rows_of(lake.read("silver").filter(F.col("shard") != "s-a.parquet"), SILVER_COLUMNS)
    changed = src.withColumn("int_score", F.when(F.col("shard") == "s-a.parquet", F.lit(5)).otherwise(F.col("int_score")))
    jobs.refresh_shard(lake, changed, "s-a.parquet")
    once = rows_of(lake.read("silver"), SILVER_COLUMNS)
    jobs.refresh_shard(lake, changed, "s-a.parquet")
    silver = lake.read("silver")
    assert rows_of(silver, SILVER_COLUMNS) == once
    assert rows_of(silver.filter(F.col("shard") != "s-a.parquet"), SILVER_COLUMNS) == other_before
    assert {r["int_score"] for r in silver.filter(F.col("shard") == "s-a.parquet").collect()} == {5}
    dlq = spark.read.parquet(lake.dead_letter_path)
    assert dlq.filter(F.col("shard") == "s-a.parquet").select("run_id").distinct().count() == 1


def test_replay_moves_rows_back(spark, scratch):
    lake = Lake(spark, scratch)
    jobs.refine(lake, sample_bronze(spark))
    before_dlq = spark.read.parquet(lake.dead_letter_path).count()
    before_silver = lake.read("silver").count()
    replayed = jobs.replay_dead_letters(lake, min_length=100)
    assert [r["id"] for r in replayed.collect()] == ["h"]
    assert spark.read.parquet(lake.dead_letter_path).count() == before_dlq - 1
    assert lake.read("silver").count() == before_silver + 1


def test_drift_failure_stops_before_gold(spark, scratch):
    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    jobs.medallion(lake, src, minimums=drift.Minimums(avg_quality=0.0, avg_char_length=0.0))
    gold_before = lake.location("gold")
    with pytest.raises(drift.DriftGateError) as err:
        jobs.medallion(lake, src, minimums=drift.Minimums(avg_quality=4.5, avg_char_length=0.0))
    assert err.value.metric == "avg_quality"
    assert lake.location("gold") == gold_before


def test_publish_twice_same_table(spark, scratch):
    lake = Lake(spark, scratch)
    jobs.refine(lake, sample_bronze(spark))
    gold = jobs.gold(lake)
    n1 = lake.publish(gold, "test_gold_publish").first()["rows_loaded"]
    n2 = lake.publish(gold, "test_gold_publish").first()["rows_loaded"]
    assert n1 == n2 == gold.count() == spark.table("test_gold_publish").count()


def test_conform_casts_fills_and_quarantines(spark):
    df = spark.createDataFrame(
        [("a", "12", "x"), ("b", "oops", "y"), ("c", None, "z")],
        "id string, int_score string, extra string",
    )
    result = jobs.conform(df)
    assert result.rows.columns[:13] == BRONZE_COLUMNS and result.rows.columns[13:] == ["extra"]
    good = {r["id"]: r["int_score"] for r in result.rows.collect()}
    assert good == {"a": 12, "c": None}
    bad = result.quarantine.collect()
    assert [(r["id"], r["failed_columns"]) for r in bad] == [("b", ["int_score"])]
    assert result.rows.schema["landed_at"].dataType.simpleString() == "timestamp"


def test_compaction_reduces_files_and_keeps_rows(spark, scratch, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs.repartition(40).write.parquet(f"{scratch}/silver/v0")
    lake = Lake(spark, scratch)
    lake.commit("silver", f"{scratch}/silver/v0")
    first = jobs.compact_silver(lake)
    assert (first.files_removed, first.files_added) == (40, 1)
    assert rows_of(lake.read("silver"), docs.columns) == rows_of(docs, docs.columns)
    second = jobs.compact_silver(lake)
    assert (second.files_removed, second.files_added) == (0, 0)


def test_clustered_compaction_orders_files(spark, scratch):
    lake = Lake(spark, scratch)
    rows = [doc(id=f"id{i:03d}", int_score=i % 6, landed_at=dt.datetime(2026, 3, 1)) for i in range(120)]
    src = bronze(spark, rows)
    jobs.refine(lake, src)
    jobs.compact_silver(lake, target_bytes=4096, cluster_by=("int_score", "id"))
    silver = lake.read("silver")
    assert rows_of(silver, SILVER_COLUMNS) == rows_of(jobs.gate.silver_rows(src), SILVER_COLUMNS)
    ranges = (
        silver.groupBy(F.input_file_name().alias("f"))
        .agg(F.min(F.struct("int_score", "id")).alias("lo"), F.max(F.struct("int_score", "id")).alias("hi"))
        .collect()
    )
    spans = sorted((tuple(r["lo"]), tuple(r["hi"])) for r in ranges)
    assert len(spans) > 1
    for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
        assert hi1 <= lo2


def test_gold_reads_silver_and_ranks(spark, scratch):
    lake = Lake(spark, scratch)
    rows = [doc(id=f"x{i}", url="https://big.example.org/p") for i in range(3)]
    rows += [doc(id=f"y{i}", url="https://small.example.org/p") for i in range(2)]
    rows += [doc(id="z", url="https://single.example.org/p"), doc(id="n1", url="nohost"), doc(id="n2", url=None)]
    jobs.refine(lake, bronze(spark, rows))
    gold = jobs.gold(lake).collect()
    assert [(r["domain"], r["total_documents"]) for r in gold] == [("big.example.org", 3), ("small.example.org", 2), (None, 2)]
    assert all(r["avg_tokens_per_doc"] == len(LONG.strip().split(" ")) for r in gold)


def test_resume_lands_only_unfinished_shards(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    src = sample_bronze(spark)
    manifest = spark.createDataFrame(
        [("s-a.parquet", "p/a", 10, t0, "c" * 32), ("s-b.parquet", "p/b", 10, t0, "d" * 32), ("s-b.parquet", "p/b", 10, t0, "d" * 32), ("s-c.parquet", "p/c", None, t0, "e" * 32)],
        "shard string, source_path string, byte_size bigint, published_at timestamp, checksum string",
    )
    log = spark.createDataFrame(
        [
            (1, "r1", "s-a.parquet", t0, t0, "FAILED", "boom", None),
            (2, "r2", "s-a.parquet", t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=2), "SUCCEEDED", None, 5),
            (3, "r1", "s-b.parquet", t0, None, "STARTED", None, None),
            (4, "r3", "s-x.parquet", t0, t0, "SUCCEEDED", None, 1),
        ],
        jobs.LANDING_LOG_SCHEMA,
    )
    lake = Lake(spark, scratch)
    todo = jobs.resume_landing(lake, src, manifest, log, run_id="r9")
    assert sorted((r["shard"], r["attempts"], r["last_status"]) for r in todo.collect()) == [("s-b.parquet", 1, "STARTED"), ("s-c.parquet", 0, None)]
    assert rows_of(lake.bronze(), BRONZE_COLUMNS) == rows_of(src.filter(F.col("shard") == "s-b.parquet"), BRONZE_COLUMNS)
    logged = spark.read.parquet(lake.path("landing_log")).collect()
    assert sorted((r["attempt_id"], r["shard"], r["status"]) for r in logged) == [(5, "s-b.parquet", "SUCCEEDED"), (6, "s-c.parquet", "FAILED")]


def test_current_versions_survive_a_new_lake_object(spark, scratch):
    lake = Lake(spark, scratch)
    jobs.refine(lake, sample_bronze(spark))
    first = lake.location("silver")
    jobs.compact_silver(lake)
    other = Lake(spark, scratch)  # as a later run or another process would open it
    assert other.location("silver") == lake.location("silver")
    assert rows_of(other.read("silver"), SILVER_COLUMNS) == rows_of(spark.read.parquet(first), SILVER_COLUMNS)
    gold = jobs.gold(other)
    assert Lake(spark, scratch).location("gold") == other.location("gold")
    assert gold.count() >= 1


def test_refine_reads_bronze_once(spark, scratch):
    src = sample_bronze(spark)
    seen = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    counted = src.mapInPandas(count_rows, src.schema)
    result = jobs.refine(Lake(spark, scratch), counted, env_mode="PROD")
    assert seen.value == src.count() == result.accepted + result.rejected


def test_missing_input_fails_and_keeps_silver(spark, scratch):
    lake = Lake(spark, scratch)
    jobs.refine(lake, sample_bronze(spark))
    before = lake.location("silver")
    with pytest.raises(Exception):
        jobs.refine(lake, spark.read.parquet(f"{scratch}/no-such-bronze"))
    assert Lake(spark, scratch).location("silver") == before


def test_lake_listing_feeds_the_compaction_plan(spark, scratch):
    from corpus_refinery.operators.maintenance import compaction_plan, lake_file_listing

    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    lake.land(src.repartition(3))
    jobs.refine(lake, src.repartition(4), run_id="r1")
    listing = lake_file_listing(spark, scratch)
    tables = {r["table_name"] for r in listing.collect()}
    assert {"bronze", "silver", "dead_letter"} <= tables
    parts = {r["partition_value"] for r in listing.filter("table_name = 'bronze'").collect()}
    assert parts == {"shard=s-a.parquet", "shard=s-b.parquet"}
    assert {r["partition_value"] for r in listing.filter("table_name = 'dead_letter'").collect()} == {"run_id=r1"}
    assert listing.filter("table_name = 'silver'").filter(F.col("partition_value").isNotNull()).count() == 0
    plan = {(r["table_name"], r["partition_value"]): r["files_after"] for r in compaction_plan(listing).collect()}
    assert all(v == 1 for v in plan.values()) and ("silver", None) in plan


def test_conform_files_with_missing_and_extra_columns(spark, scratch):
    from corpus_refinery.sources.lake import read_merged

    full = sample_bronze(spark)
    full.drop("score", "language").coalesce(1).write.parquet(f"{scratch}/bronze/part=a")
    full.withColumn("crawler", F.lit("bot")).coalesce(1).write.parquet(f"{scratch}/bronze/part=b")
    result = jobs.conform(read_merged(spark, f"{scratch}/bronze"))
    rows = result.rows
    assert rows.columns[:13] == BRONZE_COLUMNS and "crawler" in rows.columns
    assert rows.count() == 2 * full.count()
    assert rows.filter(F.col("part") == "a").filter(F.col("score").isNotNull() | F.col("language").isNotNull()).count() == 0
    assert rows.filter(F.col("part") == "b").filter(F.col("crawler") != "bot").count() == 0
    assert result.quarantine.count() == 0
    assert "score" in result.declared.fieldNames()


def test_partitioned_compaction_per_run(spark, scratch):
    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    for run in ("hot", "cold"):
        jobs.refine(lake, src.repartition(6), env_mode="PROD", run_id=f"run-{run}")
    jobs.refine(lake, src.repartition(6), env_mode="PROD", run_id="run-hot2")
    before = rows_of(lake.dead_letters(), ["id", "run_id", "rejected_at"])
    files_before = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(lake.dead_letter_path).count()
    result = jobs.compact_dead_letters(lake)
    assert result.files_removed == files_before
    assert result.files_added == 3
    assert rows_of(lake.dead_letters(), ["id", "run_id", "rejected_at"]) == before
    again = jobs.compact_dead_letters(lake)
    assert (again.files_removed, again.files_added) == (0, 0)


def test_bronze_compaction_then_reland(spark, scratch):
    lake = Lake(spark, scratch)
    src = sample_bronze(spark)
    lake.land(src.repartition(5))
    result = jobs.compact_bronze(lake)
    assert result.files_added == 2 and result.files_removed > 2
    assert rows_of(lake.bronze(), BRONZE_COLUMNS) == rows_of(src, BRONZE_COLUMNS)
    lake.land(src.filter(F.col("shard") == "s-a.parquet"))
    assert rows_of(Lake(spark, scratch).bronze(), BRONZE_COLUMNS) == rows_of(src, BRONZE_COLUMNS)


def test_repeated_ids_pass_and_count(spark, scratch):
    lake = Lake(spark, scratch)
    rows = [doc(id="same", url="https://dup.example.org/a"), doc(id="same", url="https://dup.example.org/b", int_score=5)]
    jobs.refine(lake, bronze(spark, rows))
    assert lake.read("silver").filter(F.col("id") == "same").count() == 2
    gold = {r["domain"]: (r["total_documents"], r["avg_educational_score"]) for r in jobs.gold(lake).collect()}
    assert gold == {"dup.example.org": (2, 4.0)}


def test_partitioned_compaction_keeps_rows_with_escaped_values(spark, scratch):
    from corpus_refinery.operators.maintenance import compact_partitioned

    src = sample_bronze(spark).withColumn("shard", F.concat(F.lit("s:"), F.col("shard"), F.lit(" x")))
    src.repartition(4).write.partitionBy("shard").parquet(f"{scratch}/bronze")
    result = compact_partitioned(spark, f"{scratch}/bronze", f"{scratch}/bronze-compacted", "shard")
    assert result.files_added < result.files_removed
    assert rows_of(spark.read.parquet(result.path), BRONZE_COLUMNS) == rows_of(src, BRONZE_COLUMNS)
