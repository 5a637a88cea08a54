"""Tables stay whole when jobs are mixed, repeated or stopped midway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corpus_refinery.functions.timeparse import parse_audit_time
from corpus_refinery.operators import sampling
from corpus_refinery.operators.maintenance import compact_partitioned
from corpus_refinery.plans import jobs, lake_queries
from corpus_refinery.schema import AUDIT_SCHEMA, BRONZE_SCHEMA
from corpus_refinery.sources.lake import Lake
from corpus_refinery.streaming import jobs as streams
from tests.helpers import LONG, bronze, doc

DAY = dt.datetime(2026, 3, 1)


def day(n: int) -> dt.datetime:
    return DAY + dt.timedelta(days=n)


def docs(spark, n: int, on: int, **more):
    return bronze(spark, [doc(id=f"d{on}-{i}", landed_at=day(on), **more) for i in range(n)])


def silver_ids(lake: Lake) -> list[str]:
    return sorted(r["id"] for r in lake.read("silver").select("id").collect())


def test_increment_after_refine_keeps_both(spark, scratch):
    lake = Lake(spark, scratch)
    jobs.refine(lake, docs(spark, 5, 0))
    jobs.refine_increment(lake, docs(spark, 1, 1), day(2))
    assert len(silver_ids(lake)) == 6


def test_increments_round_a_compaction_keep_all(spark, scratch):
    lake = Lake(spark, scratch)
    jobs.refine_increment(lake, docs(spark, 5, 0).repartition(5), day(0))
    assert jobs.compact_silver(lake).files_removed > 1
    jobs.refine_increment(lake, docs(spark, 1, 1), day(1))
    assert len(silver_ids(lake)) == 6


def test_replay_after_an_increment_keeps_all(spark, scratch, monkeypatch):
    lake = Lake(spark, scratch)
    rows = docs(spark, 5, 0).unionByName(docs(spark, 1, 1, text="w" * 150))
    jobs.refine_increment(lake, rows, day(1))
    monkeypatch.setattr(Lake, "commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError, match="stopped"):
        jobs.replay_dead_letters(lake)
    monkeypatch.undo()
    assert lake.dead_letters().count() == 1
    jobs.replay_dead_letters(lake)
    assert len(silver_ids(lake)) == 6 and lake.dead_letters().count() == 0


def test_a_retry_without_rows_clears_what_the_first_try_wrote(spark, scratch):
    lake = Lake(spark, scratch)
    jobs.refine(lake, docs(spark, 3, 0, text="short"), env_mode="PROD", run_id="a/b=1")
    assert {r["run_id"] for r in lake.dead_letters().collect()} == {"a/b=1"}
    jobs.refine(lake, docs(spark, 3, 0), env_mode="PROD", run_id="a/b=1")
    assert lake.dead_letters().count() == 0
    jobs.write_window(lake, docs(spark, 2, 0), day(1))
    jobs.write_window(lake, docs(spark, 2, 0, text="short"), day(1))
    assert len(silver_ids(lake)) == 3


def test_silver_stays_when_dead_letters_fail(spark, scratch, monkeypatch):
    lake = Lake(spark, scratch)
    jobs.refine(lake, docs(spark, 2, 0))
    monkeypatch.setattr(Lake, "write_dead_letters", lambda *_, **__: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError, match="disk full"):
        jobs.refine(lake, docs(spark, 4, 1))
    assert silver_ids(Lake(spark, scratch)) == ["d0-0", "d0-1"]


def test_medallion_retry_and_failed_runs(spark, scratch):
    lake = Lake(spark, scratch)
    rows = docs(spark, 3, 0, text=LONG * 5).unionByName(docs(spark, 2, 1, text="short"))
    for _ in range(2):
        jobs.medallion(lake, rows, env_mode="PROD", run_id="run-7")
    assert lake.dead_letters().count() == 2
    with pytest.raises(Exception, match="."):
        jobs.medallion(lake, docs(spark, 2, 2, int_score=0), env_mode="PROD", run_id="run-8")
    failed = spark.read.schema(AUDIT_SCHEMA).parquet(lake.audit_path).where("status = 'FAILED'").collect()
    assert [(r["job_name"], r["records_processed_clean"]) for r in failed] == [("drift_check", None)]


def test_only_landed_shards_are_logged_as_succeeded(spark, scratch):
    lake = Lake(spark, scratch)
    manifest = spark.createDataFrame([("s1", DAY), ("s2", DAY)], "shard string, published_at timestamp")
    attempts = spark.createDataFrame([], jobs.LANDING_LOG_SCHEMA)
    jobs.resume_landing(lake, docs(spark, 2, 0, shard="s1"), manifest, attempts, "r1")
    logged = {r["shard"]: r["status"] for r in spark.read.parquet(lake.path("landing_log")).collect()}
    assert logged == {"s1": "SUCCEEDED", "s2": "FAILED"}


def test_compaction_keeps_partition_values_as_text(spark, scratch):
    rows = docs(spark, 8, 0, shard="001").unionByName(docs(spark, 8, 1, shard="01"))
    rows.repartition(4).write.partitionBy("shard").parquet(f"{scratch}/b")
    compact_partitioned(spark, f"{scratch}/b", f"{scratch}/c", "shard")
    assert {r["shard"] for r in spark.read.schema(BRONZE_SCHEMA).parquet(f"{scratch}/c").collect()} == {"001", "01"}


@pytest.mark.parametrize("name", ["stream_refine_to_silver", "stream_domain_profile", "stream_hourly_landing_counts", "stream_daily_drift_monitor", "stream_dedupe_by_id"])
def test_streams_read_a_folder_of_files_like_one_file(spark, sf0001, scratch, name):
    spark.read.parquet(f"{sf0001}/web_docs.parquet").repartition(3).write.parquet(f"{scratch}/web_docs.parquet")
    query = getattr(lake_queries, name)
    one, many = query(spark, sf0001), query(spark, scratch)
    assert one.count() == many.count() > 0


def test_streamed_days_count_rows_however_late(spark, scratch):
    docs(spark, 1, 200).coalesce(1).write.parquet(f"{scratch}/in")
    run = lambda: streams.hourly_counts_stream(streams.read_bronze_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt")
    run()
    docs(spark, 2, 0).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    run()
    counts = streams.latest_per_key(spark, f"{scratch}/out", ["window_start"])
    assert sorted(r["rows"] for r in counts.collect()) == [1, 2]


def test_audit_times_are_utc_in_any_session(spark):
    texts = ["2026-03-01T10:00:00.123456", "2026-03-01T10:00:00+00:00", "2026-03-01 10:00:00", "2026-03-01T10:00:00.1", "2026-03-01T10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(F.unix_seconds(parse_audit_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1772359200] * 3 + [None] * 3


def test_conforming_quarantines_lossy_casts(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.7), ("c", None)], "id string, int_score double")
    result = jobs.conform(df)
    assert {r["id"]: r["int_score"] for r in result.rows.collect()} == {"a": 3, "c": None}
    assert [r["failed_columns"] for r in result.quarantine.collect()] == [["int_score"]]


def test_samples_do_not_depend_on_scan_splits(spark, scratch):
    spark.range(20000).selectExpr("id", "concat('h://', id % 50, '/x') url").coalesce(1).write.option("parquet.block.size", 4096).parquet(f"{scratch}/t")
    picked = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = spark.read.parquet(f"{scratch}/t").withColumn("row", sampling.stored_row())
        few = sampling.stratified_sample(rows, per_group=2, columns=("id",), row=F.col("row"))
        picked.append([sorted(r["id"] for r in x.collect()) for x in (sampling.review_sample(rows, 0.05, row=F.col("row")), few)])
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert picked[0] == picked[1] and 800 < len(picked[0][0]) < 1200


def test_monitoring_queries_match_plain_python(spark, scratch):
    rows = [*[doc(id=f"a{i}", int_score=1, url="http://low/x", token_count=5) for i in range(10)], *[doc(id=f"b{i}", int_score=4, url="http://high/x", token_count=None) for i in range(20)]]
    rows += [doc(id=None, text="x"), doc(text="x"), doc(int_score=9), doc(landed_at=day(9))]
    bronze(spark, rows).coalesce(1).write.parquet(f"{scratch}/web_docs.parquet")
    trend = {r["rows"]: r for r in lake_queries.rejection_trend_by_day(spark, scratch).collect()}
    assert sum(trend) == len(rows) and sum(r["rejected"] for r in trend.values()) == 3
    assert max(trend.values(), key=lambda r: r["rows"])["top_failed_rules"] == ["id_not_null", "min_length"]
    assert [(r["domain"], r["documents"]) for r in lake_queries.domain_quality_outliers(spark, scratch).collect()] == [("low", 10)]
    budget = {r["min_score"]: (r["documents"], r["source_tokens"]) for r in lake_queries.token_budget_by_min_score(spark, scratch).collect()}
    assert len(budget) == 6 and budget[0][0] == 31 and budget[4][0] == 20 and budget[5] == (0, 0)
