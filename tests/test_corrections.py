"""Retries after other jobs, held-back days, change feeds, removals, and files with mixed types."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_refinery.functions.text import url_host
from corpus_refinery.operators import drift
from corpus_refinery.plans import corrections, jobs, lake_queries
from corpus_refinery.schema import AUDIT_SCHEMA, BRONZE_COLUMNS
from corpus_refinery.sources.lake import Lake
from tests.helpers import LONG, bronze, doc

DAY = dt.datetime(2026, 3, 1)
STAGES = ["bronze_landing", "silver_refine", "silver_compaction", "drift_check", "gold_profile"]


def day(n: int) -> dt.datetime:
    return DAY + dt.timedelta(days=n)


def ids(df) -> list:
    return sorted((r["id"] for r in df.select("id").collect()), key=str)


def stopping(*_, **__):
    raise OSError("stopped")


OTHER_JOBS = {
    "refresh": lambda lake, rows: jobs.refresh_shard(lake, rows, "s-a.parquet"),
    "upsert": lambda lake, rows: jobs.upsert_by_id(lake, rows),
    "refine": lambda lake, rows: jobs.refine(lake, rows),
    "compaction": lambda lake, rows: jobs.compact_silver(lake),
}


@pytest.mark.parametrize("other", OTHER_JOBS)
def test_a_retried_window_replaces_its_rows_after_another_job(spark, scratch, monkeypatch, other):
    lake = Lake(spark, scratch)
    rows = bronze(spark, [doc(id=f"d{k}", landed_at=day(1)) for k in range(5)] + [doc(id="bad", text="short", landed_at=day(1))]).repartition(3)
    jobs.refine_increment(lake, bronze(spark, [doc(id="old", landed_at=day(0), shard="s-b.parquet")]), day(0))
    monkeypatch.setattr(jobs, "store_watermark", stopping)
    with pytest.raises(OSError, match="stopped"):
        jobs.refine_increment(lake, rows, day(1))
    monkeypatch.undo()
    OTHER_JOBS[other](lake, rows)
    jobs.refine_increment(lake, rows, day(1))
    kept = [] if other == "refine" else ["old"]  # a full refine replaces silver
    assert ids(lake.read("silver")) == [*[f"d{k}" for k in range(5)], *kept]
    assert ids(lake.dead_letters()) == ["bad"]
    assert jobs.last_watermark(lake) == day(1)


@pytest.mark.parametrize("compacted", [False, True])
def test_a_retried_replay_doubles_no_row(spark, scratch, monkeypatch, compacted):
    lake = Lake(spark, scratch)
    jobs.refine(lake, bronze(spark, [doc(id=f"d{k}") for k in range(3)] + [doc(id=f"r{k}", text="w" * 150) for k in range(2)]).repartition(4))
    commit = Lake.commit
    monkeypatch.setattr(Lake, "commit", lambda self, table, at: stopping() if table == "dead_letter" else commit(self, table, at))
    with pytest.raises(OSError, match="stopped"):
        jobs.replay_dead_letters(lake)
    monkeypatch.undo()
    if compacted:
        assert jobs.compact_silver(lake).files_removed > 1
    assert ids(jobs.replay_dead_letters(lake)) == ["r0", "r1"]
    assert ids(lake.read("silver")) == ["d0", "d1", "d2", "r0", "r1"] and lake.dead_letters().count() == 0
    assert jobs.replay_dead_letters(lake).count() == 0 and lake.read("silver").count() == 5


def test_failing_days_are_held_back_whole(spark, scratch):
    long = LONG * 2
    rows = [doc(id="a", landed_at=day(0), int_score=2, text=long), doc(id="b", landed_at=day(0), int_score=3, text=long), doc(id="low", landed_at=day(1), int_score=2, text=long)]
    rows += [doc(id="fine", landed_at=day(1), int_score=2, text=long), doc(id="short", landed_at=day(2), text=LONG), doc(id="none", landed_at=day(3), text="x")]
    lake = Lake(spark, scratch)
    for _ in range(2):
        result = corrections.release_days(lake, bronze(spark, rows))
        assert ids(lake.read("silver")) == ["a", "b"] and ids(result.quarantine) == ["fine", "low", "short"]
        assert {r["batch_date"].day: r["avg_quality"] for r in result.held_back.collect()} == {2: 2.0, 3: 3.0}
        assert ids(lake.dead_letters()) == ["none"]
    assert corrections.release_days(lake, bronze(spark, rows[:2])).quarantine.count() == 0 and ids(lake.read("silver")) == ["a", "b"]


def test_change_feed_has_each_changed_id_once(spark, scratch):
    rows = [doc(id="a", landed_at=day(0)), doc(id="a", landed_at=day(1)), doc(id="a", int_score=5, landed_at=day(3)), doc(id="a", landed_at=day(2))]
    rows += [doc(id="b", landed_at=day(1)), doc(id="c", landed_at=day(2)), doc(id="c", landed_at=day(2)), doc(id="b", text="x", landed_at=day(4))]
    lake = Lake(spark, scratch)
    jobs.refine(lake, bronze(spark, rows))
    found = {r["id"]: (r["int_score"], r["previous_landed_at"], r["change"]) for r in corrections.change_feed(lake.read("silver"), day(2)).collect()}
    assert found == {"a": (5, day(1), "updated"), "c": (3, None, "inserted")}


def test_removed_hosts_stay_removed(spark, scratch):
    urls = ["https://Bad.example/p", "http://u:p@bad.example:80?q", " bad.example#x", "https://sub.bad.example/", "https://good.example/bad.example", None]
    rows = [doc(id=f"d{k}", url=u, shard=f"s{k % 2}") for k, u in enumerate(urls)] + [doc(id="short", url=urls[0], text="x")]
    lake = Lake(spark, scratch)
    lake.land(bronze(spark, rows).withColumn("extra", F.lit(7)))
    jobs.refine(lake, lake.bronze())
    first = {r["table_name"]: (r["removed_rows"], r["remaining_rows"]) for r in corrections.remove_host(lake, "BAD.example").collect()}
    assert first == {"bronze": (4, 3), "silver": (3, 3), "dead_letter": (1, 0)}
    assert "bad.example" not in {r["domain"] for r in lake.read("gold").collect()}
    assert {r["extra"] for r in lake.bronze(all_columns=True).collect()} == {7}
    assert {r["removed_rows"] for r in corrections.remove_host(lake, "bad.example").collect()} == {0}


def test_hosts_of_odd_urls(spark):
    urls = {"HTTPS://A.b:8080/x?y": "a.b", "a.b/c@d": "a.b", "ftp://me@x@h.i": "h.i", "": "", "//x": "", "file:///x": "", "  k.l  ": "k.l", "http://h:": "h:", "h\n?x\ny": "h\n"}
    rows = spark.createDataFrame([(u,) for u in [*urls, None]], "url string")
    assert [r[0] for r in rows.select(url_host("url")).collect()] == [*urls.values(), None]


def test_resolved_dead_letters_are_closed_once(spark, scratch):
    rows = [doc(id="a"), doc(id="a", text="x"), doc(id="a", text="x"), doc(id="A", text="x"), doc(id=None), doc(id="b", int_score=None)]
    lake = Lake(spark, scratch)
    jobs.refine(lake, bronze(spark, rows))
    assert [corrections.close_resolved(lake) for _ in range(2)] == [2, 0]
    assert ids(lake.dead_letters()) == ["A", None, "b"] and ids(lake.read("silver")) == ["a"]


def test_scores_are_repaired_once(spark, scratch):
    scores = {"up": (2.5, None), "high": (9.0, 7), "low": (-1.0, -1), "nan": (float("nan"), None), "none": (None, 6), "fine": (1.0, 1)}
    rows = [doc(id=k, score=s, int_score=i) for k, (s, i) in scores.items()] + [doc(id="short", text="x", int_score=None)]
    lake = Lake(spark, scratch)
    jobs.refine(lake, bronze(spark, rows))
    found = {r["id"]: (r["int_score"], r["old_int_score"]) for r in jobs.repair_scores(lake).collect()}
    assert found == {"up": (3, None), "high": (5, 7), "low": (0, -1)}
    assert ids(lake.read("silver")) == ["fine", "high", "low", "up"] and ids(lake.dead_letters()) == ["nan", "none", "short"]
    assert jobs.repair_scores(lake).count() == 0 and lake.read("silver").count() == 4


def test_every_stage_of_a_failed_run_is_audited(spark, sf0001, scratch):
    rows = {r["job_name"]: r for r in lake_queries.failed_run_audit(spark, sf0001).collect()}
    assert {k: r["status"] for k, r in rows.items()} == {**dict.fromkeys(STAGES[:3], "SUCCESS"), "drift_check": "FAILED"}
    total = spark.read.parquet(f"{sf0001}/web_docs.parquet").count()
    assert sum(rows["silver_refine"][c] for c in ("records_processed_clean", "records_rejected_dlq")) == total
    assert all(r["records_processed_clean"] is None for k, r in rows.items() if k != "silver_refine")


@pytest.mark.parametrize("stage", ["land", "refine", "compact_silver", "drift_check", "gold"])
def test_a_run_stopped_at_any_stage_and_retried_ends_like_an_unbroken_one(spark, scratch, monkeypatch, stage):
    rows = bronze(spark, [doc(id=f"d{k}", text=LONG * 2) for k in range(4)] + [doc(id="bad", text="x")])
    lake = Lake(spark, scratch)
    jobs.medallion(lake, rows, env_mode="PROD", run_id="run-1")
    with monkeypatch.context() as patch:
        patch.setattr(Lake if stage == "land" else jobs, stage, stopping)
        with pytest.raises(OSError, match="stopped"):
            jobs.medallion(lake, rows, env_mode="PROD", run_id="run-2")
    assert lake.read("gold").count() == 1  # the first run's
    jobs.medallion(lake, rows, env_mode="PROD", run_id="run-2")
    assert [lake.bronze().count(), lake.read("silver").count(), lake.read("gold").count()] == [5, 4, 1]
    assert Counter(r["run_id"] for r in lake.dead_letters().collect()) == {"run-1": 1, "run-2": 1}
    failed = spark.read.schema(AUDIT_SCHEMA).parquet(lake.audit_path).where("status = 'FAILED'").collect()
    assert len(failed) == 1


def test_shard_impact_equals_means_without_the_shard(spark):
    rows = [("a", 1, 10), ("a", 2, 20), ("b", 5, 300), ("c", 4, 40)]
    found = {r["shard"]: r for r in drift.shard_impact(spark.createDataFrame(rows, "shard string, int_score long, cleaned_length int")).collect()}
    for shard, r in found.items():
        others = [x for x in rows if x[0] != shard]
        assert r["quality_without"] == pytest.approx(sum(x[1] for x in others) / len(others))
        assert r["char_length_without"] == pytest.approx(sum(x[2] for x in others) / len(others))
    alone = drift.shard_impact(spark.createDataFrame(rows[:2], "shard string, int_score long, cleaned_length int")).first()
    assert (alone["documents"], alone["avg_quality"], alone["quality_without"]) == (2, 1.5, None)


def test_files_that_store_a_column_with_different_types_read_as_one_table(spark, scratch):
    whole = bronze(spark, [doc(id="a", int_score=4)]).withColumn("extra", F.lit(1))
    texts = bronze(spark, [doc(id="b"), doc(id="c")]).withColumns({"int_score": F.when(F.col("id") == "b", "5").otherwise("five"), "extra": F.lit("e")}).drop("score")
    for df in (whole, texts):
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    result = jobs.conform_files(spark, f"{scratch}/t")
    assert {r["id"]: (r["int_score"], r["score"], r["extra"]) for r in result.rows.collect()} == {"a": (4, 3.2, "1"), "b": (5, None, "e")}
    assert result.rows.columns == [*BRONZE_COLUMNS, "extra"]
    assert [(r["id"], r["int_score"], r["failed_columns"]) for r in result.quarantine.collect()] == [("c", "five", ["int_score"])]
