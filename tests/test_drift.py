"""Drift gates: equality passes, NULL means count as zero, quality is checked first."""

from __future__ import annotations

import datetime as dt

import pytest

from corpus_refinery.operators import drift, profiles
from corpus_refinery.operators.maintenance import compaction_metrics, compaction_plan


def report_for(spark, rows):
    silver = spark.createDataFrame(rows, "int_score bigint, cleaned_length int")
    return drift.drift_report(profiles.corpus_profile(silver))


@pytest.mark.parametrize(
    "rows,failing",
    [
        ([(2, 500), (3, 500)], None),
        ([(2, 900), (2, 900)], "avg_quality"),
        ([(3, 499), (3, 500)], "avg_char_length"),
        ([(1, 300)], "avg_quality"),
        ([], "avg_quality"),
    ],
)
def test_gate_outcomes(spark, rows, failing):
    report = report_for(spark, rows)
    if failing is None:
        assert all(r[3] for r in drift.enforce(report))
    else:
        with pytest.raises(drift.DriftGateError) as err:
            drift.enforce(report)
        assert err.value.metric == failing


def test_empty_silver_reports_zero(spark):
    got = {r["metric"]: (r["observed"], r["passed"]) for r in report_for(spark, []).collect()}
    assert got == {"avg_quality": (0.0, False), "avg_char_length": (0.0, False)}


def test_history_baseline_uses_previous_landing_days(spark):
    days = [dt.datetime(2026, 3, d, 10) for d in (1, 2, 5, 9)]
    silver = spark.createDataFrame([(t, s, 100 * s) for t, s in zip(days, [1, 2, 3, 4])], "landed_at timestamp, int_score bigint, cleaned_length int")
    got = [(r["avg_quality"], r["baseline_quality"]) for r in drift.drift_vs_history(silver, days=2).orderBy("batch_date").collect()]
    assert got == [(1.0, None), (2.0, 1.0), (3.0, 1.5), (4.0, 2.5)]
    ewma = [r["ewma_quality"] for r in drift.drift_ewma_baseline(silver).orderBy("batch_date").collect()]
    expected = [1.0]
    for x in (2.0, 3.0, 4.0):
        expected.append(0.3 * x + 0.7 * expected[-1])
    assert ewma == pytest.approx(expected)


def test_compaction_plan_groups_and_rerun(spark):
    mib = 1024 * 1024
    files = spark.createDataFrame(
        [
            ("p1", "silver", None, 10 * mib),
            ("p2", "silver", None, 20 * mib),
            ("p3", "bronze", "shard=a", 200 * mib),
            ("p4", "bronze", "shard=a", 100 * mib),
            ("p5", "bronze", "shard=b", 0),
            ("p6", "gold", None, 5 * mib),
        ],
        "path string, table_name string, partition_value string, size_bytes bigint",
    )
    plan = {(r["table_name"], r["partition_value"]): (r["files_before"], r["files_after"]) for r in compaction_plan(files).collect()}
    assert plan == {("silver", None): (2, 1)}
    metrics = {r["table_name"]: (r["files_removed"], r["files_added"]) for r in compaction_metrics(files).collect()}
    assert metrics == {"silver": (2, 1), "bronze": (0, 0), "gold": (0, 0)}
    compacted = files.filter("table_name != 'silver'").unionByName(
        spark.createDataFrame([("q1", "silver", None, 30 * mib)], files.schema)
    )
    assert {r["files_removed"] for r in compaction_metrics(compacted).collect()} == {0}
