"""Physical plans: JVM-only expressions, pruned scans, pushed filters, one regex per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from corpus_refinery.plans import lake_queries

ANALYTIC = [
    "corpus_profile",
    "domain_dump_profile",
    "dump_profile",
    "language_profile",
    "top_k_domains",
    "drift_vs_history",
    "drift_distribution",
    "drift_ewma_baseline",
    "rejection_rate_by_shard",
    "rejection_rule_breakdown",
    "threshold_sweep",
    "gold_profile_change",
    "stratified_domain_sample",
    "approx_length_quantiles",
    "heavy_hitter_domains",
    "duplicate_id_report",
    "late_landed_rows",
    "dump_window_check",
]


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", ANALYTIC)
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(getattr(lake_queries, name)(spark, sf001))
    for node in ("EvalPython", "InPandas", "PythonUDF", "MapInArrow"):
        assert node not in text, name


def test_profile_reads_only_needed_columns(spark, sf001):
    text = plan_text(lake_queries.corpus_profile(spark, sf001))
    assert "ReadSchema: struct<id:string,text:string,int_score:bigint>" in text


def test_gate_conditions_reach_the_scan(spark, sf001):
    text = plan_text(lake_queries.language_profile(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "IsNotNull(id)" in pushed[0] and "IsNotNull(text)" in pushed[0]
    assert "GreaterThanOrEqual(int_score,0)" in pushed[0] and "LessThanOrEqual(int_score,5)" in pushed[0]


def test_regex_evaluated_once(spark, sf001):
    text = plan_text(lake_queries.domain_dump_profile(spark, sf001), "simple")
    assert text.count("regexp_replace") == 1


def test_small_dimension_join_is_sized_by_spark(spark, sf001):
    text = plan_text(lake_queries.dump_window_check(spark, sf001), "simple")
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text


def test_per_domain_pick_is_limited_before_the_shuffle(spark, sf001):
    text = plan_text(lake_queries.stratified_domain_sample(spark, sf001), "simple")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_file_listing_never_reads_contents(spark, sf001):
    from corpus_refinery.operators.maintenance import list_data_files

    text = plan_text(list_data_files(spark, sf001))
    assert "content" not in [line for line in text.splitlines() if "ReadSchema" in line][0]


def test_review_sample_needs_no_shuffle(spark, sf001):
    text = plan_text(lake_queries.review_sample(spark, sf001), "simple")
    assert "Exchange" not in text and "xxhash64" in text


@pytest.mark.parametrize("name", ANALYTIC + ["heavy_hitter_domains", "domain_drift_between_dumps", "approx_score_quantiles_by_dump"])
def test_no_cross_or_nested_loop_joins(spark, sf001, name):
    text = plan_text(getattr(lake_queries, name)(spark, sf001), "simple")
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, name
