"""Every named query runs on empty input tables; the drift gate rejects an empty silver."""

from __future__ import annotations

import inspect

import pytest

from corpus_refinery.operators.drift import DriftGateError
from corpus_refinery.plans import lake_queries

TABLES = ("web_docs", "crawl_dumps", "shard_manifest", "landing_log", "run_audit", "table_files")
QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(lake_queries, inspect.isfunction)
    if fn.__module__ == lake_queries.__name__ and not name.startswith("_")
)
GATED = {"drift_gate_check", "medallion_end_to_end", "medallion_rerun"}


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for t in TABLES:
        spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    query = getattr(lake_queries, name)
    if name in GATED:
        with pytest.raises(DriftGateError):
            query(spark, empty_dir).collect()
        return
    rows = query(spark, empty_dir).collect()
    if name in {"bronze_column_profile", "rejection_rule_breakdown", "threshold_sweep", "corpus_profile", "approx_distinct_domains", "approx_length_quantiles", "publish_gold_table", "silver_run_audit", "token_budget_by_min_score", "failed_run_audit", "remove_host_from_lake"}:
        assert rows  # fixed-shape reports still have their rows
    elif name not in {"dump_profile"}:
        assert rows == []
