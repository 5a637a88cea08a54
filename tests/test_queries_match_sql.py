"""Every named query with stated SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from corpus_refinery.plans import lake_queries
from tests.duckdb_compare import SQL_DIR, assert_same

SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, folder, sql_file):
    source_dir = request.getfixturevalue(folder)
    query = getattr(lake_queries, sql_file.stem)
    assert_same(query(spark, source_dir), source_dir, sql_file.read_text())
