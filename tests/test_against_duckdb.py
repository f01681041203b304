"""Compare every deterministic query with its DuckDB reference SQL."""

from __future__ import annotations

from importlib.resources import files

import pytest

from commerce_marts.queries.duckdb_sql import load_duckdb_sql
from commerce_marts.queries.registry import discover_queries
from tests.comparing import assert_matches_duckdb

QUERIES = discover_queries()
SQL_FILES = (files("commerce_marts.queries") / "sql").iterdir()
SQL_QUERY_NAMES = sorted(
    entry.name.removesuffix(".sql") for entry in SQL_FILES if entry.is_file()
)
CORE_QUERY_NAMES = [
    name
    for name in SQL_QUERY_NAMES
    if name.startswith(("ingest_files", "stg_", "mart_", "v_"))
]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_duckdb_on_edge_case_rows(spark, awkward_dir, name):
    assert_matches_duckdb(
        QUERIES[name](spark, awkward_dir), load_duckdb_sql(name), awkward_dir
    )


@pytest.mark.parametrize("name", CORE_QUERY_NAMES)
def test_matches_duckdb_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_duckdb(
        QUERIES[name](spark, data_dir), load_duckdb_sql(name), data_dir
    )
