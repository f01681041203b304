"""Helpers for order-insensitive result comparison and for running DuckDB reference queries."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from commerce_marts.schemas import TABLE_SCHEMAS
from commerce_marts.sources.tables import table_path


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps converted to naive UTC."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return sort_rows(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, comparing numbers to six decimal places."""
    return sorted(map(tuple, rows), key=lambda row: tuple(map(_sort_key, row)))


def run_duckdb(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a query on the input tables in ``data_dir``; return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return list(result.columns), sort_rows(result.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for doubles."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def assert_matches_duckdb(frame: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, expected = run_duckdb(sql, data_dir)
    assert frame.columns == columns, f"{frame.columns} != {columns}"
    assert_same_rows(rows_of(frame), expected)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, (int, float)):
        return (1, round(value, 6))
    return (2, str(value))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
