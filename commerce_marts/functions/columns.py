"""Small helpers for naming and deriving columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_HASH = "_id_hash"


def quoted(name: str) -> str:
    """Quote an identifier so that any dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def with_expressions(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns defined by SQL expression strings."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    evaluate ``value`` several times per row. Filters on a generator's output are not pushed down.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def hash_prefixed_keys(id_column: str) -> list[Column | str]:
    """Return hash-prefixed keys for grouping by an ID in windows and sort-based aggregations.

    Spark sorts fastest when keys differ in their first eight bytes, but IDs such as ``ORD-2025...``
    share a prefix. A leading hash, aliased to ``ID_HASH``, avoids this without changing the groups.
    """
    return [F.expr(f"hash({id_column}) AS {ID_HASH}"), id_column]
