"""Row counts and control totals that jobs use to report what they wrote."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.columns import quoted
from commerce_marts.functions.money import money_sum


class CountSpec:
    """A DataFrame to count as ``count_as``; ``sums`` maps output names to the columns to sum."""

    def __init__(self, rows: DataFrame, count_as: str, **sums: str):
        self.rows = rows
        self.count_as = count_as
        self.sums = sums


def aggregate_by_keys(keys: Sequence[Column | str], *specs: CountSpec) -> DataFrame:
    """Aggregate several specs by the same keys, using one pre-aggregated shuffle and no join."""
    projections = [
        spec.rows.select(
            *keys,
            F.lit(True).alias(spec.count_as),
            *(F.col(column).alias(name) for name, column in spec.sums.items()),
        )
        for spec in specs
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), projections
    )
    return unioned.groupBy(*unioned.columns[: len(keys)]).agg(
        *(F.count(spec.count_as).alias(spec.count_as) for spec in specs),
        *(money_sum(name).alias(name) for spec in specs for name in spec.sums),
    )


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's name as ``label_col``."""
    labeled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labeled)


def compute_control_totals(rows: DataFrame, column: str) -> DataFrame:
    """Return a single row with ``row_count`` and ``control_total``, the sum of ``column``."""
    return rows.agg(
        F.count("*").alias("row_count"),
        money_sum(f"double({column})").alias("control_total"),
    )


def count_non_null_by_column(rows: DataFrame) -> DataFrame:
    """Count each column's non-null values in one scan, omitting columns that are entirely null."""
    counts = (
        F.struct(
            F.lit(name).alias("column_name"), F.count(quoted(name)).alias("filled_rows")
        )
        for name in rows.columns
    )
    column_stats = rows.agg(F.array(*counts).alias("census"))
    return column_stats.select(F.inline("census")).filter("filled_rows > 0")
