"""Not-null and uniqueness assertions, as aggregations that return one row per assertion."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def check_table(
    model: str, df: DataFrame, not_null: Sequence[str] = (), unique: Sequence[str] = ()
) -> DataFrame:
    """Count a table's violations: rows with nulls, and non-null values that are duplicated.

    All not-null assertions share one scan. Each uniqueness assertion shuffles only its own column.
    """
    results = [_count_unique_violations(df, column) for column in unique]
    if not_null:
        results.append(_count_null_violations(df, not_null))
    return reduce(DataFrame.unionByName, results).select(
        F.lit(model).alias("model"),
        "column_name",
        "assertion",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def with_overall_status(results: Iterable[DataFrame]) -> DataFrame:
    """Union per-table results and add ``run_passed``, which is true if every assertion passed."""
    all_passed = F.bool_and("passed").over(Window.partitionBy())
    return reduce(DataFrame.unionByName, results).withColumn("run_passed", all_passed)


def _count_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_counts = df.agg(
        *(F.count_if(F.col(name).isNull()).alias(name) for name in columns)
    )
    results = null_counts.unpivot([], list(columns), "column_name", "violations")
    return results.withColumn("assertion", F.lit("not_null"))


def _count_unique_violations(df: DataFrame, column: str) -> DataFrame:
    value_counts = (
        df.select(F.col(column).alias("value")).dropna().groupBy("value").count()
    )
    return value_counts.agg(
        F.lit(column).alias("column_name"),
        F.count_if(F.col("count") > 1).alias("violations"),
        F.lit("unique").alias("assertion"),
    )
