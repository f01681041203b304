"""The end-to-end correction job, and a before/after comparison of mart metrics."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.operators.census import union_with_label
from commerce_marts.plans import models
from commerce_marts.plans.merging import merge_feed
from commerce_marts.plans.refresh import refresh_marts
from commerce_marts.plans.upkeep import repair_reloads
from commerce_marts.sources.warehouse import Warehouse

_COMPARISON_KEY = ("mart", "yyyymm", "category", "months_since_cohort")
# The grain of each mart: its yyyymm expression, followed by any other key columns.
_MART_KEYS = {
    models.MONTHLY_REVENUE: ("order_yyyymm",),
    models.REVENUE_GROWTH: ("order_yyyymm",),
    models.CATEGORY_SALES: ("order_year * 100 + order_month", "category"),
    models.COHORT_RETENTION: (
        "year(cohort_month) * 100 + month(cohort_month)",
        "months_since_cohort",
    ),
    models.MONTHLY_CHURN: ("year(order_month_start) * 100 + month(order_month_start)",),
}


def apply_corrections(warehouse: Warehouse, feed: DataFrame) -> None:
    """Remove duplicate loads, merge the feed, and refresh the marts for the affected months.

    If the job is interrupted at any point, rerunning it completes the work.
    """
    repair_reloads(warehouse)
    merge_feed(warehouse, feed)
    refresh_marts(warehouse)


def read_mart_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row for each row of the five stored marts, with its main metric as ``value``."""
    metric_dfs = (
        warehouse.read(mart).selectExpr(
            f"'{mart}' AS mart",
            f"{month_expr} AS yyyymm",
            *other_keys,
            f"double({models.MODELS[mart].control_column}) AS value",
        )
        for mart, (month_expr, *other_keys) in _MART_KEYS.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)


def compare_mart_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`read_mart_metrics` snapshots; ``presence`` is before, after or both."""
    snapshots = union_with_label("side", {"before": before, "after": after})
    return snapshots.groupBy(*_COMPARISON_KEY).agg(
        F.expr("if(count(*) = 2, 'both', max(side)) AS presence"),
        F.expr("max(value) FILTER (WHERE side = 'before') AS value_before"),
        F.expr("max(value) FILTER (WHERE side = 'after') AS value_after"),
    )
