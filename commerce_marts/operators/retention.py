"""Cohort retention and churn, computed from each customer's history of active months.

Each task pre-aggregates its orders into sets of months before the single shuffle. History size is
bounded by the number of months, so a shared walk-in account with a third of all orders causes no
skew. Both metrics are sums over histories, so a load can update them incrementally from only the
customers it affects.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from commerce_marts.functions.columns import ID_HASH, hash_prefixed_keys
from commerce_marts.functions.months import (
    date_to_month_number,
    order_month_number,
    to_month_start,
)


def select_customer_orders(orders: DataFrame, guests: bool = False) -> DataFrame:
    """Add ``customer_id`` and ``month`` columns, dropping guest orders unless ``guests`` is true."""
    keyed_orders = orders.withColumns(
        {"customer_id": F.col("customer_customer_id"), "month": order_month_number()}
    )
    return (
        keyed_orders
        if guests
        else keyed_orders.filter(F.col("customer_id").isNotNull())
    )


def customer_window() -> WindowSpec:
    """Return a window partitioned by customer. Use it only on rows aggregated to months or days."""
    return Window.partitionBy(*hash_prefixed_keys("customer_id"))


def customer_histories(orders: DataFrame, guests: bool = False) -> DataFrame:
    """Return one row per ``customer_id``, with its sorted active month numbers in ``months``."""
    months = F.sort_array(F.collect_set("month")).alias("months")
    per_customer = select_customer_orders(orders, guests).groupBy(
        *hash_prefixed_keys("customer_id")
    )
    return per_customer.agg(months).drop(ID_HASH)


def compare_histories(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each customer's active months ``before`` and ``after`` merging in ``updates``."""
    months = F.explode("months").alias("month")
    existing_months = existing.select("customer_id", months, F.lit(True).alias("known"))
    return (
        existing_months.unionByName(
            updates.select("customer_id", months), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            F.collect_set(F.when(F.col("known"), F.col("month"))).alias("before"),
            F.collect_set("month").alias("after"),
        )
    )


def restate_histories(
    existing: DataFrame, updates: DataFrame, months: Collection[int]
) -> DataFrame:
    """Remove ``months`` from the existing histories, then merge in ``updates``."""
    restated_months = F.lit(sorted(months)).cast("array<int>")
    remaining = existing.withColumn("months", F.array_except("months", restated_months))
    merged = compare_histories(remaining, updates)
    return merged.select("customer_id", F.sort_array("after").alias("months"))


def cohort_key_columns() -> list[Column]:
    """Derive a cohort table's output keys from the ``cohort`` and ``month`` month numbers."""
    return [
        to_month_start("cohort").alias("cohort_month"),
        F.expr("bigint(month - cohort)").alias("months_since_cohort"),
    ]


def cohort_retention(histories: DataFrame) -> DataFrame:
    """Count active customers by first-order month and months since that order."""
    return _aggregate_cohort_counts(histories.withColumn("weight", F.lit(1)))


def filter_early_retention(cohorts: DataFrame, months: int = 6) -> DataFrame:
    """Keep each cohort's first month and the following ``months`` months."""
    return cohorts.filter(F.col("months_since_cohort") <= months)


def updated_cohorts(stored: DataFrame | None, compared: DataFrame) -> DataFrame:
    """Apply the history changes in ``compared`` to a cohort table, dropping zero-count rows."""
    cohorts = _apply_count_deltas(
        stored,
        _aggregate_cohort_counts(_to_weighted_deltas(compared)),
        "active_customers",
    )
    return cohorts.filter("active_customers > 0")


def monthly_activity(histories: DataFrame) -> DataFrame:
    """Count each month's active customers and those retained from the previous calendar month.

    A month with only guest orders has a row with zero customers.
    """
    return _aggregate_activity_counts(histories.withColumn("weight", F.lit(1)))


def update_monthly_activity(stored: DataFrame | None, compared: DataFrame) -> DataFrame:
    """Apply the history changes in ``compared`` to a stored :func:`monthly_activity` table."""
    deltas = _aggregate_activity_counts(_to_weighted_deltas(compared))
    return _apply_count_deltas(stored, deltas, "active_customers", "retained_customers")


def backward_churn(activity: DataFrame) -> DataFrame:
    """Add the count and rate of each month's customers who did not order in the previous month.

    Under this definition, new and reactivated customers count as churned. This metric and
    :func:`forward_churn` are both published and are not expected to match.
    """
    churned = F.col("active_customers") - F.col("retained_customers")
    rate = F.try_divide(churned, "active_customers")
    return activity.withColumns({"churned_customers": churned, "churn_rate": rate})


def forward_churn(activity: DataFrame) -> DataFrame:
    """Add the count and rate of each month's customers who did not order in the next month."""
    next_month_window = Window.orderBy(
        date_to_month_number("order_month_start")
    ).rangeBetween(1, 1)
    retained = F.coalesce(F.sum("retained_customers").over(next_month_window), F.lit(0))
    churn_counts = activity.withColumn(
        "lost_next_month", F.col("active_customers") - retained
    )
    rate = F.try_divide("lost_next_month", "active_customers")
    return churn_counts.withColumn("forward_churn_rate", rate)


def _to_weighted_deltas(compared: DataFrame) -> DataFrame:
    """Emit two rows per changed history: the old months with ``weight`` -1 and the new with +1."""
    retraction = F.struct(
        F.sort_array("before").alias("months"), F.lit(-1).alias("weight")
    )
    addition = F.struct(F.sort_array("after").alias("months"), F.lit(1).alias("weight"))
    changed = compared.filter(F.size("before") != F.size("after"))
    return changed.select("customer_id", F.inline(F.array(retraction, addition)))


def _aggregate_cohort_counts(weighted_histories: DataFrame) -> DataFrame:
    return (
        weighted_histories.filter(F.col("customer_id").isNotNull())
        .select(
            F.get("months", 0).alias("cohort"),
            F.explode("months").alias("month"),
            "weight",
        )
        .groupBy("cohort", "month")
        .agg(F.sum("weight").alias("active_customers"))
        .select(*cohort_key_columns(), "active_customers")
    )


def _aggregate_activity_counts(weighted_histories: DataFrame) -> DataFrame:
    weight = F.when(F.col("customer_id").isNotNull(), F.col("weight")).otherwise(0)
    is_retained = F.get("months", F.col("position") - 1) == F.col("month") - 1
    return (
        weighted_histories.select(
            "*", F.posexplode("months").alias("position", "month")
        )
        .groupBy("month")
        .agg(
            F.sum(weight).alias("active_customers"),
            F.sum(F.when(is_retained, weight).otherwise(0)).alias("retained_customers"),
        )
        .withColumn("month", to_month_start("month"))
        .withColumnRenamed("month", "order_month_start")
    )


def _apply_count_deltas(
    stored: DataFrame | None, deltas: DataFrame, *count_columns: str
) -> DataFrame:
    """Add ``deltas`` to the stored ``count_columns``, keyed by the other columns of ``deltas``."""
    if stored is None:
        return deltas
    keys = [name for name in deltas.columns if name not in count_columns]
    combined = stored.select(*deltas.columns).unionByName(deltas)
    return combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
