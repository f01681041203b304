"""Customer activity by country. Country is taken from each order, and null is a separate group.

Window functions here run on at most one row per customer, month and country, never on raw orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from commerce_marts.functions.months import to_yyyymm
from commerce_marts.operators.retention import (
    cohort_key_columns,
    select_customer_orders,
    customer_window,
)


def active_customers_by_country(orders: DataFrame) -> DataFrame:
    """Count distinct customers and orders per month and country.

    A customer who orders from two countries counts in both, so shares may sum to more than 1.
    """
    customer_orders = select_customer_orders(orders)
    by_country = customer_orders.groupBy("month", "customer_country").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("order_id").alias("orders"),
    )
    totals = customer_orders.groupBy("month").agg(
        F.count_distinct("customer_id").alias("all_customers")
    )
    return by_country.join(totals, "month").select(
        to_yyyymm("month").alias("order_yyyymm"),
        "customer_country",
        "active_customers",
        "orders",
        F.expr("orders / active_customers").alias("orders_per_customer"),
        F.expr("active_customers / all_customers").alias("customer_share"),
    )


def churn_by_country(orders: DataFrame) -> DataFrame:
    """Compute each country's monthly churn rate and compare it with the overall rate.

    A customer has churned if they place no order in any country in the following month.
    """
    is_churned = F.count("*").over(_customer_month_window().rangeBetween(1, 1)) == 0
    activity = (
        select_customer_orders(orders)
        .select("customer_id", "month", "customer_country")
        .distinct()
        .withColumns(
            {"churned": is_churned, "counts_overall": _is_first_row_of_month()}
        )
    )
    by_country = activity.groupBy("month", "customer_country").agg(
        F.count("*").alias("active_customers"),
        F.count_if("churned").alias("churned_customers"),
        F.count_if("counts_overall").alias("active_once"),
        F.count_if(F.col("counts_overall") & F.col("churned")).alias("churned_once"),
    )
    month_window = Window.partitionBy("month")
    overall_rate = F.sum("churned_once").over(month_window) / F.sum("active_once").over(
        month_window
    )
    return by_country.select(
        to_yyyymm("month").alias("order_yyyymm"),
        "customer_country",
        "active_customers",
        "churned_customers",
        F.expr("churned_customers / active_customers").alias("churn_rate"),
        overall_rate.alias("overall_churn_rate"),
    ).withColumn("churn_index", F.try_divide("churn_rate", "overall_churn_rate"))


def cohort_retention_by_country(orders: DataFrame) -> DataFrame:
    """Compute cohort retention by first-order country, counting later orders from any country."""
    first_order_window = customer_window().orderBy(
        "earliest", F.asc_nulls_last("customer_country")
    )
    activity = (
        select_customer_orders(orders)
        .groupBy("customer_id", "month", "customer_country")
        .agg(F.min("order_timestamp").alias("earliest"))
        .withColumns(
            {
                "first_country": F.first("customer_country").over(first_order_window),
                "cohort": F.first("month").over(first_order_window),
                "counts": _is_first_row_of_month(),
            }
        )
    )
    cohort_counts = (
        activity.filter("counts").groupBy("first_country", "cohort", "month").count()
    )
    cohort_size = F.first("count").over(
        Window.partitionBy("first_country", "cohort").orderBy("month")
    )
    return cohort_counts.select(
        "first_country",
        *cohort_key_columns(),
        F.col("count").alias("active_customers"),
        (F.col("count") / cohort_size).alias("retention_rate"),
    )


def _customer_month_window() -> WindowSpec:
    return customer_window().orderBy("month")


def _is_first_row_of_month() -> Column:
    """Flag exactly one row per customer and month, regardless of country."""
    return ~F.lag("month").over(_customer_month_window()).eqNullSafe(F.col("month"))
