"""Sales by product category. Labels are matched exactly, and null is a separate category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.functions.money import money_mean, money_sum
from commerce_marts.functions.months import order_yyyymm
from commerce_marts.schemas import MONTH_KEYS


def category_sales(items: DataFrame) -> DataFrame:
    """Aggregate revenue, units and unweighted mean price by month and category.

    Also supports streaming DataFrames.
    """
    return items.groupBy(*MONTH_KEYS, "category").agg(
        money_sum("line_total").alias("category_revenue"),
        F.sum("quantity").alias("units_sold"),
        money_mean("unit_price").alias("avg_unit_price"),
    )


def with_revenue_rank(sales: DataFrame) -> DataFrame:
    """Add ``place``, each category's revenue rank within its month, breaking ties by name."""
    rank_window = Window.partitionBy(*MONTH_KEYS).orderBy(
        F.desc_nulls_last("category_revenue"), F.asc_nulls_last("category")
    )
    return sales.withColumn("place", F.row_number().over(rank_window))


def top_categories(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each month's ``top_n`` categories by revenue from :func:`category_sales` output."""
    return (
        with_revenue_rank(sales)
        .filter(F.col("place") <= top_n)
        .select(*MONTH_KEYS, "category", F.col("category_revenue").alias("revenue"))
    )


def category_sales_by_segment(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate sales by month, customer segment and category.

    An order with several segments uses the alphabetically first, so duplicate order rows cannot
    fan out the join. Both sides are pre-aggregated by order to avoid skew: a large order, or all
    lines with a null order id, reduces to one row per month and category.
    """
    segments = (
        orders.filter("order_id IS NOT NULL AND customer_segment IS NOT NULL")
        .groupBy("order_id")
        .agg(F.min("customer_segment").alias("customer_segment"))
    )
    order_sales = items.groupBy("order_id", order_yyyymm(), "category").agg(
        money_sum("line_total").alias("amount"), F.sum("quantity").alias("units")
    )
    return (
        order_sales.join(segments, "order_id", "left")
        .groupBy("order_yyyymm", "customer_segment", "category")
        .agg(
            money_sum("amount").alias("category_revenue"),
            F.sum("units").alias("units_sold"),
            F.count("order_id").alias("orders"),
        )
    )
