"""Staging models: one row per fact row, with typed month keys. All marts are built from these."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.months import order_yyyymm


def stage_orders(fact_orders: DataFrame) -> DataFrame:
    """Stage order facts with integer month keys and the month start, without filtering or cleaning."""
    year = F.col("order_year").cast("int")
    month = F.col("order_month").cast("int")
    return fact_orders.select(
        "order_id",
        "customer_customer_id",
        "customer_country",
        "customer_segment",
        "sales_channel",
        "currency",
        "payment_method",
        "payment_status",
        "order_total",
        year.alias("order_year"),
        month.alias("order_month"),
        order_yyyymm(),
        F.make_date(year, month, F.lit(1))
        .cast("timestamp_ntz")
        .alias("order_month_start"),
    )


def stage_items(fact_items: DataFrame) -> DataFrame:
    """Stage item facts with integer month keys. Line totals are not recomputed."""
    return fact_items.select(
        "order_id",
        F.col("order_year").cast("int"),
        F.col("order_month").cast("int"),
        "category",
        "product_id",
        *(
            F.col(name).cast("double")
            for name in ("quantity", "unit_price", "line_total")
        ),
    )


def starter_first(spark: SparkSession) -> DataFrame:
    """Build a two-row example model whose null id shows that the quality checks catch violations."""
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(F.lit(1).alias("id")).union(
        one_row.select(F.lit(None).cast("int"))
    )


def starter_second(first: DataFrame) -> DataFrame:
    """Select the valid row of :func:`starter_first`, as a minimal example of a downstream model."""
    return first.filter(F.col("id") == 1)
