"""Monthly sales tables updated from the document feed. Every parseable document is counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commerce_marts.functions.money import money_mean, money_sum
from commerce_marts.functions.months import order_yyyymm
from commerce_marts.operators.categories import category_sales
from commerce_marts.operators.documents import (
    explode_items,
    flatten_orders,
    with_order_time,
)
from commerce_marts.sources.warehouse import Warehouse
from commerce_marts.streaming.batches import deduplicate_stream, start_stream

LIVE_REVENUE = "live_monthly_revenue"
LIVE_CATEGORIES = "live_category_sales"


def follow_monthly_revenue(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly row counts, exact distinct order counts, revenue and average order value.

    Structured Streaming does not support distinct aggregations, so the input is a union of every
    row's amount without its order id, and the order ids deduplicated per month.
    """
    orders_df = flatten_orders(with_order_time(feed))
    amounts_df = orders_df.select(order_yyyymm(), "order_total")
    distinct_ids_df = deduplicate_stream(
        orders_df.select(order_yyyymm(), "order_id").dropna()
    )
    monthly_df = (
        amounts_df.unionByName(distinct_ids_df, allowMissingColumns=True)
        .groupBy("order_yyyymm")
        .agg(
            F.count_if(F.col("order_id").isNull()).alias("order_rows"),
            F.count("order_id").alias("total_orders"),
            money_sum("order_total").alias("revenue"),
            money_mean("order_total").alias("avg_order_value"),
        )
    )
    return _start_aggregation_stream(warehouse, LIVE_REVENUE, monthly_df, interval)


def follow_category_sales(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain revenue, units and average price per month and category."""
    sales_df = category_sales(explode_items(with_order_time(feed)))
    return _start_aggregation_stream(warehouse, LIVE_CATEGORIES, sales_df, interval)


def _start_aggregation_stream(
    warehouse: Warehouse, table: str, aggregated_df: DataFrame, interval: str | None
) -> StreamingQuery:
    """Overwrite the table with the complete aggregation (a few rows per month) on every batch."""

    def write_batch(batch_df: DataFrame, change_id: str) -> None:
        with warehouse.change(change_id) as change:
            change.replace(table, batch_df.repartition(1))

    return start_stream(
        warehouse, table, aggregated_df, write_batch, "complete", interval
    )
