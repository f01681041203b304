"""Streaming queries. Each processes the entire order feed and returns its sink table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from commerce_marts.queries.workspace import create_warehouse
from commerce_marts.schemas import RAW_ORDERS
from commerce_marts.sources.tables import stream_table
from commerce_marts.sources.warehouse import Warehouse
from commerce_marts.streaming.current_orders import (
    LIVE_DAILY_REVENUE,
    follow_daily_revenue,
)
from commerce_marts.streaming.retention import (
    LIVE_CHURN,
    LIVE_COHORTS,
    follow_cohort_retention,
    follow_monthly_churn,
)
from commerce_marts.streaming.sales import (
    LIVE_CATEGORIES,
    LIVE_REVENUE,
    follow_category_sales,
    follow_monthly_revenue,
)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct orders, revenue and average order value per month."""
    return _run_stream_to_completion(spark, data_dir, follow_monthly_revenue).read(
        LIVE_REVENUE
    )


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold and average price per month and category."""
    return _run_stream_to_completion(spark, data_dir, follow_category_sales).read(
        LIVE_CATEGORIES
    )


def stream_deduplicated_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per day and channel, counting only each order's latest version."""
    warehouse = _run_stream_to_completion(spark, data_dir, follow_daily_revenue)
    return warehouse.read(LIVE_DAILY_REVENUE).drop("valued_orders")


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customer counts by cohort month and months since first order."""
    return _run_stream_to_completion(spark, data_dir, follow_cohort_retention).read(
        LIVE_COHORTS
    )


def stream_monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers active in each month, retained from the previous and churned in the next."""
    return _run_stream_to_completion(spark, data_dir, follow_monthly_churn).read(
        LIVE_CHURN
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    warehouse = create_warehouse(spark)
    start_query(warehouse, stream_table(spark, data_dir, RAW_ORDERS)).awaitTermination()
    return warehouse
