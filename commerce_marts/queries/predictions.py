"""Machine learning queries over the order history. Period-specific queries take a ``year``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.functions.months import month_number
from commerce_marts.learning import (
    churn,
    forecast,
    lifetime_value,
    projection,
    segments,
)
from commerce_marts.operators import baskets
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS, PRODUCT_CATALOG
from commerce_marts.sources.tables import read_table

DEFAULT_YEAR = 2025


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product itemsets with a minimum support of 0.1% of baskets."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, FACT_ITEMS))


def project_active_customers(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Project active and lapsed customer counts for the twelve months after ``year``."""
    return projection.project_customer_base(
        read_table(spark, data_dir, FACT_ORDERS), year
    )


def predict_next_month_churn(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = 11
) -> DataFrame:
    """Return the next-month churn probability and actual label for a month's active customers."""
    orders = read_table(spark, data_dir, FACT_ORDERS)
    scoring_month = month_number(year, month)
    return churn.with_churn_label(
        churn.predict_churn(orders, scoring_month), orders, scoring_month
    )


def forecast_category_revenue(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = 9
) -> DataFrame:
    """Forecast category revenue for the next three months, with a naive baseline and actuals."""
    items = read_table(spark, data_dir, FACT_ITEMS)
    catalog = read_table(spark, data_dir, PRODUCT_CATALOG)
    return forecast.forecast_category_revenue(items, catalog, month_number(year, month))


def cluster_customers_by_behavior(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Cluster a year's customers into five segments by recency, frequency and spend (RFM)."""
    orders = read_table(spark, data_dir, FACT_ORDERS)
    return segments.cluster_customers(segments.customer_behavior(orders, year))


def predict_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spend after the latest month, with the estimate's components."""
    return lifetime_value.predict_lifetime_value(
        read_table(spark, data_dir, FACT_ORDERS)
    )


def backtest_customer_lifetime_value(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compare predicted and actual second-half spend per cohort, using a mid-year cutoff."""
    orders = read_table(spark, data_dir, FACT_ORDERS)
    return lifetime_value.backtest_lifetime_value(
        orders, month_number(year, 6), horizon=6
    )
