"""Approximate metrics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.operators import sketches
from commerce_marts.queries.workspace import create_warehouse
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS
from commerce_marts.sources.tables import read_table

CUSTOMER_SKETCHES = "customer_sketches"


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per month and country, then estimate active customers at four grouping levels."""
    sketches_df = sketches.customer_sketches(read_table(spark, data_dir, FACT_ORDERS))
    stored_df = create_warehouse(spark).store(CUSTOMER_SKETCHES, sketches_df)
    return sketches.estimate_active_customers(stored_df)


def approx_month_to_month_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of months, estimate the number of customers who ordered in both."""
    return sketches.estimate_month_overlaps(read_table(spark, data_dir, FACT_ORDERS))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month, with the exact mean."""
    return sketches.estimate_order_value_quantiles(
        read_table(spark, data_dir, FACT_ORDERS)
    )


def approx_best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of line items, with their estimated counts."""
    return sketches.estimate_best_sellers(read_table(spark, data_dir, FACT_ITEMS))
