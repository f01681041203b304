"""Customer activity and retention metrics by country, cohort, day and individual customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.operators import customers, geography
from commerce_marts.queries.workspace import create_warehouse
from commerce_marts.schemas import FACT_ORDERS
from commerce_marts.sources.tables import read_table

LIFETIME_SUMMARY = "customer_lifetime_summary"


def active_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers and their orders per month and country."""
    return geography.active_customers_by_country(
        read_table(spark, data_dir, FACT_ORDERS)
    )


def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly churn rate with the overall rate."""
    return geography.churn_by_country(read_table(spark, data_dir, FACT_ORDERS))


def cohort_retention_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention by acquisition country."""
    return geography.cohort_retention_by_country(
        read_table(spark, data_dir, FACT_ORDERS)
    )


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month, with their revenue."""
    return customers.growth_accounting(read_table(spark, data_dir, FACT_ORDERS))


def cohort_revenue_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's revenue over time and its cumulative revenue per acquired customer."""
    return customers.cohort_revenue(read_table(spark, data_dir, FACT_ORDERS))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per day and over trailing 7-day and 30-day windows."""
    return customers.rolling_active_customers(read_table(spark, data_dir, FACT_ORDERS))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per customer: first and last month, streaks, orders and revenue."""
    summary_df = customers.lifetime_summary(read_table(spark, data_dir, FACT_ORDERS))
    return create_warehouse(spark, in_catalog=True).store(LIFETIME_SUMMARY, summary_df)
