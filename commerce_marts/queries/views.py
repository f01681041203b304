"""Published views, derived reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.money import money_sum
from commerce_marts.operators.categories import category_sales, top_categories
from commerce_marts.operators.nesting import nest_orders
from commerce_marts.operators.retention import (
    cohort_retention,
    customer_histories,
    filter_early_retention,
)
from commerce_marts.operators.staging import stage_items
from commerce_marts.plans import exports, views
from commerce_marts.queries.workspace import (
    create_warehouse,
    publish_and_read_view,
    register_and_publish_views,
)
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS
from commerce_marts.session import JOB_SETTINGS, materialize, session_settings
from commerce_marts.sources.csv_reports import read_csv_records
from commerce_marts.sources.landing import read_order_arrays
from commerce_marts.sources.tables import read_facts, read_table


def publish_analytics_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven views and report the rows, columns and control total of each."""
    return views.build_view_report(
        register_and_publish_views(spark, data_dir, *views.ALL_VIEWS)
    )


def v_fact_orders_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order facts with raw and numeric month keys and the month start."""
    return publish_and_read_view(spark, data_dir, views.ORDERS_BASE)


def v_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row count, revenue (also in millions) and rounded average order value."""
    return publish_and_read_view(spark, data_dir, views.MONTHLY_REVENUE)


def v_revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, month-over-month change and running total, formatted for display."""
    return publish_and_read_view(spark, data_dir, views.REVENUE_GROWTH)


def v_category_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted revenue and units per month and category, sorted by units descending."""
    return publish_and_read_view(spark, data_dir, views.CATEGORY_SALES)


def v_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct customers who ordered in each month."""
    return publish_and_read_view(spark, data_dir, views.ACTIVE_CUSTOMERS)


def v_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers by cohort month and months since first order, from the raw facts."""
    return publish_and_read_view(spark, data_dir, views.COHORT_RETENTION)


def v_monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's customers who did not order in the following month."""
    return publish_and_read_view(spark, data_dir, views.MONTHLY_CHURN)


def top_3_category_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue for each month."""
    return top_categories(
        category_sales(stage_items(read_table(spark, data_dir, FACT_ITEMS)))
    )


def cohort_retention_first_6_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's active customer counts for months 0 through 6."""
    cohorts = cohort_retention(
        customer_histories(read_table(spark, data_dir, FACT_ORDERS))
    )
    return filter_early_retention(cohorts).withColumnRenamed(
        "cohort_month", "cohort_month_start"
    )


def export_analytics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six published reports as CSV files and return the records written."""
    published_views = register_and_publish_views(
        spark, data_dir, *exports.REPORTED_VIEWS
    )
    reports = exports.build_reports(
        published_views, read_table(spark, data_dir, FACT_ITEMS)
    )
    return read_csv_records(
        spark, exports.export_reports(create_warehouse(spark), reports)
    )


def export_monthly_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export nested orders as monthly JSON arrays and summarize each month's files."""
    target = create_warehouse(spark)
    exports.export_orders(target, nest_orders(*read_facts(spark, data_dir).values()))
    file_stem = F.substring("_metadata.file_name", 1, len("orders_YYYY_MM"))
    summary = (
        read_order_arrays(spark, target.folder.location)
        .groupBy(file_stem.alias("file_stem"))
        .agg(
            F.count("*").alias("documents"),
            F.sum(F.size("items")).alias("item_count"),
            money_sum("double(order_total)").alias("revenue"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
        )
    )
    with session_settings(spark, JOB_SETTINGS):
        return materialize(summary, "export-contents")
