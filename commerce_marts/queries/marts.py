"""Materialized models, the scheduled build and data quality checks, and incremental refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.functions.months import order_month_number
from commerce_marts.plans import corrections, models
from commerce_marts.plans.loading import append_feed
from commerce_marts.plans.quality import check_models
from commerce_marts.plans.refresh import (
    refresh_categories,
    refresh_retention,
    refresh_revenue,
)
from commerce_marts.queries.workspace import (
    create_warehouse_with_facts,
    build_and_read_model,
    create_warehouse_with_models,
)
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS, RAW_ORDERS
from commerce_marts.session import materialize
from commerce_marts.sources.tables import read_facts, read_table
from commerce_marts.sources.warehouse import Warehouse, collect_distinct_months


def stg_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order facts with integer month keys and the month start, keeping every row."""
    return build_and_read_model(spark, data_dir, models.STAGED_ORDERS)


def stg_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the item facts with integer month keys, keeping every row."""
    return build_and_read_model(spark, data_dir, models.STAGED_ITEMS)


def mart_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of distinct orders, revenue and average order value per month."""
    return build_and_read_model(spark, data_dir, models.MONTHLY_REVENUE)


def mart_revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of month-over-month revenue change, growth rate and cumulative revenue."""
    return build_and_read_model(spark, data_dir, models.REVENUE_GROWTH)


def mart_category_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of revenue, units sold and average unit price per month and category."""
    return build_and_read_model(spark, data_dir, models.CATEGORY_SALES)


def mart_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of active customers by cohort month and months since first order."""
    return build_and_read_model(spark, data_dir, models.COHORT_RETENTION)


def mart_monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of monthly customer counts, split by whether they ordered the month before."""
    return build_and_read_model(spark, data_dir, models.MONTHLY_CHURN)


def scheduled_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and report each table's row count and control total."""
    return models.build_model_report(
        create_warehouse_with_models(
            spark, data_dir, *models.ALL_MODELS, in_catalog=True
        )
    )


def scheduled_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, run the data quality checks on their tables and return the results."""
    return check_models(
        create_warehouse_with_models(
            spark, data_dir, *models.ALL_MODELS, in_catalog=True
        )
    )


def refresh_revenue_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed and refresh both revenue marts, flagging affected months as ``touched``."""
    warehouse = _create_warehouse_with_facts_and_models(
        spark, data_dir, models.MONTHLY_REVENUE, models.REVENUE_GROWTH
    )
    affected_months = collect_distinct_months(
        _append_feed_to_table(warehouse, data_dir, FACT_ORDERS)
    )
    refresh_revenue(warehouse, affected_months)
    growth = warehouse.read(models.REVENUE_GROWTH).drop("revenue")
    return (
        warehouse.read(models.MONTHLY_REVENUE)
        .join(growth, "order_yyyymm")
        .select(
            "order_yyyymm",
            "total_orders",
            "revenue",
            "avg_order_value",
            "revenue_growth_rate",
            "cumulative_revenue",
            order_month_number().isin(affected_months).alias("touched"),
        )
    )


def refresh_cohort_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed, refresh the cohort mart for its customers and compare before and after."""
    mart = models.COHORT_RETENTION
    warehouse = _create_warehouse_with_facts_and_models(
        spark, data_dir, models.CUSTOMER_HISTORIES, mart
    )
    cohorts_before = materialize(warehouse.read(mart), "cohorts-before")
    refresh_retention(
        warehouse, _append_feed_to_table(warehouse, data_dir, FACT_ORDERS)
    )
    cohorts_after = warehouse.read(mart).withColumnRenamed(
        "active_customers", "active_after"
    )
    return (
        cohorts_before.withColumnRenamed("active_customers", "active_before")
        .join(cohorts_after, ["cohort_month", "months_since_cohort"], "full")
        .fillna(0, ["active_before", "active_after"])
    )


def refresh_churn_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed and refresh the churn mart for its customers, including closed months."""
    warehouse = _create_warehouse_with_facts_and_models(
        spark, data_dir, models.CUSTOMER_HISTORIES, models.MONTHLY_CHURN
    )
    refresh_retention(
        warehouse, _append_feed_to_table(warehouse, data_dir, FACT_ORDERS)
    )
    return warehouse.read(models.MONTHLY_CHURN)


def refresh_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's line items and refresh the category mart for the affected months."""
    warehouse = _create_warehouse_with_facts_and_models(
        spark, data_dir, models.CATEGORY_SALES
    )
    refresh_categories(
        warehouse,
        collect_distinct_months(_append_feed_to_table(warehouse, data_dir, FACT_ITEMS)),
    )
    return warehouse.read(models.CATEGORY_SALES)


def restate_marts_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate loads, upsert the feed and compare each mart's metrics before and after."""
    warehouse = _create_warehouse_with_facts_and_models(
        spark, data_dir, models.CUSTOMER_HISTORIES, *models.MARTS
    )
    metrics_before = materialize(
        corrections.read_mart_metrics(warehouse), "figures-before"
    )
    corrections.apply_corrections(warehouse, read_table(spark, data_dir, RAW_ORDERS))
    return corrections.compare_mart_metrics(
        metrics_before, corrections.read_mart_metrics(warehouse)
    )


def _create_warehouse_with_facts_and_models(
    spark: SparkSession, data_dir: str, *model_names: str
) -> Warehouse:
    tables = models.get_source_tables(model_names)
    warehouse = create_warehouse_with_facts(spark, data_dir, tables)
    models.build_models(warehouse, read_facts(spark, data_dir, tables), model_names)
    return warehouse


def _append_feed_to_table(warehouse: Warehouse, data_dir: str, table: str) -> DataFrame:
    return append_feed(
        warehouse, read_table(warehouse.spark, data_dir, RAW_ORDERS), [table]
    )[table]
