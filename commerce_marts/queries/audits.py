"""Audits of landed files and loaded facts, and reconciliation of the published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.operators import arrivals, duplicates, products, reconcile
from commerce_marts.operators.categories import category_sales
from commerce_marts.operators.documents import flatten_orders, with_order_time
from commerce_marts.operators.json_paths import profile_fields
from commerce_marts.operators.staging import stage_items
from commerce_marts.plans import models, views
from commerce_marts.queries.workspace import (
    register_and_publish_views,
    create_warehouse_with_models,
)
from commerce_marts.schemas import (
    ARRIVAL_EVENTS,
    FACT_ITEMS,
    FACT_ORDERS,
    ORDER_FILES,
    PRODUCT_CATALOG,
    RAW_ORDERS,
)
from commerce_marts.sources.landing import read_landing_table
from commerce_marts.sources.tables import read_facts, read_table


def audit_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file or notified object key would load zero, one or multiple times."""
    events_df = read_table(spark, data_dir, ARRIVAL_EVENTS)
    return arrivals.audit_file_notifications(
        events_df, read_table(spark, data_dir, ORDER_FILES)
    )


def detect_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate orders from earlier files and would inflate the facts."""
    return arrivals.find_reuploaded_files(read_landing_table(spark, data_dir))


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the landed files: their JSON types and when they first appeared."""
    return profile_fields(read_landing_table(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving orders by arrival month, showing which reported months they restate."""
    raw_orders_df = read_table(spark, data_dir, RAW_ORDERS)
    return arrivals.summarize_late_arrivals(
        flatten_orders(with_order_time(raw_orders_df))
    )


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids that fail the uniqueness assertion: exact duplicates or conflicting versions."""
    return duplicates.find_duplicate_order_ids(read_table(spark, data_dir, FACT_ORDERS))


def detect_double_loaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's duplicate rows, the revenue they add, and whether it was loaded twice."""
    return duplicates.double_loaded_months(read_table(spark, data_dir, FACT_ORDERS))


def catalog_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown and unsold products, and line items with a category or list price mismatch."""
    items_df = read_table(spark, data_dir, FACT_ITEMS)
    return products.catalog_conformance(
        items_df, read_table(spark, data_dir, PRODUCT_CATALOG)
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total differs from their line items or that are in only one fact table."""
    return reconcile.reconcile_order_totals(*read_facts(spark, data_dir).values())


def reconcile_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each month's top three categories plus the remainder sum to its order revenue."""
    orders_df, items_df = read_facts(spark, data_dir).values()
    return reconcile.reconcile_category_revenue(
        orders_df, category_sales(stage_items(items_df))
    )


def reconcile_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that cohorts, active customers and both churn definitions agree in every month."""
    warehouse = create_warehouse_with_models(
        spark, data_dir, models.COHORT_RETENTION, models.MONTHLY_CHURN
    )
    published_views = register_and_publish_views(
        spark, data_dir, views.ACTIVE_CUSTOMERS, views.MONTHLY_CHURN
    )
    return reconcile.reconcile_customer_metrics(
        read_table(spark, data_dir, FACT_ORDERS),
        active=published_views[views.ACTIVE_CUSTOMERS],
        cohorts=warehouse.read(models.COHORT_RETENTION),
        forward_churn=published_views[views.MONTHLY_CHURN],
        backward_churn=warehouse.read(models.MONTHLY_CHURN),
    )


def reconcile_revenue_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the revenue views match the marts, and explain differences in order counts."""
    warehouse = create_warehouse_with_models(
        spark, data_dir, models.MONTHLY_REVENUE, models.REVENUE_GROWTH
    )
    published_views = register_and_publish_views(
        spark, data_dir, views.MONTHLY_REVENUE, views.REVENUE_GROWTH
    )
    return reconcile.reconcile_revenue_layers(
        read_table(spark, data_dir, FACT_ORDERS),
        revenue_view=published_views[views.MONTHLY_REVENUE],
        growth_view=published_views[views.REVENUE_GROWTH],
        revenue_mart=warehouse.read(models.MONTHLY_REVENUE),
        growth_mart=warehouse.read(models.REVENUE_GROWTH),
    )
