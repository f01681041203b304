"""Queries that back the dashboard pages and their filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.operators import categories
from commerce_marts.operators.revenue import revenue_cube
from commerce_marts.operators.staging import stage_orders
from commerce_marts.plans.pages import PAGES, read_page
from commerce_marts.queries.workspace import create_warehouse_with_models
from commerce_marts.schemas import FACT_ORDERS
from commerce_marts.sources.tables import read_facts, read_table


def dashboard_revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and customers, with MoM and YoY growth and year-to-date totals."""
    return _build_page(spark, data_dir, "revenue")


def dashboard_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly revenue, share, rank and growth."""
    return _build_page(spark, data_dir, "categories")


def dashboard_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full cohort triangle with retention rates, filling empty cells with zeros."""
    return _build_page(spark, data_dir, "retention")


def revenue_by_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers over a cube of month, country, segment and channel."""
    return revenue_cube(stage_orders(read_table(spark, data_dir, FACT_ORDERS)))


def category_sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly category sales by customer segment."""
    return categories.category_sales_by_segment(*read_facts(spark, data_dir).values())


def _build_page(spark: SparkSession, data_dir: str, page_name: str) -> DataFrame:
    return read_page(
        create_warehouse_with_models(spark, data_dir, *PAGES[page_name].marts),
        page_name,
    )
