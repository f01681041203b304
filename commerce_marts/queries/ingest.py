"""Batch, streaming and notification-driven ingestion of landed JSON files into the fact tables.

Queries that report only standard columns ignore any extra fields added by upstream producers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.functions.months import numeric_month_keys
from commerce_marts.operators.census import CountSpec, aggregate_by_keys
from commerce_marts.plans.field_columns import count_populated_fields
from commerce_marts.plans.full_run import run_full_pipeline
from commerce_marts.plans.loading import (
    ALL_FIELDS_OPTIONS,
    STANDARD_FIELDS_OPTIONS,
    LoadOptions,
    load_order_files,
)
from commerce_marts.queries.workspace import create_warehouse
from commerce_marts.schemas import ARRIVAL_EVENTS, FACT_ITEMS, FACT_ORDERS, ORDER_FILES
from commerce_marts.sources.landing import fetch_from_table, read_landing_table
from commerce_marts.sources.tables import stream_table
from commerce_marts.sources.warehouse import Warehouse
from commerce_marts.streaming.ingest import load_notified_files, load_arriving_files


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into both fact tables and return each file's load status."""
    files_df = read_landing_table(spark, data_dir)
    return load_order_files(
        create_warehouse(spark), files_df, None, STANDARD_FIELDS_OPTIONS
    ).drop("uploaded_at")


def ingest_files_to_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files and return the stored order facts."""
    return _load_into_new_warehouse(spark, data_dir).facts(FACT_ORDERS)


def ingest_files_to_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files and return the stored item facts."""
    return _load_into_new_warehouse(spark, data_dir).facts(FACT_ITEMS)


def ingest_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files with schema evolution and count the populated values in each stored column."""
    return count_populated_fields(
        _load_into_new_warehouse(spark, data_dir, ALL_FIELDS_OPTIONS)
    )


def ingest_on_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file once on its arrival notification, then aggregate the stored facts by month."""
    warehouse = create_warehouse(spark)
    events_df = stream_table(spark, data_dir, ARRIVAL_EVENTS)
    fetch_files = fetch_from_table(read_landing_table(spark, data_dir))
    load_notified_files(
        warehouse, events_df, fetch_files, STANDARD_FIELDS_OPTIONS
    ).awaitTermination()
    return aggregate_by_keys(
        numeric_month_keys(),
        CountSpec(warehouse.facts(FACT_ORDERS), "order_rows", revenue="order_total"),
        CountSpec(warehouse.facts(FACT_ITEMS), "item_rows", item_revenue="line_total"),
    )


def stream_files_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files as a stream, then aggregate the stored facts by day."""
    warehouse = create_warehouse(spark)
    files_df = stream_table(spark, data_dir, ORDER_FILES)
    load_arriving_files(warehouse, files_df, STANDARD_FIELDS_OPTIONS).awaitTermination()
    return aggregate_by_keys(
        ["order_date"],
        CountSpec(warehouse.facts(FACT_ORDERS), "order_rows", revenue="order_total"),
        CountSpec(warehouse.facts(FACT_ITEMS), "item_rows", units_sold="quantity"),
    )


def raw_files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the landed files and return one row of KPIs per month."""
    files_df = read_landing_table(spark, data_dir)
    return run_full_pipeline(
        create_warehouse(spark, in_catalog=True),
        files_df,
        None,
        STANDARD_FIELDS_OPTIONS,
    )


def _load_into_new_warehouse(
    spark: SparkSession, data_dir: str, options: LoadOptions = STANDARD_FIELDS_OPTIONS
) -> Warehouse:
    warehouse = create_warehouse(spark)
    load_order_files(warehouse, read_landing_table(spark, data_dir), options=options)
    return warehouse
