"""CLI commands that operate on a warehouse. A returned DataFrame is displayed to the user."""

from __future__ import annotations

from pyspark.sql import DataFrame

from commerce_marts.functions.months import SECONDS_PER_DAY, month_number
from commerce_marts.operators.documents import normalize_order_timestamps
from commerce_marts.operators.nesting import lookup_order, nest_orders
from commerce_marts.plans import exports, loading, models, upkeep, views
from commerce_marts.plans.corrections import apply_corrections
from commerce_marts.plans.full_run import run_full_pipeline
from commerce_marts.plans.loading import LoadOptions
from commerce_marts.plans.merging import merge_feed
from commerce_marts.plans.pages import read_page
from commerce_marts.plans.quality import check_models
from commerce_marts.plans.refresh import rebuild_models, refresh_marts
from commerce_marts.plans.replay import (
    SLASH_DATE_FORMATS,
    replay_quarantine,
    build_replay_report,
)
from commerce_marts.schemas import ARRIVAL_EVENTS, FACT_ITEMS, FACT_ORDERS, RAW_ORDERS
from commerce_marts.sources.landing import (
    fetch_from_folder,
    read_landing_folder,
    stream_landing_folder,
)
from commerce_marts.sources.tables import read_table, stream_table
from commerce_marts.sources.warehouse import Warehouse
from commerce_marts.streaming import current_orders, ingest, retention, sales

LIVE_TABLES = {
    sales.LIVE_REVENUE: sales.follow_monthly_revenue,
    sales.LIVE_CATEGORIES: sales.follow_category_sales,
    retention.LIVE_COHORTS: retention.follow_cohort_retention,
    retention.LIVE_CHURN: retention.follow_monthly_churn,
    current_orders.LIVE_DAILY_REVENUE: current_orders.follow_daily_revenue,
}


def run(
    warehouse: Warehouse, landing: str, load_id: str | None, how: LoadOptions
) -> DataFrame:
    """Load a folder of order files, rebuild and validate the models, and show the key metrics."""
    files = read_landing_folder(warehouse.spark, landing)
    return run_full_pipeline(warehouse, files, load_id, how).orderBy("order_yyyymm")


def load(
    warehouse: Warehouse, landing: str, load_id: str | None, how: LoadOptions
) -> DataFrame:
    """Append all order files in a folder to the fact tables and show each file's load status."""
    files = read_landing_folder(warehouse.spark, landing)
    load_results = loading.load_order_files(warehouse, files, load_id, how)
    return load_results.orderBy("status", "object_key")


def watch(
    warehouse: Warehouse, landing: str, how: LoadOptions, interval: str | None
) -> None:
    """Incrementally load the files in a folder that this command has not yet processed."""
    files = stream_landing_folder(warehouse.spark, landing)
    ingest.load_arriving_files(warehouse, files, how, interval).awaitTermination()


def listen(
    warehouse: Warehouse,
    landing: str,
    data_dir: str,
    how: LoadOptions,
    interval: str | None,
) -> None:
    """Load each landing file referenced by the arrival events table exactly once."""
    events = stream_table(warehouse.spark, data_dir, ARRIVAL_EVENTS)
    fetch = fetch_from_folder(warehouse.spark, landing)
    ingest.load_notified_files(
        warehouse, events, fetch, how, interval
    ).awaitTermination()


def append(
    warehouse: Warehouse,
    data_dir: str,
    load_id: str | None,
    refresh: bool,
    formats: list[str],
) -> None:
    """Append the document feed to the fact tables without deduplicating."""
    loading.append_feed(
        warehouse, _read_raw_orders(warehouse, data_dir, formats), load_id=load_id
    )
    if refresh:
        refresh_marts(warehouse)


def import_facts(warehouse: Warehouse, source: str, load_id: str | None) -> None:
    """Append month-partitioned fact tables from another loader, normalizing their column types."""
    loading.import_facts(warehouse, Warehouse(warehouse.spark, source), load_id)


def merge(warehouse: Warehouse, data_dir: str, formats: list[str]) -> None:
    """Upsert the document feed into the fact tables, using the latest document for each order."""
    merge_feed(warehouse, _read_raw_orders(warehouse, data_dir, formats))


def correct(warehouse: Warehouse, data_dir: str, formats: list[str]) -> None:
    """Remove duplicate loads, upsert the document feed, and restate the marts."""
    apply_corrections(warehouse, _read_raw_orders(warehouse, data_dir, formats))


def quarantine(warehouse: Warehouse, data_dir: str, formats: list[str]) -> DataFrame:
    """Quarantine the feed records that loading rejects and count the feed's issues by type."""
    issues = loading.quarantine_feed(
        warehouse, _read_raw_orders(warehouse, data_dir, formats)
    )
    return issues.groupBy("problem").count().orderBy("problem")


def replay(warehouse: Warehouse, formats: list[str]) -> DataFrame:
    """Load quarantined records with a recoverable timestamp and count them by recovery method."""
    replay_quarantine(warehouse, formats or SLASH_DATE_FORMATS)
    return (
        build_replay_report(warehouse)
        .groupBy("recovered_by")
        .count()
        .orderBy("recovered_by")
    )


def follow(
    warehouse: Warehouse,
    table: str,
    data_dir: str,
    interval: str | None,
    formats: list[str],
) -> None:
    """Update a live table by streaming the document feed."""
    feed = normalize_order_timestamps(
        stream_table(warehouse.spark, data_dir, RAW_ORDERS), formats
    )
    LIVE_TABLES[table](warehouse, feed, interval).awaitTermination()


def refresh(warehouse: Warehouse) -> None:
    """Refresh the marts with all fact table changes since their last update."""
    refresh_marts(warehouse)


def build(warehouse: Warehouse, select: list[str]) -> DataFrame:
    """Rebuild the staging models and marts, and show their row counts and control totals."""
    rebuild_models(warehouse, select)
    return models.build_model_report(warehouse, select)


def check(warehouse: Warehouse, select: list[str]) -> DataFrame:
    """Run data quality checks on the stored models and fail if any check fails."""
    return check_models(warehouse, select, enforce=True)


def publish(warehouse: Warehouse) -> DataFrame:
    """Register the fact tables in the catalog and create the views over them."""
    return views.build_view_report(_publish_views(warehouse))


def repair(warehouse: Warehouse) -> None:
    """Remove duplicate loads from both fact tables."""
    upkeep.repair_reloads(warehouse)


def compact(warehouse: Warehouse) -> None:
    """Compact small files in the fact tables and the load log, and normalize partition names."""
    upkeep.compact_facts(warehouse)
    upkeep.compact_load_log(warehouse)


def recover(warehouse: Warehouse) -> None:
    """Complete the pending commit of an interrupted job."""
    warehouse.recover()


def list_expired(warehouse: Warehouse, days: float) -> DataFrame:
    """List folders of superseded data that are past the retention period, for manual deletion."""
    expired = warehouse.journal.retired_folders(days * SECONDS_PER_DAY)
    rows = [
        (warehouse.folder.path(path), *warehouse.folder.footprint(path))
        for path in expired
    ]
    return warehouse.spark.createDataFrame(
        rows, "folder string, files bigint, bytes bigint"
    )


def export_reports(warehouse: Warehouse, target: str) -> None:
    """Write the six published reports as CSV files."""
    reports = exports.build_reports(
        _publish_views(warehouse), warehouse.facts(FACT_ITEMS)
    )
    exports.export_reports(Warehouse(warehouse.spark, target), reports)


def export_orders(warehouse: Warehouse, target: str) -> None:
    """Write the stored orders as monthly JSON files that can be reloaded."""
    documents = nest_orders(*warehouse.all_facts().values())
    exports.export_orders(Warehouse(warehouse.spark, target), documents)


def show_page(warehouse: Warehouse, page: str) -> DataFrame:
    """Show the metrics for a dashboard page, read from the stored marts."""
    metrics = read_page(warehouse, page)
    return metrics.orderBy(*metrics.columns)


def show_order(warehouse: Warehouse, order_id: str) -> DataFrame:
    """Show all order rows and line items for an order ID."""
    return lookup_order(*warehouse.all_facts().values(), order_id)


def show_month(warehouse: Warehouse, year: int, month: int) -> DataFrame:
    """Show the orders for one month, reading only that month's partitions."""
    return warehouse.facts(FACT_ORDERS, {month_number(year, month)})


def _read_raw_orders(
    warehouse: Warehouse, data_dir: str, formats: list[str]
) -> DataFrame:
    return normalize_order_timestamps(
        read_table(warehouse.spark, data_dir, RAW_ORDERS), formats
    )


def _publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    database = warehouse.database or warehouse.spark.catalog.currentDatabase()
    upkeep.register_facts(warehouse, database)
    return views.publish_views(warehouse.spark, database)
