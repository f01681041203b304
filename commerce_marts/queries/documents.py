"""Conversions between nested order documents and flat rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.operators.documents import (
    explode_items,
    flatten_orders,
    get_latest_documents,
    with_order_time,
)
from commerce_marts.operators.nesting import lookup_order, nest_orders
from commerce_marts.operators.products import price_items
from commerce_marts.plans.loading import quarantine_feed
from commerce_marts.queries.workspace import create_warehouse
from commerce_marts.schemas import (
    FACT_ORDERS,
    MONTH_KEYS,
    PRODUCT_CATALOG,
    RAW_ORDERS,
    TABLE_SCHEMAS,
)
from commerce_marts.sources.tables import read_facts, read_table


def normalize_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC order timestamp, date and month of each feed record with a parseable time."""
    columns = ("record_id", "order_timestamp", "order_date", *MONTH_KEYS)
    return _read_valid_feed(spark, data_dir).select(*columns)


def flatten_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid feed record into one typed row."""
    orders_df = flatten_orders(_read_valid_feed(spark, data_dir))
    return orders_df.select("record_id", *TABLE_SCHEMAS[FACT_ORDERS].names)


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid feed record into one typed row per item, with its line total."""
    return explode_items(_read_valid_feed(spark, data_dir), carry=["record_id"])


def dedup_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid document for each order, with the number of copies received."""
    summaries_df = (
        _read_valid_feed(spark, data_dir)
        .withColumn("item_count", F.zeroifnull(F.array_size("items")))
        .transform(flatten_orders)
        .select(
            "record_id",
            "arrived_at",
            "order_id",
            "order_timestamp",
            "payment_status",
            "order_total",
            "item_count",
        )
    )
    return get_latest_documents(summaries_df).drop("arrived_at")


def quarantine_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all validation issues in the feed and quarantine the records a load would drop."""
    return quarantine_feed(
        create_warehouse(spark), read_table(spark, data_dir, RAW_ORDERS)
    )


def price_items_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ordered item with its catalog category, list price and discount."""
    raw_orders_df = read_table(spark, data_dir, RAW_ORDERS)
    return price_items(raw_orders_df, read_table(spark, data_dir, PRODUCT_CATALOG))


def nest_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild nested documents from the two fact tables, recomputing totals from the items."""
    return nest_orders(*read_facts(spark, data_dir).values())


def lookup_order_by_id(
    spark: SparkSession, data_dir: str, order_id: str | None = None
) -> DataFrame:
    """Return all order rows and line items for ``order_id``, which defaults to the maximum id."""
    orders_df, items_df = read_facts(spark, data_dir).values()
    if order_id is None:
        order_id = orders_df.agg(F.max("order_id")).first()[0]
    return lookup_order(orders_df, items_df, order_id)


def _read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_order_time(read_table(spark, data_dir, RAW_ORDERS))
