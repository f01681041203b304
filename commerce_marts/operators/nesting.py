"""Reconstruction of complete orders from the two fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.columns import hash_prefixed_keys
from commerce_marts.functions.money import (
    CENT_FRACTION_TYPE,
    cent_fraction_sql,
    round_to_cents_sql,
)
from commerce_marts.functions.months import format_utc_timestamp
from commerce_marts.operators.skew import LookupTable
from commerce_marts.schemas import CUSTOMER_SCHEMA, ITEM_SCHEMA, PAYMENT_SCHEMA

# Skew threshold: an id with more line items than this is aggregated only if it produces a document.
CROWDED_LINES = 10_000


def nest_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build one nested document per order, recomputing its total from its items.

    Duplicate order ids are dropped because their line items cannot be attributed to one order. The
    tables are unioned and aggregated by id, which takes one shuffle and no join.
    """
    header = F.struct(
        "order_timestamp",
        _struct_from_prefix("customer", CUSTOMER_SCHEMA.names),
        "sales_channel",
        _struct_from_prefix("payment", PAYMENT_SCHEMA.names),
        "currency",
    )
    lines = _filter_nestable_items(orders, items).select(
        "order_id", F.struct(*ITEM_SCHEMA.names).alias("line")
    )
    return (
        orders.select("order_id", header.alias("header"))
        .unionByName(lines, allowMissingColumns=True)
        .filter("order_id IS NOT NULL")
        .groupBy(*hash_prefixed_keys("order_id"))
        .agg(
            F.count("header").alias("order_rows"),
            F.first("header", ignorenulls=True).alias("header"),
            F.sort_array(F.collect_list("line")).alias("items"),
            F.expr("zeroifnull(sum(line.quantity * line.unit_price))").alias("amount"),
        )
        .filter("order_rows = 1")
        .select(
            "order_id",
            format_utc_timestamp("header.order_timestamp").alias("order_timestamp"),
            "header.customer",
            "header.sales_channel",
            "header.payment",
            "items",
            F.expr(
                round_to_cents_sql("amount", _sub_cent_remainder_sql("items"))
            ).alias("order_total"),
            "header.currency",
        )
    )


def lookup_order(
    orders: DataFrame, items: DataFrame, order_id: str | None
) -> DataFrame:
    """Return all order rows and line items for one order id.

    All months are scanned, since the date embedded in an id may differ from the order date. The id
    filter is pushed down to both scans, so Parquet statistics can prune row groups.
    """
    matches_id = F.col("order_id") == F.lit(order_id)
    headers = orders.filter(matches_id).selectExpr(
        "'order' AS row_kind",
        "order_id",
        "order_timestamp",
        "customer_customer_id",
        "payment_status",
        "string(NULL) AS product_id",
        "double(NULL) AS quantity",
        "order_total AS amount",
    )
    lines = items.filter(matches_id).selectExpr(
        "'item' AS row_kind",
        "order_id",
        "order_timestamp",
        "product_id",
        "quantity",
        "line_total AS amount",
    )
    return headers.unionByName(lines, allowMissingColumns=True)


def _struct_from_prefix(prefix: str, fields: list[str]) -> Column:
    return F.struct(
        *(F.col(f"{prefix}_{field}").alias(field) for field in fields)
    ).alias(prefix)


def _filter_nestable_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Drop all-null line items and the items of skewed ids that will not produce a document.

    Otherwise, all items of a placeholder id shared by many orders would be collected in one task,
    only to be discarded.
    """

    def materialize_ids(df: DataFrame) -> LookupTable:
        return LookupTable.stored(df.select("order_id"), "order_id", "crowded-ids")

    lines = items.dropna(how="all", subset=ITEM_SCHEMA.names)
    item_counts = items.filter("order_id IS NOT NULL").groupBy("order_id").count()
    skewed_ids = materialize_ids(item_counts.filter(F.col("count") > CROWDED_LINES))
    if not skewed_ids.size_in_bytes:
        return lines
    nestable_ids = (
        skewed_ids.join(orders, "left_semi")
        .groupBy("order_id")
        .count()
        .filter("count = 1")
    )
    excluded_ids = materialize_ids(
        skewed_ids.table.join(nestable_ids, "order_id", "left_anti")
    )
    return excluded_ids.join(lines, "left_anti")


def _sub_cent_remainder_sql(items: str) -> str:
    """Build SQL for the sub-cent part of the decimal sum of quantity times price, ignoring nulls."""
    priced_items = (
        f"filter({items}, item -> item.quantity * item.unit_price IS NOT NULL)"
    )
    remainder = f"(total + {cent_fraction_sql('item.quantity', 'item.unit_price')}) % 1"
    merge_lambda = f"(total, item) -> CAST({remainder} AS {CENT_FRACTION_TYPE})"
    return f"aggregate({priced_items}, CAST(0 AS {CENT_FRACTION_TYPE}), {merge_lambda})"
