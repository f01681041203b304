"""Enrichment and validation of order items against the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.money import money_difference
from commerce_marts.functions.parsing import parse_number_sql
from commerce_marts.operators.skew import LookupTable

PRICE_TOLERANCE = 0.005


def price_items(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per order item with its catalog category, list price and discount."""
    items = documents.selectExpr(
        "record_id", "posexplode(items) AS (index, item)"
    ).selectExpr(
        "record_id",
        "index + 1 AS item_position",
        "item.product_id",
        f"{parse_number_sql('item.quantity')} AS quantity",
        f"{parse_number_sql('item.unit_price')} AS unit_price",
    )
    return _join_catalog(items, catalog).select(
        "record_id",
        "item_position",
        "product_id",
        F.col("listed_category").alias("category"),
        "quantity",
        "list_price",
        (F.col("quantity") * F.col("list_price")).alias("list_amount"),
        (F.col("quantity") * money_difference("list_price", "unit_price")).alias(
            "discount"
        ),
    )


def catalog_conformance(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report whether each product is listed and sold, and count category and price mismatches."""
    category_mismatch = ~F.col("category").eqNullSafe(F.col("listed_category"))
    price_mismatch = (
        F.abs(money_difference("unit_price", "list_price")) > PRICE_TOLERANCE
    )
    product_stats = (
        _join_catalog(items.filter(F.col("product_id").isNotNull()), catalog)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_rows"),
            F.count_if(category_mismatch).alias("wrong_category_rows"),
            F.count_if(price_mismatch).alias("off_list_rows"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
        )
    )
    is_listed = F.col("price").isNotNull()
    status = F.when(~is_listed, "unknown").when(F.col("item_rows") == 0, "never_sold")
    mismatch_columns = ["wrong_category_rows", "off_list_rows"]
    return (
        product_stats.join(catalog.select("product_id", "price"), "product_id", "full")
        .fillna(0, ["item_rows", *mismatch_columns])
        .select(
            "product_id",
            status.otherwise("listed").alias("status"),
            "item_rows",
            *(F.when(is_listed, F.col(name)).alias(name) for name in mismatch_columns),
            "min_unit_price",
            "max_unit_price",
        )
    )


def _join_catalog(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``listed_category`` and ``list_price``, which are null for an unknown product."""
    products = catalog.selectExpr(
        "product_id", "category AS listed_category", "price AS list_price"
    )
    return LookupTable(products, "product_id").join(items, "left")
