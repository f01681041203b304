"""Fact table maintenance jobs. Each runs in its own scratch warehouse and reports the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.money import money_sum
from commerce_marts.functions.months import (
    month_number,
    order_month_number,
    order_yyyymm,
    numeric_month_keys,
)
from commerce_marts.operators.census import (
    CountSpec,
    union_with_label,
    aggregate_by_keys,
)
from commerce_marts.plans import replay, upkeep
from commerce_marts.plans.loading import append_facts, append_feed, quarantine_feed
from commerce_marts.plans.merging import merge_feed, read_with_merge_actions
from commerce_marts.queries.workspace import (
    create_warehouse,
    create_warehouse_with_facts,
)
from commerce_marts.schemas import (
    AMOUNT_COLUMN,
    FACT_ITEMS,
    FACT_ORDERS,
    FACT_TABLES,
    MONTH_KEYS,
    RAW_ORDERS,
)
from commerce_marts.session import materialize
from commerce_marts.sources.tables import read_facts, read_table
from commerce_marts.sources.warehouse import Warehouse


def register_fact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by month, register the tables and list their partitions."""
    warehouse = create_warehouse_with_facts(spark, data_dir)
    database = spark.catalog.currentDatabase()
    upkeep.register_facts(warehouse, database)
    # Materialize now, because a later run may register these tables at different locations.
    return materialize(upkeep.list_partitions(warehouse, database), "partitions")


def read_month_partition(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 4
) -> DataFrame:
    """Read only one month's order partitions, regardless of how their values are formatted."""
    warehouse = create_warehouse_with_facts(spark, data_dir, (FACT_ORDERS,))
    return warehouse.facts(FACT_ORDERS, {month_number(year, month)}).select(
        "order_id",
        "order_timestamp",
        "customer_customer_id",
        "order_total",
        "order_month",
        order_yyyymm(),
    )


def append_feed_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to both fact tables and report existing and added row counts per month."""
    warehouse = create_warehouse_with_facts(spark, data_dir)
    # These act as snapshots: a DataFrame keeps its file listing, and an append only adds files.
    orders_before, items_before = map(warehouse.facts, FACT_TABLES)
    append_feed(warehouse, read_table(spark, data_dir, RAW_ORDERS))
    return aggregate_by_keys(
        numeric_month_keys(),
        CountSpec(orders_before, "order_rows_before"),
        CountSpec(items_before, "item_rows_before"),
        CountSpec(
            warehouse.facts(FACT_ORDERS), "order_rows", revenue_after="order_total"
        ),
        CountSpec(warehouse.facts(FACT_ITEMS), "item_rows"),
    ).selectExpr(
        *MONTH_KEYS,
        "order_rows_before",
        "order_rows - order_rows_before AS order_rows_added",
        "item_rows_before",
        "item_rows - item_rows_before AS item_rows_added",
        "revenue_after",
    )


def replay_quarantined_orders(
    spark: SparkSession,
    data_dir: str,
    timestamp_formats: Sequence[str] = replay.SLASH_DATE_FORMATS,
) -> DataFrame:
    """Quarantine rejected feed records, replay those whose timestamps parse and report on each."""
    warehouse = create_warehouse(spark)
    quarantine_feed(warehouse, read_table(spark, data_dir, RAW_ORDERS))
    replay.replay_quarantine(warehouse, timestamp_formats)
    return replay.build_replay_report(warehouse)


def upsert_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the order facts and return every row with its merge action."""
    return _upsert_and_read(spark, data_dir, FACT_ORDERS).select(
        "order_id",
        "order_timestamp",
        "customer_customer_id",
        "payment_status",
        "order_total",
        order_yyyymm(),
        "action",
    )


def upsert_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the item facts and aggregate the result by month and category."""
    return (
        _upsert_and_read(spark, data_dir, FACT_ITEMS)
        .groupBy(*numeric_month_keys(), "category")
        .agg(
            F.count("*").alias("item_rows"),
            F.count_if(F.col("action") != "kept").alias("feed_rows"),
            F.sum("quantity").alias("units_sold"),
            money_sum("line_total").alias("category_revenue"),
        )
    )


def repair_double_loaded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate loads from both fact tables and report monthly counts before and after."""
    orders, items = read_facts(spark, data_dir).values()
    warehouse = create_warehouse_with_facts(spark, data_dir)
    upkeep.repair_reloads(warehouse)
    return aggregate_by_keys(
        [order_yyyymm()],
        CountSpec(orders, "order_rows_before"),
        CountSpec(
            warehouse.facts(FACT_ORDERS),
            "order_rows_after",
            revenue_after="order_total",
        ),
        CountSpec(items, "item_rows_before"),
        CountSpec(
            warehouse.facts(FACT_ITEMS),
            "item_rows_after",
            item_revenue_after="line_total",
        ),
    )


def compact_loaded_facts(
    spark: SparkSession, facts: Mapping[str, DataFrame]
) -> DataFrame:
    """Write one file per Spark partition and month, compact, and report per table partition."""
    warehouse = create_warehouse(spark)
    append_facts(warehouse, facts)
    file_counts_before = materialize(
        _count_files(warehouse, "files_before"), "files-before"
    )
    upkeep.compact_facts(warehouse)
    amounts_by_table = {
        table: warehouse.facts(table).selectExpr(
            *MONTH_KEYS, "order_id", f"{amount_col} AS amount"
        )
        for table, amount_col in AMOUNT_COLUMN.items()
    }
    return (
        union_with_label("table_name", amounts_by_table)
        .groupBy("table_name", *MONTH_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("distinct_orders"),
            money_sum("amount").alias("amount"),
        )
        .withColumn("month", order_month_number())
        .join(file_counts_before, ["table_name", "month"])
        .join(_count_files(warehouse, "files_after"), ["table_name", "month"])
        .drop("month")
    )


def _upsert_and_read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = create_warehouse_with_facts(spark, data_dir, (table,))
    merge_feed(warehouse, read_table(spark, data_dir, RAW_ORDERS), [table])
    return read_with_merge_actions(warehouse, table)


def _count_files(warehouse: Warehouse, alias: str) -> DataFrame:
    return upkeep.count_files_by_month(warehouse).select(
        "table_name", "month", F.col("files").alias(alias)
    )
