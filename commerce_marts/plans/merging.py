"""Upserts of the document feed into the fact tables, so corrections replace the original rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.operators.census import union_with_label
from commerce_marts.operators.documents import (
    REQUIRED_FIELDS,
    build_fact_rows,
    get_latest_documents,
    with_order_time,
)
from commerce_marts.operators.layout import rebalance_by_date, exclude_keys_for_rewrite
from commerce_marts.operators.order_lookup import OrderLookup
from commerce_marts.operators.skew import LookupTable
from commerce_marts.plans.refresh import mark_months_for_refresh
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS, FACT_TABLES, MONTH_KEYS
from commerce_marts.session import run_concurrently
from commerce_marts.sources.warehouse import Change, Warehouse

# Feed records that cannot be merged because they have no order id, stored unmodified.
UNIDENTIFIED_ORDERS = "unidentified_orders"

_ORDER_MONTH_KEY = ("order_id", *MONTH_KEYS)


def merge_feed(
    warehouse: Warehouse, feed: DataFrame, tables: Sequence[str] = FACT_TABLES
) -> None:
    """Upsert each order in the feed, replacing all its rows with those of its latest valid document.

    Only month partitions with superseded rows are rewritten; insert-only partitions get new files
    appended. All tables are committed together, and the merge is idempotent.
    """
    documents = with_order_time(
        _prune_feed_columns(tables, feed).filter("order_id IS NOT NULL")
    )
    null_id_records = feed.filter("order_id IS NULL")
    with warehouse.change(rewrites=tables) as change:
        incoming = OrderLookup(get_latest_documents(documents), change.scratch)
        superseded_keys = _find_superseded_keys(change, tables, incoming)
        jobs = [
            partial(_merge_table, change, table, superseded_keys[table], incoming)
            for table in tables
        ]
        jobs.append(
            partial(
                change.append_unseen, UNIDENTIFIED_ORDERS, null_id_records, "record_id"
            )
        )
        run_concurrently(warehouse.spark, jobs)
        mark_months_for_refresh(change)


def read_with_merge_actions(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a fact table with each row's ``action`` in the last merge: replaced, inserted or kept."""
    actions = LookupTable(warehouse.read(_actions_table_name(table)), "order_id")
    return actions.join(warehouse.facts(table), "left").fillna("kept", ["action"])


def _prune_feed_columns(tables: Sequence[str], feed: DataFrame) -> DataFrame:
    """Drop the feed columns that none of ``tables`` needs, to reduce shuffle size."""
    if FACT_ORDERS not in tables:
        return feed.select("record_id", "arrived_at", *REQUIRED_FIELDS, "items")
    return feed if FACT_ITEMS in tables else feed.drop("items")


def _find_superseded_keys(
    change: Change, tables: Sequence[str], incoming: LookupTable
) -> dict[str, DataFrame]:
    """Find the incoming order ids already in each table, with their months, in a single join."""
    existing_keys = {
        table: change.warehouse.facts(table).select(*_ORDER_MONTH_KEY)
        for table in tables
    }
    matched_keys = change.scratch(
        incoming.join(
            union_with_label("table_name", existing_keys), "left_semi"
        ).distinct()
    )
    return {
        table: matched_keys.filter(F.col("table_name") == table).select(
            *_ORDER_MONTH_KEY
        )
        for table in tables
    }


def _merge_table(
    change: Change, table: str, outdated: DataFrame, incoming: OrderLookup
) -> None:
    warehouse = change.warehouse
    latest_documents = incoming.orders
    replaced_keys = outdated.withColumn("action", F.lit("replaced"))
    replaced = OrderLookup(replaced_keys, change.scratch, "action")

    def rewrite_partitions() -> None:
        unchanged_rows = exclude_keys_for_rewrite(
            warehouse.facts(table, replaced.months, all_columns=True), replaced
        )
        merged = rebalance_by_date(
            build_fact_rows(latest_documents, table)
        ).unionByName(unchanged_rows, allowMissingColumns=True)
        change.replace_months(table, merged, replaced.months)

    def record_actions() -> None:
        # Deduplicate first: an id has one row per month it was in, which would fan out the join.
        deduplicated = LookupTable(
            replaced.table.distinct(), "order_id", replaced.size_in_bytes
        )
        actions = deduplicated.join(incoming.table, "left").fillna(
            "inserted", ["action"]
        )
        change.replace(_actions_table_name(table), actions)

    run_concurrently(warehouse.spark, [rewrite_partitions, record_actions])


def _actions_table_name(table: str) -> str:
    return f"{table}_last_merge"
