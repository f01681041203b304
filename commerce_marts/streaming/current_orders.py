"""Streaming daily revenue that deduplicates resent orders and retracts corrected versions.

Streaming state tracks the latest version of each order. Versions are written to an append-only
ledger, with weight 1 when they become current and weight -1 when they are superseded. The daily
table is the ledger's running sum. The ledger is read only to process corrections and to recompute
days whose running sum may be inexact, and only the affected month partitions are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commerce_marts.functions.money import is_whole_cents, money_sum
from commerce_marts.functions.months import order_month_number
from commerce_marts.operators.documents import (
    flatten_orders,
    order_dedup_keys,
    with_order_time,
)
from commerce_marts.operators.layout import rebalance_by_date
from commerce_marts.operators.skew import LookupTable
from commerce_marts.schemas import LEDGER_ENTRY_SCHEMA
from commerce_marts.sources.warehouse import Warehouse, collect_distinct_months
from commerce_marts.streaming.batches import start_stream

LIVE_DAILY_REVENUE = "live_daily_revenue"
ORDER_LEDGER = "live_order_ledger"

_VERSION_COLUMNS = [name for name in LEDGER_ENTRY_SCHEMA.names if name != "weight"]


def follow_daily_revenue(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the order ledger and the order count and revenue per day and sales channel."""

    def write_batch(batch_df: DataFrame, change_id: str) -> None:
        with warehouse.change(change_id) as change:
            entries_df = _build_ledger_entries(warehouse, change.scratch(batch_df))
            entries_df = change.append_months(
                ORDER_LEDGER, rebalance_by_date(entries_df)
            )
            change.replace(
                LIVE_DAILY_REVENUE,
                _aggregate_by_day(_build_daily_contributions(warehouse, entries_df)),
            )

    versions_df = _track_latest_versions(feed)
    return start_stream(
        warehouse, LIVE_DAILY_REVENUE, versions_df, write_batch, "update", interval
    )


def read_current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the current version of each order, as counted in the daily table."""
    return _get_active_entries(warehouse.read_months(ORDER_LEDGER, LEDGER_ENTRY_SCHEMA))


def _track_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the order versions that become current in each micro-batch.

    For an order seen in earlier batches, ``months`` lists the order months of all its versions.
    """
    # In a streaming query this is the batch start time, which is stable across replays.
    batch_ts = F.current_timestamp()
    latest = F.max_by(
        F.struct(*_VERSION_COLUMNS, "batch"), F.struct("arrived_at", "record_id")
    )
    months = F.when(
        F.min("batch") != F.max("batch"), F.collect_set(order_month_number())
    )
    return (
        flatten_orders(with_order_time(feed))
        .withColumn("batch", batch_ts)
        .groupBy(*order_dedup_keys())
        .agg(latest.alias("latest"), months.alias("months"))
        .filter(F.col("latest.batch") == batch_ts)
        .select(
            *(F.col("latest")[name].alias(name) for name in _VERSION_COLUMNS), "months"
        )
    )


def _build_ledger_entries(warehouse: Warehouse, versions_df: DataFrame) -> DataFrame:
    """Return ledger entries for new versions and retractions for the versions they supersede."""
    entries_df = versions_df.withColumn("weight", F.lit(1)).to(LEDGER_ENTRY_SCHEMA)
    corrections_df = versions_df.filter(F.col("months").isNotNull())
    months = {
        month
        for (month,) in corrections_df.select(F.explode("months")).distinct().collect()
    }
    if not months:
        return entries_df
    corrected_ids = LookupTable(corrections_df.select("order_id"), "order_id")
    history_df = corrected_ids.join(
        warehouse.read_months(ORDER_LEDGER, LEDGER_ENTRY_SCHEMA, months), "left_semi"
    )
    return entries_df.unionByName(
        _get_active_entries(history_df).withColumn("weight", F.lit(-1))
    )


def _get_active_entries(entries_df: DataFrame) -> DataFrame:
    net_weights_df = entries_df.groupBy(*_VERSION_COLUMNS).agg(
        F.sum("weight").alias("weight")
    )
    return net_weights_df.filter("weight > 0").drop("weight")


def _build_daily_contributions(
    warehouse: Warehouse, entries_df: DataFrame
) -> DataFrame:
    """Return the rows to aggregate into the daily table: usually its stored rows plus new entries.

    A sum that is not in whole cents may have lost small amounts to floating-point rounding. If such
    a day changes, it is recomputed from its active orders so that the result does not depend on
    batch boundaries.
    """
    existing_df = warehouse.read_if_present(LIVE_DAILY_REVENUE)
    if existing_df is None:
        return _to_daily_contributions(entries_df)
    contributions_df = existing_df.unionByName(_to_daily_contributions(entries_df))
    inexact_dates_df = (
        contributions_df.filter(~is_whole_cents("revenue"))
        .select("order_date")
        .distinct()
    )
    affected_dates_df = inexact_dates_df.intersect(
        entries_df.select("order_date").distinct()
    )
    recompute_dates = [order_date for (order_date,) in affected_dates_df.collect()]
    if not recompute_dates:
        return contributions_df
    needs_recompute = F.col("order_date").isin(recompute_dates)
    ledger_df = warehouse.read_months(
        ORDER_LEDGER,
        LEDGER_ENTRY_SCHEMA,
        collect_distinct_months(entries_df.filter(needs_recompute)),
    )
    active_df = _get_active_entries(
        ledger_df.unionByName(entries_df).filter(needs_recompute)
    ).withColumn("weight", F.lit(1))
    return contributions_df.filter(~needs_recompute).unionByName(
        _to_daily_contributions(active_df)
    )


def _to_daily_contributions(entries_df: DataFrame) -> DataFrame:
    """Project entries to the daily schema. ``valued_orders`` separates zero revenue from null."""
    return entries_df.selectExpr(
        "order_date",
        "sales_channel",
        "weight AS orders",
        "if(order_total IS NULL, 0, weight) AS valued_orders",
        "order_total * weight AS revenue",
    )


def _aggregate_by_day(contributions_df: DataFrame) -> DataFrame:
    return (
        contributions_df.groupBy("order_date", "sales_channel")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("valued_orders").alias("valued_orders"),
            F.when(F.sum("valued_orders") > 0, money_sum("revenue")).alias("revenue"),
        )
        .filter("orders > 0")
    )
