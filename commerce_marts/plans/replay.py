"""Replay of quarantined documents, using fallback rules to recover their order timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.money import money_sum
from commerce_marts.functions.months import order_yyyymm
from commerce_marts.functions.parsing import parse_number_sql
from commerce_marts.operators.documents import (
    explode_items,
    build_fact_rows,
    with_order_time,
    with_recovered_time,
)
from commerce_marts.operators.layout import rebalance_by_date
from commerce_marts.plans.loading import QUARANTINE, write_facts
from commerce_marts.schemas import FACT_TABLES
from commerce_marts.session import run_concurrently
from commerce_marts.sources.warehouse import Warehouse

# Replay log: one row per replayed record, summarizing the data loaded from it.
REPLAYED_ORDERS = "replayed_orders"
SLASH_DATE_FORMATS = (
    "yyyy/MM/dd",
    "yyyy/MM/dd HH:mm:ss",
    "MM/dd/yyyy",
    "MM/dd/yyyy HH:mm:ss",
)


def replay_quarantine(
    warehouse: Warehouse, time_formats: Sequence[str] = SLASH_DATE_FORMATS
) -> None:
    """Load quarantined documents with a recoverable timestamp and leave the rest unchanged.

    The facts, the quarantine table and the replay log are committed together. A record in the
    replay log is never loaded again, even if its feed is quarantined again.
    """
    with warehouse.change(rewrites=[QUARANTINE]) as change:
        quarantined_df = warehouse.read(QUARANTINE)
        if warehouse.has_table(REPLAYED_ORDERS):
            quarantined_df = quarantined_df.join(
                warehouse.read(REPLAYED_ORDERS), "record_id", "left_anti"
            )
        attempted_df = change.scratch(with_recovered_time(quarantined_df, time_formats))
        recovered_df = with_order_time(
            attempted_df.withColumn("order_timestamp", F.col("recovered_time"))
        )
        facts = {
            table: rebalance_by_date(build_fact_rows(recovered_df, table))
            for table in FACT_TABLES
        }
        unrecovered_df = attempted_df.filter("recovered_by IS NULL").select(
            *quarantined_df.columns
        )
        writes = [
            partial(write_facts, change, facts),
            partial(
                change.append,
                REPLAYED_ORDERS,
                _summarize_replayed_records(recovered_df),
            ),
            partial(change.replace, QUARANTINE, unrecovered_df),
        ]
        run_concurrently(warehouse.spark, writes)


def build_replay_report(warehouse: Warehouse) -> DataFrame:
    """Return a summary of each replayed record, plus the records still in quarantine."""
    quarantined_df = warehouse.read(QUARANTINE).selectExpr(
        "record_id", "order_id", "0L AS item_rows"
    )
    return warehouse.read(REPLAYED_ORDERS).unionByName(
        quarantined_df, allowMissingColumns=True
    )


def _summarize_replayed_records(recovered_df: DataFrame) -> DataFrame:
    order_total = F.expr(parse_number_sql("order_total")).alias("order_total")
    return (
        explode_items(recovered_df, carry=["record_id", "recovered_by", "order_total"])
        .groupBy(
            "record_id",
            "order_id",
            "recovered_by",
            "order_timestamp",
            order_yyyymm(),
            order_total,
        )
        .agg(
            F.count("*").alias("item_rows"),
            money_sum("line_total").alias("item_revenue"),
        )
    )
