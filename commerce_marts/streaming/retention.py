"""Cohort retention and churn tables updated incrementally from the document feed.

Streaming state holds each customer's active months. A micro-batch emits only customers with a new
active month, and their deltas are applied to the stored table, so the cost of a batch does not
grow with the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commerce_marts.operators import retention
from commerce_marts.operators.documents import flatten_orders, with_order_time
from commerce_marts.sources.warehouse import Warehouse
from commerce_marts.streaming.batches import deduplicate_stream, start_stream

LIVE_COHORTS = "live_cohort_retention"
LIVE_CHURN = "live_monthly_churn"


def follow_cohort_retention(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain cohort retention, reassigning a customer's cohort when an earlier order arrives."""
    return _start_customer_history_stream(
        warehouse, LIVE_COHORTS, feed, retention.updated_cohorts, interval
    )


def follow_monthly_churn(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain active, retained and churned customers, restating closed months for late orders."""

    def update_churn(existing_df: DataFrame | None, changes_df: DataFrame) -> DataFrame:
        return retention.forward_churn(
            retention.update_monthly_activity(existing_df, changes_df)
        )

    return _start_customer_history_stream(
        warehouse, LIVE_CHURN, feed, update_churn, interval
    )


def _start_customer_history_stream(
    warehouse: Warehouse,
    table: str,
    feed: DataFrame,
    update_fn: Callable[[DataFrame | None, DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    def write_batch(changes_df: DataFrame, change_id: str) -> None:
        with warehouse.change(change_id) as change:
            updated_df = update_fn(warehouse.read_if_present(table), changes_df)
            change.replace(table, updated_df.repartition(1))

    return start_stream(
        warehouse, table, _get_changed_histories(feed), write_batch, "update", interval
    )


def _get_changed_histories(feed: DataFrame) -> DataFrame:
    """Return customers with a new active month and their months ``before`` and ``after`` the batch."""
    # In a streaming query this is the batch start time, which is stable across replays.
    batch_ts = F.current_timestamp()
    orders_df = retention.select_customer_orders(flatten_orders(with_order_time(feed)))
    histories_df = (
        deduplicate_stream(orders_df.select("customer_id", "month"))
        .withColumn("batch", batch_ts)
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("month", "batch")).alias("seen"))
    )
    previous_entries = F.filter("seen", lambda entry: entry["batch"] != batch_ts)
    return histories_df.select(
        "customer_id",
        previous_entries["month"].alias("before"),
        F.col("seen.month").alias("after"),
    )
