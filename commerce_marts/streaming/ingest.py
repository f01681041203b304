"""Streaming ingestion of order files from the landing zone or from bucket notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from commerce_marts.operators.arrivals import parse_file_notifications
from commerce_marts.operators.skew import spread
from commerce_marts.plans.loading import (
    ALL_FIELDS_OPTIONS,
    LoadOptions,
    append_order_files,
    filter_unloaded_keys,
)
from commerce_marts.session import cached
from commerce_marts.sources.landing import FetchFiles
from commerce_marts.sources.warehouse import Warehouse
from commerce_marts.streaming.batches import start_stream


def load_arriving_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    options: LoadOptions = ALL_FIELDS_OPTIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each file in a stream into both fact tables exactly once.

    Each micro-batch is one load, so the load log records its written rows and rejected files.
    """

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        append_order_files(warehouse, spread(batch_df, "object_key"), load_id, options)

    return start_stream(
        warehouse, "arriving_files", files_df, load_batch, interval=interval
    )


def load_notified_files(
    warehouse: Warehouse,
    events_df: DataFrame,
    fetch_files: FetchFiles,
    options: LoadOptions = ALL_FIELDS_OPTIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each file referenced by a notification stream once, ignoring duplicate notifications.

    Keys are deduplicated against the load log rather than streaming state, so a file that was
    missing or malformed on its first notification is retried on a later one.
    """

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df.distinct()) as notified_df, cached(
            filter_unloaded_keys(warehouse, notified_df)
        ) as unloaded_df:
            append_order_files(warehouse, fetch_files(unloaded_df), load_id, options)

    keys_df = parse_file_notifications(events_df).select("object_key")
    return start_stream(
        warehouse, "announced_files", keys_df, load_batch, interval=interval
    )
