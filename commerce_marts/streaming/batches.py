"""Shared streaming helpers for exactly-once delivery of micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from commerce_marts.session import JOB_SETTINGS, is_local_mode, session_settings
from commerce_marts.sources.warehouse import Warehouse

CHECKPOINTS_DIR = "_checkpoints"

# Orders can arrive arbitrarily late, so state is never evicted and must be on disk, not the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The row count is only used for a metric, and tracking it would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` with each micro-batch and its warehouse change id.

    A batch replayed after a restart gets the same id, so it is never applied twice. With a trigger
    ``interval`` such as ``"1 minute"`` the query keeps running; without one it processes all
    available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint cannot reuse old change ids.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        change_id = f"{name}-{query_id}-{batch_id}"
        if not warehouse.has_applied(change_id):
            apply_batch(batch_df, change_id)
        elif output_mode != "append":
            # Aggregation state is only updated when the batch output is consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(
        stream_df.sparkSession, _stream_settings(stream_df.sparkSession)
    ):
        return writer.start(
            checkpointLocation=warehouse.folder.path(f"{CHECKPOINTS_DIR}/{name}")
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first batch that contains it.

    Streaming deduplication has no partial aggregation and would shuffle all copies of a hot key to
    one task, so each task deduplicates locally first.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = {**JOB_SETTINGS, **STATE_STORE_SETTINGS}
    if is_local_mode(spark):
        # Spark never coalesces a stream's shuffle partitions, and each opens its own state store.
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            spark.sparkContext.defaultParallelism,
        )
        settings[_SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
    return settings


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
