"""Skew-resistant joins and row expansion, for data where one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from commerce_marts.session import materialize

SKETCH_COUNTERS = 10_000
SKETCH_MERGE_GROUPS = 256

# A hot key holds at least this share of the rows, so there are at most 1,000 hot keys. Milder skew
# is left to Spark's adaptive query execution.
HOT_KEY_MIN_SHARE = 0.001
HOT_MIN_ROWS = 20_000
NUM_SALT_BUCKETS = 4096

BROADCAST_BYTES = 64 * 1024**2
BROADCAST_ROW_OVERHEAD = 40

COPIES_PER_CHUNK = 100_000


def estimate_frequent_values(
    rows: DataFrame, column: str, min_share: float
) -> DataFrame:
    """Return the non-null values whose estimated share of non-null rows is at least ``min_share``.

    Returns ``column``, ``estimated_rows`` and the exact ``total_rows``. Each task builds a
    fixed-size frequent-items sketch, with a count error below 0.04% of the total regardless of
    row order. Sketches are merged in two stages, so no single task receives all of them.
    """
    max_items_tracked = F.lit(SKETCH_COUNTERS)
    partial_sketches = (
        rows.filter(F.col(column).isNotNull())
        .select(
            column, (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total_rows"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would yield one.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    top_values = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_items_tracked
    )
    return (
        merged_sketch.select(F.inline(top_values), "total_rows")
        .toDF(column, "estimated_rows", "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Find the keys that would overload a shuffle task, using one scan of the key column."""
    frequent_keys = estimate_frequent_values(rows, key, HOT_KEY_MIN_SHARE)
    return [
        row[key]
        for row in frequent_keys.filter(
            F.col("estimated_rows") >= HOT_MIN_ROWS
        ).collect()
    ]


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per key, salting hot keys to avoid skew.

    Rows with hot or null keys are salted with their input partition id, which is stable across task
    retries. Only the lookup rows of hot keys are replicated for every salt. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    is_hot = F.col(key).isin(find_hot_keys(rows, key))
    salt = F.when(
        F.col(key).isNull() | is_hot, F.spark_partition_id() % NUM_SALT_BUCKETS
    ).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", F.explode(salts))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [key, "_salt"], how)
        .drop("_salt")
    )


class LookupTable:
    """A table with one row per key, whose size is estimated once to choose the join strategy.

    A small table is broadcast, which avoids shuffling the large side. A larger one uses
    :func:`salted_join`. Pass a materialized table, since it is read more than once.
    """

    def __init__(self, table: DataFrame, key: str, size_in_bytes: int | None = None):
        if size_in_bytes is None:
            size_in_bytes = table.agg(estimate_broadcast_size(table)).first()[0]
        self.table = table
        self.key = key
        self.size_in_bytes = size_in_bytes
        self.is_small = size_in_bytes <= BROADCAST_BYTES

    @classmethod
    def stored(cls, rows: DataFrame, key: str, label: str) -> LookupTable:
        """Materialize ``rows`` in shared scratch space and estimate their size in the same pass."""
        observation = Observation()
        table = materialize(
            rows.observe(observation, estimate_broadcast_size(rows).alias("size")),
            label,
        )
        return cls(table, key, observation.get["size"])

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Join ``rows`` (the left side) to this table."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.key, how)
        return salted_join(rows, self.table, self.key, how)


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique ``key`` so that expensive per-row work uses every core.

    Highly compressed text can pack hours of parsing into a few small input splits. An input that
    already has enough partitions, as any large one does, is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the positive count in ``count_col``, then drop that column.

    Very large counts are first split into chunks so that different tasks can explode them.
    """
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"), F.col(count_col), F.lit(COPIES_PER_CHUNK)
    )
    chunks = rows.withColumn("_start", F.explode(chunk_starts))
    chunks = chunks.withColumn("_spread", F.xxhash64("*")).repartition("_spread")
    chunk_end = F.least(F.col(count_col), F.col("_start") + (COPIES_PER_CHUNK - 1))
    repeated = chunks.withColumn("_copy", F.explode(F.sequence("_start", chunk_end)))
    return repeated.drop(count_col, "_start", "_spread", "_copy")


def estimate_broadcast_size(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``table`` in bytes."""
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in table.columns))
    return F.zeroifnull(F.sum(F.octet_length(row_text) + BROADCAST_ROW_OVERHEAD))
