"""Repartitioning of fact rows so that month-partitioned writes produce reasonably sized files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from commerce_marts.operators.skew import LookupTable

# Up to this many files per month, reducing the file count is not worth a shuffle.
MAX_FILES_WITHOUT_REPARTITION = 32


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by order date, coalescing small partitions and splitting skewed ones.

    Using the date spreads a high-volume month across the cluster and gives each file a narrow
    date range for data skipping.
    """
    return df.hint("rebalance", "order_date")


def repartition_for_import(df: DataFrame) -> DataFrame:
    """Rebalance a full table with unknown row order, unless it has only a few partitions."""
    return (
        df
        if df.rdd.getNumPartitions() <= MAX_FILES_WITHOUT_REPARTITION
        else rebalance_by_date(df)
    )


def exclude_keys_for_rewrite(existing: DataFrame, keys: LookupTable) -> DataFrame:
    """Return the existing rows that do not match ``keys``, partitioned for rewriting.

    The rows are read from month partitions, so they only need rebalancing if the join shuffles them.
    """
    remaining = keys.join(existing, "left_anti")
    return remaining if keys.is_small else rebalance_by_date(remaining)
