"""Read input tables from a data folder, each stored as a ``<name>.parquet`` file or folder.

Fact tables may also use the warehouse's partitioned layout, so every report can run directly on a
warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.schemas import FACT_TABLES, MONTH_KEYS, TABLE_SCHEMAS
from commerce_marts.sources.warehouse import Warehouse

# Caps the micro-batch size so that a backlog is processed and committed incrementally.
BYTES_PER_TRIGGER = 32 * 1024**3


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def locate_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[str, tuple[str, ...]]:
    """Return a table's full path and its partition keys."""
    warehouse = Warehouse(spark, data_dir)
    if table in FACT_TABLES and warehouse.has_table(table):
        return warehouse.folder.path(table), MONTH_KEYS
    return table_path(warehouse.folder.location, table), ()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, skipping schema inference."""
    location, partition_keys = locate_table(spark, data_dir, table)
    if partition_keys:
        return Warehouse(spark, data_dir).facts(table)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(location)


def read_facts(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = FACT_TABLES
) -> dict[str, DataFrame]:
    """Read the fact tables in a folder, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    # A streaming source rejects the path of a single file but accepts a glob that matches one.
    pattern = table_path(data_dir, "{" + table + "}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", bytes_per_trigger).parquet(pattern)
