"""Registration of Parquet directories as external catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from commerce_marts.functions.columns import quoted, string_literal
from commerce_marts.schemas import merge_schemas


def qualified_name(database: str, name: str) -> str:
    """Return the qualified name of a table or view, which a temporary view cannot shadow."""
    return f"{quoted(database)}.{quoted(name)}"


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    schema: StructType,
    partition_keys: Sequence[str] = (),
) -> None:
    """Register a directory as an external table, or update its existing catalog entry.

    Partitions are discovered from directory names. A partitioned table keeps its previously
    registered columns, since older files still contain them. Replacing an external table never
    affects its data. Replacing a managed table would, so one of the same name is rejected.
    """
    full_name = qualified_name(database, table)
    if not spark.catalog.tableExists(full_name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        _create_table(spark, full_name, location, schema, partition_keys)
    else:
        existing_schema = _get_registered_schema(spark, full_name, location)
        if existing_schema and partition_keys:
            schema = merge_schemas(existing_schema, schema)
        if existing_schema and _columns_ddl(existing_schema) == _columns_ddl(schema):
            spark.catalog.refreshTable(full_name)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {full_name}")
            _create_table(spark, full_name, location, schema, partition_keys)
    if partition_keys:
        spark.sql(f"MSCK REPAIR TABLE {full_name} SYNC PARTITIONS")


def _get_registered_schema(
    spark: SparkSession, full_name: str, location: str
) -> StructType | None:
    """Return a registered table's schema, or None if it points to a different location."""
    metadata = spark.catalog.getTable(full_name)
    if metadata.tableType != "EXTERNAL":
        raise ValueError(f"{full_name} exists and is not an external table.")
    return spark.table(full_name).schema if metadata.description == location else None


def _create_table(
    spark: SparkSession,
    full_name: str,
    location: str,
    schema: StructType,
    partition_keys: Sequence[str],
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_keys)})" if partition_keys else ""
    )
    # Catalogs normalize locations, so store the original string in the table comment.
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} ({_columns_ddl(schema)}) USING parquet {partition_clause} "
        f"LOCATION {string_literal(location)} COMMENT {string_literal(location)}"
    )


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
