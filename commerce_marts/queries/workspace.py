"""Helpers that set up scratch warehouses and catalog entries from a directory of input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.operators.layout import repartition_for_import
from commerce_marts.plans.loading import append_facts
from commerce_marts.plans.models import build_models, read_model, get_source_tables
from commerce_marts.plans.views import publish_views, get_required_tables
from commerce_marts.schemas import FACT_TABLES, TABLE_SCHEMAS
from commerce_marts.session import new_scratch_path
from commerce_marts.sources.catalog import register_table
from commerce_marts.sources.tables import locate_table, read_facts
from commerce_marts.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession, in_catalog: bool = False) -> Warehouse:
    """Create an empty warehouse in shared scratch space; ``in_catalog`` registers its tables."""
    database = spark.catalog.currentDatabase() if in_catalog else None
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), database)


def create_warehouse_with_facts(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = FACT_TABLES
) -> Warehouse:
    """Copy the input facts to a new warehouse, partitioned by month, for jobs that modify them."""
    warehouse = create_warehouse(spark)
    facts = read_facts(spark, data_dir, tables)
    append_facts(
        warehouse, {table: repartition_for_import(df) for table, df in facts.items()}
    )
    return warehouse


def create_warehouse_with_models(
    spark: SparkSession, data_dir: str, *model_names: str, in_catalog: bool = False
) -> Warehouse:
    """Create a warehouse and build the given models from the input fact tables."""
    warehouse = create_warehouse(spark, in_catalog)
    build_models(
        warehouse,
        read_facts(spark, data_dir, get_source_tables(model_names)),
        model_names,
    )
    return warehouse


def build_and_read_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    """Build one model, replacing any catalog table of the same name, and read it back."""
    return read_model(
        create_warehouse_with_models(spark, data_dir, model_name, in_catalog=True),
        model_name,
    )


def register_and_publish_views(
    spark: SparkSession, data_dir: str, *view_names: str
) -> dict[str, DataFrame]:
    """Register the input facts as external tables and publish the given views over them."""
    database = spark.catalog.currentDatabase()
    for table in get_required_tables(view_names):
        location, partition_keys = locate_table(spark, data_dir, table)
        register_table(
            spark, database, table, location, TABLE_SCHEMAS[table], partition_keys
        )
    return publish_views(spark, database, view_names)


def publish_and_read_view(
    spark: SparkSession, data_dir: str, view_name: str
) -> DataFrame:
    """Publish one view and read it back by name."""
    return register_and_publish_views(spark, data_dir, view_name)[view_name]
