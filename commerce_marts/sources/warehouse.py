"""Warehouse table storage and the stage-then-publish commit protocol that updates it.

Tables are plain Parquet folders that any engine can read::

    fact_orders/order_year=2025/order_month=4/part-....parquet
    mart_monthly_revenue/part-....parquet

A job often has to update several tables atomically, or rewrite files that it is reading. Spark
therefore writes all output under ``_staging`` first. The planned moves are then recorded in
``_journal``, and only then are the files moved into place. A job that stops before the journal
entry is saved has changed nothing. If it stops later, the next reader or writer completes the
change, so no job sees a partial commit. Replaced folders are kept under ``_retired`` and are never
deleted by this module.

This requires a single writer per table and the atomic renames that Spark's own committer relies on.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial, wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commerce_marts.functions.months import month_number, order_month_number
from commerce_marts.schemas import FACT_TABLES, MONTH_KEYS, TABLE_SCHEMAS, merge_schemas
from commerce_marts.session import JOB_SETTINGS, session_settings
from commerce_marts.sources.catalog import register_table
from commerce_marts.sources.files import Folder
from commerce_marts.sources.journal import Journal

STAGING_DIR = "_staging"


class MonthPartition(NamedTuple):
    """A partition folder with its raw partition values: ``4`` and ``04`` are different folders."""

    table: str
    year: str
    month: str

    @property
    def number(self) -> int:
        """The month number, which is the same with or without zero padding."""
        return month_number(int(self.year), int(self.month))

    @property
    def path(self) -> str:
        """The partition path relative to the warehouse root."""
        return f"{self.table}/order_year={self.year}/order_month={self.month}"


def _with_consistent_read(read: Callable) -> Callable:
    """Decorate a warehouse method so that it never sees a partially published change."""

    @wraps(read)
    def wrapper(warehouse: Warehouse, *args, **kwargs):
        return warehouse.journal.between_changes(
            partial(read, warehouse, *args, **kwargs)
        )

    return wrapper


class Warehouse:
    """Tables stored under one root. If ``database`` is set, every change is synced to the catalog.

    A DataFrame is bound to the files listed at its creation, and fails if a later change retires
    them.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.journal = Journal(self.folder, self._announce)
        self.database = database
        self._written_schemas: dict[str, StructType] = {}

    @_with_consistent_read
    def has_table(self, table: str) -> bool:
        """Return whether a table with this name has been published."""
        return self.folder.exists(table)

    @_with_consistent_read
    def read(self, table: str) -> DataFrame:
        """Read an unpartitioned table, such as a mart."""
        reader = self.spark.read
        if table in self._written_schemas:
            reader = reader.schema(self._written_schemas[table])
        return reader.parquet(self.folder.path(table))

    def read_if_present(self, table: str) -> DataFrame | None:
        """Like :meth:`read`, but return None if the table does not exist yet."""
        return self.read(table) if self.has_table(table) else None

    @_with_consistent_read
    def data_files(self, table: str) -> DataFrame:
        """List a fact table's files with their partition keys, ``name``, ``length`` and ``content``.

        ``content`` is read only if the query uses it.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        key_exprs = (
            f"regexp_extract(path, '.*/{key}=([0-9]+)/') AS {key}" for key in MONTH_KEYS
        )
        return reader.load(self._month_paths(table, None)).selectExpr(
            *key_exprs, "substring_index(path, '/', -1) AS name", "length", "content"
        )

    @_with_consistent_read
    def month_folders(
        self, table: str, months: Collection[int] | None = None
    ) -> list[MonthPartition]:
        """List a table's partitions, optionally filtered to the given month numbers."""
        partitions = _list_month_partitions(self.folder, table, table)
        return [
            partition
            for partition in partitions
            if months is None or partition.number in months
        ]

    @_with_consistent_read
    def facts(
        self,
        table: str,
        months: Collection[int] | None = None,
        all_columns: bool = False,
    ) -> DataFrame:
        """Read a fact table, optionally pruned to the given months. Partition keys stay strings.

        ``all_columns`` merges schemas to include columns added by producers, at the cost of reading
        every file's footer. Jobs that rewrite rows must set it, or they would drop those columns.
        """
        paths = self._month_paths(table, months)
        if all_columns and self.month_folders(table, months):
            return self._read_all_columns(table, paths)
        return self._read_paths(table, paths, TABLE_SCHEMAS[table])

    @_with_consistent_read
    def fact_files(self, table: str, paths: Collection[str]) -> DataFrame:
        """Read all columns from one or more files or month partitions of a fact table."""
        return self._read_all_columns(table, list(map(self.folder.path, paths)))

    @_with_consistent_read
    def all_facts(self) -> dict[str, DataFrame]:
        """Read both fact tables from one consistent snapshot, keyed by table name."""
        return {table: self.facts(table) for table in FACT_TABLES}

    @_with_consistent_read
    def read_months(
        self, table: str, schema: StructType, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read any month-partitioned table with an explicit schema."""
        return self._read_paths(table, self._month_paths(table, months), schema)

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change with this id has been applied, so that a rerun can skip it."""
        return self.journal.has_applied(change_id)

    @contextmanager
    def change(
        self, change_id: str | None = None, rewrites: Collection[str] = ()
    ) -> Iterator[Change]:
        """Stage the writes made in a ``with`` block and publish them all if it exits successfully.

        The change is rejected if another job has concurrently modified a table in ``rewrites``,
        because it would retire that job's files without having read them.
        """
        change_id = change_id or new_change_id()
        if self.has_applied(change_id):
            raise ValueError(f"Change {change_id} has already been applied.")
        fingerprints = list(map(self.folder.footprint, rewrites))
        change = Change(self, self.folder.new_work_folder(STAGING_DIR))
        try:
            with session_settings(self.spark, JOB_SETTINGS):
                yield change
            self.recover()
            if fingerprints != list(map(self.folder.footprint, rewrites)):
                raise RuntimeError(
                    f"Another job changed {' or '.join(rewrites)}. Run this again."
                )
            self.folder.write_text(
                f"{change.staging}/_moves", json.dumps(change.journal_entry())
            )
        except Exception:
            self.folder.discard_work_folder(change.staging)
            raise
        self.journal.publish(change_id, f"{change.staging}/_moves")
        self.folder.discard_work_folder(change.staging)

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and read it back."""
        with self.change() as change:
            change.replace(table, df)
        return self.read(table)

    def recover(self) -> None:
        """Wait for in-progress publishes and complete any that a stopped job left unfinished."""
        self.journal.recover()

    def _announce(self, tables: dict[str, dict]) -> None:
        for table, metadata in tables.items():
            schema = self._written_schemas[table] = StructType.fromJson(
                metadata["schema"]
            )
            if self.database and self.folder.exists(table):
                location = self.folder.path(table)
                partition_keys = metadata["partition_keys"]
                register_table(
                    self.spark, self.database, table, location, schema, partition_keys
                )

    def _month_paths(self, table: str, months: Collection[int] | None) -> list[str]:
        if months is None:
            return [self.folder.path(table)] if self.folder.exists(table) else []
        return [
            self.folder.path(partition.path)
            for partition in self.month_folders(table, months)
        ]

    def _read_all_columns(self, table: str, paths: list[str]) -> DataFrame:
        merged_df = self.spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        )
        schema = merge_schemas(TABLE_SCHEMAS[table], merged_df.schema)
        return self._read_paths(table, paths, schema)

    def _read_paths(
        self, table: str, paths: list[str], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.folder.path(table))
        return reader.parquet(*paths)


class Change:
    """One job's staged writes. Each write returns its rows, readable until the change ends."""

    def __init__(self, warehouse: Warehouse, staging_dir: str):
        self.warehouse = warehouse
        self.staging = staging_dir
        self._retire: list[str] = []
        self._add: dict[str, str] = {}
        self._tables: dict[str, dict] = {}

    def staged_path(self, name: str) -> str:
        """Return the full path of an entry in this change's staging folder."""
        return self.warehouse.folder.path(f"{self.staging}/{name}")

    def staged_names(self, name: str) -> list[str]:
        """List the entries of a subfolder of this change's staging folder."""
        return self.warehouse.folder.names(f"{self.staging}/{name}")

    def scratch(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse within this change, without publishing it."""
        return self._write(f"scratch-{uuid.uuid4().hex}", df)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to an unpartitioned table."""
        staged_df = self._write(table, df)
        self._tables[table] = {
            "schema": staged_df.schema.jsonValue(),
            "partition_keys": [],
        }
        self.add(table)
        return staged_df

    def append_unseen(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Append only rows whose unique ``key`` is not in the table, making reruns idempotent."""
        existing_df = self.warehouse.read_if_present(table)
        return self.append(
            table, df if existing_df is None else df.join(existing_df, key, "left_anti")
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table. ``df`` may be derived from that table."""
        self.retire(table)
        return self.append(table, df)

    def append_months(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to their month partitions as new files, leaving existing files unchanged.

        Each task writes one file per month it holds; see ``operators.layout`` to avoid small files.
        """
        df = df.withColumns({key: F.expr(f"string({key})") for key in MONTH_KEYS})
        staged_df = self._write(table, df, MONTH_KEYS)
        self._tables[table] = {
            "schema": staged_df.schema.jsonValue(),
            "partition_keys": MONTH_KEYS,
        }
        for partition in _list_month_partitions(
            self.warehouse.folder, f"{self.staging}/{table}", table
        ):
            self.add(partition.path)
        return staged_df

    def replace_months(
        self, table: str, df: DataFrame, months: Collection[int]
    ) -> DataFrame:
        """Overwrite the given month partitions, zero-padded or not, dropping any with no new rows."""
        self.retire(
            *(
                partition.path
                for partition in self.warehouse.month_folders(table, months)
            )
        )
        return self.append_months(table, df)

    def add(self, staged_name: str, target_path: str | None = None) -> None:
        """Mark a staged file or folder for publishing, by default at the same relative path."""
        self._add[f"{self.staging}/{staged_name}"] = target_path or staged_name

    def add_text(self, path: str, text: str) -> None:
        """Stage a small text file for publishing at a path that is not already in use."""
        self.warehouse.folder.write_text(f"{self.staging}/{path}", text)
        self.add(path)

    def retire(self, *paths: str) -> None:
        """Mark published files or folders to be retired, ignoring paths that do not exist."""
        self._retire.extend(self.warehouse.folder.existing(paths))

    def fact_months(self) -> tuple[set[int], set[int]]:
        """Return the month numbers with added fact files and those with retired fact files."""
        return _fact_months_from_paths(self._add.values()), _fact_months_from_paths(
            self._retire
        )

    def journal_entry(self) -> dict:
        """Return the metadata that another process needs to finish publishing this change."""
        return {"retire": self._retire, "add": self._add, "tables": self._tables}

    def _write(
        self, name: str, df: DataFrame, partition_keys: Collection[str] = ()
    ) -> DataFrame:
        path = self.staged_path(name)
        df.write.parquet(path, partitionBy=list(partition_keys), compression="snappy")
        return self.warehouse.spark.read.schema(df.schema).parquet(path)


def new_change_id() -> str:
    """Generate a unique change id that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def collect_distinct_months(df: DataFrame) -> set[int]:
    """Collect the distinct month numbers in fact rows. Low cardinality keeps the result small."""
    return {month for (month,) in df.select(order_month_number()).distinct().collect()}


def _list_month_partitions(
    root: Folder, location: str, table: str
) -> list[MonthPartition]:
    def list_partition_values(path: str, key: str) -> list[str]:
        matches = (re.fullmatch(rf"{key}=([0-9]+)", name) for name in root.names(path))
        return [match[1] for match in matches if match]

    return [
        MonthPartition(table, year, month)
        for year in list_partition_values(location, "order_year")
        for month in list_partition_values(
            f"{location}/order_year={year}", "order_month"
        )
    ]


def _fact_months_from_paths(paths: Iterable[str]) -> set[int]:
    matches = (
        re.match(r"(\w+)/order_year=(\d+)/order_month=(\d+)", path) for path in paths
    )
    partitions = (MonthPartition(*match.groups()) for match in matches if match)
    return {
        partition.number for partition in partitions if partition.table in FACT_TABLES
    }
