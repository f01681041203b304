"""Append-only loads of landed files and the document feed into the fact tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from commerce_marts.operators.documents import (
    FACT_TRANSFORMS,
    build_fact_rows,
    problems,
    with_dropped_flag,
    with_order_time,
)
from commerce_marts.operators.drift import parse_with_fields
from commerce_marts.operators.layout import rebalance_by_date, repartition_for_import
from commerce_marts.operators.order_files import (
    MALFORMED_STATUSES,
    STATUS_OK,
    summarize_file_outcomes,
    select_documents_for_table,
    parse_order_files,
    split_order_files,
)
from commerce_marts.operators.skew import LookupTable
from commerce_marts.plans.field_columns import expand_extra_fields
from commerce_marts.plans.refresh import mark_months_for_refresh
from commerce_marts.schemas import FACT_TABLES
from commerce_marts.session import run_concurrently
from commerce_marts.sources.foreign_facts import read_external_facts
from commerce_marts.sources.warehouse import Change, Warehouse, new_change_id

# One row per file and load, with the file's status and row counts.
LOAD_LOG = "load_log"
# Feed records dropped during loading, stored unmodified with their validation errors.
QUARANTINE = "quarantined_orders"
MAX_FILES_IN_ERROR = 20

logger = logging.getLogger(__name__)


class MalformedFilesError(Exception):
    """Raised when a strict load finds files that are not valid JSON or lack required fields."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading order files.

    If ``all_fields`` is false, extra fields added by producers are ignored, which is faster.
    ``strict`` fails the whole load if any file is malformed. ``time_formats`` are Spark datetime
    patterns for order timestamps that are neither ISO 8601 nor epoch values.
    """

    all_fields: bool = True
    strict: bool = False
    time_formats: Sequence[str] = ()


ALL_FIELDS_OPTIONS = LoadOptions()
STANDARD_FIELDS_OPTIONS = LoadOptions(all_fields=False)


def load_order_files(
    warehouse: Warehouse,
    files: DataFrame,
    load_id: str | None = None,
    options: LoadOptions = ALL_FIELDS_OPTIONS,
) -> DataFrame:
    """Run :func:`append_order_files` and return each file's outcome from the load log."""
    load_id = load_id or new_change_id()
    append_order_files(warehouse, files, load_id, options)
    return warehouse.read(LOAD_LOG).filter(F.col("load_id") == load_id).drop("load_id")


def append_order_files(
    warehouse: Warehouse,
    files: DataFrame,
    load_id: str,
    options: LoadOptions = ALL_FIELDS_OPTIONS,
) -> None:
    """Append the orders from every valid file to both fact tables.

    An invalid file is recorded in the load log and does not block the others. Both tables and the
    log are committed together, and a ``load_id`` that was already applied is skipped.
    """
    if warehouse.has_applied(load_id):
        return
    with warehouse.change(load_id) as change:
        parse = parse_with_fields if options.all_fields else parse_order_files
        raw_documents = split_order_files(parse(files))
        timestamped = with_order_time(
            raw_documents, keep_unreadable=True, formats=options.time_formats
        )
        documents = change.scratch(timestamped)
        if options.strict:
            _raise_if_malformed(documents)
        totals = _write_facts_and_log(
            change,
            documents,
            _build_facts_from_files(change, documents, options),
            load_id,
        )
        mark_months_for_refresh(change)
    level = logging.WARNING if totals.get("rejected_files") else logging.INFO
    logger.log(
        level, "Load %s: %s. Table %s names each file.", load_id, totals, LOAD_LOG
    )


def filter_unloaded_keys(warehouse: Warehouse, keys: DataFrame) -> DataFrame:
    """Filter distinct ``object_key`` rows to those not yet loaded, including rejected files.

    The log is filtered to these keys during the scan, so its full history is never shuffled.
    """
    load_log = warehouse.read_if_present(LOAD_LOG)
    if load_log is None:
        return keys
    loaded_files = LookupTable(keys, "object_key").join(
        load_log.filter(F.col("status") == STATUS_OK), "left_semi"
    )
    return keys.join(loaded_files, "object_key", "left_anti")


def append_facts(
    warehouse: Warehouse, facts: Mapping[str, DataFrame], load_id: str | None = None
) -> None:
    """Append prepared fact rows, keyed by table, to their month partitions without a shuffle."""
    if load_id and warehouse.has_applied(load_id):
        return
    with warehouse.change(load_id) as change:
        write_facts(change, facts)


def import_facts(
    warehouse: Warehouse, source: Warehouse, load_id: str | None = None
) -> None:
    """Append fact tables written by an external loader, preserving all their columns."""
    if load_id and warehouse.has_applied(load_id):
        return
    with warehouse.change(load_id) as change:
        external_facts = {
            table: read_external_facts(source, table) for table in FACT_TABLES
        }
        facts = expand_extra_fields(change, external_facts)
        write_facts(
            change,
            {table: repartition_for_import(rows) for table, rows in facts.items()},
        )


def write_facts(change: Change, facts: Mapping[str, DataFrame]) -> None:
    """Append fact rows, keyed by table, as part of an open ``change``."""
    write_jobs = [
        partial(change.append_months, table, rows) for table, rows in facts.items()
    ]
    run_concurrently(change.warehouse.spark, write_jobs)
    mark_months_for_refresh(change)


def append_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    tables: Sequence[str] = FACT_TABLES,
    load_id: str | None = None,
) -> dict[str, DataFrame]:
    """Append every valid document, including duplicates, and return the new rows by table."""
    documents = with_order_time(feed)
    new_facts = {table: build_fact_rows(documents, table) for table in tables}
    append_facts(
        warehouse,
        {table: rebalance_by_date(rows) for table, rows in new_facts.items()},
        load_id,
    )
    return new_facts


def quarantine_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Quarantine dropped documents for repair; return one row per record and validation error."""
    validated = with_dropped_flag(feed).withColumn("problems", problems())
    with warehouse.change() as change:
        change.append_unseen(
            QUARANTINE, validated.filter("dropped").drop("dropped"), "record_id"
        )
    # With a plain explode, Spark would infer a filter and evaluate the validation rules twice.
    exploded = validated.select(
        "record_id", F.explode_outer("problems"), "order_id", "dropped"
    )
    return exploded.withColumnRenamed("col", "problem").filter("problem IS NOT NULL")


def _raise_if_malformed(documents: DataFrame) -> None:
    malformed = documents.filter(F.col("status").isin(*MALFORMED_STATUSES)).select(
        "object_key", "status"
    )
    if examples := malformed.orderBy("object_key").take(MAX_FILES_IN_ERROR):
        file_list = ", ".join(f"{key} ({status})" for key, status in examples)
        raise MalformedFilesError(
            f"{malformed.count()} malformed files, among them {file_list}."
        )


def _build_facts_from_files(
    change: Change, documents: DataFrame, options: LoadOptions
) -> dict[str, DataFrame]:
    docs_by_table = {
        table: select_documents_for_table(documents, table) for table in FACT_TABLES
    }
    if not options.all_fields:
        return {
            table: build_fact_rows(docs_by_table[table], table)
            for table in docs_by_table
        }
    flattened = {
        table: FACT_TRANSFORMS[table](docs_by_table[table]) for table in docs_by_table
    }
    return expand_extra_fields(change, flattened)


def _write_facts_and_log(
    change: Change, documents: DataFrame, facts: Mapping[str, DataFrame], load_id: str
) -> dict[str, int]:
    """Write both fact tables and the load log without reparsing the files; return the totals."""
    observation = Observation()
    outcomes = summarize_file_outcomes(documents).observe(
        observation,
        F.expr(f"count_if(status = '{STATUS_OK}') AS loaded_files"),
        F.expr(f"count_if(status != '{STATUS_OK}') AS rejected_files"),
        F.expr("sum(order_rows) AS order_rows"),
        F.expr("sum(item_rows) AS item_rows"),
    )
    write_jobs = [
        partial(change.append_months, table, rebalance_by_date(rows))
        for table, rows in facts.items()
    ]
    write_jobs.append(
        partial(change.append, LOAD_LOG, outcomes.withColumn("load_id", F.lit(load_id)))
    )
    run_concurrently(change.warehouse.spark, write_jobs)
    return observation.get
