"""Fact table maintenance: catalog registration, deduplication of repeated loads, and compaction."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from commerce_marts.functions.months import order_month_number, order_yyyymm
from commerce_marts.operators.census import union_with_label
from commerce_marts.operators.duplicates import (
    COPY_COUNT_COL,
    KEEP_COUNT_COL,
    LOAD_COUNT_COL,
    compute_copies_to_keep,
    find_reloaded_orders,
    normalize_month_keys,
)
from commerce_marts.operators.layout import rebalance_by_date, exclude_keys_for_rewrite
from commerce_marts.operators.order_lookup import OrderLookup
from commerce_marts.operators.skew import repeat_rows
from commerce_marts.plans.loading import LOAD_LOG
from commerce_marts.plans.refresh import mark_months_for_refresh
from commerce_marts.schemas import FACT_ORDERS, FACT_TABLES, MONTH_KEYS
from commerce_marts.session import run_concurrently, session_settings
from commerce_marts.sources.catalog import qualified_name, register_table
from commerce_marts.sources.warehouse import (
    Change,
    MonthPartition,
    Warehouse,
    collect_distinct_months,
)

TARGET_FILE_BYTES = 128 * 1024**2

_COMPACTION_SETTINGS = {
    # Otherwise Spark runs a union of single-partition inputs, such as small months, in one task.
    "spark.sql.unionOutputPartitioning": "false",
    # Lets all months in a union reuse the same generated scan code.
    "spark.sql.codegen.useIdInClassName": "false",
}


def register_facts(warehouse: Warehouse, database: str) -> None:
    """Register both fact tables in the catalog with their current schema and partitions.

    A warehouse with a database does this on every change. Call it for externally written data.
    """
    for table in FACT_TABLES:
        warehouse.folder.create(table)
        schema = warehouse.facts(table, all_columns=True).schema
        location = warehouse.folder.path(table)
        register_table(warehouse.spark, database, table, location, schema, MONTH_KEYS)


def list_partitions(warehouse: Warehouse, database: str) -> DataFrame:
    """List each registered fact partition with its raw key values, row count and time range."""
    columns = (*MONTH_KEYS, order_yyyymm(), "order_timestamp")
    tables = {
        name: warehouse.spark.table(qualified_name(database, name))
        for name in FACT_TABLES
    }
    return (
        union_with_label(
            "table_name", {name: df.select(*columns) for name, df in tables.items()}
        )
        .groupBy("table_name", *MONTH_KEYS, "order_yyyymm")
        .agg(
            F.count("*").alias("row_count"),
            F.min("order_timestamp").alias("first_order"),
            F.max("order_timestamp").alias("last_order"),
        )
    )


def repair_reloads(warehouse: Warehouse) -> None:
    """Deduplicate orders that were loaded more than once, along with their line items.

    Only the order rows show how many times the line items were loaded, so both tables are
    committed together. Months without duplicate rows are not rewritten.
    """
    with warehouse.change(rewrites=FACT_TABLES) as change:
        facts = {
            table: warehouse.facts(table, all_columns=True) for table in FACT_TABLES
        }
        reloaded = OrderLookup(
            find_reloaded_orders(facts[FACT_ORDERS]), change.scratch, LOAD_COUNT_COL
        )
        repairs = [
            partial(_deduplicate_table, change, *table, reloaded)
            for table in facts.items()
        ]
        run_concurrently(warehouse.spark, repairs)
        mark_months_for_refresh(change)


def count_files_by_month(warehouse: Warehouse) -> DataFrame:
    """Return the number of ``files`` per ``table_name`` and ``month`` number."""
    return (
        union_with_label(
            "table_name", {table: warehouse.data_files(table) for table in FACT_TABLES}
        )
        .groupBy("table_name", order_month_number().alias("month"))
        .agg(F.count("*").alias("files"))
    )


def compact_facts(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each month into a few large files in one partition directory without zero padding.

    Only files below half the target size or in a zero-padded partition are rewritten, so a
    late-arriving order does not trigger a rewrite of its whole month. Each task reads several files
    and writes one, which avoids a shuffle.
    """
    with (
        session_settings(warehouse.spark, _COMPACTION_SETTINGS),
        warehouse.change(rewrites=FACT_TABLES) as change,
    ):
        jobs = [
            partial(_compact_table, change, table, target_file_bytes)
            for table in FACT_TABLES
        ]
        run_concurrently(warehouse.spark, jobs)


def compact_load_log(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the load log once it has at least twice as many files as its size requires."""
    target_file_count = math.ceil(
        warehouse.folder.footprint(LOAD_LOG)[1] / target_file_bytes
    )
    if 0 < 2 * target_file_count <= len(warehouse.folder.names(LOAD_LOG)):
        with warehouse.change(rewrites=[LOAD_LOG]) as change:
            change.replace(
                LOAD_LOG, warehouse.read(LOAD_LOG).coalesce(target_file_count)
            )


def _deduplicate_table(
    change: Change, table: str, facts: DataFrame, reloaded: OrderLookup
) -> None:
    # Line items may be in a different month partition than their order. Find those months from the
    # ids alone to avoid joining full rows in any other month.
    candidate_months = (
        reloaded.months
        if table == FACT_ORDERS
        else collect_distinct_months(reloaded.join(facts, "left_semi"))
    )
    in_candidate_month = order_month_number().isin(candidate_months)
    copies_df = compute_copies_to_keep(
        reloaded.join(facts.filter(in_candidate_month), "inner")
    )
    observation = Observation()
    duplicate_month = F.when(
        F.col(KEEP_COUNT_COL) < F.col(COPY_COUNT_COL), order_month_number()
    )
    counts_df = change.scratch(
        copies_df.observe(observation, F.collect_set(duplicate_month).alias("months"))
    )
    if affected_months := set(observation.get["months"]):
        in_affected_month = order_month_number().isin(affected_months)
        unaffected_df = normalize_month_keys(
            exclude_keys_for_rewrite(facts.filter(in_affected_month), reloaded)
        )
        deduplicated_df = rebalance_by_date(
            repeat_rows(
                counts_df.filter(in_affected_month).drop(COPY_COUNT_COL), KEEP_COUNT_COL
            )
        )
        change.replace_months(
            table, unaffected_df.unionByName(deduplicated_df), affected_months
        )


@dataclass
class _CompactionCandidates:
    """A month's files that are small or in a zero-padded partition. Entries may be directories."""

    entries: list[str] = field(default_factory=list)
    count: int = 0
    size: int = 0
    padded: bool = False


def _find_compaction_candidates(
    warehouse: Warehouse, table: str, min_file_bytes: int
) -> dict[int, _CompactionCandidates]:
    is_candidate = F.col("order_month").startswith("0") | (
        F.col("length") < min_file_bytes
    )
    partitions_df = (
        warehouse.data_files(table)
        .groupBy(*MONTH_KEYS)
        .agg(
            F.collect_list(F.when(is_candidate, F.col("name"))),
            F.sum(F.when(is_candidate, F.col("length")).otherwise(0)),
            F.bool_and(is_candidate),
        )
    )
    candidates_by_month = defaultdict(_CompactionCandidates)
    for (
        year,
        month,
        file_names,
        size_bytes,
        is_whole_partition,
    ) in partitions_df.collect():
        partition = MonthPartition(table, year, month)
        candidates = candidates_by_month[partition.number]
        candidates.entries += (
            [partition.path]
            if is_whole_partition
            else [f"{partition.path}/{name}" for name in file_names]
        )
        candidates.count += len(file_names)
        candidates.size += size_bytes
        candidates.padded |= month.startswith("0")
    return candidates_by_month


def _compact_table(change: Change, table: str, target_file_bytes: int) -> None:
    input_paths, file_count_by_month = [], {}
    for month, candidates in _find_compaction_candidates(
        change.warehouse, table, target_file_bytes // 2
    ).items():
        target_file_count = min(
            candidates.count, math.ceil(candidates.size / target_file_bytes)
        )
        if candidates.padded or target_file_count < candidates.count:
            input_paths += candidates.entries
            file_count_by_month[month] = target_file_count
    if input_paths:
        df = normalize_month_keys(change.warehouse.fact_files(table, input_paths))
        month_dfs = (
            df.filter(order_month_number() == month).coalesce(file_count)
            for month, file_count in file_count_by_month.items()
        )
        change.retire(*input_paths)
        change.append_months(table, reduce(DataFrame.union, month_dfs))
