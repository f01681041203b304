"""Exports for downstream systems: published reports as CSV, and nested orders as JSON arrays.

An export directory is updated like a warehouse: readers see the previous export until the new one
is complete, and replaced files are kept under ``_retired``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from commerce_marts.operators.categories import category_sales, top_categories
from commerce_marts.operators.retention import filter_early_retention
from commerce_marts.operators.staging import stage_items
from commerce_marts.plans import views
from commerce_marts.schemas import MONTH_KEYS
from commerce_marts.session import run_concurrently
from commerce_marts.sources.csv_reports import write_quoted_csv
from commerce_marts.sources.warehouse import Change, Warehouse

REPORTED_VIEWS = (
    views.MONTHLY_REVENUE,
    views.REVENUE_GROWTH,
    views.ACTIVE_CUSTOMERS,
    views.MONTHLY_CHURN,
    views.COHORT_RETENTION,
)
# Readers must parse a JSON array all at once, so each month is split into files of about this size.
TARGET_ORDER_FILE_BYTES = 32 * 1024**2

# Month sizes are estimated from a histogram of document lengths whose buckets grow by this ratio. A
# month has few buckets, so task metrics stay small. Counts are exact if every bucket has a counter.
_LENGTH_BUCKET_RATIO = 1.25
_LENGTH_COUNTERS = 100_000
_ORDER_FILE_NAME_PATTERN = re.compile(r"orders_\d{4}_\d\d(_\d+)?\.json")


class Report(NamedTuple):
    """A small result set and its sort order."""

    rows: DataFrame
    order: Sequence[Column | str]


def build_reports(
    view_dfs: Mapping[str, DataFrame], items: DataFrame
) -> dict[str, Report]:
    """Build the six reports, keyed by file name, from ``REPORTED_VIEWS`` and the item facts."""
    rank_order = [
        *MONTH_KEYS,
        F.desc_nulls_last("revenue"),
        F.asc_nulls_last("category"),
    ]
    top_categories_df = top_categories(category_sales(stage_items(items)))
    return {
        "monthly_revenue": Report(view_dfs[views.MONTHLY_REVENUE], ["order_yyyymm"]),
        "revenue_mom": Report(view_dfs[views.REVENUE_GROWTH], ["order_yyyymm"]),
        "monthly_active_customers": Report(
            view_dfs[views.ACTIVE_CUSTOMERS], ["order_yyyymm"]
        ),
        "monthly_churn": Report(view_dfs[views.MONTHLY_CHURN], ["order_month_start"]),
        "cohort_retention_first_6_months": Report(
            filter_early_retention(view_dfs[views.COHORT_RETENTION]),
            ["cohort_month_start", "months_since_cohort"],
        ),
        "top_3_category_revenue_monthly": Report(top_categories_df, rank_order),
    }


def export_reports(target: Warehouse, reports: Mapping[str, Report]) -> list[str]:
    """Write each report as ``<name>.csv``, replacing any existing file, and return the paths."""

    def write_report(change: Change, name: str, report: Report) -> None:
        write_quoted_csv(report.rows, report.order, change.staged_path(name))
        (part_file,) = change.staged_names(name)
        change.retire(f"{name}.csv")
        change.add(f"{name}/{part_file}", f"{name}.csv")

    with target.change() as change:
        run_concurrently(
            target.spark,
            [partial(write_report, change, *entry) for entry in reports.items()],
        )
    return [target.folder.path(f"{name}.csv") for name in reports]


def export_orders(
    target: Warehouse, documents: DataFrame, file_bytes: int = TARGET_ORDER_FILE_BYTES
) -> None:
    """Write nested orders in the landing format, replacing all previously exported order files.

    Each month is written as ``orders_YYYY_MM.json``, or as numbered files, each a complete array.
    """
    stem = F.concat(
        F.lit("orders_"), F.translate(F.substring("order_timestamp", 1, 7), "-", "_")
    )
    json_text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    with target.change() as change:
        serialized = documents.select(stem.alias("stem"), json_text.alias("text"))
        texts, bytes_by_stem = _materialize_with_size_estimates(change, serialized)
        file_counts = {
            month: math.ceil(size / file_bytes) for month, size in bytes_by_stem.items()
        }
        writer = _json_arrays(texts, file_counts).write.option("maxRecordsPerFile", 1)
        writer.partitionBy("stem").text(change.staged_path("arrays"))
        change.retire(
            *filter(_ORDER_FILE_NAME_PATTERN.fullmatch, target.folder.names())
        )
        for partition_dir in change.staged_names("arrays"):
            part_files = change.staged_names(f"arrays/{partition_dir}")
            for part_number, part_file in enumerate(part_files, start=1):
                suffix = f"_{part_number:05d}" if len(part_files) > 1 else ""
                file_name = f"{partition_dir.removeprefix('stem=')}{suffix}.json"
                change.add(f"arrays/{partition_dir}/{part_file}", file_name)


def _materialize_with_size_estimates(
    change: Change, texts: DataFrame
) -> tuple[DataFrame, Mapping[str, float]]:
    """Materialize ``texts`` and estimate bytes per stem in the same pass, at most 25% too high.

    An ``Observation`` cannot sum by group, but it can count rows per stem and length bucket.
    """
    length_bucket = F.ceil(F.log(_LENGTH_BUCKET_RATIO, F.octet_length("text")))
    bucket_key = F.concat_ws(":", "stem", length_bucket)
    max_items_tracked = F.lit(_LENGTH_COUNTERS)
    histogram = F.call_function(
        "approx_top_k", bucket_key, max_items_tracked, max_items_tracked
    )
    observation = Observation()
    materialized = change.scratch(texts.observe(observation, histogram.alias("kinds")))
    bytes_by_stem = Counter()
    for key, count in observation.get["kinds"]:
        stem, _, exponent = key.rpartition(":")
        bytes_by_stem[stem] += count * _LENGTH_BUCKET_RATIO ** int(exponent)
    return materialized, bytes_by_stem


def _json_arrays(texts: DataFrame, files: Mapping[str, int]) -> DataFrame:
    """Return one row per output file, hashing each stem into ``files[stem]`` buckets (default 1)."""
    file_count_map = F.map_from_arrays(F.lit(list(files)), F.lit(list(files.values())))
    file_count = F.coalesce(
        file_count_map.cast("map<string, int>")[F.col("stem")], F.lit(1)
    )
    elements = F.array_join(F.sort_array(F.collect_list("text")), ",\n")
    return (
        texts.filter("stem IS NOT NULL")
        .groupBy("stem", F.pmod(F.xxhash64("text"), file_count))
        .agg(F.concat(F.lit("[\n"), elements, F.lit("\n]")).alias("body"))
        .select("stem", "body")
    )
