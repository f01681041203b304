"""Detect and repair duplicate loads.

Rows are duplicates if they match in every column, including nulls, with month keys compared as
numbers. They are counted with a group-by, so each task pre-aggregates before the shuffle. Detection
first counts rows per id, then compares the rows of duplicate ids by a 128-bit fingerprint. Full
rows are shuffled only to repair the orders identified as reloaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.columns import quoted
from commerce_marts.functions.money import money_sum
from commerce_marts.functions.months import order_yyyymm
from commerce_marts.operators.skew import LookupTable

COPY_COUNT_COL = "_copies"
LOAD_COUNT_COL = "_loads"
KEEP_COUNT_COL = "_keep"


def normalize_month_keys(facts: DataFrame) -> DataFrame:
    """Cast the month keys to integers so that ``04`` and ``4`` compare equal."""
    return facts.withColumns(
        {key: F.col(key).cast("int") for key in ("order_year", "order_month")}
    )


def count_row_copies(facts: DataFrame) -> DataFrame:
    """Return each distinct fact row with its number of occurrences."""
    normalized = normalize_month_keys(facts)
    return normalized.groupBy(*map(quoted, normalized.columns)).agg(
        F.count("*").alias(COPY_COUNT_COL)
    )


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Find order ids with multiple rows. One version indicates a reload; more, a conflict."""
    return (
        _count_duplicate_versions(orders)
        .groupBy("order_id")
        .agg(
            F.sum(COPY_COUNT_COL).alias("copies"),
            F.count("*").alias("versions"),
            F.min("order_yyyymm").alias("first_yyyymm"),
            F.max("order_yyyymm").alias("last_yyyymm"),
            F.min("order_total").alias("min_total"),
            F.max("order_total").alias("max_total"),
        )
        .filter("copies > 1")
    )


def double_loaded_months(orders: DataFrame) -> DataFrame:
    """Total surplus copies and their revenue by month, flagging months over one-third surplus rows.

    Identical rows with a null id may be different orders, so they never count as duplicates.
    """
    monthly_counts = orders.groupBy(order_yyyymm()).agg(
        F.count("*").alias("order_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )
    versions = _count_duplicate_versions(orders).withColumn(
        "surplus", F.col(COPY_COUNT_COL) - 1
    )
    monthly_surplus = versions.groupBy("order_yyyymm").agg(
        F.sum("surplus").alias("surplus_rows"),
        money_sum("order_total * surplus").alias("surplus_revenue"),
    )
    return (
        monthly_counts.join(monthly_surplus, "order_yyyymm", "left")
        .fillna(0, ["surplus_rows", "surplus_revenue"])
        .withColumn("double_loaded", F.expr("surplus_rows * 3 > order_rows"))
    )


def find_reloaded_orders(orders: DataFrame) -> DataFrame:
    """Find order ids whose rows are all exact duplicates, with their load count and month keys."""
    return (
        _count_duplicate_versions(orders)
        .groupBy("order_id")
        .agg(
            F.sum(COPY_COUNT_COL).alias(LOAD_COUNT_COL),
            F.count("*").alias("versions"),
            F.min("order_yyyymm").alias("yyyymm"),
        )
        .filter(f"{LOAD_COUNT_COL} > 1 AND versions = 1")
        .selectExpr(
            "order_id",
            LOAD_COUNT_COL,
            "int(yyyymm div 100) AS order_year",
            "yyyymm % 100 AS order_month",
        )
    )


def compute_copies_to_keep(reloaded_rows: DataFrame) -> DataFrame:
    """Return the distinct rows of reloaded orders with the number of copies from a single load.

    Expects fact rows joined to the load counts from :func:`find_reloaded_orders`. For example, a
    line legitimately ordered twice is stored four times after two loads, so two copies are kept.
    """
    keep_count = F.expr(
        f"({COPY_COUNT_COL} + {LOAD_COUNT_COL} - 1) div {LOAD_COUNT_COL}"
    )
    return (
        count_row_copies(reloaded_rows)
        .withColumn(KEEP_COUNT_COL, keep_count)
        .drop(LOAD_COUNT_COL)
    )


def _count_duplicate_versions(orders: DataFrame) -> DataFrame:
    """Return the month, total and copy count of each distinct row of a duplicate order id."""
    id_counts = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").count()
    duplicate_ids = LookupTable.stored(
        id_counts.filter("count > 1").drop("count"), "order_id", "repeated-ids"
    )
    normalized = normalize_month_keys(orders)
    fingerprints = normalized.select(
        "order_id", "order_total", order_yyyymm(), *_row_fingerprint(normalized)
    )
    versions = duplicate_ids.join(fingerprints, "left_semi").groupBy(
        *fingerprints.columns
    )
    return versions.agg(F.count("*").alias(COPY_COUNT_COL))


def _row_fingerprint(df: DataFrame) -> list[Column]:
    """Return two 64-bit row hashes. Null flags are included because ``xxhash64`` skips nulls."""
    columns = list(map(quoted, df.columns))
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"fingerprint_{seed}")
        for seed in range(2)
    ]
