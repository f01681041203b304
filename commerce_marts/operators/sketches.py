"""Approximate metrics from bounded-size sketches, for when shuffling every id is too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.functions.money import money_mean
from commerce_marts.functions.months import order_yyyymm, to_yyyymm
from commerce_marts.operators.retention import select_customer_orders
from commerce_marts.operators.skew import SKETCH_MERGE_GROUPS, estimate_frequent_values

# Log2 of the sketch sizes. Both give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customers per month and country, at most 16 KB each."""
    return (
        _with_merge_group(select_customer_orders(orders))
        .groupBy(order_yyyymm(), "customer_country", "merge_group")
        .agg(F.hll_sketch_agg(_customer_hash(), HLL_LG_CONFIG_K).alias("sketch"))
        .groupBy("order_yyyymm", "customer_country")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into distinct customers by month and country, month, year and overall."""
    rollup_levels = """stack(4,
        'month_country', order_yyyymm, customer_country,
        'month', order_yyyymm, NULL,
        'year', int(order_yyyymm div 100), NULL,
        'all', NULL, NULL) AS (level, period, customer_country)"""
    return (
        sketches.selectExpr(rollup_levels, "sketch")
        .groupBy("level", "period", "customer_country")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "estimated_customers"
            )
        )
    )


def estimate_month_overlaps(orders: DataFrame) -> DataFrame:
    """For each month and each later month, estimate how many customers ordered in both.

    Each month is first aggregated into one theta sketch. Theta sketches support intersection, so
    the cost after the scan depends on the number of months, not the number of customers.
    """
    monthly_sketches = (
        _with_merge_group(select_customer_orders(orders))
        .groupBy("month", "merge_group")
        .agg(F.theta_sketch_agg(_customer_hash(), THETA_LG_NOM_ENTRIES).alias("sketch"))
        .groupBy("month")
        .agg(F.theta_union_agg("sketch", THETA_LG_NOM_ENTRIES).alias("sketch"))
    )
    later_months_window = Window.orderBy("month").rowsBetween(
        1, Window.unboundedFollowing
    )
    later_sketches = monthly_sketches.selectExpr(
        "month AS later", "sketch AS later_sketch"
    )
    active_count = F.theta_sketch_estimate("sketch")
    overlap_count = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "later_sketch")
    )
    return (
        monthly_sketches.withColumn(
            "later", F.collect_list("month").over(later_months_window)
        )
        .withColumn("later", F.explode("later"))
        .join(later_sketches, "later")
        .select(
            to_yyyymm("month").alias("from_yyyymm"),
            to_yyyymm("later").alias("to_yyyymm"),
            F.expr("later - month").alias("months_apart"),
            active_count.alias("estimated_from"),
            F.least(overlap_count, active_count).alias("estimated_both"),
        )
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month, with the exact mean."""
    quantiles = F.percentile_approx(
        "order_total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    monthly_stats = (
        orders.filter(F.col("order_total").isNotNull())
        .groupBy(order_yyyymm())
        .agg(
            F.count("*").alias("valued_orders"),
            money_mean("order_total").alias("avg_order_value"),
            quantiles.alias("quantiles"),
        )
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return monthly_stats.withColumns(quantile_cols).drop("quantiles")


def estimate_best_sellers(items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the products on at least ``min_share`` of order lines, with estimated line counts.

    The threshold is lowered by more than the sketch's error bound, so there are no false negatives.
    """
    return estimate_frequent_values(items, "product_id", min_share - 0.0005)


def _customer_hash() -> Column:
    """Hash the customer id, because sketches ignore the empty string, which is a valid id."""
    return F.xxhash64("customer_id")


def _with_merge_group(rows: DataFrame) -> DataFrame:
    """Add ``merge_group`` so a large month's partial sketches are merged across many tasks."""
    return rows.withColumn("merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
