"""Monthly revenue, revenue growth and a revenue cube over the dashboard dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.functions.columns import (
    ID_HASH,
    hash_prefixed_keys,
    with_expressions,
)
from commerce_marts.functions.money import (
    growth_rate,
    money_difference,
    money_mean,
    money_sum,
)
from commerce_marts.functions.months import (
    order_month_number,
    to_month_start,
    to_yyyymm,
)

DASHBOARD_DIMENSIONS = (
    "order_yyyymm",
    "customer_country",
    "customer_segment",
    "sales_channel",
)


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Compute distinct orders, revenue and average order value per month.

    Revenue sums every row while ``total_orders`` counts distinct ids, so a month that was loaded
    twice shows doubled revenue with an unchanged order count. The shuffle is keyed by month and
    order id, which spreads a high-volume month across all tasks.
    """
    monthly = orders.groupBy(order_month_number().alias("month")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum("order_total").alias("revenue"),
        money_mean("order_total").alias("avg_order_value"),
    )
    month_start = to_month_start("month")
    return monthly.select(
        F.year(month_start).alias("order_year"),
        F.month(month_start).alias("order_month"),
        to_yyyymm("month").alias("order_yyyymm"),
        month_start.alias("order_month_start"),
        "total_orders",
        "revenue",
        "avg_order_value",
        F.round(F.col("revenue") / 1e6, 2).alias("revenue_millions"),
    )


def revenue_growth(monthly: DataFrame) -> DataFrame:
    """Compute cumulative revenue, and change and growth versus the previous month with orders.

    Takes the output of :func:`monthly_revenue`, so the unpartitioned window has one row per month.
    """
    previous_revenue = F.lag("revenue").over(Window.orderBy("order_yyyymm"))
    return monthly.withColumn("earlier", previous_revenue).select(
        "order_yyyymm",
        "order_month_start",
        "revenue",
        money_difference("revenue", "earlier").alias("revenue_change_mom"),
        growth_rate("revenue", "earlier").alias("revenue_growth_rate"),
        money_sum("revenue", over="ORDER BY order_yyyymm").alias("cumulative_revenue"),
    )


def revenue_cube(
    staged_orders: DataFrame, dimensions: Sequence[str] = DASHBOARD_DIMENSIONS
) -> DataFrame:
    """Compute exact order counts, customer counts and revenue for every subset of ``dimensions``.

    ``grouped_by`` has a 1 for each dimension in the grouping set, which distinguishes a rollup null
    from a null value. A plain cube with two distinct counts would shuffle 48 copies of every order.
    Here ids are shuffled before expansion, and additive measures are pre-aggregated before rollup.
    """
    partial_aggs = staged_orders.groupBy(*dimensions).agg(
        money_sum("order_total").alias("amount"),
        F.count("order_total").alias("amounts"),
    )
    partial_aggs = with_expressions(partial_aggs, varying="0", rolled="0")
    for key, name in (("order_id", "orders"), ("customer_customer_id", "customers")):
        counts = _additive_distinct_counts(
            staged_orders, key, dimensions
        ).withColumnRenamed("count", name)
        partial_aggs = partial_aggs.unionByName(counts, allowMissingColumns=True)
    grouped_by = F.expr(f"reverse(right(bin(~rolled), {len(dimensions)}))").alias(
        "grouped_by"
    )
    return (
        _expand_grouping_sets(partial_aggs, dimensions, "~varying")
        .groupBy(grouped_by, *dimensions)
        .agg(
            F.zeroifnull(F.sum("orders")).alias("total_orders"),
            F.zeroifnull(F.sum("customers")).alias("active_customers"),
            money_sum("amount").alias("revenue"),
            F.try_divide(money_sum("amount"), F.sum("amounts")).alias(
                "avg_order_value"
            ),
        )
    )


def _additive_distinct_counts(
    staged_orders: DataFrame, key: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute distinct id counts that are additive along any dimension not in the ``varying`` mask.

    An id can only be double-counted along dimensions where its rows differ: none for most orders,
    and month and channel for most customers. Those are rolled up here, within the id's partition.
    Rows are deduplicated first, so an id has at most one row per cube cell, regardless of its
    order count.
    """
    id_window = f"(PARTITION BY {ID_HASH}, {key})"
    varying_mask = " + ".join(
        f"if({name} <=> first({name}) OVER {id_window}, 0, {1 << bit})"
        for bit, name in enumerate(dimensions)
    )
    cells = (
        staged_orders.select(key, *dimensions).filter(f"{key} IS NOT NULL").distinct()
    )
    cells = with_expressions(
        cells.select(*hash_prefixed_keys(key), *dimensions), varying=varying_mask
    )
    cells = with_expressions(
        cells, varying=f"bit_or(varying) OVER {id_window}", rolled="0"
    )
    deduplicated = _expand_grouping_sets(cells, dimensions, "varying").distinct()
    return deduplicated.groupBy("varying", "rolled", *dimensions).count()


def _expand_grouping_sets(
    df: DataFrame, dimensions: Sequence[str], rollup_mask: str
) -> DataFrame:
    """Replicate each row for every subset of the dimensions in the bit mask ``rollup_mask``.

    The dimensions in the subset are set to null, and their bits are set in the ``rolled`` column.
    """
    subsets = with_expressions(
        df, subset=f"explode(sequence(0, {2 ** len(dimensions) - 1}))"
    )
    dimension_exprs = {
        name: f"if(subset & {1 << i} = 0, {name}, NULL)"
        for i, name in enumerate(dimensions)
    }
    valid_subsets = subsets.filter(f"subset & {rollup_mask} = subset")
    return with_expressions(
        valid_subsets, **dimension_exprs, rolled="rolled | subset"
    ).drop("subset")
