"""Reconciliation checks between the two fact tables, and between the views and the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.money import (
    money_difference,
    money_sum,
    money_sum_or_zero,
    format_whole_amount_sql,
)
from commerce_marts.functions.months import (
    date_to_month_number,
    order_month_number,
    order_yyyymm,
)
from commerce_marts.operators.categories import with_revenue_rank

AMOUNT_TOLERANCE = 0.01
RATE_TOLERANCE = 1e-6


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return order ids whose total differs from their line items, or that are in only one table.

    The tables are unioned and summed by id, which takes one pre-aggregated shuffle and no join.
    Duplicates count on both sides, so an order that was loaded twice in full still balances.
    """
    headers = orders.select("order_id", "order_total", F.lit(True).alias("is_order"))
    lines = items.select("order_id", "line_total", F.lit(False).alias("is_order"))
    totals = (
        headers.unionByName(lines, allowMissingColumns=True)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_if("is_order").alias("order_rows"),
            F.count_if(~F.col("is_order")).alias("item_rows"),
            money_sum("order_total").alias("order_amount"),
            money_sum("line_total").alias("item_amount"),
        )
        .withColumn("difference", money_difference("order_amount", "item_amount"))
    )
    finding = (
        F.when(F.col("item_rows") == 0, "no_items")
        .when(F.col("order_rows") == 0, "no_order")
        .when(
            F.col("order_amount").isNull() != F.col("item_amount").isNull(),
            "amount_missing",
        )
        .when(F.abs("difference") >= AMOUNT_TOLERANCE, "total_differs")
    )
    findings = totals.select("order_id", finding.alias("finding"), *totals.columns[1:])
    return findings.filter(F.col("finding").isNotNull())


def reconcile_category_revenue(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare monthly order revenue with the revenue of the top three and all other categories."""
    order_totals = orders.select(order_yyyymm(), "order_total")
    ranked_sales = with_revenue_rank(sales).select(
        order_yyyymm(), "place", "category_revenue"
    )
    return (
        order_totals.unionByName(ranked_sales, allowMissingColumns=True)
        .groupBy("order_yyyymm")
        .agg(
            money_sum_or_zero("order_total").alias("order_revenue"),
            money_sum_or_zero("if(place <= 3, category_revenue, NULL)").alias(
                "top_3_revenue"
            ),
            money_sum_or_zero("if(place > 3, category_revenue, NULL)").alias(
                "other_revenue"
            ),
        )
        .withColumn(
            "unexplained",
            money_difference("order_revenue", "top_3_revenue", "other_revenue"),
        )
        .withColumn("balanced", F.abs("unexplained") < AMOUNT_TOLERANCE)
    )


def reconcile_customer_metrics(
    orders: DataFrame,
    active: DataFrame,
    cohorts: DataFrame,
    forward_churn: DataFrame,
    backward_churn: DataFrame,
) -> DataFrame:
    """Check per month that cohorts, active customers and both churn definitions agree.

    The forward view counts all guests as one customer and the backward mart does not, so they
    differ by ``guest_carryover`` when guests ordered in both months.
    """
    month = date_to_month_number("order_month_start")
    cohort_sums = cohorts.groupBy(
        (date_to_month_number("cohort_month") + F.col("months_since_cohort")).alias(
            "month"
        )
    ).agg(F.sum("active_customers").alias("cohort_sum"))
    forward_retained = forward_churn.select(
        (month + 1).alias("month"),
        F.expr("active_customers - churned_customers").alias("stayed_forward"),
    )
    backward_retained = backward_churn.select(
        month.alias("month"), F.col("retained_customers").alias("retained_backward")
    )
    guest_months = (
        orders.filter(F.col("customer_customer_id").isNull())
        .select(order_month_number().alias("month"))
        .distinct()
        .withColumn(
            "guest_carryover",
            F.expr("int(lag(month) OVER (ORDER BY month) = month - 1)"),
        )
    )
    metric_columns = [
        "cohort_sum",
        "stayed_forward",
        "retained_backward",
        "guest_carryover",
    ]
    joined = active.withColumn("month", month)
    for metric_df in (cohort_sums, forward_retained, backward_retained, guest_months):
        joined = joined.join(metric_df, "month", "left")
    is_consistent = F.expr(
        "cohort_sum = active_customers AND stayed_forward = retained_backward + guest_carryover"
    )
    return joined.fillna(0, metric_columns).select(
        "order_yyyymm",
        "active_customers",
        *metric_columns,
        is_consistent.alias("consistent"),
    )


def reconcile_revenue_layers(
    orders: DataFrame,
    revenue_view: DataFrame,
    growth_view: DataFrame,
    revenue_mart: DataFrame,
    growth_mart: DataFrame,
) -> DataFrame:
    """Compare the revenue views with the revenue marts, month by month.

    The view counts rows and the mart counts distinct ids. The difference must equal the number of
    null-id and duplicate-id rows in the fact table.
    """
    has_id = F.col("order_id").isNotNull()
    extra_row_counts = (
        orders.groupBy(order_yyyymm(), "order_id")
        .count()
        .groupBy("order_yyyymm")
        .agg(
            F.sum(F.when(has_id, 0).otherwise(F.col("count"))).alias("null_id_rows"),
            F.sum(F.when(has_id, F.col("count") - 1).otherwise(0)).alias(
                "repeated_id_rows"
            ),
        )
    )
    joined = revenue_view.selectExpr("order_yyyymm", "orders AS view_orders")
    for metric_df in (
        revenue_mart.selectExpr("order_yyyymm", "total_orders AS mart_orders"),
        extra_row_counts,
        _select_growth_metrics(growth_view, "running_revenue", "view"),
        _select_growth_metrics(growth_mart, "cumulative_revenue", "mart"),
    ):
        joined = joined.join(metric_df, "order_yyyymm", "full")
    return joined.select(
        "order_yyyymm",
        "view_orders",
        "mart_orders",
        "null_id_rows",
        "repeated_id_rows",
        "view_running",
        "mart_running",
        _layers_match().alias("consistent"),
    )


def _select_growth_metrics(
    growth: DataFrame, running_total_column: str, layer: str
) -> DataFrame:
    return growth.selectExpr(
        "order_yyyymm",
        f"revenue AS {layer}_revenue",
        f"revenue_growth_rate AS {layer}_growth",
        f"{running_total_column} AS {layer}_running",
    )


def _layers_match() -> Column:
    checks = (
        "view_orders = mart_orders + null_id_rows + repeated_id_rows",
        f"view_revenue = {format_whole_amount_sql('mart_revenue')}",
        f"view_running = {format_whole_amount_sql('mart_running')}",
        f"(view_growth <=> mart_growth OR abs(view_growth - mart_growth) <= {RATE_TOLERANCE})",
    )
    return F.expr(" AND ".join(checks)).eqNullSafe(True)
