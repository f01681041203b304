"""Customer growth, activity and lifetime value metrics.

Each task pre-aggregates orders by customer and month or day before the shuffle. The data per
customer is then bounded by the number of periods, so a hot key, such as a shared walk-in account
with a third of all orders, costs no more than any regular customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.functions.money import money_sum, money_sum_or_zero
from commerce_marts.functions.months import to_yyyymm
from commerce_marts.operators.retention import (
    cohort_key_columns,
    customer_histories,
    select_customer_orders,
    customer_window,
)

ROLLING_WINDOW_DAYS = (1, 7, 30)


def customer_month_totals(orders: DataFrame) -> DataFrame:
    """Aggregate ``order_rows`` and ``revenue`` by ``customer_id`` and ``month``."""
    return (
        select_customer_orders(orders)
        .groupBy("customer_id", "month")
        .agg(
            F.count("*").alias("order_rows"),
            money_sum_or_zero("order_total").alias("revenue"),
        )
    )


def growth_accounting(orders: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed customers per month, with each group's revenue."""
    history_window = customer_window().orderBy("month")
    month = F.col("month")
    months_since_last = month - F.lag("month").over(history_window)
    movement = F.when(months_since_last.isNull(), "new").when(
        months_since_last == 1, "retained"
    )
    lapses_next_month = ~F.lead("month").over(history_window).eqNullSafe(month + 1)
    active_totals = (
        customer_month_totals(orders)
        .withColumns(
            {"movement": movement.otherwise("returned"), "lapses": lapses_next_month}
        )
        .groupBy("month", "movement")
        .agg(
            F.count("*").alias("customers"),
            money_sum("revenue").alias("revenue"),
            F.count_if("lapses").alias("lapsing"),
        )
        .withColumn("latest", F.max("month").over(Window.partitionBy()))
    )
    with_lapsed = active_totals.selectExpr(
        "latest",
        "stack(2, month, movement, customers, revenue, month + 1, 'lapsed', lapsing, 0D)"
        " AS (month, movement, customers, revenue)",
    )
    return (
        with_lapsed.filter("customers > 0 AND month <= latest")
        .groupBy(to_yyyymm("month").alias("order_yyyymm"), "movement")
        .agg(
            F.sum("customers").alias("customers"), money_sum("revenue").alias("revenue")
        )
    )


def cohort_revenue(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue by acquisition cohort and its running total per acquired customer."""
    cohort_months = (
        customer_month_totals(orders)
        .withColumn("cohort", F.min("month").over(customer_window()))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("customers"), money_sum("revenue").alias("revenue"))
    )
    cohort_window_sql = "PARTITION BY cohort ORDER BY month"
    return cohort_months.select(
        *cohort_key_columns(),
        F.expr(f"first(customers) OVER ({cohort_window_sql})").alias("cohort_size"),
        "revenue",
        money_sum("revenue", over=cohort_window_sql).alias("cumulative_revenue"),
    ).withColumn("revenue_per_customer", F.expr("cumulative_revenue / cohort_size"))


def lifetime_summary(orders: DataFrame) -> DataFrame:
    """Summarize each customer's first and last month, streaks, distinct orders and revenue."""
    # Gaps and islands: month minus position is constant within a run of consecutive months.
    run_ids = F.expr("transform(months, (month, position) -> month - position)")
    run_lengths = F.expr(
        "transform(array_distinct(runs), run -> size(filter(runs, it -> it = run)))"
    )
    loyalty = (
        customer_histories(orders)
        .withColumn("runs", run_ids)
        .withColumn("streaks", run_lengths)
        .select(
            "customer_id",
            to_yyyymm("array_min(months)").alias("first_yyyymm"),
            to_yyyymm("array_max(months)").alias("last_yyyymm"),
            F.size("months").alias("active_months"),
            F.array_max("streaks").alias("longest_streak"),
            (F.size("streaks") - 1).alias("comebacks"),
        )
    )
    spending = (
        select_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            money_sum("order_total").alias("revenue"),
        )
    )
    return loyalty.join(spending, "customer_id")


def rolling_active_customers(orders: DataFrame) -> DataFrame:
    """Compute exact distinct customer counts over trailing 1, 7 and 30 days for each order date.

    Instead of exploding each active day into 30 rows, emit +1 on that day and -1 when the window
    expires or the customer next orders, whichever comes first. These deltas are summed per day,
    and their running total gives the counts.
    """
    day = F.unix_date(F.col("order_date").cast("date")).alias("day")
    customer_days = orders.select(
        F.col("customer_customer_id").alias("customer_id"), day
    ).distinct()
    days_until_next = F.lead("day").over(customer_window().orderBy("day")) - F.col(
        "day"
    )
    gaps = (
        customer_days.withColumn(
            "gap", F.least(days_until_next, F.lit(max(ROLLING_WINDOW_DAYS)))
        )
        .groupBy("day", "gap")
        .agg(F.count("customer_id").alias("customers"))
    )
    deltas = gaps.withColumn(
        "span", F.explode(F.lit(list(ROLLING_WINDOW_DAYS)))
    ).selectExpr(
        "span",
        "stack(2, day, customers, true, day + least(gap, span), -customers, false)"
        " AS (day, step, has_orders)",
    )
    cumulative_window = Window.orderBy("day")
    active_counts = (
        F.sum(F.sum(F.when(F.col("span") == window_days, F.col("step"))))
        .over(cumulative_window)
        .alias(f"active_{window_days}d")
        for window_days in ROLLING_WINDOW_DAYS
    )
    daily_counts = deltas.groupBy("day").agg(
        F.bool_or("has_orders").alias("has_orders"), *active_counts
    )
    return daily_counts.filter("has_orders").select(
        F.date_from_unix_date("day").cast("string").alias("order_date"),
        *(f"active_{window_days}d" for window_days in ROLLING_WINDOW_DAYS),
        F.try_divide("active_1d", "active_30d").alias("stickiness"),
    )
