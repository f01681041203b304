"""Customer lifetime value: predict each customer's future spend.

An active customer orders in each month with some probability, and may churn permanently before each
month with another (Fader, Hardie and Shang, 2010). Both probabilities are latent, so their joint
distribution over a grid is fitted by expectation maximization. Three month counts are sufficient
statistics for a history, so the fit runs on activity patterns rather than customers: at most about
2,300 for two years of data, 290,000 for ten. Spend per active month is the recent order rate times
the average order value.

Only months with at least one order count as elapsed time. An empty month says nothing about any
individual customer, and an outlier date decades back then extends a history by one month rather
than by hundreds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.money import money_sum_or_zero
from commerce_marts.functions.months import order_month_number, to_month_start
from commerce_marts.operators.retention import select_customer_orders
from commerce_marts.session import materialize
from commerce_marts.sources.warehouse import collect_distinct_months

# Lookback window for orders per active month, so that the rate tracks a growing account.
ORDER_RATE_PRIOR_MONTHS = 6
ITERATIONS = 200

# The lowest churn rate on the grid is 6% a year, which keeps the expected lifetime finite.
_ORDER_CHANCE, _LEAVE_CHANCE = (
    grid.ravel()
    for grid in np.meshgrid(np.linspace(0.02, 0.999, 13), np.geomspace(0.005, 0.8, 9))
)
_ACTIVITY_PATTERN_COLUMNS = ("age", "last_active", "repeats")


def predict_lifetime_value(
    orders: DataFrame, last_month: int | None = None, horizon: int | None = None
) -> DataFrame:
    """Predict each customer's spend over their remaining lifetime, or the next ``horizon`` months.

    Amounts are not discounted. The full history is used, up to the latest order or up to
    ``last_month`` (a month number), in which case later rows are never read.
    """
    if last_month is not None:
        orders = orders.filter(order_month_number() <= last_month)
    customers = materialize(_summarize_customers(orders), "customer-summaries")
    patterns = customers.groupBy(*_ACTIVITY_PATTERN_COLUMNS).count().toArrow()
    forecast = orders.sparkSession.createDataFrame(
        _predict_future_activity(patterns, horizon)
    )
    # Weight customers equally, so that resellers and shared accounts do not dominate the mean.
    cohorts = customers.groupBy("cohort").agg(F.expr("avg(spend / orders) AS usual"))
    # Smooth sparse histories with one cohort-average order and one average month of their own.
    order_value = "(spend + usual) / (orders + 1)"
    order_rate = "(late_orders + orders / active_months) / (late_months + 1)"
    monthly_spend = F.expr(f"greatest({order_value} * {order_rate}, 0)")
    # Pattern and cohort counts are bounded by the number of months, so both are safe to broadcast.
    return (
        customers.join(F.broadcast(forecast), list(_ACTIVITY_PATTERN_COLUMNS))
        .join(F.broadcast(cohorts), "cohort")
        .select(
            "customer_id",
            to_month_start("cohort").alias("cohort_month"),
            "alive_probability",
            "expected_active_months",
            F.round(monthly_spend, 2).alias("spend_per_active_month"),
            F.round(F.col("expected_active_months") * monthly_spend, 2).alias(
                "remaining_value"
            ),
        )
    )


def backtest_lifetime_value(
    orders: DataFrame, last_month: int, horizon: int
) -> DataFrame:
    """Compare the spend predicted at the end of ``last_month`` with actual spend, per cohort."""
    actuals = (
        _deduplicate_customer_orders(orders)
        .filter(F.col("month").between(last_month + 1, last_month + horizon))
        .groupBy("customer_id")
        .agg(money_sum_or_zero("order_total").alias("actual"))
    )
    return (
        predict_lifetime_value(orders, last_month, horizon)
        .join(actuals, "customer_id", "left")
        .fillna(0, ["actual"])
        .groupBy("cohort_month")
        .agg(
            F.count("*").alias("customers"),
            money_sum_or_zero("remaining_value").alias("predicted_spend"),
            money_sum_or_zero("actual").alias("actual_spend"),
            F.avg(F.abs(F.col("remaining_value") - F.col("actual"))).alias(
                "mean_absolute_error"
            ),
        )
    )


def _deduplicate_customer_orders(orders: DataFrame) -> DataFrame:
    """Return known customers' orders, dropping duplicates caused by repeated loads."""
    columns = ("customer_id", "month", "order_id", "order_timestamp", "order_total")
    return select_customer_orders(orders).select(*columns).distinct()


def _summarize_customers(orders: DataFrame) -> DataFrame:
    """Return each customer's cohort, activity pattern, total orders and total spend."""
    order_months = sorted(
        collect_distinct_months(select_customer_orders(orders)), reverse=True
    )
    months_ago = (
        F.array_position(F.lit(order_months).cast("array<int>"), F.col("month")) - 1
    )
    is_recent = F.col("ago") < ORDER_RATE_PRIOR_MONTHS
    return (
        _deduplicate_customer_orders(orders)
        .groupBy("customer_id", "month")
        .agg(
            F.count("*").alias("orders"),
            money_sum_or_zero("order_total").alias("spend"),
        )
        .withColumn("ago", months_ago)
        .groupBy("customer_id")
        .agg(
            F.min("month").alias("cohort"),
            F.max("ago").alias("age"),
            (F.max("ago") - F.min("ago")).alias("last_active"),
            F.count("*").alias("active_months"),
            F.count_if(is_recent).alias("late_months"),
            F.sum(F.when(is_recent, F.col("orders")).otherwise(0)).alias("late_orders"),
            F.sum("orders").alias("orders"),
            money_sum_or_zero("spend").alias("spend"),
        )
        .withColumn("repeats", F.col("active_months") - 1)
    )


def _predict_future_activity(patterns: pa.Table, horizon: int | None) -> pa.Table:
    """Return each pattern's probability of not having churned and its expected active months.

    Patterns are relative to the first active month: ``age`` is the number of months since then,
    ``last_active`` the offset of the last active one, and ``repeats`` how many were active.
    """
    patterns = patterns.sort_by(
        [(name, "ascending") for name in _ACTIVITY_PATTERN_COLUMNS]
    )
    age, last_active, repeats, customers = (
        column.to_numpy()[:, None] for column in patterns
    )
    p_stay = 1 - _LEAVE_CHANCE
    p_skip = 1 - _ORDER_CHANCE
    log_probs = repeats * np.log(_ORDER_CHANCE / p_skip) + last_active * np.log(
        p_stay * p_skip
    )
    # Rescale to avoid underflow on long histories; only ratios within a pattern matter.
    p_history = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
    p_dormant = (p_stay * p_skip) ** (age - last_active)
    p_alive = p_history * p_dormant
    likelihood = p_alive + p_history * _LEAVE_CHANCE * (1 - p_dormant) / (
        1 - p_stay * p_skip
    )

    weights = np.ones(len(p_stay))
    for _ in range(ITERATIONS):
        joint = likelihood * weights
        # A pseudocount of one customer, spread over the grid, keeps every class weight positive.
        weights = (customers * joint / joint.sum(axis=1, keepdims=True)).sum(
            axis=0
        ) + 1 / len(p_stay)

    alive_posterior = p_alive * weights / (likelihood @ weights)[:, None]
    p_survive_horizon = 0 if horizon is None else p_stay**horizon
    expected_months = _ORDER_CHANCE * p_stay * (1 - p_survive_horizon) / _LEAVE_CHANCE
    return (
        patterns.select(_ACTIVITY_PATTERN_COLUMNS)
        .append_column("alive_probability", [alive_posterior.sum(axis=1).clip(max=1)])
        .append_column("expected_active_months", [alive_posterior @ expected_months])
    )
