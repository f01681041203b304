"""Markov chain projection of the customer base from one year's churn and reactivation rates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.months import month_number
from commerce_marts.operators.retention import select_customer_orders

# A state is the number of months since a customer's last order, capped at this value.
LAPSED_STATE = 3
NUM_STATES = LAPSED_STATE + 1


def project_customer_base(orders: DataFrame, year: int, steps: int = 12) -> DataFrame:
    """Project the expected customers per state at the end of ``year`` and for ``steps`` months on.

    Each month, customers transition between states at the rates observed in that year, and a twelfth
    of its new customers are added. A state with no observed transitions is treated as absorbing.
    """
    transitions = np.zeros((NUM_STATES, NUM_STATES))
    customers = np.zeros(NUM_STATES)
    new_customers = 0
    for month, previous_state, state, count in _count_state_transitions(
        orders, year
    ).collect():
        if previous_state is None:
            new_customers += count
        elif month > 1:
            transitions[previous_state, state] += count
        if month == 12:
            customers[state] += count
    transitions += np.diag(transitions.sum(axis=1) == 0)
    transition_probs = transitions / transitions.sum(axis=1, keepdims=True)
    trajectory = [customers]
    for _ in range(steps):
        trajectory.append(trajectory[-1] @ transition_probs)
        trajectory[-1][0] += new_customers / 12
    step, state = np.indices((steps + 1, NUM_STATES), dtype=np.int32).reshape(2, -1)
    projection = pa.table(
        {"step": step, "state": state, "expected_customers": np.ravel(trajectory)}
    )
    return orders.sparkSession.createDataFrame(projection)


def _count_state_transitions(orders: DataFrame, year: int) -> DataFrame:
    """Count customers by month of the year, previous state and current state (about 100 rows).

    Each customer is first reduced to a bitmask with one bit per month. The lowest bit covers all
    months early enough to leave the customer lapsed in January. Only distinct masks are exploded.
    """
    base_month = month_number(year, 1) - LAPSED_STATE
    patterns = (
        select_customer_orders(orders)
        .filter(F.col("month") <= month_number(year, 12))
        .groupBy("customer_id")
        .agg(
            F.expr(f"bit_or(shiftleft(1, greatest(month - {base_month}, 0)))").alias(
                "pattern"
            )
        )
        .groupBy("pattern")
        .count()
    )
    bit = F.col("month") - 1 + LAPSED_STATE
    return (
        patterns.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .groupBy("month", _state(bit - 1).alias("earlier"), _state(bit).alias("state"))
        .agg(F.sum("count"))
        .dropna(subset=["state"])
    )


def _state(bit: Column) -> Column:
    """Return a pattern's state in the month of ``bit``, or null before its first order."""
    active_bits = F.filter(
        F.sequence(F.lit(0), bit), lambda month: F.bit_get("pattern", month) == 1
    )
    return F.when(
        F.size(active_bits) > 0,
        F.least(bit - F.array_max(active_bits), F.lit(LAPSED_STATE)),
    )
