"""Proportional allocation: capped fractional shares, and integer seats by Sainte-Lague."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allocate_capped_shares(
    parties: DataFrame, total: Column, weight: Column, cap: Column
) -> DataFrame:
    """Add ``target``: ``total`` split by weight, with any excess over a cap redistributed.

    This is water-filling: each target is ``min(cap, weight * level)`` for one common level. Parties
    reach their caps in order of cap / weight. Each candidate number of capped parties gives a lower
    bound on the true level, so the largest candidate level is correct. Weights must be non-negative,
    and a weight of 0 is allocated nothing.
    """
    fill_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last())
    capped_total = F.sum(F.when(weight > 0, cap)).over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    uncapped_weight = F.sum(weight).over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    candidate_level = F.try_divide(
        total - F.coalesce(capped_total, F.lit(0)), uncapped_weight
    )
    level = F.coalesce(F.max("guess").over(Window.partitionBy()), F.lit(0.0))
    target = F.least(cap.cast("double"), weight * level)
    return (
        parties.withColumn("guess", candidate_level)
        .withColumn("target", target)
        .drop("guess")
    )


def allocate_sainte_lague(
    parties: DataFrame, group_keys: Sequence[str], tie_break: Column
) -> DataFrame:
    """Add ``seats``: each group's ``house`` seats go to the highest quotients votes / 1, 3, 5, ...

    Every row of ``parties`` must have positive ``votes`` and its group's total seats in ``house``.
    Rounding moves each of n parties by at most half a seat, so a party gets at least its share of
    house - n / 2 and at most its share of house + n / 2. Only the quotients between these bounds are
    generated and ranked: a few per party, regardless of the number of seats.
    """
    group_window = Window.partitionBy(*group_keys)
    share = F.col("votes") / F.sum("votes").over(group_window)
    slack = F.count("*").over(group_window) / 2
    with_bounds = parties.withColumns(
        {
            "sure": F.greatest(
                F.floor(share * (F.col("house") - slack) - 0.5), F.lit(0)
            ),
            "most": F.ceil(share * (F.col("house") + slack) + 0.5),
        }
    )
    with_open_seats = with_bounds.withColumn(
        "open", F.col("house") - F.sum("sure").over(group_window)
    )
    candidates = with_open_seats.withColumn(
        "seat", F.explode(F.sequence(F.col("sure") + 1, "most"))
    )
    quotient = F.col("votes") / (2 * F.col("seat") - 1)
    rank = F.row_number().over(group_window.orderBy(quotient.desc(), tie_break, "seat"))
    return (
        candidates.withColumn("won", rank <= F.col("open"))
        .groupBy(*parties.columns)
        .agg((F.first("sure") + F.count_if("won")).alias("seats"))
    )
