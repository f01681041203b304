"""Tests for bulk order lookups against the fact tables. All IDs are synthetic."""

from __future__ import annotations

import pytest

from commerce_marts.functions.months import month_number
from commerce_marts.operators.order_lookup import OrderLookup
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS
from commerce_marts.session import materialize
from tests.builders import make_input_df, line, order, store
from tests.comparing import rows_of


def make_order_lookup(orders_df) -> OrderLookup:
    return OrderLookup(orders_df, lambda df: materialize(df, "orders"))


def test_id_range_filter_is_pushed_down_to_scan(spark, warehouse, capsys):
    lookup_rows = [("A1", "2024-01-05"), ("A3", "2024-01-06"), ("C1", "2025-12-05")]
    store(
        warehouse,
        lines=[line(order_id, "2025-06-05") for order_id in ("A1", "A2", "B1", "C1")],
    )
    orders_df = make_input_df(spark, FACT_ORDERS, [order(*row) for row in lookup_rows])
    lookup = make_order_lookup(orders_df)
    matched_df = lookup.join(warehouse.facts(FACT_ITEMS), "left_semi")
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(order_id,A1), LessThanOrEqual(order_id,C1)" in plan
    assert rows_of(matched_df, "order_id") == [("A1",), ("C1",)]
    assert lookup.months == {month_number(2024, 1), month_number(2025, 12)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_for_unsorted_ids_across_many_months(spark, how):
    order_id_expr = "CASE id WHEN 0 THEN '' WHEN 1 THEN NULL WHEN 2 THEN '𝒵' ELSE md5(string(id)) END"
    facts_df = spark.range(200).selectExpr("id", f"{order_id_expr} AS order_id")
    partition_exprs = "1900 + id div 4 AS order_year", "1 AS order_month"
    orders_df = facts_df.filter("id % 2 = 0").selectExpr("order_id", *partition_exprs)
    expected_df = facts_df.join(orders_df.select("order_id"), "order_id", how)
    assert rows_of(make_order_lookup(orders_df).join(facts_df, how)) == rows_of(
        expected_df
    )


def test_lookup_matches_id_with_invalid_utf8(spark):
    # The last byte of this ID is deliberately invalid UTF-8.
    orders_df = spark.sql(
        "SELECT string(X'41FF') AS order_id, 2025 AS order_year, 1 AS order_month"
    )
    assert (
        make_order_lookup(orders_df)
        .join(materialize(orders_df, "facts"), "left_semi")
        .count()
        == 1
    )
