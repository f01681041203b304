"""Tests for flattening, exploding, deduplicating and nesting order documents."""

from __future__ import annotations

import pytest

from commerce_marts.operators import nesting
from commerce_marts.operators.documents import (
    explode_items,
    flatten_orders,
    get_latest_documents,
    with_order_time,
)
from commerce_marts.operators.nesting import lookup_order, nest_orders
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS, RAW_ORDERS
from tests.builders import make_input_df, item, line, order, record
from tests.comparing import rows_of

DAY = "2025-03-04"


def test_order_id_and_timestamp_are_required(spark):
    with pytest.raises(ValueError, match="order_id, order_timestamp"):
        with_order_time(spark.range(1))


def test_all_other_fields_are_optional(spark):
    parsed_df = with_order_time(
        spark.sql("SELECT 'A' AS order_id, 1735735513000 AS order_timestamp")
    )
    assert rows_of(flatten_orders(parsed_df), "order_id", "order_date") == [
        ("A", "2025-01-01")
    ]
    assert explode_items(parsed_df).count() == 0


def test_extra_columns_and_nested_fields_pass_through(spark):
    documents = spark.sql(
        f"""SELECT 'A' AS order_id, '{DAY}' AS order_timestamp, 'X' AS `coupon.code`,
                   named_struct('loyalty', named_struct('tier', 'oak')) AS customer,
                   array(named_struct('quantity', 2, 'color', 'red')) AS items"""
    )
    parsed_df = with_order_time(documents)
    flat_df = flatten_orders(parsed_df)
    assert rows_of(flat_df, "`coupon.code`", "`customer_loyalty.tier`") == [
        ("X", "oak")
    ]
    assert rows_of(explode_items(parsed_df), "quantity", "color") == [(2.0, "red")]
    assert "line_total" not in explode_items(parsed_df).columns


def test_order_without_items_explodes_to_one_null_line(spark):
    baskets = [None, [], [None], [item(), item()]]
    feed = [
        record(record_id, "A", DAY, items=items)
        for record_id, items in enumerate(baskets)
    ]
    lines = explode_items(
        with_order_time(make_input_df(spark, RAW_ORDERS, feed)), ["record_id"]
    )
    expected = [(0, None), (1, None), (2, None), (3, 10.0), (3, 10.0)]
    assert rows_of(lines, "record_id", "line_total") == expected


def test_deduplication_keeps_latest_document_without_merging_fields(spark):
    feed = [
        record(1, "A", DAY, "1", minute=9),
        record(2, "A", DAY, None, minute=9),
        record(3, "A", DAY, "3", minute=1),
        record(4, None, DAY, "4"),
        record(5, None, DAY, "5"),
        record(6, "a", DAY, "6"),
    ]
    latest = get_latest_documents(make_input_df(spark, RAW_ORDERS, feed))
    expected = [(2, None, 3), (4, "4", 1), (5, "5", 1), (6, "6", 1)]
    assert rows_of(latest, "record_id", "order_total", "copies") == expected


def test_nesting_skips_duplicate_hot_key_and_keeps_all_items_of_large_order(
    spark, monkeypatch
):
    monkeypatch.setattr(nesting, "CROWDED_LINES", 100)
    orders = [
        order("SHARED", DAY),
        order("SHARED", DAY),
        order("LARGE", DAY),
        order("BARE", DAY),
    ]
    lines = [line("SHARED", DAY)] * 500 + [
        line("LARGE", DAY, quantity=0.5, price=0.01)
    ] * 401
    nested = nest_orders(
        make_input_df(spark, FACT_ORDERS, orders),
        make_input_df(spark, FACT_ITEMS, lines),
    )
    sizes = nested.selectExpr("order_id", "size(items)", "order_total")
    assert rows_of(sizes) == [("BARE", 0, 0.0), ("LARGE", 401, 2.0)]


def test_lookup_matches_exact_order_id_across_months(spark):
    orders = [
        order("A", DAY),
        order("A", "2020-01-01"),
        order("a", DAY),
        order(None, DAY),
    ]
    facts = make_input_df(spark, FACT_ORDERS, orders), make_input_df(
        spark, FACT_ITEMS, [line("A", DAY)]
    )
    assert rows_of(lookup_order(*facts, "A"), "row_kind") == [
        ("item",),
        ("order",),
        ("order",),
    ]
    assert lookup_order(*facts, "A ").count() == lookup_order(*facts, None).count() == 0
