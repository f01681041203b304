"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from commerce_marts.operators import sketches
from commerce_marts.queries import estimates
from commerce_marts.queries.duckdb_sql import expand_includes
from tests.comparing import rows_of, run_duckdb


@pytest.fixture(params=["given", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "given" else awkward_dir


def fetch_fact_rows(columns: str, part: str, data_dir: str) -> list[tuple]:
    """Select fact columns with DuckDB, dropping rows where the last column is null."""
    sql = expand_includes(f"SELECT {columns} FROM {{{{parts/{part}}}}}")
    return [row for row in run_duckdb(sql, data_dir)[1] if row[-1] is not None]


def test_active_customer_estimates_at_every_rollup_level(spark, data_dir):
    exact = defaultdict(set)
    orders = fetch_fact_rows(
        "order_yyyymm, customer_country, customer_id", "orders", data_dir
    )
    for month, country, customer in orders:
        exact["month_country", month, country].add(customer)
        for rollup_key in (("month", month), ("year", month // 100), ("all", None)):
            exact[*rollup_key, None].add(customer)
    actual = {
        row[:3]: row[3]
        for row in rows_of(estimates.approx_active_customers(spark, data_dir))
    }
    assert actual.keys() == exact.keys()
    for group, customers in exact.items():
        assert actual[group] >= 1
        assert actual[group] == pytest.approx(len(customers), rel=0.05, abs=2)


def test_month_to_month_retention_estimates(spark, data_dir):
    active = defaultdict(set)
    for month, customer in fetch_fact_rows(
        "order_yyyymm, customer_id", "orders", data_dir
    ):
        active[month].add(customer)
    actual = rows_of(estimates.approx_month_to_month_retention(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(active), 2))
    for from_month, to_month, months_apart, estimated_from, estimated_both in actual:
        assert (
            months_apart
            == (to_month // 100 - from_month // 100) * 12
            + to_month % 100
            - from_month % 100
        )
        assert estimated_from == pytest.approx(len(active[from_month]), rel=0.05, abs=2)
        error = abs(estimated_both - len(active[from_month] & active[to_month]))
        assert error <= max(2, 0.03 * len(active[from_month] | active[to_month]))
        assert 0 <= estimated_both <= estimated_from


def test_error_bounds_hold_when_cardinality_exceeds_sketch_size(spark):
    orders = spark.range(600_000).selectExpr(
        "'2025' AS order_year",
        "string(1 + id div 300000) AS order_month",
        "'SE' AS customer_country",
        "'C' || (id - id div 300000 * 100000) AS customer_customer_id",
    )
    ((*_, estimated_from, estimated_both),) = rows_of(
        sketches.estimate_month_overlaps(orders)
    )
    assert estimated_from == pytest.approx(300_000, rel=0.05)
    assert estimated_both == pytest.approx(100_000, abs=0.03 * 500_000)
    rollup_df = sketches.estimate_active_customers(sketches.customer_sketches(orders))
    overall = rollup_df.filter("level = 'all'").first().estimated_customers
    assert overall == pytest.approx(500_000, rel=0.05)


def test_order_value_quantiles(spark, data_dir):
    totals = defaultdict(list)
    for month, total in fetch_fact_rows(
        "order_yyyymm, order_total", "orders", data_dir
    ):
        totals[month].append(total)
    actual = rows_of(estimates.approx_order_value_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == sorted(totals)
    for month, count, mean, *quantiles in actual:
        values = sorted(totals[month])
        assert (count, mean) == (len(values), pytest.approx(sum(values) / count))
        assert values[0] <= quantiles[0] <= quantiles[1] <= quantiles[2] <= values[-1]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(values, estimate) <= (probability + 0.002) * count + 1
            assert bisect_right(values, estimate) >= (probability - 0.002) * count - 1


def assert_best_seller_estimates(actual: list[tuple], exact: Counter) -> None:
    total = exact.total()
    assert {name for name in exact if exact[name] >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for product, estimate, total_rows in actual:
        assert total_rows == total
        assert exact[product] >= 0.004 * total
        assert abs(estimate - exact[product]) <= max(1, 0.001 * total)


def test_best_sellers(spark, data_dir):
    exact = Counter(
        product for (product,) in fetch_fact_rows("product_id", "items", data_dir)
    )
    assert_best_seller_estimates(
        rows_of(estimates.approx_best_selling_products(spark, data_dir)), exact
    )


def test_best_sellers_when_products_far_outnumber_counters(spark):
    product_expr = """CASE WHEN id < 1000 THEN 'early' WHEN id < 1790 THEN 'too rare'
                      WHEN id >= 199000 THEN '' WHEN id % 3 = 0 THEN 'bag' ELSE string(id) END"""
    items = spark.range(200_000, numPartitions=3).selectExpr(
        f"{product_expr} AS product_id"
    )
    exact = Counter(name for (name,) in rows_of(items))
    assert_best_seller_estimates(rows_of(sketches.estimate_best_sellers(items)), exact)
    assert (
        sketches.estimate_best_sellers(items.filter("product_id IS NULL")).count() == 0
    )
