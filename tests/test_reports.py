"""Tests for dashboards, country reports, the cube and reconciliations on hand-checkable data."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from commerce_marts.operators import dashboards, geography, reconcile
from commerce_marts.operators.revenue import revenue_cube
from commerce_marts.plans import models, views
from commerce_marts.sources.warehouse import Warehouse
from tests.builders import line, order, store
from tests.comparing import assert_same_rows, rows_of

# Order ID, date, total, customer, country and category. Each order has one line item.
SALES = [
    ("A", "2024-01-10", 10.0, "ann", "SE", "toys"),
    ("B", "2024-12-10", 20.0, "ann", "SE", "toys"),
    ("C", "2024-12-11", 60.0, "bo", "NO", "books"),
    ("D", "2025-01-10", 30.0, "ann", "NO", "toys"),
    ("E", "2025-01-11", 10.0, None, "SE", "books"),
]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Return a function that reads a fact table, model or view built from SALES by name."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("by-hand")), "by_hand")
    orders = [order(*sale[:4], customer_country=sale[4]) for sale in SALES]
    store(
        warehouse,
        orders,
        [line(*sale[:2], price=sale[2], category=sale[5]) for sale in SALES],
    )
    models.build_models(warehouse, warehouse.all_facts(), models.BUSINESS_MODELS)
    views.publish_views(spark, "by_hand")
    return lambda name: spark.table(f"by_hand.{name}")


def increment_column_where(df, column: str, condition: str):
    return df.withColumn(column, F.col(column) + F.expr(f"int({condition})"))


def test_revenue_overview(table):
    marts = map(
        table, (models.MONTHLY_REVENUE, models.REVENUE_GROWTH, models.MONTHLY_CHURN)
    )
    assert rows_of(dashboards.revenue_overview(*marts)) == [
        (202401, 1, 10, 10, None, 1, 10, None, 10),
        (202412, 2, 80, 40, 7, 2, 40, None, 90),
        (202501, 2, 40, 20, -0.5, 1, 40, 3, 40),
    ]


def test_category_performance(table):
    assert rows_of(dashboards.category_performance(table(models.CATEGORY_SALES))) == [
        (2024, 1, "toys", 10, 1, 1, 1, None),
        (2024, 12, "books", 60, 1, 0.75, 1, None),
        (2024, 12, "toys", 20, 1, 0.25, 2, None),
        (2025, 1, "books", 10, 1, 0.25, 2, -50 / 60),
        (2025, 1, "toys", 30, 1, 0.75, 1, 0.5),
    ]


def test_retention_matrix(table):
    january_cohort = [
        (datetime(2024, 1, 1), age, 1, *[int(age in (0, 11, 12))] * 2)
        for age in range(13)
    ]
    december_cohort = [
        (datetime(2024, 12, 1), 0, 1, 1, 1),
        (datetime(2024, 12, 1), 1, 1, 0, 0),
    ]
    assert (
        rows_of(dashboards.retention_matrix(table(models.COHORT_RETENTION)))
        == january_cohort + december_cohort
    )


def test_relocated_customer_counts_as_retained_in_original_country(table):
    orders_df = table("fact_orders")
    assert rows_of(geography.active_customers_by_country(orders_df)) == [
        (202401, "SE", 1, 1, 1, 1),
        (202412, "NO", 1, 1, 1, 0.5),
        (202412, "SE", 1, 1, 1, 0.5),
        (202501, "NO", 1, 1, 1, 1),
    ]
    assert rows_of(geography.churn_by_country(orders_df)) == [
        (202401, "SE", 1, 1, 1, 1, 1),
        (202412, "NO", 1, 1, 1, 0.5, 2),
        (202412, "SE", 1, 0, 0, 0.5, 0),
        (202501, "NO", 1, 1, 1, 1, 1),
    ]
    assert rows_of(geography.cohort_retention_by_country(orders_df)) == [
        ("NO", datetime(2024, 12, 1), 0, 1, 1),
        *(("SE", datetime(2024, 1, 1), age, 1, 1) for age in (0, 11, 12)),
    ]


def test_cube_counts_distinct_customers_per_grouping_set(table):
    cube_df = revenue_cube(
        table(models.STAGED_ORDERS), ("order_year", "customer_country")
    )
    expected = [
        ("00", None, None, 5, 2, 130, 26),
        ("01", None, "NO", 2, 2, 90, 45),
        ("01", None, "SE", 3, 1, 40, 40 / 3),
        ("10", 2024, None, 3, 2, 90, 30),
        ("10", 2025, None, 2, 1, 40, 20),
        ("11", 2024, "NO", 1, 1, 60, 60),
        ("11", 2024, "SE", 2, 1, 30, 15),
        ("11", 2025, "NO", 1, 1, 30, 30),
        ("11", 2025, "SE", 1, 0, 10, 10),
    ]
    assert_same_rows(rows_of(cube_df), expected)


def test_reconcile_order_totals_detects_changed_and_missing_line_items(table):
    items_df = increment_column_where(
        table("fact_order_items"), "line_total", "order_id = 'B'"
    )
    result_df = reconcile.reconcile_order_totals(
        table("fact_orders"), items_df.filter("order_id != 'C'")
    )
    expected = [("B", "total_differs", -1), ("C", "no_items", None)]
    assert rows_of(result_df, "order_id", "finding", "difference") == expected


def test_reconcile_category_revenue_detects_mart_mismatch(table):
    sales_df = increment_column_where(
        table(models.CATEGORY_SALES), "category_revenue", "order_month = 12"
    )
    result_df = reconcile.reconcile_category_revenue(table("fact_orders"), sales_df)
    expected = [(202401, 0, True), (202412, -2, False), (202501, 0, True)]
    assert rows_of(result_df, "order_yyyymm", "unexplained", "balanced") == expected


def test_reconcile_customer_metrics_detects_cohort_and_churn_mismatches(table):
    result_df = reconcile.reconcile_customer_metrics(
        table("fact_orders"),
        table(views.ACTIVE_CUSTOMERS),
        increment_column_where(
            table(models.COHORT_RETENTION),
            "active_customers",
            "months_since_cohort = 11",
        ),
        table(views.MONTHLY_CHURN),
        increment_column_where(
            table(models.MONTHLY_CHURN), "retained_customers", "retained_customers > 0"
        ),
    )
    expected = [(202401, True), (202412, False), (202501, False)]
    assert rows_of(result_df, "order_yyyymm", "consistent") == expected


def test_reconcile_revenue_layers_detects_count_and_running_total_mismatches(table):
    result_df = reconcile.reconcile_revenue_layers(
        *map(table, ("fact_orders", views.MONTHLY_REVENUE, views.REVENUE_GROWTH)),
        increment_column_where(
            table(models.MONTHLY_REVENUE), "total_orders", "order_yyyymm = 202412"
        ),
        increment_column_where(
            table(models.REVENUE_GROWTH), "cumulative_revenue", "order_yyyymm = 202501"
        ),
    )
    expected = [(202401, True), (202412, False), (202501, False)]
    assert rows_of(result_df, "order_yyyymm", "consistent") == expected
