"""Tests for the ML models: holdout accuracy, future data leakage, and very small inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from commerce_marts.functions.months import month_number, order_month_number
from commerce_marts.learning.churn import predict_churn
from commerce_marts.learning.forecast import forecast_category_revenue
from commerce_marts.learning.lifetime_value import predict_lifetime_value
from commerce_marts.learning.projection import project_customer_base
from commerce_marts.queries import predictions
from commerce_marts.queries.duckdb_sql import expand_includes
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS, PRODUCT_CATALOG
from commerce_marts.sources.tables import read_table
from tests.builders import append_parquet_file, make_input_df, line, order
from tests.comparing import assert_same_rows, rows_of, run_duckdb

SEPTEMBER = month_number(2025, 9)
NOVEMBER = month_number(2025, 11)
TOY_PRODUCTS = [{"product_id": "P1", "category": "toys", "price": 10.0}]
ML_QUERIES = (
    predictions.predict_next_month_churn,
    predictions.forecast_category_revenue,
    predictions.cluster_customers_by_behavior,
    predictions.predict_customer_lifetime_value,
    predictions.backtest_customer_lifetime_value,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def fetch_duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_duckdb(expand_includes(sql), data_dir)[1]


def compute_roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_churn_predictions_outperform_naive_baselines(spark, data_dir):
    activity = fetch_duckdb_rows(
        "SELECT order_yyyymm, customer_id FROM {{parts/visits}}", data_dir
    )
    oct_active, nov_active, dec_active = (
        {customer for month, customer in activity if month == target_month} - {None}
        for target_month in (202510, 202511, 202512)
    )
    rows = rows_of(predictions.predict_next_month_churn(spark, data_dir))
    assert {row[::2] for row in rows} == {
        (customer, customer not in dec_active) for customer in nov_active
    }
    customers, probabilities, churned = map(np.array, zip(*rows))
    inactive_prior_month = np.array(
        [float(customer not in oct_active) for customer in customers]
    )
    assert compute_roc_auc(probabilities, churned) > compute_roc_auc(
        inactive_prior_month, churned
    )
    prior_churn_rate = len(oct_active - nov_active) / len(oct_active)
    assert np.mean((probabilities - churned) ** 2) < np.mean(
        (prior_churn_rate - churned) ** 2
    )


def test_churn_predictions_ignore_future_rows_duplicates_and_row_order(
    spark, data_root
):
    orders_df = read_table(spark, data_root / "sf0.01", FACT_ORDERS)
    history_df = orders_df.filter(order_month_number() <= NOVEMBER)
    duplicated_df = history_df.union(history_df).repartition(5)
    assert rows_of(predict_churn(duplicated_df, NOVEMBER)) == rows_of(
        predict_churn(orders_df, NOVEMBER)
    )


def test_forecasts_outperform_naive_last_month_baseline(spark, data_dir):
    revenue_sql = (
        "SELECT category, order_yyyymm, fsum(amount) FROM {{parts/items}} GROUP BY ALL"
    )
    revenue = {
        (category, month): amount
        for category, month, amount in fetch_duckdb_rows(revenue_sql, data_dir)
    }
    rows = rows_of(predictions.forecast_category_revenue(spark, data_dir))
    categories = fetch_duckdb_rows(
        "SELECT DISTINCT category FROM product_catalog", data_dir
    )
    months = (202510, 202511, 202512)
    assert [row[:2] for row in rows] == [
        (name, month) for (name,) in categories for month in months
    ]
    for category, month, _, naive, actual in rows:
        assert [naive, actual] == pytest.approx(
            [revenue[category, m] for m in (202509, month)]
        )
    forecast, naive, actual = np.array([row[2:] for row in rows]).T
    assert abs(forecast - actual).sum() < abs(naive - actual).sum()


def test_forecasts_fit_trend_and_seasonality_despite_outliers_duplicates_and_future_rows(
    spark,
):
    def expected_revenue(month: int) -> float:
        return 1000 * 1.5 ** ((month - SEPTEMBER) / 12) * (2 if month % 12 == 11 else 1)

    def make_lines(month: int) -> list[dict]:
        day = f"{month // 12}-{month % 12 + 1:02d}-01"
        return [
            line(f"O{i}", day, price=expected_revenue(month) / 20) for i in range(20)
        ]

    history = [
        row
        for month in range(SEPTEMBER - 20, SEPTEMBER + 1)
        for row in make_lines(month)
    ]
    history += [
        *make_lines(NOVEMBER - 12),
        line("trial", "2023-10-01"),
        line("stray", "1970-01-01"),
    ]

    def run_forecast(rows: list[dict]) -> list[float]:
        input_dfs = make_input_df(spark, FACT_ITEMS, rows), make_input_df(
            spark, PRODUCT_CATALOG, TOY_PRODUCTS
        )
        return [
            row[2] for row in rows_of(forecast_category_revenue(*input_dfs, SEPTEMBER))
        ]

    forecast = run_forecast(history)
    assert forecast == pytest.approx(
        [expected_revenue(SEPTEMBER + step) for step in (1, 2, 3)], rel=0.1
    )
    assert run_forecast(history + make_lines(NOVEMBER) * 300) == forecast


def test_clusters_are_compact_and_deterministic(spark, data_dir):
    rows = rows_of(predictions.cluster_customers_by_behavior(spark, data_dir))
    features_sql = """
        SELECT customer_id, DATE '2026-01-01' - max(order_date::DATE), ln(count(*)),
               ln(1 + greatest(sum(amount), 0))
        FROM {{parts/orders}} WHERE order_year = 2025 AND customer_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        [row[:4] for row in rows], fetch_duckdb_rows(features_sql, data_dir)
    )
    assert rows_of(predictions.cluster_customers_by_behavior(spark, data_dir)) == rows

    points, clusters = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points /= points.std(axis=0)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    spend_quintiles = np.array_split(points[points[:, 2].argsort()], 5)
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in spend_quintiles
    )
    assert ((points - centroids[clusters]) ** 2).sum() < baseline_inertia


def test_predicted_spend_outperforms_prior_six_month_baseline(spark, data_dir):
    half_year_spend_sql = """
        SELECT customer_id, fsum(if(order_yyyymm BETWEEN 202501 AND 202506, amount, 0)),
               fsum(if(order_yyyymm > 202506, amount, 0))
        FROM (SELECT DISTINCT * FROM {{parts/orders}}) WHERE amount IS NOT NULL GROUP BY ALL"""
    spend = {
        customer: amounts
        for customer, *amounts in fetch_duckdb_rows(half_year_spend_sql, data_dir)
    }
    orders_df = read_table(spark, data_dir, FACT_ORDERS)
    predictions_df = predict_lifetime_value(orders_df, month_number(2025, 6), horizon=6)
    rows = rows_of(predictions_df, "customer_id", "remaining_value")
    predicted, baseline, actual = np.array(
        [(value, *spend.get(customer, (0, 0))) for customer, value in rows]
    ).T
    assert np.mean(abs(predicted - actual)) < np.mean(abs(baseline - actual))
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)

    backtest_df = predictions.backtest_customer_lifetime_value(spark, data_dir)
    totals = np.sum(
        rows_of(backtest_df, "customers", "predicted_spend", "actual_spend"), axis=0
    )
    assert totals == pytest.approx([len(rows), predicted.sum(), actual.sum()], rel=0.01)


def test_predicted_spend_generalizes_to_cutoff_not_used_for_tuning(spark, data_dir):
    half_year_spend_sql = """
        SELECT customer_id, fsum(if(order_yyyymm BETWEEN 202407 AND 202412, amount, 0)),
               fsum(if(order_yyyymm BETWEEN 202501 AND 202506, amount, 0))
        FROM (SELECT DISTINCT * FROM {{parts/orders}}) WHERE amount IS NOT NULL GROUP BY ALL"""
    spend = {
        customer: amounts
        for customer, *amounts in fetch_duckdb_rows(half_year_spend_sql, data_dir)
    }
    orders_df = read_table(spark, data_dir, FACT_ORDERS)
    predictions_df = predict_lifetime_value(
        orders_df, month_number(2024, 12), horizon=6
    )
    rows = rows_of(predictions_df, "customer_id", "remaining_value")
    predicted, baseline, actual = np.array(
        [(value, *spend.get(customer, (0, 0))) for customer, value in rows]
    ).T
    assert np.mean(abs(predicted - actual)) < np.mean(abs(baseline - actual))
    assert np.mean((predicted - actual) ** 2) < np.mean((baseline - actual) ** 2)
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_active_customer_has_higher_remaining_value_than_churned_customer(spark):
    days = [f"2025-{month:02d}-01" for month in range(1, 12)]
    order_dates = {
        "regular": days,
        "stopped": days[:4],
        "stray": ["1970-01-01"],
        "next": ["2026-01-01"],
    }
    orders = [
        order(customer + day, day, 10.0, customer)
        for customer in order_dates
        for day in order_dates[customer]
    ]
    predictions_df = predict_lifetime_value(
        make_input_df(spark, FACT_ORDERS, orders * 2), NOVEMBER
    )
    by_customer = {row.customer_id: row for row in predictions_df.collect()}
    assert set(by_customer) == {"regular", "stopped", "stray"}
    assert by_customer["regular"].spend_per_active_month == 10.0
    assert (
        by_customer["regular"].remaining_value
        > 10 * by_customer["stopped"].remaining_value
        > 0
    )
    assert (
        by_customer["regular"].remaining_value
        > by_customer["stray"].remaining_value
        > 0
    )


def test_lifetime_value_covers_all_customers_with_unbounded_horizon(spark):
    days = [f"2025-{month:02d}-01" for month in range(1, 13)]
    rows = [
        *(order(day, day) for day in days),
        order("later", "2031-01-01", customer="C2"),
    ]
    orders_df = make_input_df(spark, FACT_ORDERS, rows)
    prediction_dfs = (
        predict_lifetime_value(orders_df, horizon=months)
        for months in (None, 120, 10**6)
    )
    unbounded, ten_year, long_horizon = (
        dict(rows_of(df, "customer_id", "remaining_value")) for df in prediction_dfs
    )
    assert set(unbounded) == {"C1", "C2"}
    assert unbounded == long_horizon and unbounded["C1"] > ten_year["C1"]


def test_models_use_full_five_year_history(spark):
    rng = np.random.default_rng(1)
    catalog_df = make_input_df(spark, PRODUCT_CATALOG, TOY_PRODUCTS)
    all_purchases = [
        (
            f"{year}-{month:02d}-01",
            10.0 * (1 + (year == 2021) * month),
            f"C{customer_idx}",
        )
        for year in range(2021, 2026)
        for month in range(1, 13)
        for customer_idx in range(20)
        if rng.random() < 0.3 + customer_idx / 40
    ]

    def run_models(first_year: int) -> list[list[tuple]]:
        purchases = [
            purchase for purchase in all_purchases if purchase[0] >= f"{first_year}"
        ]
        orders_df = make_input_df(
            spark, FACT_ORDERS, [order("A", *purchase) for purchase in purchases]
        )
        items_df = make_input_df(
            spark,
            FACT_ITEMS,
            [line(customer, day, price=amount) for day, amount, customer in purchases],
        )
        return [
            rows_of(predict_churn(orders_df, NOVEMBER)),
            rows_of(
                predict_lifetime_value(orders_df), "customer_id", "remaining_value"
            ),
            rows_of(forecast_category_revenue(items_df, catalog_df, SEPTEMBER)),
        ]

    for five_year_result, four_year_result in zip(run_models(2021), run_models(2022)):
        assert five_year_result != four_year_result


def test_projection_keeps_existing_customers_and_adds_new_customers(spark):
    orders = [
        order("A", "2025-12-01", customer="new"),
        order("B", "2020-01-01", customer="gone"),
    ]
    rows = rows_of(
        project_customer_base(make_input_df(spark, FACT_ORDERS, orders), 2025)
    )
    assert [row[2] for row in rows[:4]] == [1, 0, 0, 1]
    assert [row[2] for row in rows[-4:]] == pytest.approx([2, 0, 0, 1])


@pytest.mark.parametrize("query", ML_QUERIES)
def test_models_return_finite_values_for_edge_case_small_and_empty_inputs(
    spark, awkward_dir, tmp_path, query
):
    def assert_finite_results(input_dir) -> None:
        for row in rows_of(query(spark, str(input_dir))):
            assert None not in row
            assert all(
                math.isfinite(value) for value in row if isinstance(value, float)
            )

    assert_finite_results(awkward_dir)
    append_parquet_file(tmp_path, PRODUCT_CATALOG, TOY_PRODUCTS)
    for days in ([], ["2025-06-01", "2025-11-01"], ["2025-10-01", "2025-11-02"]):
        append_parquet_file(
            tmp_path, FACT_ORDERS, [order("A", day, customer=days[0]) for day in days]
        )
        append_parquet_file(tmp_path, FACT_ITEMS, [line("A", day) for day in days])
        assert_finite_results(tmp_path)
