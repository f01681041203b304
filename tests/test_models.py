"""Tests for building, validating and refreshing materialized models, and for published views."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from commerce_marts.functions.months import month_number
from commerce_marts.plans import models, views
from commerce_marts.plans.loading import append_facts, append_feed
from commerce_marts.plans.merging import merge_feed
from commerce_marts.plans.quality import (
    ASSERTION_RESULTS,
    QualityGateError,
    check_models,
)
from commerce_marts.plans.refresh import (
    PENDING_REFRESH_DIR,
    refresh_marts,
    refresh_retention,
    refresh_revenue,
)
from commerce_marts.plans.upkeep import repair_reloads
from commerce_marts.schemas import FACT_ORDERS, RAW_ORDERS
from commerce_marts.sources.tables import read_facts, read_table
from commerce_marts.sources.warehouse import Warehouse
from tests.builders import data_files, make_input_df, line, order, record, store
from tests.comparing import assert_same_rows, rows_of
from tests.conftest import Stopped

JANUARY = "2025-01-05"
FEBRUARY = "2025-02-05"
MARCH = "2025-03-05"


def build(warehouse, *model_names: str) -> None:
    models.build_models(
        warehouse, warehouse.all_facts(), model_names or models.BUSINESS_MODELS
    )


def assert_marts_match_full_rebuild(warehouse) -> None:
    refreshed_rows = {mart: rows_of(warehouse.read(mart)) for mart in models.MARTS}
    build(warehouse)
    for mart in models.MARTS:
        assert_same_rows(refreshed_rows[mart], rows_of(warehouse.read(mart)))


def test_quality_gate_passes_valid_data_and_reports_every_failed_check(warehouse):
    store(warehouse, [order("A", JANUARY)], [line("A", JANUARY)])
    build(warehouse)
    results_df = check_models(warehouse, models.BUSINESS_MODELS, enforce=True)
    assert rows_of(results_df, "run_passed") == [(True,)] * 18

    store(warehouse, [order("A", JANUARY)], [line("A", JANUARY, quantity=None)])
    build(warehouse)
    with pytest.raises(QualityGateError) as exc_info:
        check_models(warehouse, models.BUSINESS_MODELS, enforce=True)
    assert "not_null(stg_fact_order_items.quantity)" in str(exc_info.value)
    assert "unique(stg_fact_orders.order_id)" in str(exc_info.value)
    assert warehouse.read(ASSERTION_RESULTS).filter("NOT passed").count() == 2
    monthly_df = warehouse.read(models.MONTHLY_REVENUE)
    assert rows_of(monthly_df, "total_orders", "revenue", "avg_order_value") == [
        (1, 20.0, 10.0)
    ]


def test_model_failure_leaves_all_tables_unchanged(warehouse, monkeypatch, caplog):
    model_names = (models.MONTHLY_REVENUE, models.REVENUE_GROWTH)
    store(warehouse, [order("A", JANUARY)])
    build(warehouse, *model_names)
    store(warehouse, [order("B", FEBRUARY)])
    failing_model = models.Model(
        model_names[0], lambda df: df.filter(F.raise_error("broken").isNull())
    )
    monkeypatch.setitem(models.MODELS, model_names[1], failing_model)
    with pytest.raises(Exception, match="broken"):
        build(warehouse, *model_names)
    assert [warehouse.read(name).count() for name in model_names] == [1, 1]
    assert "Model mart_revenue_mom failed" in caplog.text


def test_build_also_rebuilds_materialized_upstream_model(warehouse):
    store(warehouse, [order("A", JANUARY)])
    build(warehouse, models.MONTHLY_REVENUE)
    store(warehouse, [order("B", FEBRUARY)])
    build(warehouse, models.REVENUE_GROWTH)
    assert warehouse.read(models.MONTHLY_REVENUE).count() == 2
    assert not warehouse.has_table(models.STAGED_ORDERS)


def test_marts_derived_from_customer_histories_are_rebuilt_together(warehouse):
    store(warehouse, [order("A", JANUARY)])
    build(
        warehouse,
        models.CUSTOMER_HISTORIES,
        models.COHORT_RETENTION,
        models.MONTHLY_CHURN,
    )
    store(warehouse, [order("B", FEBRUARY)])
    build(warehouse, models.COHORT_RETENTION)
    assert warehouse.read(models.MONTHLY_CHURN).count() == 2


def test_missing_source_error_includes_table_name(warehouse):
    with pytest.raises(ValueError, match="fact_order_items"):
        models.build_models(warehouse, {}, [models.CATEGORY_SALES])


def test_incremental_refresh_matches_full_rebuild(spark, warehouse, awkward_dir):
    append_facts(warehouse, read_facts(spark, awkward_dir))
    build(warehouse)
    feed_df = read_table(spark, awkward_dir, RAW_ORDERS)
    for batch_df in (
        feed_df.filter("record_id < 30"),
        feed_df.filter("record_id >= 30"),
    ):
        appended_df = append_feed(warehouse, batch_df)[FACT_ORDERS]
        refresh_marts(warehouse)
    refresh_retention(warehouse, appended_df)
    assert_marts_match_full_rebuild(warehouse)


def test_refresh_applies_pending_repairs_merges_and_loads_after_crash(
    warehouse, stop_at_move
):
    seed_rows = [("moved", JANUARY), ("twice", FEBRUARY), ("twice", FEBRUARY)]
    store(
        warehouse, [order(*row) for row in seed_rows], [line(*row) for row in seed_rows]
    )
    with pytest.raises(ValueError, match="before a refresh"):
        refresh_marts(warehouse)
    build(warehouse)
    store(warehouse, [order("guest", "2024-01-01", customer=None)])
    refresh_marts(warehouse)
    repair_reloads(warehouse)
    merge_feed(
        warehouse,
        make_input_df(warehouse.spark, RAW_ORDERS, [record(1, "moved", MARCH, "20")]),
    )
    store(warehouse, [order("new", "2025-06-01", customer="C2")])
    stop_at_move(f"^{models.CATEGORY_SALES}")
    with pytest.raises(Stopped):
        refresh_marts(warehouse)
    refresh_marts(warehouse)
    assert_marts_match_full_rebuild(warehouse)
    assert warehouse.folder.names(PENDING_REFRESH_DIR) == []


def test_revenue_refresh_prunes_unaffected_partitions(warehouse):
    store(warehouse, [order("A", JANUARY), order("B", MARCH, 30.0)])
    build(warehouse, models.MONTHLY_REVENUE, models.REVENUE_GROWTH)
    # Deliberately corrupt the existing files so that reading these partitions would fail.
    for path in data_files(warehouse, FACT_ORDERS):
        path.write_bytes(b"no longer Parquet")
    store(warehouse, [order("C", FEBRUARY, 20.0)])
    refresh_revenue(warehouse, {month_number(2025, 2)})
    growth_df = warehouse.read(models.REVENUE_GROWTH)
    expected = [(10.0, None), (30.0, 1.0), (60.0, 0.5)]
    assert rows_of(growth_df, "cumulative_revenue", "revenue_growth_rate") == expected


def test_late_arriving_order_reassigns_customer_and_drops_empty_cohort(warehouse):
    store(warehouse, [order("A", FEBRUARY), order("B", MARCH)])
    build(warehouse, models.CUSTOMER_HISTORIES, models.COHORT_RETENTION)
    refresh_retention(
        warehouse, make_input_df(warehouse.spark, FACT_ORDERS, [order("C", JANUARY)])
    )
    expected = [(datetime(2025, 1, 1), month_offset, 1) for month_offset in range(3)]
    assert rows_of(warehouse.read(models.COHORT_RETENTION)) == expected


def test_views_are_sorted_replaceable_and_reflect_new_data(spark, tmp_path, database):
    warehouse = Warehouse(spark, str(tmp_path), database)
    units_by_category = {"few": 1.0, "unknown": None, "many": 9.0}
    lines = [
        line("A", MARCH, quantity=units, category=name)
        for name, units in units_by_category.items()
    ]
    store(warehouse, [order("A", MARCH, 1500.5)], lines)
    views.publish_views(spark, database)
    published_views = views.publish_views(spark, database)
    ranked_categories = [
        row.category for row in published_views[views.CATEGORY_SALES].collect()
    ]
    assert ranked_categories == ["many", "few", "unknown"]

    store(warehouse, [order("B", JANUARY, 3001.0)])
    view_rows = spark.sql(f"SELECT * FROM {database}.v_revenue_mom").collect()
    assert list(map(tuple, view_rows)) == [
        (202501, "3,001", "", None, "3,001"),
        (202503, "1,501", "-1,501", -0.5, "4,502"),
    ]


def test_churn_view_uses_next_month_and_churn_mart_uses_previous_month(
    spark, tmp_path, database
):
    warehouse = Warehouse(spark, str(tmp_path), database)
    order_dates = {
        "loyal": (JANUARY, FEBRUARY),
        "returns": (JANUARY, MARCH),
        None: (FEBRUARY, MARCH),
    }
    store(
        warehouse,
        [
            order("A", day, customer=customer)
            for customer in order_dates
            for day in order_dates[customer]
        ],
    )
    build(warehouse, models.MONTHLY_CHURN)
    views.publish_views(spark, database, [views.MONTHLY_CHURN])

    def get_active_and_churned_counts(table_name: str) -> list[tuple]:
        columns = ("order_month_start", "active_customers", "churned_customers")
        return [
            row[1:]
            for row in rows_of(spark.table(f"{database}.{table_name}"), *columns)
        ]

    assert get_active_and_churned_counts(views.MONTHLY_CHURN) == [
        (2, 1),
        (2, 1),
        (2, 2),
    ]
    assert get_active_and_churned_counts(models.MONTHLY_CHURN) == [
        (2, 2),
        (1, 0),
        (1, 1),
    ]
