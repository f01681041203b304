"""Incremental refresh of the stored marts after the fact tables change.

Every job that changes the facts also commits a refresh marker listing the affected months. A
refresh processes the pending markers and produces the same result as a full rebuild. Each step is
idempotent and the markers are cleared last, so an interrupted refresh can safely be rerun.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.months import order_month_number
from commerce_marts.operators import retention
from commerce_marts.operators.categories import category_sales
from commerce_marts.operators.revenue import monthly_revenue, revenue_growth
from commerce_marts.operators.skew import LookupTable
from commerce_marts.operators.staging import stage_items
from commerce_marts.plans.models import (
    CATEGORY_SALES,
    COHORT_RETENTION,
    CUSTOMER_HISTORIES,
    MARTS,
    MODELS,
    MONTHLY_CHURN,
    MONTHLY_REVENUE,
    REVENUE_GROWTH,
    build_models,
)
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS
from commerce_marts.session import run_concurrently
from commerce_marts.sources.warehouse import Change, Warehouse, new_change_id

PENDING_REFRESH_DIR = "_unrefreshed"


def mark_months_for_refresh(change: Change) -> None:
    """Add a refresh marker for the changed months if any mart exists. Call after writing facts."""
    months_with_inserts, months_with_deletes = change.fact_months()
    if (months_with_inserts or months_with_deletes) and any(
        map(change.warehouse.has_table, MARTS)
    ):
        marker = json.dumps(
            {"gained": sorted(months_with_inserts), "lost": sorted(months_with_deletes)}
        )
        change.add_text(f"{PENDING_REFRESH_DIR}/{new_change_id()}", marker)


def rebuild_models(warehouse: Warehouse, model_names: Collection[str]) -> None:
    """Rebuild models from the stored facts. Rebuilding all five marts clears existing markers."""
    marker_paths = _list_refresh_markers(warehouse)
    build_models(warehouse, warehouse.all_facts(), model_names)
    if marker_paths and set(MARTS) <= set(model_names):
        _clear_refresh_markers(warehouse, marker_paths)


def refresh_marts(warehouse: Warehouse) -> None:
    """Update all five marts for every load, merge and repair since the last refresh."""
    if missing := [
        table
        for table in (CUSTOMER_HISTORIES, *MARTS)
        if not warehouse.has_table(table)
    ]:
        raise ValueError(f"Build {', '.join(missing)} before a refresh.")
    marker_paths = _list_refresh_markers(warehouse)
    if not marker_paths:
        return
    markers = [json.loads(warehouse.folder.read_text(path)) for path in marker_paths]
    months = {
        month for marker in markers for month in (*marker["gained"], *marker["lost"])
    }
    refresh_revenue(warehouse, months)
    refresh_categories(warehouse, months)
    if any(marker["lost"] for marker in markers):
        restate_retention(warehouse, months)
    else:
        refresh_retention(warehouse, warehouse.facts(FACT_ORDERS, months))
    _clear_refresh_markers(warehouse, marker_paths)


def refresh_revenue(warehouse: Warehouse, months: Collection[int]) -> None:
    """Re-aggregate orders for the given months, then recompute growth from the monthly mart."""
    with warehouse.change() as change:
        recomputed_df = monthly_revenue(warehouse.facts(FACT_ORDERS, months))
        monthly_df = _replace_month_rows(change, MONTHLY_REVENUE, recomputed_df, months)
        change.replace(REVENUE_GROWTH, revenue_growth(monthly_df))


def refresh_categories(warehouse: Warehouse, months: Collection[int]) -> None:
    """Re-aggregate line items for the given months into the category mart."""
    with warehouse.change() as change:
        recomputed_df = category_sales(stage_items(warehouse.facts(FACT_ITEMS, months)))
        _replace_month_rows(change, CATEGORY_SALES, recomputed_df, months)


def refresh_retention(warehouse: Warehouse, new_orders_df: DataFrame) -> None:
    """Incrementally update the existing cohort and churn marts with appended orders.

    The stored customer histories record what the marts have already counted, so no facts are read.
    A late-arriving order can move a customer to an earlier cohort, so the entire old history is
    retracted and the new one added. Only a customer's new months are appended to the histories.
    """
    with warehouse.change() as change:
        new_histories_df = change.scratch(
            retention.customer_histories(new_orders_df, guests=True)
        )
        customer_lookup = LookupTable(
            new_histories_df.select("customer_id"), "customer_id"
        )
        old_histories_df = customer_lookup.join(
            warehouse.read(CUSTOMER_HISTORIES), "left_semi"
        )
        history_diff_df = change.scratch(
            retention.compare_histories(old_histories_df, new_histories_df)
        )

        def update_histories() -> None:
            added_months = F.array_except("after", "before").alias("months")
            changed_df = history_diff_df.filter("size(after) > size(before)")
            change.append(
                CUSTOMER_HISTORIES, changed_df.select("customer_id", added_months)
            )

        def update_cohorts() -> None:
            cohorts_df = warehouse.read(COHORT_RETENTION)
            change.replace(
                COHORT_RETENTION, retention.updated_cohorts(cohorts_df, history_diff_df)
            )

        def update_churn() -> None:
            activity_df = retention.update_monthly_activity(
                warehouse.read(MONTHLY_CHURN), history_diff_df
            )
            change.replace(MONTHLY_CHURN, retention.backward_churn(activity_df))

        updates_by_mart = {
            COHORT_RETENTION: update_cohorts,
            MONTHLY_CHURN: update_churn,
        }
        mart_updates = [
            update
            for mart, update in updates_by_mart.items()
            if warehouse.has_table(mart)
        ]
        run_concurrently(warehouse.spark, [update_histories, *mart_updates])


def restate_retention(warehouse: Warehouse, months: Collection[int]) -> None:
    """Recompute the cohort and churn marts when orders may have been deleted in the given months.

    Only the facts for these months are read. They replace the same months in the stored histories,
    so a customer whose first order was deleted moves to a later cohort.
    """
    with warehouse.change() as change:
        new_histories_df = retention.customer_histories(
            warehouse.facts(FACT_ORDERS, months), guests=True
        )
        restated_df = retention.restate_histories(
            warehouse.read(CUSTOMER_HISTORIES), new_histories_df, months
        )
        histories_df = change.replace(CUSTOMER_HISTORIES, restated_df)
        marts = {
            mart: MODELS[mart].build(histories_df)
            for mart in (COHORT_RETENTION, MONTHLY_CHURN)
        }
        run_concurrently(
            warehouse.spark, [partial(change.replace, *mart) for mart in marts.items()]
        )


def _list_refresh_markers(warehouse: Warehouse) -> list[str]:
    return [
        f"{PENDING_REFRESH_DIR}/{name}"
        for name in warehouse.folder.names(PENDING_REFRESH_DIR)
    ]


def _clear_refresh_markers(warehouse: Warehouse, marker_paths: Collection[str]) -> None:
    with warehouse.change() as change:
        change.retire(*marker_paths)


def _replace_month_rows(
    change: Change, mart: str, recomputed_df: DataFrame, months: Collection[int]
) -> DataFrame:
    unchanged_df = change.warehouse.read(mart).filter(
        ~order_month_number().isin(list(months))
    )
    return change.replace(
        mart, unchanged_df.unionByName(recomputed_df).hint("rebalance")
    )
