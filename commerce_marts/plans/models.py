"""Definitions, build logic and data quality assertions for the staging tables and marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.operators import retention, staging
from commerce_marts.operators.categories import category_sales
from commerce_marts.operators.census import compute_control_totals, union_with_label
from commerce_marts.operators.revenue import monthly_revenue, revenue_growth
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS, FACT_TABLES
from commerce_marts.session import run_concurrently
from commerce_marts.sources.warehouse import Change, Warehouse

STAGED_ORDERS = "stg_fact_orders"
STAGED_ITEMS = "stg_fact_order_items"
CUSTOMER_HISTORIES = "customer_histories"
MONTHLY_REVENUE = "mart_monthly_revenue"
REVENUE_GROWTH = "mart_revenue_mom"
CATEGORY_SALES = "mart_category_sales_monthly"
COHORT_RETENTION = "mart_cohort_retention"
MONTHLY_CHURN = "mart_monthly_churn"
STARTER_FIRST = "starter_first"
STARTER_SECOND = "starter_second"

logger = logging.getLogger(__name__)


class Model(NamedTuple):
    """A table derived from one source, with its control column, assertions and sort order.

    A model without a source is built from the Spark session. One without a control column is an
    intermediate table shared by other models, and is excluded from the model report.
    """

    source: str | None
    build: Callable[..., DataFrame]
    control_column: str | None = None
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    order: tuple[str, ...] = ()


MODELS = {
    STAGED_ORDERS: Model(
        FACT_ORDERS,
        staging.stage_orders,
        "order_total",
        not_null=("order_id", "order_year", "order_month"),
        unique=("order_id",),
    ),
    STAGED_ITEMS: Model(
        FACT_ITEMS,
        staging.stage_items,
        "line_total",
        not_null=("order_id", "category", "quantity"),
    ),
    MONTHLY_REVENUE: Model(
        STAGED_ORDERS,
        monthly_revenue,
        "revenue",
        not_null=("order_yyyymm", "revenue"),
        unique=("order_yyyymm",),
        order=("order_yyyymm",),
    ),
    REVENUE_GROWTH: Model(
        MONTHLY_REVENUE,
        revenue_growth,
        "cumulative_revenue",
        not_null=("order_yyyymm", "revenue"),
        unique=("order_yyyymm",),
        order=("order_yyyymm",),
    ),
    CATEGORY_SALES: Model(
        STAGED_ITEMS,
        category_sales,
        "category_revenue",
        not_null=("category", "category_revenue"),
        order=("order_year", "order_month", "category"),
    ),
    CUSTOMER_HISTORIES: Model(
        STAGED_ORDERS, partial(retention.customer_histories, guests=True)
    ),
    COHORT_RETENTION: Model(
        CUSTOMER_HISTORIES,
        retention.cohort_retention,
        "active_customers",
        not_null=("cohort_month",),
        order=("cohort_month", "months_since_cohort"),
    ),
    MONTHLY_CHURN: Model(
        CUSTOMER_HISTORIES,
        lambda histories: retention.backward_churn(
            retention.monthly_activity(histories)
        ),
        "churned_customers",
        not_null=("order_month_start", "churn_rate"),
        order=("order_month_start",),
    ),
    STARTER_FIRST: Model(
        None, staging.starter_first, "id", not_null=("id",), unique=("id",)
    ),
    STARTER_SECOND: Model(
        STARTER_FIRST, staging.starter_second, "id", not_null=("id",), unique=("id",)
    ),
}
ALL_MODELS = tuple(MODELS)
MARTS = (
    MONTHLY_REVENUE,
    REVENUE_GROWTH,
    CATEGORY_SALES,
    COHORT_RETENTION,
    MONTHLY_CHURN,
)
# The first starter model intentionally fails an assertion, so production runs exclude both.
BUSINESS_MODELS = tuple(
    name for name in MODELS if name not in (STARTER_FIRST, STARTER_SECOND)
)


def get_source_tables(model_names: Collection[str]) -> set[str]:
    """Return the fact tables that the given models depend on."""
    return {
        MODELS[model].source for name in model_names for model in _iter_lineage(name)
    } & set(FACT_TABLES)


def build_models(
    warehouse: Warehouse,
    facts: Mapping[str, DataFrame],
    model_names: Collection[str] = ALL_MODELS,
) -> None:
    """Build the given models from the fact tables and replace their tables in a single commit.

    Each model starts as soon as its source is written. An upstream model that was not requested is
    computed but not persisted, unless its table already exists and would otherwise become stale.
    If any model fails, all existing tables are left unchanged.
    """
    required_models = {model for name in model_names for model in _iter_lineage(name)}
    if CUSTOMER_HISTORIES in required_models and warehouse.has_table(
        CUSTOMER_HISTORIES
    ):
        # An incremental refresh assumes both marts are in sync with the stored histories.
        required_models.update(
            filter(warehouse.has_table, (COHORT_RETENTION, MONTHLY_CHURN))
        )

    def build_downstream(
        sources: Mapping[str | None, DataFrame | SparkSession],
    ) -> None:
        ready_models = (
            name
            for name in MODELS
            if name in required_models and MODELS[name].source in sources
        )
        jobs = [
            partial(build_model, name, sources[MODELS[name].source])
            for name in ready_models
        ]
        run_concurrently(warehouse.spark, jobs)

    def build_model(name: str, source: DataFrame | SparkSession) -> None:
        rows = MODELS[name].build(source)
        should_write = name in model_names or warehouse.has_table(name)
        build_downstream(
            {name: _write_model(change, name, rows) if should_write else rows}
        )

    if missing_tables := get_source_tables(model_names) - set(facts):
        raise ValueError(f"These models also need {', '.join(sorted(missing_tables))}.")
    with warehouse.change() as change:
        build_downstream({**facts, None: warehouse.spark})


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored model. Files do not preserve order, so marts are sorted by key, nulls last."""
    rows = warehouse.read(name)
    sort_columns = MODELS[name].order
    return rows.orderBy(*map(F.asc_nulls_last, sort_columns)) if sort_columns else rows


def build_model_report(
    warehouse: Warehouse, model_names: Collection[str] = ALL_MODELS
) -> DataFrame:
    """Return the row count and control total of each stored model."""
    control_columns = {
        name: MODELS[name].control_column
        for name in model_names
        if MODELS[name].control_column
    }
    totals = {
        name: compute_control_totals(warehouse.read(name), control_columns[name])
        for name in control_columns
    }
    return union_with_label("model", totals)


def _iter_lineage(name: str) -> Iterator[str]:
    yield name
    if MODELS[name].source in MODELS:
        yield from _iter_lineage(MODELS[name].source)


def _write_model(change: Change, name: str, rows: DataFrame) -> DataFrame:
    try:
        written_rows = change.replace(name, rows)
    except Exception:
        logger.error("Model %s failed, so no table is replaced.", name)
        raise
    logger.info("Model %s is built.", name)
    return written_rows
