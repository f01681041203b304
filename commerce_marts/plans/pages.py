"""Dashboard pages, each derived only from stored marts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from commerce_marts.operators import dashboards
from commerce_marts.plans.models import (
    CATEGORY_SALES,
    COHORT_RETENTION,
    MONTHLY_CHURN,
    MONTHLY_REVENUE,
    REVENUE_GROWTH,
)
from commerce_marts.sources.warehouse import Warehouse


class DashboardPage(NamedTuple):
    """The function that computes a page's metrics, and its input marts in argument order."""

    derive: Callable[..., DataFrame]
    marts: tuple[str, ...]


PAGES = {
    "headlines": DashboardPage(
        dashboards.monthly_summary,
        (
            MONTHLY_REVENUE,
            REVENUE_GROWTH,
            CATEGORY_SALES,
            COHORT_RETENTION,
            MONTHLY_CHURN,
        ),
    ),
    "revenue": DashboardPage(
        dashboards.revenue_overview, (MONTHLY_REVENUE, REVENUE_GROWTH, MONTHLY_CHURN)
    ),
    "categories": DashboardPage(dashboards.category_performance, (CATEGORY_SALES,)),
    "retention": DashboardPage(dashboards.retention_matrix, (COHORT_RETENTION,)),
}


def read_page(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the metrics for the given dashboard page."""
    page = PAGES[name]
    return page.derive(*map(warehouse.read, page.marts))
