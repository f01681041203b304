"""The query layer: named views over the registered fact tables, for analysts and BI tools.

Views are stored in the catalog as SQL text and are not materialized, so they always reflect the
current facts. They intentionally differ from the similarly named marts: they count order rows
rather than distinct ids, format amounts for display, and use forward-looking churn.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.money import (
    difference_sql,
    growth_rate_sql,
    mean_sql,
    format_millions_sql,
    sum_sql,
    format_whole_amount_sql,
)
from commerce_marts.functions.months import month_start_sql
from commerce_marts.operators.census import compute_control_totals, union_with_label
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS
from commerce_marts.sources.catalog import qualified_name

ORDERS_BASE = "v_fact_orders_base"
MONTHLY_REVENUE = "v_monthly_revenue"
REVENUE_GROWTH = "v_revenue_mom"
CATEGORY_SALES = "v_category_sales_monthly"
ACTIVE_CUSTOMERS = "v_monthly_active_customers"
COHORT_RETENTION = "v_cohort_retention"
MONTHLY_CHURN = "v_monthly_churn"


class View(NamedTuple):
    """A view definition: a query over ``{source}`` and the column summed for its control total."""

    source: str
    control_column: str
    query: str


_MONTH_NUMBER_SQL = "order_year_int * 12 + order_month_int - 1"
# The hash prefix speeds up the sort without changing the groups; see ``columns.hash_prefixed_keys``.
_CUSTOMER_KEY_SQL = "hash(customer_customer_id), customer_customer_id"

_ORDERS_BASE_QUERY = f"""
    SELECT order_id, customer_customer_id, customer_country, customer_segment, sales_channel,
           payment_method, payment_status, currency, order_total, order_year, order_month,
           int(order_year) AS order_year_int,
           int(order_month) AS order_month_int,
           order_year_int * 100 + order_month_int AS order_yyyymm,
           {month_start_sql(_MONTH_NUMBER_SQL)} AS order_month_start
    FROM {{source}}"""

_MONTHLY_REVENUE_QUERY = f"""
    WITH totals AS (
        SELECT order_yyyymm, count(*) AS orders,
               {sum_sql("order_total")} AS amount, {mean_sql("order_total")} AS mean_amount
        FROM {{source}}
        GROUP BY order_yyyymm
    )
    SELECT int(order_yyyymm div 100) AS order_year, order_yyyymm % 100 AS order_month,
           order_yyyymm, orders, amount AS raw_revenue,
           {format_millions_sql("amount")} AS revenue_millions,
           round(mean_amount, 2) AS avg_order_value
    FROM totals
    ORDER BY order_yyyymm"""

_REVENUE_GROWTH_QUERY = f"""
    WITH totals AS (
        SELECT order_yyyymm, {sum_sql("order_total")} AS amount
        FROM {{source}}
        GROUP BY order_yyyymm
    ), trend AS (
        SELECT *, lag(amount) OVER (ORDER BY order_yyyymm) AS earlier,
               {sum_sql("amount", over="ORDER BY order_yyyymm")} AS so_far
        FROM totals
    )
    SELECT order_yyyymm,
           {format_whole_amount_sql("amount")} AS revenue,
           {format_whole_amount_sql(difference_sql("amount", "earlier"))} AS revenue_change,
           {growth_rate_sql("amount", "earlier")} AS revenue_growth_rate,
           {format_whole_amount_sql("so_far")} AS running_revenue
    FROM trend
    ORDER BY order_yyyymm"""

_CATEGORY_SALES_QUERY = f"""
    WITH totals AS (
        SELECT int(order_year) AS order_year, int(order_month) AS order_month, category,
               {sum_sql("line_total")} AS amount, sum(quantity) AS units_sold
        FROM {{source}}
        GROUP BY ALL
    )
    SELECT order_year, order_month, category,
           {format_whole_amount_sql("amount")} AS category_revenue, units_sold
    FROM totals
    ORDER BY units_sold DESC NULLS LAST, order_year, order_month, category NULLS LAST"""

_ACTIVE_CUSTOMERS_QUERY = f"""
    SELECT order_year_int * 100 + order_month_int AS order_yyyymm,
           {month_start_sql(_MONTH_NUMBER_SQL)} AS order_month_start,
           count(DISTINCT customer_customer_id) AS active_customers
    FROM {{source}}
    GROUP BY order_year_int, order_month_int"""

_COHORT_RETENTION_QUERY = f"""
    WITH histories AS (
        SELECT sort_array(collect_set({_MONTH_NUMBER_SQL})) AS months
        FROM {{source}}
        WHERE customer_customer_id IS NOT NULL
        GROUP BY {_CUSTOMER_KEY_SQL}
    )
    SELECT {month_start_sql("cohort")} AS cohort_month_start,
           bigint(month - cohort) AS months_since_cohort,
           count(*) AS active_customers
    FROM (SELECT months[0] AS cohort, explode(months) AS month FROM histories)
    GROUP BY cohort, month
    ORDER BY cohort_month_start, months_since_cohort"""

# Guest orders (null customer id) are grouped together and count as one additional customer here.
_MONTHLY_CHURN_QUERY = f"""
    WITH histories AS (
        SELECT collect_set({_MONTH_NUMBER_SQL}) AS months FROM {{source}} GROUP BY {_CUSTOMER_KEY_SQL}
    )
    SELECT {month_start_sql("month")} AS order_month_start,
           count(*) AS active_customers,
           count_if(NOT array_contains(months, month + 1)) AS churned_customers,
           churned_customers / active_customers AS churn_rate
    FROM (SELECT months, explode(months) AS month FROM histories)
    GROUP BY month
    ORDER BY order_month_start"""

VIEWS = {
    ORDERS_BASE: View(FACT_ORDERS, "order_total", _ORDERS_BASE_QUERY),
    MONTHLY_REVENUE: View(ORDERS_BASE, "orders", _MONTHLY_REVENUE_QUERY),
    REVENUE_GROWTH: View(ORDERS_BASE, "revenue_growth_rate", _REVENUE_GROWTH_QUERY),
    CATEGORY_SALES: View(FACT_ITEMS, "units_sold", _CATEGORY_SALES_QUERY),
    ACTIVE_CUSTOMERS: View(ORDERS_BASE, "active_customers", _ACTIVE_CUSTOMERS_QUERY),
    COHORT_RETENTION: View(ORDERS_BASE, "active_customers", _COHORT_RETENTION_QUERY),
    MONTHLY_CHURN: View(ORDERS_BASE, "churned_customers", _MONTHLY_CHURN_QUERY),
}
ALL_VIEWS = tuple(VIEWS)


def get_required_tables(view_names: Collection[str]) -> set[str]:
    """Return the fact tables that must be registered for the given views."""
    sources = (VIEWS[name].source for name in view_names)
    return {VIEWS[source].source if source in VIEWS else source for source in sources}


def publish_views(
    spark: SparkSession, database: str, view_names: Collection[str] = ALL_VIEWS
) -> dict[str, DataFrame]:
    """Create or replace the given views and their base view; return the requested views by name."""
    required_names = {*view_names, *(VIEWS[name].source for name in view_names)}
    for name, view in VIEWS.items():
        if name in required_names:
            query = view.query.format(source=qualified_name(database, view.source))
            spark.sql(
                f"CREATE OR REPLACE VIEW {qualified_name(database, name)} AS {query}"
            )
    return {name: spark.table(qualified_name(database, name)) for name in view_names}


def build_view_report(views: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, column names and control total of each published view."""

    def summarize_view(name: str, df: DataFrame) -> DataFrame:
        column_names = F.lit(",".join(df.columns)).alias("column_names")
        totals_df = compute_control_totals(df, VIEWS[name].control_column)
        return totals_df.select("row_count", column_names, "control_total")

    return union_with_label(
        "view_name", {name: summarize_view(name, df) for name, df in views.items()}
    )
