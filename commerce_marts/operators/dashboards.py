"""Dashboard datasets. They read only marts, so windows and joins process a few rows per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.functions.money import growth_rate, money_sum
from commerce_marts.functions.months import date_to_month_number, order_month_number
from commerce_marts.operators.categories import with_revenue_rank
from commerce_marts.schemas import MONTH_KEYS


def revenue_overview(
    monthly: DataFrame, growth: DataFrame, churn: DataFrame
) -> DataFrame:
    """Build the executive page: revenue, customers, MoM and YoY growth, and YTD revenue."""
    prior_year_window = (
        Window.partitionBy("order_month").orderBy("order_year").rangeBetween(-1, -1)
    )
    ytd_revenue = money_sum(
        "revenue", over="PARTITION BY order_year ORDER BY order_month"
    )
    return (
        _join_monthly_metrics(monthly, growth, churn)
        .withColumn("last_year", F.first("revenue").over(prior_year_window))
        .select(
            "order_yyyymm",
            "total_orders",
            "revenue",
            "avg_order_value",
            "revenue_growth_rate",
            "active_customers",
            F.try_divide("revenue", "active_customers").alias("revenue_per_customer"),
            growth_rate("revenue", "last_year").alias("year_over_year_rate"),
            ytd_revenue.alias("year_to_date_revenue"),
        )
    )


def category_performance(sales: DataFrame) -> DataFrame:
    """Build the category page: monthly revenue share, rank and month-over-month growth."""
    prior_month_window = (
        Window.partitionBy("category").orderBy("month").rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("month").orderBy(
        F.desc_nulls_last("category_revenue")
    )
    month_total = money_sum("category_revenue", over="PARTITION BY month")
    rank = F.when(F.col("category_revenue").isNotNull(), F.rank().over(rank_window))
    return (
        sales.withColumn("month", order_month_number())
        .withColumn("earlier", F.first("category_revenue").over(prior_month_window))
        .select(
            *MONTH_KEYS,
            "category",
            "category_revenue",
            "units_sold",
            F.try_divide("category_revenue", month_total).alias("revenue_share"),
            rank.alias("revenue_rank"),
            growth_rate("category_revenue", "earlier").alias("growth_rate"),
        )
    )


def retention_matrix(cohorts: DataFrame) -> DataFrame:
    """Build the retention page: the cohort triangle up to the latest month, zero-filling gaps."""
    cohort_month = date_to_month_number("cohort_month")
    latest_month = F.max(cohort_month + F.col("months_since_cohort")).over(
        Window.partitionBy()
    )
    offsets = F.sequence(F.lit(0).cast("bigint"), F.col("latest") - cohort_month)
    cohort_spine = (
        cohorts.withColumn("latest", latest_month)
        .filter("months_since_cohort = 0")
        .select(
            "cohort_month",
            F.explode(offsets).alias("months_since_cohort"),
            F.col("active_customers").alias("cohort_size"),
        )
    )
    return (
        cohort_spine.join(cohorts, ["cohort_month", "months_since_cohort"], "left")
        .fillna(0, ["active_customers"])
        .withColumn("retention_rate", F.expr("active_customers / cohort_size"))
    )


def monthly_summary(
    monthly: DataFrame,
    growth: DataFrame,
    sales: DataFrame,
    cohorts: DataFrame,
    churn: DataFrame,
) -> DataFrame:
    """Combine all five marts into one row of key metrics per month."""
    new_customers = cohorts.filter("months_since_cohort = 0").selectExpr(
        "cohort_month AS order_month_start", "active_customers AS new_customers"
    )
    top_category = with_revenue_rank(
        sales.dropna(subset=["category", "category_revenue"])
    ).filter("place = 1")
    return (
        _join_monthly_metrics(monthly, growth, churn)
        .join(new_customers, "order_month_start", "left")
        .join(top_category, list(MONTH_KEYS), "left")
        .select(
            "order_yyyymm",
            "total_orders",
            "revenue",
            "avg_order_value",
            "revenue_growth_rate",
            "cumulative_revenue",
            "active_customers",
            "churn_rate",
            F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
            F.col("category").alias("top_category"),
        )
    )


def _join_monthly_metrics(
    monthly: DataFrame, growth: DataFrame, churn: DataFrame
) -> DataFrame:
    trend = growth.select("order_yyyymm", "revenue_growth_rate", "cumulative_revenue")
    return monthly.join(trend, "order_yyyymm").join(churn, "order_month_start")
