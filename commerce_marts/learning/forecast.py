"""Forecast monthly category revenue with a multiplicative level, trend and seasonality model.

A single scan aggregates line items to one row per category and month. All window functions run on
that grid, whose size is bounded by the number of catalog categories and months. Each historical
month is weighted by its distinct line count, so sparse months have little influence. Medians make
the trend and level robust to outlier months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.functions.money import money_sum_or_zero
from commerce_marts.functions.months import order_month_number, to_yyyymm
from commerce_marts.session import materialize

# Weight of the prior (no trend, no seasonality), measured in typical months.
PRIOR_MONTHS = 0.05
# Line count at which a category's own seasonality gets the same weight as the pooled seasonality.
SEASONALITY_PRIOR_LINES = 300


def forecast_category_revenue(
    items: DataFrame, catalog: DataFrame, last_month: int, horizon: int = 3
) -> DataFrame:
    """Forecast revenue per catalog category for the months after ``last_month``, a month number.

    The result also includes a naive baseline, which repeats ``last_month``, and the actual revenue
    to date. Rows after ``last_month`` do not affect the forecast.
    """
    grid = _build_monthly_grid(items, catalog, last_month, horizon)
    last_month_revenue = F.max(F.when(F.col("ahead") == 0, F.col("revenue")))
    return (
        _with_forecast(_with_trend(_with_adjusted_revenue(grid)))
        .withColumn(
            "naive_revenue", last_month_revenue.over(Window.partitionBy("category"))
        )
        .filter("ahead > 0")
        .select(
            "category",
            to_yyyymm("month").alias("order_yyyymm"),
            F.round(F.greatest("forecast", F.lit(0.0)), 2).alias("forecast_revenue"),
            "naive_revenue",
            F.col("revenue").alias("actual_revenue"),
        )
    )


def _build_monthly_grid(
    items: DataFrame, catalog: DataFrame, last_month: int, horizon: int
) -> DataFrame:
    """Build a dense category-by-month grid from the first sale through the forecast horizon.

    ``ahead`` is each month's offset from ``last_month``.
    """
    line_hash = F.xxhash64(
        "order_id", "order_timestamp", "product_id", "quantity", "unit_price"
    )
    monthly_sales = (
        items.withColumn("month", order_month_number())
        .filter(F.col("month") <= last_month + horizon)
        .groupBy("category", "month")
        .agg(
            money_sum_or_zero("line_total").alias("revenue"),
            F.count("*").alias("lines"),
            F.approx_count_distinct(line_hash).alias("distinct_lines"),
        )
    )
    monthly_sales = materialize(monthly_sales, "category-months")
    first_month = monthly_sales.agg(F.least(F.min("month"), F.lit(last_month))).first()[
        0
    ]
    months = F.explode(F.sequence(F.lit(first_month), F.lit(last_month + horizon)))
    spine = catalog.select("category").distinct().withColumn("month", months)
    grid = spine.join(monthly_sales, ["category", "month"], "left").fillna(0)
    return grid.withColumn("ahead", F.col("month") - last_month)


def _with_adjusted_revenue(grid: DataFrame) -> DataFrame:
    """Add each past month's ``weight`` and ``usable``, its revenue adjusted for duplicate loads."""
    historical_lines = F.when(
        (F.col("ahead") <= 0) & (F.col("lines") > 0), F.col("distinct_lines")
    )
    weighted = grid.withColumn("weight", _sum_over_month(historical_lines))
    duplication_factor = F.try_divide(_sum_over_month("lines"), "weight")
    # Rescale by the median factor: every month has some legitimate duplicates, ordered twice.
    adjusted_revenue = F.col("revenue") / F.col("loads") * _weighted_median("loads")
    return weighted.withColumn("loads", duplication_factor).withColumn(
        "usable", adjusted_revenue
    )


def _with_trend(grid: DataFrame) -> DataFrame:
    """Add ``trend``, based on median year-over-year growth and normalized to 1 in the last month.

    Each growth ratio takes the smaller weight of its two months. A trend with low total weight is
    shrunk toward no growth.
    """
    category_window = Window.partitionBy("category").orderBy("month")
    prior_year_total = F.lag("total", 12).over(category_window)
    is_comparable = (F.col("total") > 0) & (prior_year_total > 0)
    growth_df = grid.withColumn("total", _sum_over_month("usable")).withColumns(
        {
            "growth": F.when(is_comparable, F.col("total") / prior_year_total),
            "support": F.when(
                is_comparable,
                F.least("weight", F.lag("weight", 12).over(category_window)),
            ),
            "doubt": _weighted_median("weight") * PRIOR_MONTHS,
        }
    )
    support = F.sum("support").over(Window.partitionBy())
    annual_growth = F.pow(
        _weighted_median("growth", weight="support"),
        support / (support + F.col("doubt")),
    )
    return growth_df.withColumn(
        "trend", F.pow(F.coalesce(annual_growth, F.lit(1.0)), F.col("ahead") / 12)
    )


def _with_forecast(grid: DataFrame) -> DataFrame:
    """Add ``forecast``, shrinking categories with few lines toward the pooled seasonality."""

    def seasonal_sum(value: Column) -> Column:
        return F.zeroifnull(
            F.sum(value).over(Window.partitionBy("category", F.col("month") % 12))
        )

    weight = F.col("weight")
    prior_weight = F.col("doubt")
    detrended = F.col("usable") / F.col("trend")
    detrended_total = F.col("total") / F.col("trend")
    seasonal_index = (seasonal_sum(weight * F.col("relative")) + prior_weight) / (
        seasonal_sum(weight) + prior_weight
    )
    level = _weighted_median(F.try_divide(detrended, "season"), "category")
    line_count = seasonal_sum(F.when(detrended.isNotNull(), F.col("distinct_lines")))
    category_mean = F.try_divide(seasonal_sum(weight * detrended), seasonal_sum(weight))
    adjustment = (
        line_count
        / (line_count + SEASONALITY_PRIOR_LINES)
        * (category_mean - F.col("expected"))
    )
    return (
        grid.withColumn(
            "relative", F.try_divide(detrended_total, _weighted_median(detrended_total))
        )
        .withColumn("season", seasonal_index)
        .withColumn("expected", level * F.col("season"))
        .withColumn(
            "forecast", F.col("trend") * (F.col("expected") + F.zeroifnull(adjustment))
        )
    )


def _sum_over_month(value: Column | str) -> Column:
    return F.sum(value).over(Window.partitionBy("month"))


def _weighted_median(
    value: Column | str, *partition_columns: str, weight: str = "weight"
) -> Column:
    return F.percentile(value, 0.5, F.col(weight)).over(
        Window.partitionBy(*partition_columns)
    )
