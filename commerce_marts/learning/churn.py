"""Predict next-month customer churn with a logistic regression on purchase frequency."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.operators.retention import select_customer_orders, customer_window
from commerce_marts.session import cached, materialize

TRAINING_MONTHS = 12
REGULARIZATION = 0.002

_ACTIVE_DAY_COLUMNS = (
    "days_now",
    "days_last_month",
    "days_quarter",
    "days_year",
    "days_ever",
)


def predict_churn(
    orders: DataFrame, month: int, training_months: int | None = TRAINING_MONTHS
) -> DataFrame:
    """Return ``churn_probability`` for each customer who ordered in ``month``, a month number.

    Features use each customer's full history up to ``month``; later rows are never read. The model
    trains on the ``training_months`` before ``month``, or on all earlier months if None. The default
    of one year covers each season once while adapting to changes in the business.
    """
    activity = _aggregate_customer_activity(orders, month)
    if training_months is not None:
        activity = activity.filter(F.col("month") >= month - training_months)
    activity = materialize(activity, "buying-rhythms")
    # Collapse identical examples into one weighted row to keep training iterations cheap.
    labelled = activity.filter(F.col("month") < month)
    examples = labelled.groupBy(
        "month", "tenure", *_ACTIVE_DAY_COLUMNS, "churned"
    ).count()
    scoring_df = activity.filter(F.col("month") == month)
    with cached(_with_features(materialize(examples, "churn-examples"))) as training_df:
        label_counts = dict(training_df.groupBy("churned").sum("count").collect())
        if len(label_counts) < 2:
            smoothed_rate = (label_counts.get(1, 0) + 1) / (
                sum(label_counts.values()) + 2
            )
            return scoring_df.select(
                "customer_id", F.lit(smoothed_rate).alias("churn_probability")
            )
        model = GeneralizedLinearRegression(
            family="binomial",
            labelCol="churned",
            weightCol="count",
            regParam=REGULARIZATION,
        ).fit(training_df)
    # Round to remove floating-point noise caused by the nondeterministic order of parallel sums.
    probability = F.round("prediction", 6).alias("churn_probability")
    return model.transform(_with_features(scoring_df)).select(
        "customer_id", probability
    )


def with_churn_label(
    predictions: DataFrame, orders: DataFrame, month: int
) -> DataFrame:
    """Add the actual ``churned`` label: true if the customer has no order in the next month."""
    next_month_orders = select_customer_orders(orders).filter(
        F.col("month") == month + 1
    )
    retained = next_month_orders.select(
        "customer_id", F.lit(False).alias("churned")
    ).distinct()
    return predictions.join(retained, "customer_id", "left").fillna(True, ["churned"])


def _aggregate_customer_activity(orders: DataFrame, last_month: int) -> DataFrame:
    """Compute tenure, rolling active-day counts and the churn label per customer and active month.

    Counting distinct days rather than rows makes the result insensitive to duplicate loads.
    """
    history_window = customer_window().orderBy("month")

    def sum_active_days(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("days_now").over(history_window.rangeBetween(start, end)), F.lit(0)
        )

    active_days = F.expr("bit_count(bit_or(shiftleft(1L, int(right(order_date, 2)))))")
    return (
        select_customer_orders(orders)
        .filter(F.col("month") <= last_month)
        .groupBy("customer_id", "month")
        .agg(active_days.alias("days_now"))
        .withColumns(
            {
                "tenure": F.col("month") - F.min("month").over(history_window) + 1,
                "days_last_month": sum_active_days(-1, -1),
                "days_quarter": sum_active_days(-2, 0),
                "days_year": sum_active_days(-11, 0),
                "days_ever": sum_active_days(Window.unboundedPreceding, 0),
                "churned": (sum_active_days(1, 1) == 0).cast("int"),
            }
        )
    )


def _with_features(activity: DataFrame) -> DataFrame:
    feature_exprs = {
        "rate": "days_year / (least(tenure, 12) + 1)",
        "log_rate": "ln(days_year / (least(tenure, 12) + 1))",
        "log_recent_rate": "ln(days_quarter / (least(tenure, 3) + 1))",
        "log_lifetime_rate": "ln(days_ever / (tenure + 1))",
        "log_days_now": "ln(days_now)",
        "log_days_last_month": "log1p(days_last_month)",
        "novelty": "1 / tenure",
        **{f"season_{index}": f"int(month % 12 = {index})" for index in range(12)},
    }
    features_df = activity.withColumns(
        {name: F.expr(sql) for name, sql in feature_exprs.items()}
    )
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    return assembler.transform(features_df).drop(*feature_exprs)
