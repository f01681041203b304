"""Audits of order ingestion: file notifications, duplicate uploads and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.columns import with_column_no_pushdown
from commerce_marts.functions.money import money_sum
from commerce_marts.functions.months import (
    date_to_month_number,
    order_month_number,
    to_yyyymm,
    utc_date_sql,
)
from commerce_marts.operators.order_files import with_variant_elements
from commerce_marts.operators.skew import salted_join
from commerce_marts.session import JOB_SETTINGS, materialize, session_settings


def parse_file_notifications(events: DataFrame) -> DataFrame:
    """Extract the decoded ``object_key`` of each event's first record; drop events without one."""
    encoded_key = F.get_json_object("payload", "$.Records[0].s3.object.key")
    # Treat a percent sign that does not start a valid escape sequence as a literal.
    escaped_key = F.regexp_replace(encoded_key, "%(?![0-9A-Fa-f]{2})", "%25")
    parsed = with_column_no_pushdown(events, "object_key", F.url_decode(escaped_key))
    return parsed.filter(F.col("object_key").isNotNull()).drop("payload")


def audit_file_notifications(events: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile notifications with files to detect missed and duplicate loads."""
    notification_stats = (
        parse_file_notifications(events)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("event_id").alias("events"),
            F.min("event_time").alias("first_event_time"),
        )
    )
    finding = (
        F.when(F.col("uploaded_at").isNull(), "no_file")
        .when(F.col("deliveries") == 0, "never_announced")
        .when(F.col("deliveries") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        notification_stats.join(
            files.select("object_key", "uploaded_at"), "object_key", "full"
        )
        .fillna(0, ["deliveries", "events"])
        .withColumn("finding", finding)
        .select(
            "object_key",
            "finding",
            "deliveries",
            "events",
            "first_event_time",
            "uploaded_at",
        )
    )


def find_reuploaded_files(files: DataFrame) -> DataFrame:
    """Find files that repeat orders from earlier files, and the original of each exact copy.

    To avoid pairwise file comparisons, each order is attributed to the earliest file that
    contains it. Any order not attributed to a file counts as previously seen.
    """
    with session_settings(files.sparkSession, JOB_SETTINGS):
        fingerprints = materialize(_fingerprint_files(files), "file-contents")
    first_file = F.min(F.struct("uploaded_at", "object_key"))["object_key"]
    new_order_counts = (
        fingerprints.select(
            "uploaded_at", "object_key", F.explode("order_ids").alias("order_id")
        )
        .groupBy("order_id")
        .agg(first_file.alias("object_key"))
        .groupBy("object_key")
        .agg(F.count("*").alias("new_orders"))
    )
    order_counts = (
        fingerprints.select(
            "object_key", F.size("order_ids").cast("bigint").alias("orders")
        )
        .join(new_order_counts, "object_key", "left")
        .fillna(0, ["new_orders"])
    )
    originals = fingerprints.groupBy("digest").agg(first_file.alias("copy_of"))
    copies = salted_join(
        fingerprints.select("object_key", "digest"), originals, "digest", "inner"
    )
    copies = copies.filter("copy_of != object_key").drop("digest")
    return (
        order_counts.filter("new_orders < orders")
        .join(copies, "object_key", "left")
        .selectExpr(
            "object_key",
            "orders",
            "orders - new_orders AS seen_before",
            "new_orders = 0 AS full_repeat",
            "copy_of",
        )
    )


def summarize_late_arrivals(orders: DataFrame) -> DataFrame:
    """Aggregate orders by arrival month and order month to show which months are restated.

    Expects flattened orders with an ``arrived_at`` column.
    """
    days_late = F.datediff("received", F.expr(utc_date_sql("order_timestamp")))
    return (
        orders.withColumn("received", F.expr(utc_date_sql("arrived_at")))
        .withColumns(
            {
                "arrived": date_to_month_number("received"),
                "ordered": order_month_number(),
            }
        )
        .groupBy("arrived", "ordered")
        .agg(
            F.count("*").alias("records"),
            money_sum("order_total").alias("revenue"),
            F.max(days_late).alias("max_days_late"),
        )
        .select(
            to_yyyymm("arrived").alias("arrival_yyyymm"),
            to_yyyymm("ordered").alias("order_yyyymm"),
            F.expr("arrived - ordered").alias("months_late"),
            "records",
            "revenue",
            "max_days_late",
        )
    )


def _fingerprint_files(files: DataFrame) -> DataFrame:
    """Reduce each file to a digest and its distinct order ids to avoid shuffling file bodies."""
    ids = F.transform(
        "elements", lambda order: F.variant_get(order, "$.order_id", "variant")
    )
    string_ids = F.filter(ids, lambda value: F.schema_of_variant(value) == "STRING")
    return with_variant_elements(files).select(
        "object_key",
        "uploaded_at",
        F.sha2("body", 256).alias("digest"),
        F.array_distinct(string_ids.cast("array<string>")).alias("order_ids"),
    )
