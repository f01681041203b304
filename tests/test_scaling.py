"""Scalability tests for column pruning, predicate pushdown, shuffle counts and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from commerce_marts.operators import skew
from commerce_marts.operators.layout import repartition_for_import
from commerce_marts.queries import audits, documents, views
from commerce_marts.session import session_settings
from tests.comparing import rows_of

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows where a third share one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    return spark.range(90_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.sql("VALUES ('hot', 1), ('4', 2), ('absent', 3) AS lookup(key, value)")


def get_max_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how):
    salted_df = skew.salted_join(skewed, lookup, "key", how)
    assert rows_of(salted_df) == rows_of(skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, lookup):
    with session_settings(spark, STATIC_PLAN_CONF):
        assert get_max_partition_share(skewed.join(lookup, "key", "left")) > 0.33
        assert (
            get_max_partition_share(skew.salted_join(skewed, lookup, "key", "left"))
            < 0.25
        )


def test_lookup_is_broadcast_only_below_size_threshold(
    skewed, lookup, monkeypatch, plan_of
):
    with session_settings(skewed.sparkSession, STATIC_PLAN_CONF):
        assert "BroadcastHashJoin" in plan_of(
            skew.LookupTable(lookup, "key").join(skewed, "left")
        )
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
        assert "Broadcast" not in plan_of(
            skew.LookupTable(lookup, "key").join(skewed, "left")
        )


def test_repeat_rows_distributes_copies_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 10)
    counts_df = spark.sql(
        "VALUES ('many', 1005L), ('one', 1L) AS counted(name, copies)"
    )
    with session_settings(spark, STATIC_PLAN_CONF):
        repeated_df = skew.repeat_rows(counts_df, "copies")
        assert rows_of(repeated_df.groupBy("name").count()) == [
            ("many", 1005),
            ("one", 1),
        ]
        assert get_max_partition_share(repeated_df) < 0.3


def test_repartition_for_import_splits_skewed_date_and_coalesces_small_dates(spark):
    day_expr = "if(id % 3 = 0, 0, id % 200)"
    input_df = spark.range(300_000, numPartitions=40).selectExpr(
        f"string(date_from_unix_date(int({day_expr}))) AS order_date",
        "md5(string(id)) AS order_id",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        repartitioned_df = repartition_for_import(input_df).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_file = (
            repartitioned_df.toArrow()
            .to_pandas()
            .groupby(["order_date", "task"])
            .size()
        )
    assert rows_per_file.max() < 30_000
    assert rows_per_file.groupby("order_date").size().median() <= 2


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (documents.normalize_order_timestamps, "record_id order_timestamp", 0),
        (audits.late_arrival_report, "arrived_at order_timestamp order_total", 1),
        (views.v_revenue_mom, "order_total order_year order_month", 2),
        (
            views.cohort_retention_first_6_months,
            "customer_customer_id order_year order_month",
            2,
        ),
        (
            views.top_3_category_revenue_monthly,
            "category line_total order_year order_month",
            2,
        ),
        (audits.reconcile_order_totals, "order_id order_total order_id line_total", 1),
        (
            audits.audit_arrival_events,
            "event_id event_time payload object_key uploaded_at",
            3,
        ),
    ],
)
def test_plans_prune_columns_and_limit_shuffles(
    spark, awkward_dir, plan_of, query, columns, shuffles
):
    plan = plan_of(query(spark, awkward_dir))
    read_schemas = " ".join(re.findall(r"ReadSchema: struct(.*)", plan))
    assert re.findall(r"(\w+):", read_schemas) == columns.split()
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
@pytest.mark.parametrize(
    "query", [audits.duplicate_order_ids, audits.detect_double_loaded_months]
)
def test_duplicate_checks_semi_join_on_duplicate_ids_and_avoid_shuffling_full_rows(
    spark, awkward_dir, plan_of, monkeypatch, query, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    with session_settings(spark, STATIC_PLAN_CONF):
        plan = plan_of(query(spark, awkward_dir))
    shuffled_columns = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert (
        "LeftSemi" in plan
        and "fingerprint" in shuffled_columns
        and "order_note" not in shuffled_columns
    )


def test_order_id_filter_is_pushed_down_to_both_scans(spark, awkward_dir, plan_of):
    plan = plan_of(documents.lookup_order_by_id(spark, awkward_dir, "O7"))
    assert plan.count("EqualTo(order_id,O7)") == 2
