"""Tests for the CLI, invoked as a scheduler would invoke it. All input data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from commerce_marts.cli import main
from commerce_marts.schemas import ARRIVAL_EVENTS, RAW_ORDERS
from commerce_marts.session import DEFAULT_SETTINGS, session_settings
from tests.builders import append_parquet_file, make_document, make_event, record
from tests.comparing import rows_of


@pytest.fixture
def run(spark, database, capsys):
    """Return a helper that runs a CLI command, asserts its exit status and returns its stdout."""

    def run_command(*args, status: int = 0) -> str:
        with session_settings(
            spark, {k: v for k, v in DEFAULT_SETTINGS.items() if ".sql." in k}
        ):
            assert main(["--database", database, *map(str, args)]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    orders = [
        make_document("A", "2025-01-05", coupon="X"),
        make_document("B", "2025-02-05", "30"),
    ]
    (landing_dir / "orders.json").write_text(json.dumps(orders))
    return landing_dir


def test_duplicate_load_fails_quality_checks_until_repaired(run, landing, tmp_path):
    store = tmp_path / "store"
    assert "202502" in run("run", store, landing)
    assert "orders.json" in run("load", store, landing)
    run("build", store, "--select", "stg_fact_orders")
    run("check", store, "--select", "stg_fact_orders", status=1)
    for command in ("repair", "compact", "recover", "build", "check"):
        run(command, store)
    assert not list(store.glob("_unrefreshed/*"))
    assert run("show-order", store, "B").count("2025-02-05") == 2
    assert run("show-month", store, 2025, 1).count("2025-01-05 00:00:00") == 1
    assert "toys" in run("show-page", store, "categories")
    for query in ("v_monthly_revenue", "detect_double_loaded_months"):
        assert "202502" in run("query", query, store)
    assert "v_monthly_churn" in run("publish", store)
    run("export-reports", store, tmp_path / "out")
    run("export-orders", store, tmp_path / "out")
    assert [
        len(list(tmp_path.glob(f"out/*.{extension}"))) for extension in ("csv", "json")
    ] == [6, 2]


def test_feed_can_be_appended_merged_quarantined_and_streamed(
    spark, run, database, tmp_path
):
    store = tmp_path / "store"
    feed = [
        record(1, "A", "2025-01-05"),
        record(2, "A", "2025-01-05"),
        record(3, "B", "soon"),
    ]
    append_parquet_file(tmp_path, RAW_ORDERS, feed)
    run("build", store)
    run("append", store, tmp_path, "--refresh")
    assert rows_of(spark.table(f"{database}.mart_monthly_revenue"), "revenue") == [
        (20.0,)
    ]
    run("merge", store, tmp_path)
    assert spark.table(f"{database}.fact_orders").count() == 1
    assert "unreadable_timestamp" in run("quarantine", store, tmp_path)
    run("follow", store, "live_category_sales", tmp_path)
    assert rows_of(spark.table(f"{database}.live_category_sales"), "units_sold") == [
        (2.0,)
    ]


def test_custom_time_formats_apply_to_all_feed_commands(spark, run, database, tmp_path):
    store = tmp_path / "store"
    format_args = ("--time-format", "dd.MM.yyyy")
    append_parquet_file(
        tmp_path,
        RAW_ORDERS,
        [record(1, "A", "01.10.2023"), record(2, "B", "2023/10/02")],
    )
    run("append", store, tmp_path, *format_args)
    run("quarantine", store, tmp_path, *format_args)
    assert "timestamp" in run("replay", store)
    run("merge", store, tmp_path, *format_args)
    stored = rows_of(
        spark.table(f"{database}.fact_orders"), "order_id", "order_timestamp"
    )
    assert stored == [("A", datetime(2023, 10, 1)), ("B", datetime(2023, 10, 2))]
    run("follow", store, "live_category_sales", tmp_path, *format_args)
    assert rows_of(spark.table(f"{database}.live_category_sales"), "units_sold") == [
        (1.0,)
    ]
    assert run("list-expired", store, "--days", 0).count("file:") == 2


def test_arrival_event_does_not_reload_watched_file(
    spark, run, database, landing, tmp_path
):
    append_parquet_file(tmp_path, ARRIVAL_EVENTS, [make_event(1, "orders.json")])
    run("watch", tmp_path / "store", landing)
    run("listen", tmp_path / "store", landing, tmp_path)
    assert rows_of(spark.table(f"{database}.fact_orders"), "coupon") == [
        (None,),
        ("X",),
    ]


def test_import_facts_handles_schema_drift(spark, run, database, tmp_path):
    partition_dir = (
        tmp_path / "old" / "fact_order_items" / "order_year=2025" / "order_month=01"
    )
    partition_dir.mkdir(parents=True)
    timestamps = pa.array([1735735513000000999], pa.timestamp("ns", "UTC"))
    files = [
        {"quantity": [2], "category": [None], "tax": [0.25]},
        {"quantity": [0.5], "category": ["toys"], "tax": [{"rates": [1, 2]}]},
    ]
    for i, columns in enumerate(files):
        table = pa.table({"order_timestamp": timestamps, **columns})
        pq.write_table(table, partition_dir / f"part-{i}.parquet")
    run("import-facts", tmp_path / "store", tmp_path / "old")
    stored = spark.table(f"{database}.fact_order_items")
    assert rows_of(
        stored, "quantity", "category", "tax", "order_month", "order_timestamp"
    ) == [
        (0.5, "toys", '{"rates":[1,2]}', "01", datetime(2025, 1, 1, 12, 45, 13)),
        (2.0, None, "0.25", "01", datetime(2025, 1, 1, 12, 45, 13)),
    ]


def test_strict_load_fails_on_malformed_file(run, landing, tmp_path, caplog):
    (landing / "cut.json").write_text("[{")
    run("load", tmp_path / "store", landing, "--strict", "--standard-fields", status=1)
    assert "cut.json (invalid_json)" in caplog.text


def test_output_option_writes_full_query_result(spark, run, awkward_dir, tmp_path):
    run(
        "--output",
        tmp_path / "result",
        "query",
        "project_active_customers",
        awkward_dir,
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 52
