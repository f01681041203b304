"""Tests that streams match batch results regardless of micro-batching, arrival order or crashes.

The malformed files are synthetic and the crashes are simulated.
"""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from commerce_marts.commands import LIVE_TABLES
from commerce_marts.plans.loading import LOAD_LOG
from commerce_marts.queries.duckdb_sql import load_duckdb_sql
from commerce_marts.schemas import ARRIVAL_EVENTS, FACT_TABLES, ORDER_FILES, RAW_ORDERS
from commerce_marts.session import session_settings
from commerce_marts.sources.landing import fetch_from_folder, stream_landing_folder
from commerce_marts.sources.tables import stream_table, table_path
from commerce_marts.streaming.current_orders import (
    LIVE_DAILY_REVENUE,
    read_current_orders,
    follow_daily_revenue,
)
from commerce_marts.streaming.ingest import load_notified_files, load_arriving_files
from tests.builders import (
    append_parquet_file,
    make_document,
    make_event,
    make_landed_file,
    record,
    reopen_warehouse,
)
from tests.comparing import assert_matches_duckdb, rows_of

DAY = "2025-03-04"
LIVE_QUERIES = {
    "live_monthly_revenue": "stream_monthly_revenue",
    "live_category_sales": "stream_category_sales",
    "live_cohort_retention": "stream_cohort_retention",
    "live_monthly_churn": "stream_monthly_churn",
    "live_daily_revenue": "stream_deduplicated_daily_revenue",
}


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    """Use two shuffle partitions: each opens a state store on restart, and more add no coverage."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def read_stored_order_ids(warehouse) -> list[str]:
    orders, items = (
        rows_of(warehouse.facts(table), "order_id") for table in FACT_TABLES
    )
    assert orders == items
    return [order_id for (order_id,) in orders]


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_live_table_recovers_from_crashes_before_and_during_commit(
    spark, warehouse, awkward_dir, tmp_path, stop_at_move, table
):
    feed_records = pq.read_table(table_path(awkward_dir, RAW_ORDERS)).to_pylist()

    def run_stream() -> None:
        stream_df = stream_table(spark, tmp_path, RAW_ORDERS, bytes_per_trigger=1)
        LIVE_TABLES[table](reopen_warehouse(warehouse), stream_df).awaitTermination()

    for batch, crash_pattern in (
        (feed_records[:60], "_journal/pending"),
        (feed_records[60:130], f"^{table}"),
    ):
        append_parquet_file(tmp_path, RAW_ORDERS, batch)
        stop_at_move(crash_pattern, skip=int(crash_pattern.startswith("^")))
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
    append_parquet_file(tmp_path, RAW_ORDERS, feed_records[130:])
    append_parquet_file(tmp_path, RAW_ORDERS, [record(999, "A", "unreadable")])
    run_stream()
    live_df = warehouse.read(table).drop("valued_orders")
    assert_matches_duckdb(live_df, load_duckdb_sql(LIVE_QUERIES[table]), tmp_path)


def test_update_retracts_previous_version_and_stale_version_is_ignored(
    warehouse, tmp_path
):
    def ingest_and_read_revenue(*records: dict) -> list[tuple]:
        append_parquet_file(tmp_path, RAW_ORDERS, list(records))
        feed_df = stream_table(warehouse.spark, tmp_path, RAW_ORDERS)
        follow_daily_revenue(warehouse, feed_df).awaitTermination()
        return rows_of(
            warehouse.read(LIVE_DAILY_REVENUE), "order_date", "orders", "revenue"
        )

    assert ingest_and_read_revenue(
        record(2, "A", DAY, "0.1"), record(3, "B", DAY, None)
    ) == [(DAY, 2, 0.1)]
    expected_after_update = [(DAY, 1, None), ("2025-07-01", 1, 5.0)]
    assert (
        ingest_and_read_revenue(record(4, "A", "2025-07-01", "5"))
        == expected_after_update
    )
    assert (
        ingest_and_read_revenue(record(1, "A", "2020-01-01", "9"))
        == expected_after_update
    )
    assert ingest_and_read_revenue(record(5, "A", DAY, "7")) == [(DAY, 2, 7.0)]
    assert rows_of(read_current_orders(warehouse), "order_id", "record_id") == [
        ("A", 5),
        ("B", 3),
    ]


def test_retracting_large_total_preserves_daily_revenue_precision(warehouse, tmp_path):
    for batch in (
        [(1, "A", DAY, "10.25"), (2, "B", DAY, "1e18")],
        [(3, "B", DAY, "5")],
    ):
        append_parquet_file(tmp_path, RAW_ORDERS, [record(*fields) for fields in batch])
        feed_df = stream_table(warehouse.spark, tmp_path, RAW_ORDERS)
        follow_daily_revenue(warehouse, feed_df).awaitTermination()
    assert rows_of(warehouse.read(LIVE_DAILY_REVENUE), "orders", "revenue") == [
        (2, 15.25)
    ]


def test_files_load_exactly_once_after_crash_between_table_writes(
    warehouse, tmp_path, stop_at_move
):
    def run_stream() -> None:
        files_df = stream_table(warehouse.spark, tmp_path, ORDER_FILES)
        load_arriving_files(reopen_warehouse(warehouse), files_df).awaitTermination()

    append_parquet_file(
        tmp_path,
        ORDER_FILES,
        [
            make_landed_file("a", [make_document("A", DAY)]),
            make_landed_file("cut", "[{"),
        ],
    )
    stop_at_move("^fact_order", skip=1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    append_parquet_file(
        tmp_path,
        ORDER_FILES,
        [make_landed_file("copy of a", [make_document("A", DAY)])],
    )
    run_stream()
    run_stream()
    assert read_stored_order_ids(warehouse) == ["A", "A"]
    load_log_df = warehouse.read(LOAD_LOG)
    assert rows_of(load_log_df, "object_key", "status") == [
        ("a", "ok"),
        ("copy of a", "ok"),
        ("cut", "invalid_json"),
    ]
    assert rows_of(
        load_log_df.groupBy("load_id").sum("order_rows").drop("load_id")
    ) == [(1,), (1,)]


def test_rejected_file_with_many_keys_does_not_fail_stream(warehouse, tmp_path):
    wide_file = make_landed_file("wide", [{f"key {i}": 1 for i in range(5001)}])
    append_parquet_file(
        tmp_path,
        ORDER_FILES,
        [wide_file, make_landed_file("a", [make_document("A", DAY)])],
    )
    files_df = stream_table(warehouse.spark, tmp_path, ORDER_FILES)
    load_arriving_files(warehouse, files_df).awaitTermination()
    assert read_stored_order_ids(warehouse) == ["A"]


def test_running_stream_ingests_new_files_from_landing_dir(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "shop 1").mkdir(parents=True)
    files_df = stream_landing_folder(warehouse.spark, str(landing_dir))
    query = load_arriving_files(warehouse, files_df, interval="100 milliseconds")
    try:
        for order_id in "AB":
            upload_path = tmp_path / f"{order_id}.json"
            upload_path.write_text(json.dumps([make_document(order_id, DAY)]))
            upload_path.rename(landing_dir / "shop 1" / upload_path.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_stored_order_ids(warehouse) == ["A", "B"]


def test_notified_files_load_exactly_once_and_only_from_landing_dir(
    warehouse, tmp_path, stop_at_move
):
    landing_dir = tmp_path / "in 50%"
    landing_dir.mkdir()

    def write_order_file(key: str, order_id: str) -> None:
        (landing_dir / key).write_text(json.dumps([make_document(order_id, DAY)]))

    def notify_and_load(*keys: str) -> None:
        append_parquet_file(
            tmp_path, ARRIVAL_EVENTS, [make_event(i, key) for i, key in enumerate(keys)]
        )
        events_df = stream_table(warehouse.spark, tmp_path, ARRIVAL_EVENTS)
        fetch = fetch_from_folder(warehouse.spark, str(landing_dir))
        load_notified_files(
            reopen_warehouse(warehouse), events_df, fetch
        ).awaitTermination()

    write_order_file("café +%41.json", "A")
    write_order_file("never announced.json", "N")
    write_order_file("../outside.json", "X")
    (landing_dir / "mended.json").write_text("")
    stop_at_move("^fact_order", skip=1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        notify_and_load(
            "café +%41.json",
            "café +%41.json",
            "late.json",
            "../outside.json",
            "mended.json",
        )
    write_order_file("late.json", "L")
    write_order_file("mended.json", "M")
    notify_and_load("café +%41.json", "late.json", "mended.json")
    notify_and_load("late.json")
    assert read_stored_order_ids(warehouse) == ["A", "L", "M"]
    rejected_df = warehouse.read(LOAD_LOG).filter("status != 'ok'")
    assert rows_of(rejected_df, "object_key") == [("mended.json",)]
