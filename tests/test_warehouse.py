"""Tests for atomic commits, crash recovery, catalog sync, and the shared scratch directory."""

from __future__ import annotations

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from commerce_marts.functions.months import month_number
from commerce_marts.plans.upkeep import list_partitions, register_facts
from commerce_marts.schemas import FACT_ORDERS
from commerce_marts.session import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    session_settings,
)
from commerce_marts.sources import journal
from commerce_marts.sources.files import Folder
from commerce_marts.sources.journal import RETIRED_DIR
from commerce_marts.sources.warehouse import STAGING_DIR, Warehouse
from tests.builders import (
    data_files,
    make_input_df,
    line,
    get_local_path,
    order,
    reopen_warehouse,
    store,
)
from tests.comparing import rows_of
from tests.conftest import Stopped

APRIL = month_number(2024, 4)


def test_month_filter_reads_only_its_padded_and_unpadded_partitions(warehouse):
    april_orders = [order("A", "2024-04-01"), order("B", "2024-04-02", padded=True)]
    store(
        warehouse, [*april_orders, order("C", "2024-05-01"), order("D", "2025-04-01")]
    )
    april_df = warehouse.facts(FACT_ORDERS, {APRIL})
    assert rows_of(april_df, "order_id", "order_month") == [("A", "4"), ("B", "04")]
    assert len(april_df.inputFiles()) == 2
    assert warehouse.facts(FACT_ORDERS, {APRIL - 1}).count() == 0


def test_failed_change_is_rolled_back(spark, warehouse):
    warehouse.store("numbers", spark.range(1))
    with pytest.raises(Stopped), warehouse.change() as change:
        change.replace("numbers", spark.range(5))
        raise Stopped
    assert rows_of(warehouse.read("numbers")) == [(0,)]
    assert warehouse.folder.names(STAGING_DIR) == []


@pytest.mark.parametrize("moves_made", range(7))
def test_change_is_atomic_when_interrupted_at_any_move(
    warehouse, stop_at_move, moves_made
):
    spark = warehouse.spark
    store(warehouse, [order("old", "2024-04-01"), order("kept", "2024-05-01")])
    warehouse.store("numbers", spark.range(1))
    df = make_input_df(
        spark, FACT_ORDERS, [order("new", "2024-04-01"), order("more", "2024-05-01")]
    )
    stop_at_move("", skip=moves_made)
    with pytest.raises(Stopped), warehouse.change("both") as change:
        change.replace_months(FACT_ORDERS, df, {APRIL})
        change.replace("numbers", spark.range(2))
    reopened = reopen_warehouse(warehouse)
    applied = reopened.has_applied("both")
    order_ids = [
        order_id for (order_id,) in rows_of(reopened.facts(FACT_ORDERS), "order_id")
    ]
    assert applied == (moves_made > 0)
    assert order_ids == (["kept", "more", "new"] if applied else ["kept", "old"])
    assert reopened.read("numbers").count() == (2 if applied else 1)


def test_recovery_waits_for_commit_in_progress(spark, warehouse, monkeypatch):
    monkeypatch.setattr(journal, "HEARTBEAT_SECONDS", 0.1)
    monkeypatch.setattr(journal, "ABANDONED_AFTER_SECONDS", 2)
    original_move = Folder.move
    move_started = threading.Event()
    move_thread_ids = set()

    def slow_move(folder, source, target):
        move_thread_ids.add(threading.get_ident())
        if target == "numbers":
            move_started.set()
            time.sleep(3)
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "move", slow_move)
    other_warehouse = reopen_warehouse(warehouse)
    with ThreadPoolExecutor() as pool:
        commit_future = pool.submit(warehouse.store, "numbers", spark.range(1))
        assert move_started.wait(timeout=120)
        other_warehouse.recover()
        assert other_warehouse.has_table("numbers")
    assert commit_future.exception() is None
    assert threading.get_ident() not in move_thread_ids


def test_only_one_concurrent_job_recovers_interrupted_change(
    warehouse, stop_at_move, monkeypatch
):
    stop_at_move("^numbers")
    with pytest.raises(Stopped):
        warehouse.store("numbers", warehouse.spark.range(3))
    monkeypatch.undo()
    (entry,) = get_local_path(warehouse, journal.PENDING_DIR).iterdir()
    os.utime(entry, (0, 0))
    touch = Folder.touch
    move = Folder.move
    barrier = threading.Barrier(3)
    move_targets = []

    def touch_with_barrier(folder, path):
        if path.endswith(entry.name):
            barrier.wait(timeout=60)
        touch(folder, path)

    monkeypatch.setattr(Folder, "touch", touch_with_barrier)
    monkeypatch.setattr(
        Folder, "move", lambda *args: move_targets.append(args[2]) or move(*args)
    )
    with ThreadPoolExecutor() as pool:
        assert all(
            pool.map(
                lambda _: reopen_warehouse(warehouse).has_table("numbers"), range(3)
            )
        )
    assert move_targets.count("numbers") == 1


def test_read_is_retried_after_concurrent_commit(spark, warehouse):
    def read_with_concurrent_commit() -> bool:
        table_existed = warehouse.folder.exists("numbers")
        if not table_existed:
            reopen_warehouse(warehouse).store("numbers", spark.range(1))
        return table_existed

    assert warehouse.journal.between_changes(read_with_concurrent_commit)


def test_append_moves_files_in_parallel(warehouse, monkeypatch):
    orders = [order("A", f"2024-{month:02d}-01") for month in range(1, 5)]
    store(warehouse, orders)
    original_move = Folder.move
    barrier = threading.Barrier(len(orders))

    def move_with_barrier(folder, source, target):
        if target.endswith(".parquet"):
            barrier.wait(timeout=30)
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "move", move_with_barrier)
    store(warehouse, orders)
    assert warehouse.facts(FACT_ORDERS).count() == 8


def test_rewrite_conflicts_with_concurrent_load(warehouse):
    store(warehouse, [order("A", "2024-04-01")])
    raises_conflict = pytest.raises(
        RuntimeError, match="Another job changed fact_orders"
    )
    with raises_conflict, warehouse.change(rewrites=[FACT_ORDERS]) as change:
        change.replace_months(FACT_ORDERS, warehouse.facts(FACT_ORDERS), {APRIL})
        store(reopen_warehouse(warehouse), [order("B", "2024-04-02")])
    assert rows_of(warehouse.facts(FACT_ORDERS), "order_id") == [("A",), ("B",)]


def test_replaced_files_are_retained(spark, warehouse):
    warehouse.store("numbers", spark.range(1))
    original_files = {path.name for path in data_files(warehouse, "numbers")}
    warehouse.store("numbers", warehouse.read("numbers").selectExpr("id + 1 AS id"))
    assert rows_of(warehouse.read("numbers")) == [(1,)]
    assert {path.name for path in data_files(warehouse, RETIRED_DIR)} == original_files
    (expired_dir,) = warehouse.journal.retired_folders(min_age_seconds=0)
    assert data_files(warehouse, expired_dir) == data_files(warehouse, RETIRED_DIR)
    assert warehouse.journal.retired_folders(min_age_seconds=3600) == []


def test_discard_work_folder_rejects_table_directory(spark, warehouse):
    warehouse.store("numbers", spark.range(1))
    with pytest.raises(ValueError, match="not a work folder"):
        warehouse.folder.discard_work_folder("numbers")


def test_rejects_path_traversal_in_change_id(warehouse):
    with pytest.raises(ValueError, match="cannot be an id"):
        warehouse.has_applied("../elsewhere")


def test_catalog_is_synced_after_every_change(spark, tmp_path, database):
    warehouse = Warehouse(spark, str(tmp_path / "it's 50% here"), database)
    store(warehouse, [order("A", "2024-04-01")])
    assert spark.table(f"{database}.fact_orders").count() == 1
    store(warehouse, [order("B", "2024-04-01"), order("C", "2024-04-01", padded=True)])
    catalog_rows = rows_of(
        spark.table(f"{database}.fact_orders"), "order_id", "order_month"
    )
    assert catalog_rows == [("A", "4"), ("B", "4"), ("C", "04")]
    for df in (spark.range(1), spark.range(2).toDF("renamed")):
        warehouse.store("numbers", df)
        assert rows_of(spark.table(f"{database}.numbers"), *df.columns) == rows_of(df)


def test_reregistering_discovers_new_partitions(warehouse, database):
    def register_and_list() -> list[tuple]:
        register_facts(warehouse, database)
        return rows_of(
            list_partitions(warehouse, database), "table_name", "order_month"
        )

    store(warehouse, [order("A", "2024-04-01")])
    assert register_and_list() == register_and_list() == [("fact_orders", "4")]
    store(warehouse, [order("B", "2024-04-01", padded=True)], [line("B", "2024-05-01")])
    assert register_and_list() == [
        ("fact_order_items", "5"),
        ("fact_orders", "04"),
        ("fact_orders", "4"),
    ]


def test_managed_table_is_never_replaced(spark, tmp_path, database):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.numbers")
    warehouse = Warehouse(spark, str(tmp_path), database)
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.store("numbers", spark.range(1))
    assert spark.table(f"{database}.numbers").count() == 3
    assert warehouse.store("others", spark.range(2)).count() == 2


def test_session_settings_are_restored_on_exit(spark):
    timezone_key = "spark.sql.session.timeZone"
    original_timezone = spark.conf.get(timezone_key)
    with session_settings(spark, {timezone_key: "UTC", "made.up.setting": "on"}):
        assert spark.conf.get(timezone_key) == "UTC"
    assert (spark.conf.get(timezone_key), spark.conf.get("made.up.setting", None)) == (
        original_timezone,
        None,
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: "hdfs:///shared/"}, sparkContext=context
    )
    assert new_scratch_path(configured_spark, "work").startswith("hdfs:///shared/work-")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "work")
