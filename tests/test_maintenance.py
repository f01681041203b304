"""Tests for feed merges, duplicate load repair, and compaction."""

from __future__ import annotations

import shutil
import threading

import pytest
from pyspark.sql import functions as F

from commerce_marts import commands
from commerce_marts.operators import skew
from commerce_marts.plans.loading import append_facts
from commerce_marts.plans.merging import (
    UNIDENTIFIED_ORDERS,
    merge_feed,
    read_with_merge_actions,
)
from commerce_marts.plans.upkeep import compact_facts, repair_reloads
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS, FACT_TABLES, RAW_ORDERS
from commerce_marts.sources import journal
from commerce_marts.sources.files import Folder
from commerce_marts.sources.tables import read_table
from commerce_marts.sources.warehouse import Warehouse
from tests.builders import (
    data_files,
    make_input_df,
    item,
    line,
    get_local_path,
    order,
    record,
    reopen_warehouse,
    store,
)
from tests.comparing import rows_of
from tests.conftest import Stopped

JANUARY = "2025-01-05"
FEBRUARY = "2025-02-05"
MARCH = "2025-03-05"
CHANGE_RECORDS = [
    record(1, "moved", JANUARY, "1"),
    record(2, "moved", MARCH, None, items=[item("P2"), item("P2")]),
    record(3, "moved", "soon", "3"),
    record(4, "new", MARCH, "4", items=[]),
    record(5, None, MARCH, "5"),
]


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test once with broadcast joins and once with salted joins forced."""
    if request.param == "salted":
        monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(skew, "HOT_MIN_ROWS", 2)


def list_month_partition_files(warehouse, month: int) -> set:
    partition_dirs = (
        f"{table}/order_year=2025/order_month={month}" for table in FACT_TABLES
    )
    return {
        path
        for partition_dir in partition_dirs
        for path in data_files(warehouse, partition_dir)
    }


def collect_fact_tables(warehouse) -> list:
    return [rows_of(warehouse.facts(table)) for table in FACT_TABLES]


def seed_merge_target(warehouse) -> None:
    seed_rows = [
        ("moved", JANUARY),
        ("moved", FEBRUARY),
        (None, FEBRUARY),
        ("other", MARCH),
    ]
    store(
        warehouse, [order(*row) for row in seed_rows], [line(*row) for row in seed_rows]
    )


def assert_merged(warehouse) -> None:
    orders = rows_of(
        warehouse.facts(FACT_ORDERS), "order_id", "order_month", "order_total"
    )
    assert orders == [
        (None, "2", 10),
        ("moved", "3", None),
        ("new", "3", 4),
        ("other", "3", 10),
    ]
    assert rows_of(warehouse.facts(FACT_ITEMS), "order_id", "product_id") == [
        (None, "P1"),
        ("moved", "P2"),
        ("moved", "P2"),
        ("new", None),
        ("other", "P1"),
    ]
    assert rows_of(
        warehouse.read(UNIDENTIFIED_ORDERS), "record_id", "order_timestamp"
    ) == [(5, MARCH)]


def test_merge_upserts_orders_and_rewrites_only_their_old_partitions(
    warehouse, either_join
):
    seed_merge_target(warehouse)
    march_files = list_month_partition_files(warehouse, 3)
    merge_feed(warehouse, make_input_df(warehouse.spark, RAW_ORDERS, CHANGE_RECORDS))
    assert_merged(warehouse)
    assert march_files < list_month_partition_files(warehouse, 3)
    assert [partition.month for partition in warehouse.month_folders(FACT_ORDERS)] == [
        "2",
        "3",
    ]
    actions = dict(
        rows_of(read_with_merge_actions(warehouse, FACT_ORDERS), "order_id", "action")
    )
    assert actions == {
        None: "kept",
        "moved": "replaced",
        "new": "inserted",
        "other": "kept",
    }


def test_merge_resolves_actions_and_partitions_per_table(warehouse, either_join):
    lines = [line("new", FEBRUARY), line("new", FEBRUARY), line(None, JANUARY)]
    store(warehouse, [order("moved", JANUARY), order("moved", FEBRUARY)], lines)
    january_files = data_files(warehouse, f"{FACT_ITEMS}/order_year=2025/order_month=1")
    merge_feed(warehouse, make_input_df(warehouse.spark, RAW_ORDERS, CHANGE_RECORDS))
    assert [
        rows_of(read_with_merge_actions(warehouse, table), "order_id", "action")
        for table in FACT_TABLES
    ] == [
        [("moved", "replaced"), ("new", "inserted")],
        [
            (None, "kept"),
            ("moved", "inserted"),
            ("moved", "inserted"),
            ("new", "replaced"),
        ],
    ]
    assert january_files < data_files(warehouse, FACT_ITEMS)


def test_merge_can_be_retried_after_crash(warehouse, stop_at_move):
    seed_merge_target(warehouse)
    feed_df = make_input_df(warehouse.spark, RAW_ORDERS, CHANGE_RECORDS)
    stop_at_move("^fact_order", skip=1)
    with pytest.raises(Stopped):
        merge_feed(warehouse, feed_df)
    merge_feed(reopen_warehouse(warehouse), feed_df)
    assert_merged(warehouse)


def seed_duplicate_loads(warehouse) -> None:
    orders = [order("thrice", JANUARY), order("thrice", JANUARY, padded=True)]
    orders += [order("thrice", JANUARY), order(None, JANUARY), order(None, JANUARY)]
    orders += [
        order("revised", MARCH),
        order("revised", MARCH),
        order("revised", MARCH, 5.0),
    ]
    lines = [line("thrice", JANUARY, "pair")] * 6 + [
        line("thrice", JANUARY, "cut short")
    ] * 2
    lines += [line("revised", MARCH)] * 2 + [line("orphan", JANUARY)] * 2
    store(warehouse, orders, lines)


def assert_repaired(warehouse) -> None:
    order_counts_df = warehouse.facts(FACT_ORDERS).groupBy("order_id").count()
    assert rows_of(order_counts_df) == [(None, 2), ("revised", 3), ("thrice", 1)]
    assert rows_of(
        warehouse.facts(FACT_ITEMS).groupBy("order_id", "product_id").count()
    ) == [
        ("orphan", "P1", 2),
        ("revised", "P1", 2),
        ("thrice", "cut short", 1),
        ("thrice", "pair", 2),
    ]


def test_repair_preserves_legitimately_repeated_line_items(warehouse, either_join):
    seed_duplicate_loads(warehouse)
    march_files = list_month_partition_files(warehouse, 3)
    repair_reloads(warehouse)
    assert_repaired(warehouse)
    assert list_month_partition_files(warehouse, 3) == march_files


def test_repair_deduplicates_line_items_outside_order_partition(warehouse, either_join):
    lines = [line("twice", MARCH), line(None, MARCH), line("", MARCH)]
    store(warehouse, [order("twice", "2024-12-05")] * 2, lines * 2)
    repair_reloads(warehouse)
    assert [rows_of(warehouse.facts(table), "order_id") for table in FACT_TABLES] == [
        [("twice",)],
        [(None,), (None,), ("",), ("",), ("twice",)],
    ]


def test_noop_repair_and_merge_do_not_rewrite_files(warehouse, either_join):
    store(warehouse, [order("A", JANUARY)], [line("A", JANUARY)] * 2)
    january_files = list_month_partition_files(warehouse, 1)
    repair_reloads(warehouse)
    merge_feed(warehouse, make_input_df(warehouse.spark, RAW_ORDERS, []))
    assert list_month_partition_files(warehouse, 1) == january_files


def test_repair_semi_joins_once_per_table_and_merge_once_for_both(
    warehouse, monkeypatch
):
    seed_duplicate_loads(warehouse)
    original_join = skew.LookupTable.join
    scanned_tables = []

    def spy_join(lookup, df, how):
        if how == "left_semi":
            scanned_tables.append({path.split("/")[-4] for path in df.inputFiles()})
        return original_join(lookup, df, how)

    monkeypatch.setattr(skew.LookupTable, "join", spy_join)
    repair_reloads(warehouse)
    merge_the_feed(warehouse)
    assert scanned_tables == [{FACT_ORDERS}, {FACT_ITEMS}, set(FACT_TABLES)]


def test_interrupted_repair_is_applied_exactly_once(warehouse, stop_at_move):
    seed_duplicate_loads(warehouse)
    stop_at_move("^fact_order", skip=1)
    with pytest.raises(Stopped):
        repair_reloads(warehouse)
    repair_reloads(reopen_warehouse(warehouse))
    assert_repaired(warehouse)


def test_compaction_normalizes_partition_dirs_and_skips_compacted_ones(
    warehouse, stop_at_move
):
    for padded in (False, False, True):
        store(
            warehouse,
            [order("A", JANUARY, padded=padded)],
            [line("A", JANUARY, padded=padded)],
        )
    store(warehouse, [order("B", FEBRUARY, padded=True), order("C", MARCH)])
    march_files = list_month_partition_files(warehouse, 3)
    stop_at_move("^fact_order")
    with pytest.raises(Stopped):
        compact_facts(warehouse)
    compact_facts(reopen_warehouse(warehouse))
    stored_rows = rows_of(warehouse.facts(FACT_ORDERS), "order_id", "order_month")
    assert stored_rows == [("A", "1"), ("A", "1"), ("A", "1"), ("B", "2"), ("C", "3")]
    assert warehouse.facts(FACT_ITEMS).count() == 3
    assert [len(list_month_partition_files(warehouse, month)) for month in (1, 2)] == [
        2,
        1,
    ]
    assert list_month_partition_files(warehouse, 3) == march_files


def test_compaction_splits_large_partition_into_multiple_files(warehouse):
    orders_df = make_input_df(
        warehouse.spark, FACT_ORDERS, [order("SAME", JANUARY)] * 240
    )
    append_facts(warehouse, {FACT_ORDERS: orders_df.repartition(12)})
    rows_before = collect_fact_tables(warehouse)
    total_bytes = sum(
        f.stat().st_size for f in list_month_partition_files(warehouse, 1)
    )
    compact_facts(warehouse, target_file_bytes=total_bytes // 3 + 1)
    assert len(list_month_partition_files(warehouse, 1)) == 3
    assert collect_fact_tables(warehouse) == rows_before


def test_compaction_does_not_rewrite_large_files(warehouse):
    store(warehouse, [order(f"O{i}", JANUARY, i / 7) for i in range(3000)])
    (large_file,) = list_month_partition_files(warehouse, 1)
    for padded in (False, True):
        store(warehouse, [order("late", JANUARY, padded=padded)])
    compact_facts(warehouse, target_file_bytes=large_file.stat().st_size)
    assert (
        large_file in list_month_partition_files(warehouse, 1)
        and len(data_files(warehouse, FACT_ORDERS)) == 2
    )
    assert warehouse.facts(FACT_ORDERS).count() == 3002


def merge_the_feed(warehouse) -> None:
    merge_feed(warehouse, make_input_df(warehouse.spark, RAW_ORDERS, CHANGE_RECORDS))


@pytest.mark.parametrize("job", [compact_facts, repair_reloads, merge_the_feed])
def test_commit_is_atomic_for_readers_after_crash_at_any_file_move(
    spark, warehouse, tmp_path, monkeypatch, job
):
    seed_rows = [("moved", JANUARY), ("A", JANUARY), ("new", FEBRUARY), ("B", FEBRUARY)]
    for _ in range(2):
        store(
            warehouse,
            [order(*row) for row in seed_rows],
            [line(*row) for row in seed_rows],
        )
    rows_before = collect_fact_tables(warehouse)
    original_move = Folder.move
    lock = threading.Lock()
    snapshots = []

    def snapshot_then_move(folder, source, target):
        with lock:
            snapshots.append(
                shutil.copytree(
                    get_local_path(warehouse), tmp_path / f"{len(snapshots)}"
                )
            )
            original_move(folder, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move", snapshot_then_move)
        job(warehouse)
    rows_after = collect_fact_tables(warehouse)
    monkeypatch.setattr(journal, "ABANDONED_AFTER_SECONDS", 0)
    for completed_moves, snapshot in enumerate(snapshots):
        assert (
            len(list(snapshot.glob("fact_order*/order_year=2025/order_month=[12]")))
            >= 3
        )
        tables = read_table(spark, snapshot, FACT_ORDERS), Warehouse(
            spark, snapshot
        ).facts(FACT_ITEMS)
        assert list(map(rows_of, tables)) == (
            rows_after if completed_moves else rows_before
        )


def test_exported_reports_are_complete_after_interrupted_compaction(
    warehouse, tmp_path, stop_at_move
):
    for _ in range(2):
        store(warehouse, [order("A", JANUARY)])
    stop_at_move("^fact_order")
    with pytest.raises(Stopped):
        compact_facts(warehouse)
    commands.export_reports(reopen_warehouse(warehouse), str(tmp_path / "reports"))
    assert (
        '"202501","2","20.0"'
        in (tmp_path / "reports" / "monthly_revenue.csv").read_text()
    )


def test_rewrites_preserve_columns_added_upstream(warehouse):
    spark = warehouse.spark
    store(
        warehouse, [order("moved", JANUARY), order("A", JANUARY), order("A", JANUARY)]
    )
    extra_column_df = make_input_df(
        spark, FACT_ORDERS, [order("B", JANUARY)] * 2
    ).withColumn("a.b", F.lit("x"))
    append_facts(warehouse, {FACT_ORDERS: extra_column_df})
    compact_facts(warehouse)
    repair_reloads(warehouse)
    merge_feed(warehouse, make_input_df(spark, RAW_ORDERS, CHANGE_RECORDS[:1]))
    stored_rows = rows_of(
        warehouse.facts(FACT_ORDERS, all_columns=True), "order_id", "`a.b`"
    )
    assert stored_rows == [("A", None), ("B", "x"), ("moved", None)]
