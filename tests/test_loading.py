"""Tests for ingesting landing files and the raw order feed. The malformed files are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from commerce_marts.operators import drift
from commerce_marts.operators.json_paths import profile_fields
from commerce_marts.plans import field_columns, loading, replay, upkeep, views
from commerce_marts.schemas import (
    FACT_ITEMS,
    FACT_ORDERS,
    ORDER_FILES,
    RAW_ORDERS,
    TABLE_SCHEMAS,
)
from commerce_marts.session import JOB_SETTINGS, session_settings
from commerce_marts.sources.landing import read_landing_folder, read_order_arrays
from commerce_marts.sources.warehouse import Warehouse
from tests.builders import (
    data_files,
    make_document,
    make_input_df,
    item,
    make_landed_file,
    order,
    record,
    store,
)
from tests.comparing import rows_of
from tests.conftest import Stopped

DAY = "2025-03-04"
VALID_BODY = json.dumps([make_document("A", DAY)])


def make_order_files_df(spark, *bodies):
    return make_input_df(
        spark,
        ORDER_FILES,
        [make_landed_file(f"f{n:02d}", body) for n, body in enumerate(bodies)],
    )


def load(warehouse, *bodies, load_id=None, **options):
    files_df = make_order_files_df(warehouse.spark, *bodies)
    return loading.load_order_files(
        warehouse, files_df, load_id, loading.LoadOptions(**options)
    )


def count_populated_extra_fields(warehouse) -> dict[str, int]:
    counts = rows_of(field_columns.count_populated_fields(warehouse))
    return {
        name: row_count
        for table, name, row_count in counts
        if name not in TABLE_SCHEMAS[table].names
    }


def get_extra_field_values(warehouse, table) -> dict[str, dict]:
    """Return the non-null values of columns outside the standard schema, keyed by order ID."""
    rows = warehouse.facts(table, all_columns=True).toArrow().to_pylist()
    standard_columns = TABLE_SCHEMAS[table].names
    return {
        row["order_id"]: {
            k: v for k, v in row.items() if k not in standard_columns and v is not None
        }
        for row in rows
    }


def test_assigns_first_matching_status_to_each_file(warehouse):
    bodies_by_status = {
        "invalid_json": [
            *(
                "",
                " ",
                VALID_BODY[:-1],
                VALID_BODY + "x",
                VALID_BODY + VALID_BODY,
                VALID_BODY + "]",
                f"{VALID_BODY},{VALID_BODY}",
            ),
            *(
                VALID_BODY + "]}",
                VALID_BODY[:-1] + ",]",
                VALID_BODY.replace('"', "'"),
                "{}\n{}",
                "[01]",
                "[NaN]",
            ),
            *(
                VALID_BODY.replace("web", "w\tb"),
                VALID_BODY.replace("web", "\\q"),
                VALID_BODY + "//",
            ),
            VALID_BODY.replace('"currency"', '"extra": [1,], "currency"'),
        ],
        "no_orders": ["[]", " [ ] ", "null", "7", '"[]"', VALID_BODY[1:-1]],
        "missing_fields": [
            "[{}]",
            "[1]",
            f"[{VALID_BODY}]",
            '[{"order_id": "A", "ORDER_TIMESTAMP": 1}]',
        ],
        "ok": [
            VALID_BODY,
            f"\n {VALID_BODY}\r\n",
            '[{"order_id": null}, {"order_timestamp": null}]',
        ],
    }
    outcomes_df = load(
        warehouse, *(body for bodies in bodies_by_status.values() for body in bodies)
    )
    statuses = [status for _, status in rows_of(outcomes_df, "object_key", "status")]
    assert statuses == [
        status for status, bodies in bodies_by_status.items() for _ in bodies
    ]
    assert warehouse.facts(FACT_ORDERS).count() == 2


def test_outcome_counts_match_written_rows(warehouse):
    header_only_orders = [{"order_id": "H", "order_timestamp": DAY}]
    mixed_orders = [
        make_document("A", DAY, items=[item(), 5, None]),
        make_document("A", "2025-04-01", items="none"),
        make_document("B", "soon"),
        *header_only_orders,
        "no order",
    ]
    outcomes_df = load(
        warehouse,
        mixed_orders,
        header_only_orders,
        [{**header_only_orders[0], "items": None}],
        "[",
    )
    assert rows_of(outcomes_df.drop("uploaded_at")) == [
        ("f00", "ok", 5, 3, 5, 2),
        ("f01", "ok", 1, 1, 0, 1),
        ("f02", "ok", 1, 1, 1, 1),
        ("f03", "invalid_json", 0, 0, 0, 0),
    ]
    assert warehouse.facts(FACT_ORDERS).count() == 5
    assert warehouse.facts(FACT_ITEMS).count() == 6


def test_numeric_literals_in_string_fields_are_preserved_verbatim(warehouse):
    ids = ["12.50", "1e3", "12345678.5", "17", "true", "1" * 45]
    bodies = [VALID_BODY.replace('"A"', literal) for literal in ids]
    load(
        warehouse,
        *bodies,
        VALID_BODY.replace(f'"{DAY}"', "1735735513000.0").replace("items", "other"),
    )
    assert {
        order_id for (order_id,) in rows_of(warehouse.facts(FACT_ORDERS), "order_id")
    } == set(ids)


def test_custom_timestamp_formats_are_parsed_as_utc(warehouse):
    timestamps = [
        "01/10/2023",
        "20231001",
        "2023-10-01",
        "1 Oct '23",
        "31/31/2023",
        "01/10/2023 x",
    ]
    formats = ["dd/MM/yyyy", "yyyyMMdd", "d MMM ''yy"]
    load(
        warehouse,
        [make_document("A", text) for text in timestamps],
        time_formats=formats,
    )
    actual = rows_of(warehouse.facts(FACT_ORDERS), "order_timestamp")
    assert actual == [(datetime(2023, 10, 1),)] * 4


def test_duplicate_json_key_uses_last_value(warehouse):
    body = VALID_BODY.replace(
        '"order_id": "A"', '"order_id": "first", "order_\\u0069d": "last"'
    )
    load(warehouse, body, body.replace("items", "other"))
    assert rows_of(warehouse.facts(FACT_ORDERS), "order_id") == [("last",), ("last",)]


def test_facts_are_written_as_snappy_parquet_without_partition_columns(warehouse):
    load(warehouse, [{"order_id": "H", "order_timestamp": DAY}])
    (path,) = data_files(warehouse, FACT_ORDERS)
    footer = pq.read_metadata(path)
    assert path.parts[-3:-1] == ("order_year=2025", "order_month=3")
    assert footer.schema.names == TABLE_SCHEMAS[FACT_ORDERS].names[:-2]
    assert footer.row_group(0).column(0).compression == "SNAPPY"
    assert not data_files(warehouse, FACT_ITEMS)


def test_empty_load_writes_no_facts(warehouse):
    assert load(warehouse).count() == 0
    assert warehouse.facts(FACT_ORDERS).count() == 0


def test_load_is_idempotent_per_load_id(warehouse):
    for load_id in ("monday", "monday", "tuesday"):
        assert rows_of(load(warehouse, VALID_BODY, load_id=load_id), "order_rows") == [
            (1,)
        ]
    assert warehouse.facts(FACT_ORDERS).count() == 2


def test_strict_load_reports_malformed_files_and_writes_nothing(warehouse):
    with pytest.raises(
        loading.MalformedFilesError, match=r"f01 \(invalid_json\), f03 \(missing"
    ):
        load(warehouse, VALID_BODY, "[", "[]", "[{}]", strict=True)
    assert warehouse.folder.names() == []


def test_read_order_arrays_returns_raw_values_or_raises_with_file_name(spark, tmp_path):
    (tmp_path / "good.json").write_text(VALID_BODY)
    (tmp_path / "empty.json").write_text("[]")
    documents_df = read_order_arrays(spark, str(tmp_path))
    assert rows_of(documents_df, "order_id", "order_timestamp") == [("A", DAY)]
    (tmp_path / "cut.json").write_text("[{")
    with pytest.raises(Exception, match="cut.json"):
        read_order_arrays(spark, str(tmp_path)).collect()


def test_landing_files_use_relative_path_as_object_key(warehouse, tmp_path):
    landing_dir = tmp_path / "in [2026] 50%"
    (landing_dir / "café +%41").mkdir(parents=True)
    (landing_dir / "café +%41" / "a.json").write_text(VALID_BODY)
    (landing_dir / "latin.json").write_bytes(
        VALID_BODY.replace("web", "wéb").encode("latin-1")
    )
    files_df = read_landing_folder(warehouse.spark, str(landing_dir))
    outcomes = rows_of(
        loading.load_order_files(warehouse, files_df), "object_key", "status"
    )
    assert outcomes == [("café +%41/a.json", "ok"), ("latin.json", "invalid_json")]


def test_schema_evolution_preserves_extra_fields_across_loads(warehouse):
    nested_fields = {"loyalty": {"tier": "oak", "points": 3}}
    extra_fields = {
        "coupon": "X",
        "Coupon": 7,
        "delivery": {"slots": [1, 2]},
        "customer": nested_fields,
    }
    first_batch = [
        {**make_document("A", DAY), **extra_fields},
        {
            **make_document("B", DAY, coupon=False, never=None),
            "customer": {"loyalty": "none"},
        },
        make_document("dropped", "soon", only_here=1),
    ]
    second_batch = [
        make_document(
            "C", "2026-01-01", gift=True, items=[{**item(), "tax": {"rate": 0.25}}]
        )
    ]
    load(warehouse, first_batch, [{"only_in_a_bad_file": 1}])
    load(warehouse, second_batch)
    assert get_extra_field_values(warehouse, FACT_ORDERS) == {
        "A": {
            "coupon": "X",
            "sent_Coupon": "7",
            "delivery": '{"slots":[1,2]}',
            "customer_loyalty.tier": "oak",
            "customer_loyalty.points": "3",
        },
        "B": {"coupon": "false", "customer_loyalty": "none"},
        "C": {"gift": "true"},
    }
    assert get_extra_field_values(warehouse, FACT_ITEMS) == {
        "A": {},
        "B": {},
        "C": {"tax.rate": "0.25"},
    }
    written_columns = {
        name
        for path in data_files(warehouse, "")
        for name in pq.read_schema(path).names
    }
    assert not written_columns & {"never", "only_here", "only_in_a_bad_file"}


def test_extra_fields_do_not_overwrite_existing_columns(warehouse):
    conflicting_fields = {
        "order_date": "mine",
        "status": "s",
        "customer_tier": "a",
        "": "e",
        "a `b`": "c",
    }
    document = make_document(
        "A",
        DAY,
        items=[{**item(), "line_total": 99, "order_id": "B"}],
        **conflicting_fields,
    )
    load(warehouse, [{**document, "customer": {"tier": "b"}}])
    assert get_extra_field_values(warehouse, FACT_ORDERS)["A"] == {
        "sent_order_date": "mine",
        "status": "s",
        "customer_tier": "b",
        "sent_customer_tier": "a",
        "sent_": "e",
        "a `b`": "c",
    }
    item_fields = get_extra_field_values(warehouse, FACT_ITEMS)
    assert item_fields == {"A": {"sent_line_total": "99", "sent_order_id": "B"}}


def test_case_insensitive_name_collisions_keep_tables_and_views_readable(
    spark, tmp_path, database
):
    warehouse = Warehouse(spark, str(tmp_path), database)
    nested_fields = {"customer": {"segment": {"tier": "gold"}}}
    load(
        warehouse,
        [{**make_document("A", DAY, Currency="EUR", giftWrap="red"), **nested_fields}],
    )
    load(warehouse, [make_document("B", DAY, Currency="SEK", giftwrap="blue")])
    assert get_extra_field_values(warehouse, FACT_ORDERS) == {
        "A": {
            "sent_Currency": "EUR",
            "giftWrap": "red",
            "customer_segment.tier": "gold",
        },
        "B": {"sent_Currency": "SEK", "sent_giftwrap": "blue"},
    }
    expected_counts = {
        "Currency": 2,
        "giftWrap": 1,
        "giftwrap": 1,
        "customer_segment.tier": 1,
    }
    assert count_populated_extra_fields(warehouse) == expected_counts
    assert rows_of(spark.table(f"{database}.fact_orders"), "currency") == [("USD",)] * 2
    assert all(view.take(1) for view in views.publish_views(spark, database).values())


def test_high_cardinality_keys_overflow_to_json_column_without_data_loss(
    warehouse, monkeypatch
):
    monkeypatch.setattr(field_columns, "MAX_FURTHER_COLUMNS", 2)
    rejected_body = [{f"key {i}": 1 for i in range(5001)}]
    load(warehouse, rejected_body, [make_document("A", DAY, y=1, z=2)])
    load(
        warehouse,
        [make_document("B", DAY, a=3, b=4, c=5, z=6), make_document("C", DAY)],
    )
    assert get_extra_field_values(warehouse, FACT_ORDERS) == {
        "A": {"y": "1", "z": "2"},
        "B": {"z": "6", "further_fields": '{"a":"3","b":"4","c":"5"}'},
        "C": {},
    }
    assert count_populated_extra_fields(warehouse) == {
        "a": 1,
        "b": 1,
        "c": 1,
        "y": 1,
        "z": 2,
    }


def test_only_files_with_schema_drift_are_parsed_in_python(spark):
    standard_bodies = [
        VALID_BODY,
        json.dumps([make_document("A", DAY, None, unset=None)], indent=2),
        '[{"no id": 1}]',
    ]
    drifted_bodies = [
        [make_document("A", DAY, status="s")],
        [make_document("A", DAY, items=[{"order_id": "B"}])],
    ]
    with session_settings(spark, JOB_SETTINGS):
        parsed_df = drift.with_drifted_body(
            make_order_files_df(spark, *standard_bodies, *drifted_bodies)
        )
        assert rows_of(parsed_df.filter("drifted IS NOT NULL"), "object_key") == [
            ("f03",),
            ("f04",),
        ]


def test_long_strings_and_deeply_nested_values_are_loaded_and_profiled(
    spark, warehouse
):
    def make_nested_body(order_id: str, depth: int, **fields) -> str:
        body = json.dumps([make_document(order_id, DAY, deep="here", **fields)])
        return body.replace('"here"', "[" * depth + "]" * depth)

    nested_bodies = make_nested_body("deep", 11_000), make_nested_body(
        "irregular", 1100, items="none"
    )
    outcomes_df = load(
        warehouse,
        *nested_bodies,
        [make_document("long", DAY, order_note="x" * 21_000_000)],
    )
    assert rows_of(outcomes_df, "status") == [("ok",)] * 3
    orders_df = warehouse.facts(FACT_ORDERS, all_columns=True)
    lengths = rows_of(
        orders_df.selectExpr("order_id", "length(coalesce(deep, order_note))")
    )
    assert lengths == [("deep", 22_000), ("irregular", 2200), ("long", 21_000_000)]
    assert (
        profile_fields(make_order_files_df(spark, nested_bodies[1]))
        .filter("path LIKE 'deep%'")
        .count()
        == 1100
    )


def test_filter_unloaded_keys_does_not_shuffle_load_log(spark, warehouse, capsys):
    for _ in range(2):
        load(warehouse, VALID_BODY, "[", all_fields=False)
    upkeep.compact_load_log(warehouse)
    assert len(data_files(warehouse, loading.LOAD_LOG)) == 1
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unloaded_df = loading.filter_unloaded_keys(
            warehouse, make_order_files_df(spark, *"abc").select("object_key")
        )
        unloaded_df.explain()
    plan_above_log_scan = (
        capsys.readouterr().out.partition("FileScan")[0].rpartition("Exchange")[2]
    )
    assert "BroadcastHashJoin" in plan_above_log_scan
    assert rows_of(unloaded_df) == [("f01",), ("f02",)]


def test_append_feed_preserves_existing_files(warehouse):
    store(warehouse, [order("A", DAY)])
    files_before = data_files(warehouse, FACT_ORDERS)
    feed_rows = [
        record(1, "A", DAY),
        record(2, "B", "2020-01-01"),
        record(3, "C", "soon"),
    ]
    for _ in range(2):
        loading.append_feed(
            warehouse,
            make_input_df(warehouse.spark, RAW_ORDERS, feed_rows),
            load_id="once",
        )
    assert files_before < data_files(warehouse, FACT_ORDERS)
    actual = rows_of(warehouse.facts(FACT_ORDERS), "order_id", "order_year")
    assert actual == [("A", "2025"), ("A", "2025"), ("B", "2020")]


def test_rejected_records_are_quarantined_unchanged_without_duplicates(warehouse):
    rows = [record(1, "A", DAY), record(2, None, DAY), record(3, "C", "soon", "n/a")]
    feed_df = make_input_df(warehouse.spark, RAW_ORDERS, rows)
    for _ in range(2):
        assert loading.quarantine_feed(warehouse, feed_df).count() == 3
    quarantine_df = warehouse.read(loading.QUARANTINE)
    assert rows_of(quarantine_df.drop("problems")) == rows_of(
        feed_df.filter("record_id = 3")
    )
    assert rows_of(quarantine_df, "problems") == [
        (["unreadable_timestamp", "no_total"],)
    ]


def test_replay_loads_recovered_records_exactly_once_after_interruption(
    warehouse, stop_at_move
):
    timestamps = [
        f" {DAY} ",
        "1741046400000.0",
        "2025/03/04",
        "03/04/2025 00:00:00",
        "03/04/9999",
    ]
    rows = [
        record(record_id, "ORD-20240229-x", timestamp)
        for record_id, timestamp in enumerate(timestamps)
    ]
    feed_df = make_input_df(
        warehouse.spark, RAW_ORDERS, [*rows, record(5, "ORD-20250229-x", "13/13/2025")]
    )
    loading.quarantine_feed(warehouse, feed_df)
    stop_at_move("^fact_order", skip=1)
    with pytest.raises(Stopped):
        replay.replay_quarantine(warehouse)
    loading.quarantine_feed(warehouse, feed_df)
    replay.replay_quarantine(warehouse)
    assert rows_of(
        replay.build_replay_report(warehouse).drop("order_id", "order_total")
    ) == [
        *(
            (record_id, "timestamp", datetime(2025, 3, 4), 202503, 1, 10.0)
            for record_id in range(4)
        ),
        (4, "order_id", datetime(2024, 2, 29), 202402, 1, 10.0),
        (5, None, None, None, 0, None),
    ]
    assert [fact_df.count() for fact_df in warehouse.all_facts().values()] == [5, 5]
    quarantine_df = warehouse.read(loading.QUARANTINE).drop("problems")
    assert rows_of(quarantine_df) == rows_of(feed_df.filter("record_id = 5"))
