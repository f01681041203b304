"""Tests for CSV report and JSON order exports, validated with independent readers."""

from __future__ import annotations

import csv
import json
import math
from datetime import datetime

from commerce_marts.operators.nesting import nest_orders
from commerce_marts.plans import exports
from commerce_marts.plans.exports import Report, export_orders, export_reports
from commerce_marts.plans.loading import load_order_files
from commerce_marts.queries.duckdb_sql import load_duckdb_sql
from commerce_marts.queries.views import export_analytics_csv
from commerce_marts.schemas import FACT_TABLES
from commerce_marts.sources.csv_reports import read_csv_records
from commerce_marts.sources.landing import read_landing_folder
from commerce_marts.sources.tables import read_facts
from commerce_marts.sources.warehouse import Warehouse
from tests.builders import get_local_path
from tests.comparing import assert_same_rows, rows_of, run_duckdb

REPORT_QUERIES = {
    "monthly_revenue": "v_monthly_revenue",
    "revenue_mom": "v_revenue_mom",
    "monthly_active_customers": "v_monthly_active_customers",
    "monthly_churn": "v_monthly_churn",
    "cohort_retention_first_6_months": "cohort_retention_first_6_months",
    "top_3_category_revenue_monthly": "top_3_category_revenue_monthly",
}


def test_csv_export_quotes_non_null_values_and_overwrites_existing_file(
    spark, warehouse
):
    report_df = spark.sql(
        r"""VALUES (10, 'é "a",\nb', TIMESTAMP_NTZ '2023-10-01'), (9, '', NULL), (NULL, NULL, NULL)
            AS report(n, text, start)"""
    )
    export_reports(warehouse, {"report": Report(spark.range(99), ["id"])})
    paths = export_reports(warehouse, {"report": Report(report_df, ["n"])})
    assert warehouse.folder.names() == ["report.csv"]
    assert get_local_path(warehouse, "report.csv").read_text(encoding="utf-8") == (
        '"n","text","start"\n,,\n"9","",\n"10","é ""a"",\nb","2023-10-01 00:00:00.000"\n'
    )
    assert rows_of(read_csv_records(spark, paths).drop("file_name", "record")) == [
        (0, "n", 3, 0),
        (1, None, 0, 3),
        (2, "9", 2, 1),
        (3, "10", 3, 0),
    ]


def test_csv_reports_match_duckdb_results_and_are_sorted(spark, awkward_dir):
    records = rows_of(export_analytics_csv(spark, awkward_dir))
    assert {name for name, *_ in records} == set(REPORT_QUERIES)
    for file_name, query in REPORT_QUERIES.items():
        csv_lines = [text for name, _, text, *_ in records if name == file_name]
        header, *csv_rows = csv.reader(csv_lines, quoting=csv.QUOTE_NOTNULL)
        columns, expected = run_duckdb(load_duckdb_sql(query), awkward_dir)
        dtypes = [
            next(type(v) for v in values if v is not None) for values in zip(*expected)
        ]
        parsers = [
            datetime.fromisoformat if dtype is datetime else dtype for dtype in dtypes
        ]
        actual = [
            tuple(text and parse(text) for parse, text in zip(parsers, row))
            for row in csv_rows
        ]
        assert header == columns
        assert_same_rows(actual, expected)
        assert [row[:2] for row in actual] == sorted(row[:2] for row in actual)
    sort_keys = [
        (year, month, revenue is None, -(revenue or 0))
        for year, month, _, revenue in actual
    ]
    assert sort_keys == sorted(sort_keys)


def test_exported_orders_round_trip(spark, warehouse, awkward_dir, tmp_path):
    target = Warehouse(spark, str(tmp_path / "export"))
    documents_df = nest_orders(*read_facts(spark, awkward_dir).values())
    export_orders(target, documents_df, file_bytes=1500)

    exported = {
        path.name: json.loads(path.read_bytes())
        for path in tmp_path.glob("export/*.json")
    }
    assert {"orders_2022_01.json", "orders_2025_12_00001.json"} <= set(exported)
    for name, orders in exported.items():
        assert {doc["order_timestamp"][:7] for doc in orders} == {
            name[7:14].replace("_", "-")
        }
    exported_rows = [
        tuple(doc.values()) for orders in exported.values() for doc in orders
    ]
    assert_same_rows(exported_rows, rows_of(documents_df))

    outcomes_df = load_order_files(
        warehouse, read_landing_folder(spark, target.folder.location)
    )
    assert rows_of(outcomes_df, "status") == [("ok",)] * len(exported)
    assert rows_of(nest_orders(*map(warehouse.facts, FACT_TABLES))) == rows_of(
        documents_df
    )


def read_exported_ids(target: Warehouse) -> dict[str, list]:
    paths = get_local_path(target).glob("*.json")
    return {
        path.name: [doc["order_id"] for doc in json.loads(path.read_bytes())]
        for path in paths
    }


def test_monthly_files_are_split_by_byte_size_with_single_scan(
    spark, warehouse, monkeypatch, capsys
):
    original_json_arrays = exports._json_arrays

    def json_arrays_with_explain(*args):
        arrays_df = original_json_arrays(*args)
        arrays_df.explain()
        return arrays_df

    monkeypatch.setattr(exports, "_json_arrays", json_arrays_with_explain)
    documents_df = spark.range(400, numPartitions=3).selectExpr(
        "string(id) AS order_id",
        "if(id % 2 = 0, '2025-01-05', '2025-02-05') AS order_timestamp",
        "repeat('é', if(id % 2 = 0, 0, 1000)) AS order_note",
    )
    export_orders(warehouse, documents_df, file_bytes=100_000)
    assert capsys.readouterr().out.count("FileScan") == 1
    feb_sizes = [
        path.stat().st_size
        for path in get_local_path(warehouse).glob("orders_2025_02_*")
    ]
    assert len(feb_sizes) == math.ceil(sum(feb_sizes) / 100_000) == 5
    assert len(read_exported_ids(warehouse)["orders_2025_01.json"]) == 200


def test_exports_all_months_when_months_exceed_length_counters(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(exports, "_LENGTH_COUNTERS", 4)
    yearly_df = spark.range(30).selectExpr(
        "id AS order_id", "2000 + id || '-01' AS order_timestamp"
    )
    export_orders(warehouse, yearly_df)
    assert read_exported_ids(warehouse) == {
        f"orders_{2000 + n}_01.json": [n] for n in range(30)
    }


def test_order_export_keeps_duplicates_and_null_ids_but_drops_null_timestamps(
    spark, warehouse
):
    rows = [("A", "2025-01-05"), ("A", "2025-01-05"), (None, "2025-01-06"), ("B", None)]
    documents_df = spark.createDataFrame(
        rows, "order_id string, order_timestamp string"
    )
    export_orders(warehouse, documents_df)
    assert read_exported_ids(warehouse) == {"orders_2025_01.json": ["A", "A", None]}
    export_orders(warehouse, documents_df.limit(0))
    assert warehouse.folder.names() == []


def test_order_export_overwrites_previous_export_and_keeps_other_files(
    spark, warehouse, awkward_dir
):
    documents_df = nest_orders(*read_facts(spark, awkward_dir).values())
    export_orders(warehouse, documents_df)
    warehouse.folder.write_text("notes.txt", "not part of the export")
    export_orders(warehouse, documents_df.filter("order_id = 'G1'"))
    assert warehouse.folder.names() == ["notes.txt", "orders_2022_01.json"]
