"""Test data builders. All IDs, names and amounts are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from commerce_marts.plans.loading import append_facts
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS, TABLE_SCHEMAS
from commerce_marts.sources.tables import table_path
from commerce_marts.sources.warehouse import Warehouse

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)


def order(order_id, day, total=10.0, customer="C1", padded=False, **overrides) -> dict:
    """Build an order fact row timestamped at noon UTC on ``day``."""
    columns = {"order_total": total, "customer_customer_id": customer, **overrides}
    return {**_make_fact_row(order_id, day, padded), **columns}


def line(
    order_id, day, product="P1", quantity=1.0, price=10.0, padded=False, **overrides
) -> dict:
    """Build a line item fact row."""
    total = None if None in (quantity, price) else round(quantity * price, 2)
    columns = {
        "product_id": product,
        "category": "toys",
        "quantity": quantity,
        "unit_price": price,
    }
    return {
        **_make_fact_row(order_id, day, padded),
        **columns,
        "line_total": total,
        **overrides,
    }


def item(product="P1", quantity="1", price="10", category="toys") -> dict:
    """Build an element of an order document's ``items`` array."""
    return {
        "product_id": product,
        "category": category,
        "quantity": quantity,
        "unit_price": price,
    }


def make_document(order_id, timestamp, total="10", customer="C1", **overrides) -> dict:
    """Build an order document, with a single item unless overridden."""
    return {
        "order_id": order_id,
        "order_timestamp": timestamp,
        "customer": {"customer_id": customer, "country": "SE", "segment": "household"},
        "sales_channel": "web",
        "payment": {"method": "card", "status": "settled"},
        "items": [item()],
        "order_total": total,
        "currency": "USD",
        **overrides,
    }


def record(record_id, *args, minute=None, **overrides) -> dict:
    """Build a feed record, by default arriving ``record_id`` minutes after ``BASE_TIMESTAMP``."""
    arrived_at = BASE_TIMESTAMP + timedelta(
        minutes=record_id if minute is None else minute
    )
    return {
        "record_id": record_id,
        "arrived_at": arrived_at,
        **make_document(*args, **overrides),
    }


def make_landed_file(key, body, minute=0) -> dict:
    """Build a landed file row, serializing a non-string body as JSON."""
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "object_key": key,
        "uploaded_at": BASE_TIMESTAMP + timedelta(minutes=minute),
        "body": text,
    }


def make_event(event_id, *keys) -> dict:
    """Build an S3 event notification with one record per object key."""
    records = [{"s3": {"object": {"key": quote_plus(key, safe="/")}}} for key in keys]
    event_time = BASE_TIMESTAMP + timedelta(minutes=event_id)
    return {
        "event_id": event_id,
        "event_time": event_time,
        "payload": json.dumps({"Records": records}),
    }


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def append_parquet_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def store(warehouse: Warehouse, orders=(), lines=()) -> None:
    """Append fact rows to a warehouse in a single load, with one file per month partition."""
    rows_by_table = {FACT_ORDERS: list(orders), FACT_ITEMS: list(lines)}
    facts = {
        table: make_input_df(warehouse.spark, table, rows)
        for table, rows in rows_by_table.items()
        if rows
    }
    append_facts(warehouse, {table: df.coalesce(1) for table, df in facts.items()})


def get_local_path(warehouse: Warehouse, relative_path: str = "") -> Path:
    """Resolve a warehouse-relative path to a local filesystem path."""
    return Path(warehouse.folder.path(relative_path).removeprefix("file:"))


def data_files(warehouse: Warehouse, relative_path: str) -> set[Path]:
    """Return all Parquet files under a warehouse directory."""
    return set(get_local_path(warehouse, relative_path).rglob("*.parquet"))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return a new instance of the same warehouse to simulate a process restart."""
    return Warehouse(warehouse.spark, warehouse.folder.location, warehouse.database)


def _make_fact_row(order_id, day: str, padded: bool) -> dict:
    placed_at = datetime.fromisoformat(f"{day}T12:00:00Z")
    return {
        "order_id": order_id,
        "order_timestamp": placed_at,
        "order_date": day,
        "order_year": str(placed_at.year),
        "order_month": day[5:7] if padded else str(placed_at.month),
    }


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))
