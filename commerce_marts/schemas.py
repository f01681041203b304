"""Table names and schemas for the input documents and fact tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FACT_ORDERS = "fact_orders"
FACT_ITEMS = "fact_order_items"
FACT_TABLES = (FACT_ORDERS, FACT_ITEMS)
RAW_ORDERS = "raw_orders"
ORDER_FILES = "order_files"
ARRIVAL_EVENTS = "arrival_events"
PRODUCT_CATALOG = "product_catalog"

MONTH_KEYS = ("order_year", "order_month")
AMOUNT_COLUMN = {FACT_ORDERS: "order_total", FACT_ITEMS: "line_total"}
# Map column that holds a row's non-standard fields until the row is written.
EXTRA_FIELDS_COL = "further_fields"

_TEXT = StringType()
_NUMBER = DoubleType()
_INSTANT = TimestampType()
_ID = LongType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Producers format numbers and timestamps inconsistently, so these stay strings until parsed.
CUSTOMER_SCHEMA = _struct_type(customer_id=_TEXT, country=_TEXT, segment=_TEXT)
PAYMENT_SCHEMA = _struct_type(method=_TEXT, status=_TEXT)
ITEM_SCHEMA = _struct_type(
    product_id=_TEXT, category=_TEXT, quantity=_TEXT, unit_price=_TEXT
)
ORDER_DOCUMENT_SCHEMA = _struct_type(
    order_id=_TEXT,
    order_timestamp=_TEXT,
    customer=CUSTOMER_SCHEMA,
    sales_channel=_TEXT,
    payment=PAYMENT_SCHEMA,
    items=ArrayType(ITEM_SCHEMA),
    order_total=_TEXT,
    currency=_TEXT,
    order_note=_TEXT,
)

TABLE_SCHEMAS = {
    FACT_ORDERS: _struct_type(
        order_id=_TEXT,
        order_timestamp=_INSTANT,
        sales_channel=_TEXT,
        order_total=_NUMBER,
        currency=_TEXT,
        order_note=_TEXT,
        order_date=_TEXT,
        customer_customer_id=_TEXT,
        customer_country=_TEXT,
        customer_segment=_TEXT,
        payment_method=_TEXT,
        payment_status=_TEXT,
        order_year=_TEXT,
        order_month=_TEXT,
    ),
    FACT_ITEMS: _struct_type(
        order_id=_TEXT,
        order_timestamp=_INSTANT,
        order_date=_TEXT,
        product_id=_TEXT,
        category=_TEXT,
        quantity=_NUMBER,
        unit_price=_NUMBER,
        line_total=_NUMBER,
        order_year=_TEXT,
        order_month=_TEXT,
    ),
    RAW_ORDERS: StructType(
        [*_struct_type(record_id=_ID, arrived_at=_INSTANT), *ORDER_DOCUMENT_SCHEMA]
    ),
    ORDER_FILES: _struct_type(object_key=_TEXT, uploaded_at=_INSTANT, body=_TEXT),
    ARRIVAL_EVENTS: _struct_type(event_id=_ID, event_time=_INSTANT, payload=_TEXT),
    PRODUCT_CATALOG: _struct_type(product_id=_TEXT, category=_TEXT, price=_NUMBER),
}

LEDGER_ENTRY_SCHEMA = _struct_type(
    order_id=_TEXT,
    record_id=_ID,
    arrived_at=_INSTANT,
    order_date=_TEXT,
    sales_channel=_TEXT,
    order_total=_NUMBER,
    weight=LongType(),
    order_year=_TEXT,
    order_month=_TEXT,
)


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` extended with the fields that exist only in ``other``."""
    return StructType(
        [*schema, *(field for field in other if field.name not in schema.names)]
    )
