"""Transform nested order documents into flat, typed fact rows.

These operators are driven by the input schema. Only ``order_id`` and ``order_timestamp`` are
required; any extra column or nested field is passed through.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commerce_marts.functions.columns import (
    hash_prefixed_keys,
    quoted,
    with_column_no_pushdown,
    with_expressions,
)
from commerce_marts.functions.money import line_total_sql
from commerce_marts.functions.months import utc_date_sql
from commerce_marts.functions.parsing import (
    parse_formatted_timestamp_sql,
    parse_timestamp_sql,
    parse_number_sql,
    is_in_supported_range_sql,
    format_timestamp_sql,
)
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS, MONTH_KEYS, TABLE_SCHEMAS

REQUIRED_FIELDS = ("order_id", "order_timestamp")
PREFIXED_OBJECTS = ("customer", "payment")
ORDER_CONTEXT = ("order_id", "order_timestamp", "order_date", *MONTH_KEYS)


def with_order_time(
    documents: DataFrame, keep_unreadable: bool = False, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse ``order_timestamp`` and add its UTC ``order_date``, ``order_year`` and ``order_month``.

    Documents with an invalid timestamp cannot be assigned to a month and are dropped. If
    ``keep_unreadable`` is set, they are kept with nulls in those four columns. ``formats`` lists
    additional timestamp formats to accept.
    """
    missing = [field for field in REQUIRED_FIELDS if field not in documents.columns]
    if missing:
        raise ValueError(f"Order documents lack required fields: {', '.join(missing)}")
    timestamp = F.expr(parse_timestamp_sql("string(order_timestamp)", formats))
    parsed = with_column_no_pushdown(documents, "order_timestamp", timestamp)
    is_valid = is_in_supported_range_sql("order_timestamp")
    if keep_unreadable:
        parsed = with_expressions(
            parsed, order_timestamp=f"if({is_valid}, order_timestamp, NULL)"
        )
    else:
        parsed = parsed.filter(is_valid)
    day = utc_date_sql("order_timestamp")
    return with_expressions(
        parsed,
        order_date=f"string({day})",
        order_year=f"year({day})",
        order_month=f"month({day})",
    )


def normalize_order_timestamps(
    documents: DataFrame, formats: Sequence[str]
) -> DataFrame:
    """Rewrite timestamps matching ``formats`` in the standard format that every job can parse."""
    if not formats:
        return documents
    normalized = format_timestamp_sql(
        parse_formatted_timestamp_sql("order_timestamp", formats)
    )
    return with_expressions(
        documents, order_timestamp=f"coalesce({normalized}, order_timestamp)"
    )


def with_recovered_time(dropped: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Add a parseable ``recovered_time`` and its source, ``recovered_by``; both null on failure.

    First parses the timestamp, also accepting ``formats``, after trimming spaces and any trailing
    ``.0`` on an epoch value. Falls back to the date in an order id such as ``ORD-20250401-7``.
    """
    cleaned_timestamp = r"regexp_replace(trim(order_timestamp), r'\A(\d+)\.0\z', '$1')"
    id_date = r"regexp_extract(order_id, r'\AORD-(\d{8})-')"
    candidates = with_expressions(dropped, by_time=cleaned_timestamp, by_id=id_date)
    candidates = with_column_no_pushdown(
        candidates, "by_time", F.expr(parse_timestamp_sql("by_time", formats))
    )
    candidates = with_expressions(
        candidates,
        by_time=format_timestamp_sql("by_time"),
        by_id=format_timestamp_sql(
            parse_formatted_timestamp_sql("by_id", ["yyyyMMdd"])
        ),
    )
    return with_expressions(
        candidates,
        recovered_time="coalesce(by_time, by_id)",
        recovered_by="nvl2(by_time, 'timestamp', nvl2(by_id, 'order_id', NULL))",
    ).drop("by_time", "by_id")


def flatten_orders(timed: DataFrame) -> DataFrame:
    """Return one row per document, flattening ``customer`` and ``payment`` to prefixed columns."""
    columns = []
    for field in timed.schema:
        if field.name in PREFIXED_OBJECTS:
            columns.extend(
                _flatten_struct_fields(field.name, field.dataType, f"{field.name}_")
            )
        elif field.name != "items":
            columns.append(quoted(field.name))
    return _parse_numeric_columns(timed.selectExpr(*columns), "order_total")


def explode_items(timed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per item, with its order id and time, the ``carry`` columns and a line total.

    An order without items yields one row with null item fields, so quality checks still see it.
    """
    order_columns = [*carry, *ORDER_CONTEXT]
    if "items" not in timed.columns:
        return timed.select(*order_columns).filter(F.lit(False))
    item_fields = _flatten_struct_fields(
        "item", timed.schema["items"].dataType.elementType, ""
    )
    lines = timed.selectExpr(*order_columns, "explode_outer(items) AS item").selectExpr(
        *order_columns, *item_fields
    )
    lines = _parse_numeric_columns(lines, "quantity", "unit_price")
    if not {"quantity", "unit_price"} <= set(lines.columns):
        return lines
    return with_expressions(lines, line_total=line_total_sql("quantity", "unit_price"))


FACT_TRANSFORMS = {FACT_ORDERS: flatten_orders, FACT_ITEMS: explode_items}


def build_fact_rows(timed: DataFrame, table: str) -> DataFrame:
    """Build a fact table's rows from documents, conformed to the table's standard schema."""
    return FACT_TRANSFORMS[table](timed).to(TABLE_SCHEMAS[table])


def order_dedup_keys() -> list[Column | str]:
    """Return keys that group an order's versions but keep records with a null id separate."""
    return [
        *hash_prefixed_keys("order_id"),
        F.expr("if(order_id IS NULL, record_id, NULL) AS lone_record"),
    ]


def get_latest_documents(feed: DataFrame) -> DataFrame:
    """Return the last received record for each order, with its record count as ``copies``.

    Partial aggregation deduplicates within each task before the shuffle, so an order that was
    sent a million times shuffles only one row per task.
    """
    latest = F.max_by(F.struct("*"), F.struct("arrived_at", "record_id"))
    return (
        feed.groupBy(*order_dedup_keys())
        .agg(latest.alias("latest"), F.count("*").alias("copies"))
        .select("latest.*", "copies")
    )


def with_dropped_flag(documents: DataFrame) -> DataFrame:
    """Add a ``dropped`` flag for documents that the load skips due to an invalid timestamp."""
    parsed = with_column_no_pushdown(
        documents, "parsed", F.expr(parse_timestamp_sql("order_timestamp"))
    )
    return with_expressions(
        parsed, dropped=f"{is_in_supported_range_sql('parsed')} IS NOT TRUE"
    ).drop("parsed")


def problems() -> Column:
    """Return an array of the reasons a document is dropped or loads with missing values.

    Applies to the output of :func:`with_dropped_flag`.
    """
    checks = {
        "unreadable_timestamp": "dropped",
        "no_order_id": "order_id IS NULL",
        "no_customer_id": "customer.customer_id IS NULL",
        "no_total": f"{parse_number_sql('order_total')} IS NULL",
        "no_items": "zeroifnull(array_size(items)) = 0",
        "no_category": "exists(items.category, category -> category IS NULL)",
        "no_quantity": f"exists(items.quantity, sent -> {parse_number_sql('sent')} IS NULL)",
        "no_unit_price": f"exists(items.unit_price, sent -> {parse_number_sql('sent')} IS NULL)",
    }
    reasons_sql = ", ".join(
        f"if({check}, '{name}', NULL)" for name, check in checks.items()
    )
    return F.expr(f"array_compact(array({reasons_sql}))")


def _flatten_struct_fields(
    struct_path: str, schema: StructType, prefix: str
) -> Iterator[str]:
    """Yield an aliased SQL expression for each leaf field, joining nested names with dots."""
    for field in schema:
        field_path = f"{struct_path}.{quoted(field.name)}"
        if isinstance(field.dataType, StructType):
            yield from _flatten_struct_fields(
                field_path, field.dataType, f"{prefix}{field.name}."
            )
        else:
            yield f"{field_path} AS {quoted(prefix + field.name)}"


def _parse_numeric_columns(df: DataFrame, *names: str) -> DataFrame:
    existing = (name for name in names if name in df.columns)
    return with_expressions(
        df, **{name: parse_number_sql(f"string({name})") for name in existing}
    )
