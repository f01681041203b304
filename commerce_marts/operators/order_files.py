"""Validation and splitting of landed files, each expected to be one JSON array of orders.

Nearly every file matches the order schema and is parsed in one pass. That parser cannot distinguish
a missing key from a null, and a type mismatch can corrupt neighbouring values. The few affected
files are therefore reparsed as variants, which is exact but several times slower.

Run these functions with ``session.JOB_SETTINGS``, or variants with duplicate keys count as invalid.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from commerce_marts.functions.columns import with_column_no_pushdown, with_expressions
from commerce_marts.functions.months import order_month_number
from commerce_marts.operators.documents import REQUIRED_FIELDS
from commerce_marts.schemas import (
    CUSTOMER_SCHEMA,
    FACT_ITEMS,
    ORDER_DOCUMENT_SCHEMA,
    PAYMENT_SCHEMA,
)

STATUS_OK = "ok"
STATUS_INVALID_JSON = "invalid_json"
STATUS_NO_ORDERS = "no_orders"
STATUS_MISSING_FIELDS = "missing_fields"
MALFORMED_STATUSES = (STATUS_INVALID_JSON, STATUS_MISSING_FIELDS)

# Variants are built recursively, so much deeper nesting would overflow an executor's stack.
MAX_VARIANT_DEPTH = 1200

_UNLIMITED_DEPTH = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
    "maxStringLen": _UNLIMITED_DEPTH,
    "maxNumLen": _UNLIMITED_DEPTH,
}
# Spark ignores trailing content after the first JSON value. To detect it, the body is wrapped in a
# pair with this unguessable sentinel, and is a single value only if the sentinel is parsed second.
_SENTINEL = uuid.uuid4().hex

_ORDER_STRING_FIELDS = ("order_id", "sales_channel", "currency", "order_note")
_ITEM_STRING_FIELDS = ("product_id", "category")
_STRING_FIELDS = (
    "order_timestamp",
    *_ORDER_STRING_FIELDS,
    *CUSTOMER_SCHEMA.names,
    *PAYMENT_SCHEMA.names,
    *_ITEM_STRING_FIELDS,
)
_NUMBER_IN_STRING_FIELD_PATTERN = (
    rf'"(?=\s*+:\s*+[-\d])(?<="(?:{"|".join(_STRING_FIELDS)})")(\s*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)


def with_variant_elements(files: DataFrame) -> DataFrame:
    """Add ``elements`` as variants; null unless the body is exactly one valid JSON array."""
    pair = _parse_wrapped_json(
        "[", f',["{_SENTINEL}"]]', "array<array<variant>>", str(MAX_VARIANT_DEPTH)
    )
    elements = f"if(try_cast(get(get(pair, 1), 0) AS string) = '{_SENTINEL}', get(pair, 0), NULL)"
    return with_expressions(
        with_column_no_pushdown(files, "pair", pair), elements=elements
    ).drop("pair")


def parse_order_files(files: DataFrame) -> DataFrame:
    """Parse each file, replacing ``body`` with ``status``, ``documents`` and ``has_items``."""
    return _parse_with_fallback(_parse_with_schema(files)).drop("body")


def split_order_files(parsed_files: DataFrame) -> DataFrame:
    """Explode valid files into one row per document, keeping one empty row for each other file.

    Takes the output of :func:`parse_order_files`. Each row has its file's ``object_key``,
    ``uploaded_at``, ``status`` and ``has_items``, and the raw fields of its document.
    """
    document_fields = F.inline_outer(
        F.when(F.col("status") == STATUS_OK, F.col("documents"))
    )
    return parsed_files.select(
        "object_key", "uploaded_at", "status", "has_items", document_fields
    )


def select_documents_for_table(documents: DataFrame, table: str) -> DataFrame:
    """Select the documents to load into ``table``, given split files with parsed order timestamps.

    A file with no ``items`` key comes from a header-only source and produces no line items.
    """
    valid_documents = documents.filter(F.col("order_timestamp").isNotNull())
    return (
        valid_documents.filter("has_items") if table == FACT_ITEMS else valid_documents
    )


def summarize_file_outcomes(documents: DataFrame) -> DataFrame:
    """Return one row per file with its status and its order, fact row and month counts."""
    item_count = "if(order_timestamp IS NOT NULL AND has_items, greatest(array_size(items), 1), 0)"
    return documents.groupBy("object_key", "uploaded_at", "status").agg(
        F.expr(f"count_if(status = '{STATUS_OK}')").alias("orders_read"),
        F.count("order_timestamp").alias("order_rows"),
        F.expr(f"sum({item_count})").alias("item_rows"),
        F.count_distinct(order_month_number()).alias("months_written"),
    )


def _parse_wrapped_json(
    prefix: str, suffix: str, schema: DataType | str, max_depth: str = _UNLIMITED_DEPTH
) -> Column:
    wrapped_json = F.expr(
        f"if(is_valid_utf8(body), '{prefix}' || body || '{suffix}', NULL)"
    )
    return F.from_json(
        wrapped_json, schema, {**_STRICT_JSON_OPTIONS, "maxNestingDepth": max_depth}
    )


def _parse_with_schema(files: DataFrame) -> DataFrame:
    """Add ``documents`` parsed with the order schema, or null where that parse is unreliable."""
    wrapper_schema = (
        StructType()
        .add("pair", ArrayType(ArrayType(ORDER_DOCUMENT_SCHEMA)))
        .add("misfit", "string")
    )
    parsed_body = _parse_wrapped_json(
        '{"pair":[', f',[{{"order_id":"{_SENTINEL}"}}]]}}', wrapper_schema
    )
    documents = "get(typed.pair, 0)"
    checks = (
        "typed.misfit IS NULL",
        f"get(get(typed.pair, 1), 0).order_id = '{_SENTINEL}'",
        *(
            f"exists({documents}, d -> d.{key} IS NOT NULL)"
            for key in (*REQUIRED_FIELDS, "items")
        ),
        f"NOT {_may_have_reformatted_number_sql(documents)}",
    )
    valid_documents = f"if({' AND '.join(checks)}, {documents}, NULL)"
    parsed_files = with_column_no_pushdown(files, "typed", parsed_body)
    return with_expressions(parsed_files, documents=valid_documents).drop("typed")


def _may_have_reformatted_number_sql(documents: str) -> str:
    """Build SQL to detect decimals in string fields, since the parser turns 12.50 into ``12.5``."""
    string_fields = (
        *(f"{documents}.{name}" for name in _ORDER_STRING_FIELDS),
        *(f"{documents}.customer.{name}" for name in CUSTOMER_SCHEMA.names),
        *(f"{documents}.payment.{name}" for name in PAYMENT_SCHEMA.names),
        *(
            f"flatten(array_compact({documents}.items)).{name}"
            for name in _ITEM_STRING_FIELDS
        ),
    )
    return rf"concat_ws('\n', '', {', '.join(string_fields)}) RLIKE r'\n-?\d++\.\d'"


def _parse_with_fallback(files: DataFrame) -> DataFrame:
    """Fill null ``documents`` by reparsing as variants, and add ``status`` and ``has_items``."""

    def has_key_sql(key: str) -> str:
        return f"exists(elements, e -> variant_get(e, '$.{key}') IS NOT NULL)"

    has_required = " AND ".join(map(has_key_sql, REQUIRED_FIELDS))
    is_json = (
        F.get(_parse_wrapped_json("[", f',"{_SENTINEL}"]', "array<string>"), 1)
        == _SENTINEL
    )
    status = (
        F.when(F.expr(f"documents IS NOT NULL OR {has_required}"), STATUS_OK)
        .when(F.expr("array_size(elements) > 0"), STATUS_MISSING_FIELDS)
        .when(is_json, STATUS_NO_ORDERS)
        .otherwise(STATUS_INVALID_JSON)
    )
    normalized_body = F.regexp_replace(
        "body", _NUMBER_IN_STRING_FIELD_PATTERN, '"$1"$2"'
    )
    needs_reparse = F.expr("documents IS NULL AND is_valid_utf8(body)")
    fallback_input = files.withColumn("body", F.when(needs_reparse, normalized_body))
    fallback_documents = F.transform(
        "elements", lambda element: element.try_cast(ORDER_DOCUMENT_SCHEMA)
    )
    return with_variant_elements(fallback_input).withColumns(
        {
            "status": status,
            "has_items": F.expr(f"documents IS NOT NULL OR {has_key_sql('items')}"),
            "documents": F.coalesce("documents", fallback_documents),
        }
    )
