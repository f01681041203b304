"""Schema drift: detect extra fields added by producers and map them to fact column names.

A file has no extra fields if the order schema parses as many values as the file has non-null keys.
That check runs in the JVM, so only the remaining valid files are traversed in Python. Values are
stored as strings, so mixed-type fields lose no data and every load writes the same type. Top-level
objects and all arrays are serialized as JSON rather than flattened.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.json_values import (
    to_compact_json,
    parse_json,
    sanitize_surrogates,
)
from commerce_marts.operators.order_files import STATUS_OK, parse_order_files
from commerce_marts.schemas import (
    CUSTOMER_SCHEMA,
    FACT_ITEMS,
    FACT_ORDERS,
    EXTRA_FIELDS_COL,
    ITEM_SCHEMA,
    ORDER_DOCUMENT_SCHEMA,
    PAYMENT_SCHEMA,
    TABLE_SCHEMAS,
)

# Prefix for source fields that collide with an existing column, such as an item's ``line_total``.
NAME_COLLISION_PREFIX = "sent_"

# Can also match inside string values. A false positive only costs an unnecessary Python traversal.
_NON_NULL_KEY_PATTERN = r'"\s*+:(?!\s*+null)'


def parse_with_fields(files: DataFrame) -> DataFrame:
    """Run :func:`parse_order_files` and add an ``EXTRA_FIELDS_COL`` map to documents and items."""

    def add_extra_fields(document: Column, position: Column) -> Column:
        extras = F.get("found", position)
        items = F.transform(
            document["items"],
            lambda item, i: item.withField(EXTRA_FIELDS_COL, F.get(extras["items"], i)),
        )
        return document.withField("items", items).withField(
            EXTRA_FIELDS_COL, extras["own"]
        )

    parsed = with_drifted_body(files).withColumn(
        "found", _extract_extra_fields(F.col("drifted"))
    )
    documents = F.transform("documents", add_extra_fields)
    return parsed.withColumn("documents", documents).drop("drifted", "found")


def with_drifted_body(files: DataFrame) -> DataFrame:
    """Run :func:`parse_order_files`, keeping bodies that may have extra fields in ``drifted``."""
    standard_paths = (
        *(f"documents.{name}" for name in ORDER_DOCUMENT_SCHEMA.names),
        *(f"documents.customer.{name}" for name in CUSTOMER_SCHEMA.names),
        *(f"documents.payment.{name}" for name in PAYMENT_SCHEMA.names),
        *(
            f"flatten(array_compact(documents.items)).{name}"
            for name in ITEM_SCHEMA.names
        ),
    )
    parsed_value_count = F.expr(
        " + ".join(f"size(array_compact({path}))" for path in standard_paths)
    )
    has_extra_keys = (
        F.regexp_count("drifted", F.lit(_NON_NULL_KEY_PATTERN)) > parsed_value_count
    )
    drifted_body = F.when(
        (F.col("status") == STATUS_OK) & has_extra_keys, F.col("drifted")
    )
    parsed = parse_order_files(files.withColumn("drifted", F.col("body")))
    return parsed.withColumn("drifted", drifted_body)


def _extract_extra_fields(body: Column) -> Column:
    """Extract order-level (``own``) and item-level (``items``) extra fields per file element."""
    fields_type = pa.map_(pa.string(), pa.string())
    result_type = pa.list_(
        pa.struct({"own": fields_type, "items": pa.list_(fields_type)})
    )

    @F.arrow_udf(
        "array<struct<own: map<string, string>, items: array<map<string, string>>>>"
    )
    def extra_fields_udf(bodies: pa.Array) -> pa.Array:
        parsed_bodies = (parse_json(text.as_py() or "[]") for text in bodies)
        return pa.array(
            [list(map(_fields_of_order, orders)) for orders in parsed_bodies],
            result_type,
        )

    return extra_fields_udf(body)


def _fields_of_order(order) -> dict | None:
    if not isinstance(order, dict):
        return None
    order_fields = [
        *sorted(
            _iter_extra_leaves(
                order.get("customer"), "customer_", CUSTOMER_SCHEMA.names
            )
        ),
        *sorted(
            _iter_extra_leaves(order.get("payment"), "payment_", PAYMENT_SCHEMA.names)
        ),
        *sorted(
            (key, _to_storable_string(value))
            for key, value in order.items()
            if key not in ORDER_DOCUMENT_SCHEMA.names and value is not None
        ),
    ]
    items = order["items"] if isinstance(order.get("items"), list) else []
    item_fields = (
        sorted(_iter_extra_leaves(item, "", ITEM_SCHEMA.names)) for item in items
    )
    return {
        "own": _resolve_name_collisions(order_fields, FACT_ORDERS),
        "items": [
            _resolve_name_collisions(fields, FACT_ITEMS) for fields in item_fields
        ],
    }


def _iter_extra_leaves(
    obj, prefix: str, standard_fields: list[str]
) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and value of each non-null leaf that is not a standard field."""
    entries = obj.items() if isinstance(obj, dict) else ()
    stack = [
        (key, value)
        for key, value in entries
        if key not in standard_fields or type(value) is dict
    ]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif value is not None:
            yield prefix + path, _to_storable_string(value)


def _to_storable_string(value) -> str:
    return sanitize_surrogates(
        value if isinstance(value, str) else to_compact_json(value)
    )


def _resolve_name_collisions(
    fields: Iterable[tuple[str, str]], table: str
) -> list[tuple[str, str]]:
    resolved = {}
    for name, value in fields:
        name = sanitize_surrogates(name)
        while not name or name in resolved or name in TABLE_SCHEMAS[table].names:
            name = NAME_COLLISION_PREFIX + name
        resolved[name] = value
    return list(resolved.items())
