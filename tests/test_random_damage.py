"""Fuzz the parsers against Python reference implementations. All corrupt inputs are synthetic."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from random import Random

import pyarrow as pa

from commerce_marts.operators.documents import with_order_time
from commerce_marts.operators.order_files import parse_order_files
from commerce_marts.schemas import ORDER_DOCUMENT_SCHEMA, ORDER_FILES
from commerce_marts.session import JOB_SETTINGS, session_settings
from tests.awkward_data import TIMESTAMPS
from tests.builders import make_document, make_input_df, make_landed_file
from tests.comparing import rows_of

VALUES = (
    "null",
    "true",
    "7",
    '""',
    '"{}"',
    "[]",
    "{}",
    "[1]",
    "[[]]",
    "[{}]",
    '{"a":[null]}',
)


def corrupt_text(text: str, rng: Random, replacements) -> str:
    offset = rng.randrange(len(text) + 1)
    return (
        text[:offset]
        + rng.choice(replacements)
        + text[offset + rng.choice((0, 0, 1, 1, 2)) :]
    )


def mutate_document(value, rng: Random):
    """Randomly drop keys from a document and replace values with arbitrarily typed JSON."""
    if rng.random() < 0.06:
        return json.loads(rng.choice(VALUES))
    if isinstance(value, dict):
        return {
            key: mutate_document(value[key], rng) for key in value if rng.random() < 0.9
        }
    return (
        [mutate_document(element, rng) for element in value]
        if isinstance(value, list)
        else value
    )


def coerce_to_type(value, data_type):
    """Coerce a JSON value to a Spark data type the way the loader is expected to."""
    if data_type.typeName() == "struct" and isinstance(value, dict):
        return {
            field.name: coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if data_type.typeName() == "array" and isinstance(value, list):
        return [coerce_to_type(element, data_type.elementType) for element in value]
    if data_type.typeName() == "string" and value is not None:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    return None


def get_expected_parse_result(body: str) -> tuple:
    try:
        payload = json.loads(body, parse_constant=int)
    except ValueError:
        return ("invalid_json",)
    if not (payload and isinstance(payload, list)):
        return ("no_orders",)
    keys = {key for element in payload if isinstance(element, dict) for key in element}
    if not {"order_id", "order_timestamp"} <= keys:
        return ("missing_fields",)
    return (
        "ok",
        "items" in keys,
        [coerce_to_type(element, ORDER_DOCUMENT_SCHEMA) for element in payload],
    )


def test_fuzzed_file_validation_and_parsing_match_python_reference(spark):
    rng, bodies = Random(6), []
    for _ in range(4000):
        orders = [make_document("A", "2025-03-04")] * rng.choice((1, 2))
        body = json.dumps(mutate_document(orders, rng))
        bodies.append(
            rng.choice((body, corrupt_text(body, rng, ["", *"[]{},:\"'\\ \n\0/x"])))
        )
    files_df = make_input_df(
        spark, ORDER_FILES, [make_landed_file(body, body) for body in bodies]
    )
    with session_settings(spark, JOB_SETTINGS):
        parsed_rows = rows_of(
            parse_order_files(files_df),
            "object_key",
            "status",
            "has_items",
            "documents",
        )
    assert len(parsed_rows) == len(bodies)
    for body, *actual in parsed_rows:
        expected = get_expected_parse_result(body)
        assert tuple(actual[: len(expected)]) == expected, body


def get_expected_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?", text
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    utc_time = parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )
    return utc_time.replace(tzinfo=None) if 1678 <= utc_time.year <= 2261 else None


def test_fuzzed_iso_timestamp_parsing_matches_python_reference(spark):
    rng = Random(7)
    seed_timestamps = [text for text in TIMESTAMPS if "-" in text]
    fuzzed_inputs = list(
        {
            corrupt_text(text, rng, ["", *"0123569-+:.TZ "])
            for text in seed_timestamps * 1500
        }
    )
    parsed_df = with_order_time(
        spark.createDataFrame(
            pa.table({"order_id": fuzzed_inputs, "order_timestamp": fuzzed_inputs})
        )
    )
    expected = {
        text: timestamp
        for text in fuzzed_inputs
        if (timestamp := get_expected_timestamp(text))
    }
    assert dict(rows_of(parsed_df, "order_id", "order_timestamp")) == expected
