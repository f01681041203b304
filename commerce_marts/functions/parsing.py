"""Parsers for numbers and timestamps in source data. Unparseable input yields null.

They take and return SQL expression strings, so they also work inside array function lambdas.
"""

from __future__ import annotations

from collections.abc import Sequence

from commerce_marts.functions.columns import string_literal

# Epoch values below this threshold are milliseconds; all others are nanoseconds.
EPOCH_NANOS_THRESHOLD = 10**15
# The range of full UTC years representable as 64-bit epoch nanoseconds.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DIGITS_PATTERN = r"\A\d++\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A\d{{4}}-\d\d-\d\d(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"


def parse_number_sql(text: str) -> str:
    """Return SQL to parse a finite decimal number as a double.

    A sign, fraction, exponent and surrounding spaces are allowed. This is stricter than a cast,
    which would also accept ``NaN``, ``Infinity``, ``1d`` and ``0x1p3``.
    """
    number = f"try_cast(if({text} RLIKE r'{_DECIMAL_PATTERN}', {text}, NULL) AS double)"
    # Modulo infinity leaves finite numbers unchanged and turns an overflow such as 1e999 into NaN.
    return f"nanvl({number} % double('Infinity'), NULL)"


def parse_timestamp_sql(text: str, formats: Sequence[str] = ()) -> str:
    """Return SQL to parse an ISO 8601 date or timestamp, or epoch milliseconds or nanoseconds.

    The format is detected per value, so a column may mix formats. Values without a zone are UTC.
    ``formats`` are Spark datetime patterns without a zone, such as ``dd/MM/yyyy``, tried first.
    """
    default_sql = f"""CASE
        WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {_parse_iso_timestamp_sql(text)}
        WHEN {text} RLIKE r'{_DIGITS_PATTERN}' THEN {_parse_epoch_sql(f"try_cast({text} AS bigint)")}
    END"""
    return (
        f"coalesce({parse_formatted_timestamp_sql(text, formats)}, {default_sql})"
        if formats
        else default_sql
    )


def parse_formatted_timestamp_sql(text: str, formats: Sequence[str]) -> str:
    """Return SQL to parse a UTC timestamp with the first match among one or more Spark patterns."""
    candidates = (
        f"try_to_timestamp({text} || ' Z', {string_literal(fmt + ' X')})"
        for fmt in formats
    )
    return f"coalesce({', '.join(candidates)})"


def is_in_supported_range_sql(timestamp: str) -> str:
    """Return SQL to check that a timestamp is in range, which excludes sentinels like 9999-12-31."""
    lower_bound = f"{FIRST_YEAR}-01-01 00:00:00Z"
    upper_bound = f"{LAST_YEAR}-12-31 23:59:59.999999Z"
    return (
        f"({timestamp} BETWEEN TIMESTAMP '{lower_bound}' AND TIMESTAMP '{upper_bound}')"
    )


def format_timestamp_sql(timestamp: str) -> str:
    """Return SQL to format a timestamp for :func:`parse_timestamp_sql`; null if out of range."""
    utc_timestamp = f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({timestamp})"
    return f"if({is_in_supported_range_sql(timestamp)}, string({utc_timestamp}), NULL)"


def _parse_epoch_sql(epoch: str) -> str:
    from_millis = f"timestamp_millis({epoch})"
    from_nanos = f"timestamp_micros({epoch} div 1000)"
    return f"if({epoch} < {EPOCH_NANOS_THRESHOLD}, {from_millis}, {from_nanos})"


def _parse_iso_timestamp_sql(text: str) -> str:
    # Apply UTC offsets manually because a cast rejects those beyond 18 hours.
    sign = f"substr({text}, -6, 1)"
    hours = f"{sign} || substr({text}, -5, 2)"
    minutes = f"{sign} || right({text}, 2)"
    offset_micros = (
        f"(try_cast({hours} AS bigint) * 60 + try_cast({minutes} AS bigint)) * 60000000"
    )
    wall_clock = f"try_cast(left({text}, length({text}) - 6) || 'Z' AS timestamp)"
    return f"""CASE
        WHEN endswith({text}, 'Z') THEN try_cast({text} AS timestamp)
        WHEN length({text}) = 10 THEN try_cast({text} || 'T00:00:00Z' AS timestamp)
        WHEN {sign} IN ('+', '-') THEN timestamp_micros(unix_micros({wall_clock}) - {offset_micros})
        ELSE try_cast({text} || 'Z' AS timestamp)
    END"""
