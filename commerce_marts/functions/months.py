"""Calendar key expressions, all independent of the session time zone.

A *month number* counts months since year 0, so consecutive months differ by one, even across a
year boundary. Reports convert it back to ``yyyymm`` or to a month-start timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_number(year: int, month: int) -> int:
    """Return the month number for a calendar year and month."""
    if not 1 <= month <= 12:
        raise ValueError(f"There is no month {month}.")
    return year * 12 + month - 1


def numeric_month_keys() -> list[Column]:
    """Cast ``order_year`` and ``order_month`` to integers, so that 04 and 4 compare equal."""
    return [F.expr(f"int({key})").alias(key) for key in ("order_year", "order_month")]


def order_month_number() -> Column:
    """Return a fact row's month number. Its keys may be strings, with or without zero padding."""
    return F.expr("int(order_year) * 12 + int(order_month) - 1")


def order_yyyymm() -> Column:
    """Return a fact row's month as the sortable key ``order_yyyymm``, such as 202504."""
    return F.expr("int(order_year) * 100 + int(order_month)").alias("order_yyyymm")


def date_to_month_number(date_column: str) -> Column:
    """Convert a date or ``timestamp_ntz`` column to a month number."""
    return F.expr(f"year({date_column}) * 12 + month({date_column}) - 1")


def to_yyyymm(month: str) -> Column:
    """Convert a month number, given as a column name or SQL expression, to a ``yyyymm`` key."""
    return F.expr(f"int(({month}) div 12 * 100 + ({month}) % 12 + 1)")


def month_start_sql(month: str) -> str:
    """Return SQL for midnight on the first day of ``month``, a month number column or expression."""
    return f"CAST(make_date(int(({month}) div 12), ({month}) % 12 + 1, 1) AS timestamp_ntz)"


def to_month_start(month: str) -> Column:
    """Return :func:`month_start_sql` as a Column."""
    return F.expr(month_start_sql(month))


def utc_date_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, truncated to seconds: ``2024-05-01T09:30:00Z``."""
    utc_timestamp = (
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * unix_seconds({timestamp})"
    )
    return F.expr(f"replace(string({utc_timestamp}), ' ', 'T') || 'Z'")
