"""Tests for number and timestamp parsing and exact monetary arithmetic."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest

from commerce_marts.functions import money
from commerce_marts.functions.months import month_number, format_utc_timestamp
from commerce_marts.functions.parsing import parse_number_sql
from commerce_marts.operators.documents import with_order_time
from commerce_marts.operators.nesting import nest_orders
from commerce_marts.schemas import FACT_ITEMS, FACT_ORDERS
from tests.builders import make_input_df, line, order
from tests.comparing import rows_of

VALID_TIMESTAMPS = {
    "2025-01-01T12:00:00Z": "2025-01-01 12:00:00",
    "2025-01-01 12:00:00": "2025-01-01 12:00:00",
    "2023-10-01": "2023-10-01 00:00:00",
    "2025-01-01T01:00:00+02:30": "2024-12-31 22:30:00",
    "2025-01-01T01:00:00-00:45": "2025-01-01 01:45:00",
    "2025-01-01T23:00:00+23:00": "2025-01-01 00:00:00",
    "2024-02-29T00:00:00.9999999Z": "2024-02-29 00:00:00.999999",
    "1735735513000": "2025-01-01 12:45:13",
    "1735735513000000999": "2025-01-01 12:45:13",
    "1735735513": "1970-01-21 02:08:55.513",
    "1000000000000000": "1970-01-12 13:46:40",
    "0000000000000000000000001": "1970-01-01 00:00:00.001",
    "1678-01-01": "1678-01-01 00:00:00",
    "2261-12-31T23:59:59.999999Z": "2261-12-31 23:59:59.999999",
}
INVALID_TIMESTAMPS = (
    *(None, "", " 2025-01-01", "2025-01-01\n", "2025-1-1", "01/02/2025", "2025-01-01Z"),
    *(
        "2025-02-29",
        "2025-13-01",
        "2025-01-01T24:00:00",
        "2025-01-01T10:00:60",
        "2025-01-01T10:00",
    ),
    *("-5", "+5", "1735735513000.0", "999999999999999", "9" * 23, "١٢"),
    *(
        "1677-12-31T23:59:59Z",
        "2262-01-01",
        "1678-01-01T00:00:00+00:01",
        "0000-00-00 00:00:00",
    ),
)


def evaluate_expression(spark, expression: str, **columns: list) -> list:
    df = spark.createDataFrame(pa.table(columns))
    return [value for (value,) in df.selectExpr(expression).collect()]


def parse_order_timestamps(spark, raw_timestamps):
    documents = pa.table(
        {"order_id": list(raw_timestamps), "order_timestamp": list(raw_timestamps)}
    )
    return with_order_time(spark.createDataFrame(documents))


def test_parses_mixed_timestamp_formats_per_row(spark):
    documents_df = parse_order_timestamps(
        spark, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
    )
    actual = dict(rows_of(documents_df, "order_id", "order_timestamp"))
    assert actual == {
        text: datetime.fromisoformat(utc) for text, utc in VALID_TIMESTAMPS.items()
    }


def test_date_columns_are_derived_in_utc(spark):
    documents_df = parse_order_timestamps(
        spark, ["2025-01-01T00:00:00Z", "1969-12-31T23:59:59.5Z"]
    )
    formatted_df = documents_df.withColumn(
        "text", format_utc_timestamp("order_timestamp")
    )
    assert rows_of(formatted_df, "order_date", "order_year", "order_month", "text") == [
        ("1969-12-31", 1969, 12, "1969-12-31T23:59:59Z"),
        ("2025-01-01", 2025, 1, "2025-01-01T00:00:00Z"),
    ]


def test_parses_only_finite_decimal_numbers(spark):
    valid = {
        "4.5": 4.5,
        " -2 ": -2.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "1e308": 1e308,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,204.50",
        "$18",
        "1\n",
    ]
    actual = evaluate_expression(
        spark, parse_number_sql("sent"), sent=[*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_line_totals_match_decimal_half_even_rounding(spark):
    rng = Random(3)
    quantities = [1.0, 1.0, *(rng.randrange(-8, 50) / 2 for _ in range(3000))]
    prices = [2.665, 2.675, *(rng.randrange(500_000) / 1000 for _ in range(3000))]
    expected = [
        float(
            (Decimal(str(q)) * Decimal(str(p))).quantize(
                Decimal("0.01"), ROUND_HALF_EVEN
            )
        )
        for q, p in zip(quantities, prices)
    ]
    assert expected[:2] == [2.66, 2.68]
    assert (
        evaluate_expression(
            spark, money.line_total_sql("q", "p"), q=quantities, p=prices
        )
        == expected
    )


def generate_rounding_edge_cases() -> list[tuple[float, float]]:
    """Return (quantity, price) pairs of up to 17 digits with products at or near a half-cent tie."""
    rng = Random(5)
    cases = [(1.0, 2.6650000001), (1.0, 2.6749999999), (-1.0, 2.6650000001)]
    cases += [(1e-10, 5e7), (5e12, 3e-15), (1.0000000000000002, 0.014999999999999998)]
    for _ in range(500):
        quantity = round(rng.uniform(-9, 50), rng.randint(1, 15)) or 1.0
        cases.append((quantity, (rng.randrange(100_000) + 0.5) / 100 / quantity))
    return cases


def exact_total(*lines: tuple[float, float]) -> float:
    return float(round(sum(Fraction(repr(q)) * Fraction(repr(p)) for q, p in lines), 2))


def test_line_total_uses_full_input_precision(spark):
    quantities, prices = map(list, zip(*generate_rounding_edge_cases()))
    actual = evaluate_expression(
        spark, money.line_total_sql("q", "p"), q=quantities, p=prices
    )
    assert actual[:3] == [2.67, 2.67, -2.67]
    assert actual == list(map(exact_total, generate_rounding_edge_cases()))


def test_order_total_is_rounded_once_from_full_precision_sum(spark):
    baskets = {
        f"O{n}": [pair, (3.0, 0.0071), (-1.0, 5.0213)]
        for n, pair in enumerate(generate_rounding_edge_cases())
    }
    orders_df = make_input_df(
        spark, FACT_ORDERS, [order(order_id, "2025-01-01") for order_id in baskets]
    )
    lines = [
        line(order_id, "2025-01-01", "P", *pair)
        for order_id in baskets
        for pair in baskets[order_id]
    ]
    actual = rows_of(
        nest_orders(orders_df, make_input_df(spark, FACT_ITEMS, lines)),
        "order_id",
        "order_total",
    )
    assert dict(actual) == {
        order_id: exact_total(*basket) for order_id, basket in baskets.items()
    }


def test_very_large_or_small_amounts_fall_back_to_double_arithmetic(spark):
    for amounts in ([1e307, 2.5], [1e-10, 2e-10]):
        assert evaluate_expression(spark, money.sum_sql("amount"), amount=amounts) == [
            sum(amounts)
        ]
        assert evaluate_expression(spark, money.mean_sql("amount"), amount=amounts) == [
            sum(amounts) / 2
        ]
    assert evaluate_expression(
        spark, money.line_total_sql("q", "p"), q=[1.0], p=[1e307]
    ) == [1e307]


@pytest.mark.parametrize("decimals", [2, 5])
def test_sum_matches_decimal_sum(spark, decimals):
    rng = Random(4)
    amounts = [
        Decimal(rng.randrange(-(10**7), 10**8)).scaleb(-decimals) for _ in range(20_000)
    ]
    actual = evaluate_expression(
        spark, money.sum_sql("amount"), amount=[None, *map(float, amounts)]
    )
    assert actual == [float(sum(amounts))]


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    assert evaluate_expression(
        spark, money.sum_sql("amount"), amount=[0.1, 0.2, -0.3]
    ) == [0.0]


def test_amount_formatting_rounds_half_away_from_zero(spark):
    whole = evaluate_expression(
        spark, money.format_whole_amount_sql("x"), x=[2.5, -1234567.5, -0.25, 0.0, None]
    )
    assert whole == ["3", "-1,234,568", "-0", "0", ""]
    millions = evaluate_expression(
        spark, money.format_millions_sql("x"), x=[1_005_000.0, 3_400_000.0, 0.0, None]
    )
    assert millions == ["1.01M", "3.40M", "0.00M", None]


def test_month_numbers_are_consecutive_across_year_boundary():
    assert month_number(2025, 1) - month_number(2024, 12) == 1
    with pytest.raises(ValueError, match="no month 13"):
        month_number(2025, 13)
