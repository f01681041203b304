"""Small input tables that consist mostly of edge cases.

All data is synthetic, including the deliberately corrupted files and values.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from commerce_marts import schemas
from tests.builders import (
    append_parquet_file,
    make_document,
    make_event,
    item,
    make_landed_file,
    line,
    order,
    record,
)

# The last two sort differently by code point than by UTF-16 code unit.
LABELS = (None, "", "toys", "Toys", " toys", 'a "b",\nc', "～", "\U0001f381")
CUSTOMERS = (
    None,
    "",
    "c1",
    "C1 ",
    *(f"C{number}" for number in range(25)),
    *["WALK-IN"] * 12,
)
COUNTRIES = (None, "", "NA", "SE", "se")
PRODUCTS = (None, "", "p1", "P1", "P2", "P3", "P4", "UNLISTED")
MONTHS = (
    "1969-12",
    "1970-01",
    "2023-10",
    "2024-04",
    "2024-12",
    "2025-01",
    "2025-02",
    "2025-04",
)
RECENT_MONTHS = ("2025-09", "2025-10", "2025-11", "2025-12")
NUMBERS = (
    "1",
    "2",
    "0.5",
    "1.5",
    "-3",
    "0",
    " 4 ",
    "2.665",
    "24.45",
    "1e1",
    "+.5",
    "7.",
)
INVALID_NUMBERS = (None, "", "NaN", "n/a", "1,204.50", "1d", "0x10", "1e999", "\t1")
TIMESTAMPS = (
    "2025-11-30T23:59:59Z",
    "2025-12-01T00:30:00+02:00",
    "2025-12-31 23:00:00-03:30",
    "2026-01-15T08:00:00.1234567",
    "2026-03-01",
    "2023-10-01",
    "2024-04-02T10:00:00Z",
    "1767225600000",
    "1767225600000000999",
    "1767225600",
    "1969-12-31T23:59:59.5Z",
    "2031-05-05T05:05:05Z",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "pending",
    "2026-02-30",
    "-5",
    "9999-12-31T23:59:59Z",
    " 2026-01-01",
)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all six input tables to ``data_dir`` and return its path."""
    rng = Random(seed)
    orders, lines = _generate_facts(rng)
    files = _generate_order_files(rng)
    keys = [file["object_key"] for file in files]
    events = [
        make_event(event_id, rng.choice(keys)) for event_id in range(2 * len(keys))
    ]
    events += [
        events[0],
        make_event(900),
        make_event(901, "missing.json"),
        make_event(902, keys[1], keys[2]),
    ]
    tables = {
        schemas.FACT_ORDERS: orders,
        schemas.FACT_ITEMS: lines,
        schemas.RAW_ORDERS: [
            {
                **record(record_id, None, None, minute=rng.randrange(3) * 50_000),
                **_generate_document(rng),
            }
            for record_id in range(200)
        ],
        schemas.ORDER_FILES: files,
        schemas.ARRIVAL_EVENTS: [*events, {**make_event(903), "payload": "not json"}],
        schemas.PRODUCT_CATALOG: [
            {
                "product_id": f"P{number}",
                "category": LABELS[2 + number % 2],
                "price": 10.0,
            }
            for number in range(1, 7)
        ],
    }
    for table, rows in tables.items():
        append_parquet_file(data_dir, table, rng.sample(rows, len(rows)))
    return str(data_dir)


def _generate_facts(rng: Random) -> tuple[list[dict], list[dict]]:
    choice, orders, lines = rng.choice, [], []
    for _ in range(220):
        order_id, padded = _generate_order_id(rng), rng.random() < 0.3
        day = f"{choice(MONTHS + RECENT_MONTHS)}-{choice(('01', '07', '08', '28'))}"
        header = order(
            order_id,
            day,
            choice((None, 0.0, -5.25, 10.0, 0.1, 0.2, 20.0, 1234.5, 502_500.0)),
            choice(CUSTOMERS),
            padded,
            customer_country=choice(COUNTRIES),
            customer_segment=choice(LABELS),
            sales_channel=choice((None, "web", "app")),
            payment_status=choice((None, "settled")),
            order_note=choice((None, None, 'two\n"lines"')),
        )
        order_lines = [
            line(
                order_id,
                day,
                choice(PRODUCTS),
                choice((None, 1.0, 1.0, 0.5, -2.0, 0.0)),
                choice((None, 10.0, 10.005, 24.45, 2.665)),
                padded,
                category=choice(LABELS),
            )
            for _ in range(rng.randrange(6))
        ]
        null_line = line(order_id, day, None, None, None, category=None)
        order_lines += choice(([], [], order_lines[:1], [null_line]))
        for month in choice(
            ([], [None], [None], [None], [None] * 2, [None, None, day[5:7]])
        ):
            orders.append({**header, "order_month": month or header["order_month"]})
        lines += order_lines * choice((1, 1, 1, 2, 3))
    # Add months with null totals or customers, zero revenue, and a sum that rounds to -0.
    orders += [
        order("G1", "2022-01-05", None, None),
        order("G2", "2022-02-05", 0.0, None),
    ]
    orders += [order("G3", "2022-03-05", -0.25), order("G4", "2022-04-05", 1_005_000.0)]
    lines += [
        line("G3", "2022-03-05", price=-0.25),
        line("G5", "2021-06-05", price=None),
    ]
    return orders, lines


def _generate_order_id(rng: Random) -> str | None:
    return rng.choice((None, "", "o1", "HOT", *[f"O{rng.randrange(400)}"] * 12))


def _generate_document(rng: Random) -> dict:
    choice = rng.choice
    numbers = NUMBERS * 2 + INVALID_NUMBERS
    items = [
        choice(
            (
                None,
                *[
                    item(
                        choice(PRODUCTS),
                        choice(numbers),
                        choice(numbers),
                        choice(LABELS),
                    )
                ]
                * 8,
            )
        )
        for _ in range(rng.randrange(4))
    ]
    document = make_document(
        _generate_order_id(rng),
        choice(TIMESTAMPS * 3 + INVALID_TIMESTAMPS),
        choice(numbers),
        choice(CUSTOMERS),
        items=items,
        sales_channel=choice((None, "", "web")),
        order_note=choice((None, '\U0001f381 \\ "é"\n')),
    )
    return {
        **document,
        **choice(({}, {}, {}, {"customer": None}, {"payment": None}, {"items": None})),
    }


def _generate_order_files(rng: Random) -> list[dict]:
    def make_batch(*omitted_keys: str, **overrides) -> list[dict]:
        documents = ({**_generate_document(rng), **overrides} for _ in range(6))
        return [
            {key: doc[key] for key in doc if key not in omitted_keys}
            for doc in documents
        ]

    valid_json = json.dumps(make_batch())
    bodies = [
        *(
            valid_json,
            valid_json,
            json.dumps(json.loads(valid_json), indent=2),
            make_batch(),
            make_batch(),
        ),
        *(
            "",
            valid_json[:-9],
            valid_json + " x",
            valid_json + valid_json,
            valid_json[:-1] + ",]",
            '[{"order_id": NaN}]',
        ),
        *("[]", "null", "12", make_batch()[0], "[1, null, []]"),
        *(
            make_batch("order_id"),
            make_batch("order_timestamp"),
            make_batch("items"),
            make_batch("customer"),
        ),
        *(
            make_batch(order_id=None),
            make_batch(items=None),
            make_batch(order_timestamp=1767225600000),
        ),
        make_batch(order_id=17, currency=True, order_total=12.5),
        make_batch(customer="someone", payment=[1], items="none"),
        [
            7,
            "text",
            None,
            *make_batch(items=[1, "x", [], {"quantity": 2, "unit_price": 1.25}]),
        ],
        make_batch(
            coupon="A", Coupon=7, delivery={"slots": [1, {"at": None}]}, unused=None
        ),
        make_batch(
            coupon=False,
            customer={"customer_id": "C1", "loyalty": {"tier": {"name": "oak"}}},
        ),
        make_batch(
            customer={"loyalty": "none"},
            items=[{**item(), "tax": {"rate": 0.2}, "tags": []}],
        ),
    ]
    return [
        make_landed_file(
            f"raw/café +50% {index}/orders.json", body, minute=rng.randrange(5)
        )
        for index, body in enumerate(bodies)
    ]
