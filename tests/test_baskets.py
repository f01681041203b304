"""Tests for frequent itemset mining against brute-force subset counting."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import prod
from random import Random

from commerce_marts.operators import baskets
from commerce_marts.schemas import FACT_ITEMS
from tests.builders import make_input_df, line
from tests.comparing import assert_same_rows, rows_of

DAY = "2025-03-04"


def make_items_df(spark, orders: list[list[str]]):
    lines = [
        line(str(n), DAY, product)
        for n, basket in enumerate(orders)
        for product in basket
    ]
    return make_input_df(
        spark, FACT_ITEMS, [*lines, line(None, DAY), line("blank", DAY, None)]
    )


def test_matches_brute_force_with_small_passes_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SETS_PER_PASS", 25)
    monkeypatch.setattr(baskets, "ENTRIES_PER_BLOCK", 20)
    rng = Random(5)
    orders = [rng.choices(["", *"abcdef"], k=rng.randrange(1, 9)) for _ in range(120)]
    counts = Counter(
        subset
        for basket in orders
        for size in range(1, 8)
        for subset in combinations(sorted(set(basket)), size)
    )
    support = {subset: count / len(orders) for subset, count in counts.items()}
    expected = [
        (
            list(itemset),
            len(itemset),
            counts[itemset],
            support[itemset],
            support[itemset] / prod(support[p,] for p in itemset),
        )
        for itemset in counts
        if len(itemset) > 1 and counts[itemset] >= 6
    ]
    assert max(size for _, size, *_ in expected) >= 4
    result = baskets.find_frequent_itemsets(
        make_items_df(spark, orders), min_support=0.05
    )
    assert_same_rows(rows_of(result), expected)


def test_large_basket_is_not_truncated(spark):
    products = [f"P{i:03d}" for i in range(600)]
    orders = [
        products,
        *[[product] for product in products] * 4,
        *[["P000", "P599"]] * 4,
    ]
    result = baskets.find_frequent_itemsets(make_items_df(spark, orders))
    assert rows_of(result, "product_ids", "baskets") == [(["P000", "P599"], 5)]


def test_duplicate_lines_do_not_inflate_support(spark):
    assert (
        baskets.find_frequent_itemsets(
            make_items_df(spark, [["a", "b"] * 9] * 4)
        ).count()
        == 0
    )
