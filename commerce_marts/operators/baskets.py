"""Frequent itemset mining for products that are ordered together.

Implements the count distribution algorithm (Agrawal and Shafer, 1996). Baskets are not reshuffled:
for each itemset size, every task counts candidates in its own partition and Spark sums the counts.
Pairs are never enumerated per basket, and a product that appears in every basket causes no skew.
MLlib's FP-growth is not used because it overflows the stack when it serializes the tree of a
basket with a few hundred products.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.columns import hash_prefixed_keys
from commerce_marts.operators.skew import LookupTable
from commerce_marts.session import materialize

# Approximate limit on frequent itemsets sent to the tasks at once. Larger levels take extra passes.
SETS_PER_PASS = 200_000
# Target number of basket entries that a task indexes at a time.
ENTRIES_PER_BLOCK = 4_000_000

# Frequent itemsets that differ only in their last product: (shared prefix, sorted suffixes).
PrefixGroup = tuple[list[str], list[str]]


def find_frequent_itemsets(
    items: DataFrame, min_support: float = 0.001, min_baskets: int = 5
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_support`` and ``min_baskets``.

    A basket is the set of distinct products for one order id. ``lift`` is the ratio of an
    itemset's observed support to its expected support if the products were independent.
    """
    valid_items = items.filter("order_id IS NOT NULL AND product_id IS NOT NULL")
    total_baskets = valid_items.select("order_id").distinct().count()
    threshold = max(min_baskets, math.ceil(total_baskets * Fraction(str(min_support))))
    # A product's line count is an upper bound on its basket count, so prune by line count first.
    # This caps basket size at the mean number of lines per order divided by ``min_support``.
    candidates = materialize(
        _count_frequent_products(valid_items, threshold).select("product_id"),
        "common-products",
    )
    products_by_order = (
        LookupTable(candidates, "product_id")
        .join(valid_items, "left_semi")
        .groupBy(*hash_prefixed_keys("order_id"))
        .agg(F.collect_set("product_id").alias("products"))
    )
    baskets = materialize(products_by_order.select("products"), "baskets")
    basket_items = baskets.select(F.explode("products").alias("product_id"))
    product_counts = materialize(
        _count_frequent_products(basket_items, threshold), "frequent-products"
    )
    level = product_counts.selectExpr(
        "array(product_id) AS product_ids", "count AS baskets"
    )
    levels = [level.filter(F.lit(False))]
    while pass_results := [
        _extend_itemsets(baskets, batch, threshold)
        for batch in _batch_prefix_groups(level)
    ]:
        level = reduce(DataFrame.unionByName, pass_results)
        levels.append(level)
    return _with_lift(
        reduce(DataFrame.unionByName, levels), product_counts, total_baskets
    )


def _count_frequent_products(items: DataFrame, min_count: int) -> DataFrame:
    return items.groupBy("product_id").count().filter(F.col("count") >= min_count)


def _batch_prefix_groups(level: DataFrame) -> Iterator[list[PrefixGroup]]:
    """Yield a level's prefix groups that can form larger itemsets, in batches of bounded size."""
    prefix = F.slice("product_ids", 1, F.size("product_ids") - 1)
    prefix_groups = (
        level.groupBy(prefix.alias("start"))
        .agg(
            F.sort_array(F.collect_list(F.element_at("product_ids", -1))).alias(
                "endings"
            )
        )
        .filter(F.size("endings") > 1)
    )
    num_batches = math.ceil(level.count() / SETS_PER_PASS)
    for batch_id in range(num_batches):
        batch_df = prefix_groups.filter(
            F.pmod(F.xxhash64("start"), F.lit(num_batches)) == batch_id
        )
        if batch := [tuple(group) for group in batch_df.collect()]:
            yield batch


def _extend_itemsets(
    baskets: DataFrame, families: list[PrefixGroup], threshold: int
) -> DataFrame:
    """Return the frequent itemsets formed by merging two itemsets from the same prefix group."""
    eligible_baskets = baskets.filter(F.size("products") >= len(families[0][0]) + 2)
    partial_counts = eligible_baskets.mapInArrow(
        partial(_count_candidates, families),
        "product_ids array<string>, baskets bigint",
    )
    counts = partial_counts.groupBy("product_ids").agg(
        F.sum("baskets").alias("baskets")
    )
    return materialize(counts.filter(F.col("baskets") >= threshold), "frequent-sets")


def _with_lift(
    itemsets: DataFrame, product_counts: DataFrame, total_baskets: int
) -> DataFrame:
    support = F.try_divide("baskets", F.lit(total_baskets))
    return (
        itemsets.withColumn("product_id", F.explode("product_ids"))
        .join(product_counts, "product_id")
        .groupBy("product_ids", "baskets")
        .agg(F.product(F.try_divide("count", F.lit(total_baskets))).alias("by_chance"))
        .select(
            "product_ids",
            F.size("product_ids").alias("set_size"),
            "baskets",
            support.alias("support"),
            F.try_divide(support, "by_chance").alias("lift"),
        )
    )


class _BasketIndex:
    """Forward and inverted indexes over a block of baskets."""

    def __init__(self, baskets: pa.ListArray):
        encoded = baskets.flatten().dictionary_encode()
        self.code_of = {
            name: code for code, name in enumerate(encoded.dictionary.to_pylist())
        }
        self._codes = encoded.indices.to_numpy()
        self._sizes = baskets.value_lengths().to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        basket_positions = np.repeat(np.arange(len(baskets)), self._sizes)
        positions_by_product = basket_positions[np.argsort(self._codes, kind="stable")]
        self._holders = np.split(
            positions_by_product, np.cumsum(np.bincount(self._codes))[:-1]
        )

    def holding(self, products: list[str]) -> np.ndarray:
        """Return the positions of the baskets that contain all the given products."""
        posting_lists = sorted(
            (self._holders[self.code_of[name]] for name in products), key=len
        )
        return reduce(partial(np.intersect1d, assume_unique=True), posting_lists)

    def product_counts(self, positions: np.ndarray) -> np.ndarray:
        """For each product code, count the baskets at ``positions`` that contain it."""
        sizes = self._sizes[positions]
        offsets = np.repeat(self._starts[positions] - (np.cumsum(sizes) - sizes), sizes)
        return np.bincount(
            self._codes[np.arange(len(offsets)) + offsets], minlength=len(self.code_of)
        )


def _count_candidates(
    families: list[PrefixGroup], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for index in map(_BasketIndex, _coalesce_batches(batches)):
        for prefix, suffixes in families:
            if not all(product in index.code_of for product in prefix):
                continue
            indexed_suffixes = [
                product for product in suffixes if product in index.code_of
            ]
            codes = np.array([index.code_of[product] for product in indexed_suffixes])
            itemsets, counts = [], []
            for next_pos, product in enumerate(indexed_suffixes[:-1], start=1):
                cooccurrences = index.product_counts(index.holding([*prefix, product]))[
                    codes[next_pos:]
                ]
                matches = np.flatnonzero(cooccurrences)
                itemsets.extend(
                    [*prefix, product, indexed_suffixes[next_pos + i]]
                    for i in matches.tolist()
                )
                counts.extend(cooccurrences[matches].tolist())
            if itemsets:
                yield pa.record_batch({"product_ids": itemsets, "baskets": counts})


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Coalesce Arrow batches into larger blocks, since the prefix group loop runs per block."""
    pending, num_entries = [], 0
    for batch in batches:
        pending.append(batch["products"])
        num_entries += len(batch["products"].values)
        if num_entries >= ENTRIES_PER_BLOCK:
            yield pa.concat_arrays(pending)
            pending, num_entries = [], 0
    if num_entries:
        yield pa.concat_arrays(pending)
