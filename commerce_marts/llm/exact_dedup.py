"""Skew-resistant exact deduplication that never shuffles a very frequent text to a single task.

A Misra-Gries summary finds candidate heavy-hitter digests, which are then counted exactly. The
survivor of each confirmed heavy hitter is broadcast, so its duplicates are resolved without a
shuffle. Every other digest covers at most ``1 / counters`` of the rows and is safe to shuffle.

Texts are duplicates if they match after removing ASCII whitespace, compared by SHA-256 digest. The
survivor is the text with the most code points, with ties broken by the smallest ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.llm.corpus import (
    WHITE_SPACE,
    apply_keep_decisions,
    first_by_id,
    materialize_with_row_number,
    row_key,
    text_or_empty,
)
from commerce_marts.session import materialize

HEAVY_HITTER_COUNTERS = 4096
# Cap the number of per-partition summaries, because a single task merges them.
MAX_SUMMARIES = 1024


def mark_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Null, empty and blank texts are duplicates of each other. Texts are never truncated. Null ids
    sort last when breaking ties. Identical rows are counted separately, and exactly one row per
    group is ``kept``. Other columns are ignored, and empty input gives empty output. ``counters``
    (at most 10,000) affects only the execution plan, not the result.
    """
    digests = _materialize_digests(docs)
    decisions = _build_keep_decisions(
        digests, find_heavy_hitter_survivors(digests, counters)
    )
    return decisions.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all columns unchanged."""
    digests = _materialize_digests(docs)
    survivors = find_heavy_hitter_survivors(digests, counters)
    keyed_docs = docs.select(
        F.struct("*").alias("row"), row_key().alias("row_key"), _text_digest()
    )
    prefiltered_docs = _drop_heavy_hitter_duplicates(keyed_docs, survivors).select(
        "row.*"
    )
    return apply_keep_decisions(
        prefiltered_docs,
        _drop_heavy_hitter_duplicates(
            _build_keep_decisions(digests, survivors), survivors
        ),
    )


def find_heavy_hitter_survivors(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``group_size`` and ``winner`` of digests in over ``1 / counters`` of rows.

    ``freqItems`` implements Misra-Gries: each task tracks up to ``counters`` counts and decrements
    them all when a new digest does not fit. It has no false negatives and returns at most
    ``counters`` digests, which bounds every broadcast here. The exact count removes false positives.
    """
    summary = digests.coalesce(MAX_SUMMARIES).freqItems(["text_sha256"], 1 / counters)
    candidates = summary.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    candidate_counts = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), _pick_survivor().alias("winner"))
    )
    heavy_hitters = candidate_counts.filter(
        F.col("group_size") > max(1, digests.count() // counters)
    )
    return materialize(heavy_hitters, "frequent-digests")


def _text_digest() -> Column:
    normalized_text = F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "")
    return F.sha2(normalized_text, 256).alias("text_sha256")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    length = F.length(text_or_empty()).alias("code_points")
    digests = docs.select("doc_id", row_key().alias("row_key"), length, _text_digest())
    return materialize_with_row_number(digests, "digests")


def _pick_survivor() -> Column:
    return first_by_id((-F.col("code_points")).alias("shortness"))


def _build_keep_decisions(digests: DataFrame, survivors: DataFrame) -> DataFrame:
    frequent_rows = digests.join(F.broadcast(survivors), "text_sha256")
    digest_window = Window.partitionBy("text_sha256")
    infrequent_rows = digests.join(
        F.broadcast(survivors), "text_sha256", "left_anti"
    ).withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": _pick_survivor().over(digest_window),
        }
    )
    return frequent_rows.unionByName(infrequent_rows).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_number") == F.col("winner.row_number")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def _drop_heavy_hitter_duplicates(df: DataFrame, survivors: DataFrame) -> DataFrame:
    survivor_keys = survivors.select(
        "text_sha256", F.col("winner.row_key").alias("winning_key")
    )
    joined = df.join(F.broadcast(survivor_keys), "text_sha256", "left")
    return joined.filter("winning_key IS NULL OR winning_key = row_key")
