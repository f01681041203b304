"""Tests for exact deduplication, covering both heavy hitters and rare texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commerce_marts.llm import duckdb_sql, queries
from commerce_marts.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitter_survivors,
    mark_exact_duplicates,
)
from tests.comparing import rows_of
from tests.llm.builders import (
    assert_matches_duckdb,
    documents,
    make_edge_case_documents,
    get_python_plan_nodes,
)


def test_query_matches_duckdb(spark, corpus_dir):
    result_df = queries.exact_duplicates(spark, str(corpus_dir))
    assert_matches_duckdb(result_df, duckdb_sql.EXACT_DUPLICATES_SQL, corpus_dir)
    assert get_python_plan_nodes(result_df) == []


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 100).cast("string")
    )
    digests_df = spark.range(0, 900, numPartitions=4).select(
        digest.alias("text_sha256"),
        *(
            F.col("id").alias(name)
            for name in ("doc_id", "row_key", "row_number", "code_points")
        ),
    )
    survivors_df = find_heavy_hitter_survivors(digests_df, counters=8)
    assert rows_of(survivors_df, "text_sha256", "group_size", "winner.doc_id") == [
        ("hot", 300, 897)
    ]


def test_heavy_hitters_and_rare_texts_use_same_survivor_rule(spark):
    texts = ["ab"] * 20 + ["a b", "a\tb", "cd", "c d", "cd", "c d", "AB"]
    docs_df = documents(spark, texts)
    marked_rows = rows_of(
        mark_exact_duplicates(docs_df, counters=4), "doc_id", "keep_id", "group_size"
    )
    assert [row[1:] for row in marked_rows] == [(20, 22)] * 22 + [(23, 3)] * 3 + [
        (25, 1),
        (26, 1),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df, counters=4)
    assert rows_of(deduplicated_df) == rows_of(
        docs_df.filter("doc_id IN (20, 23, 25, 26)")
    )


@pytest.mark.parametrize("counters", [2, 4096])
def test_handles_edge_case_rows(spark, counters):
    docs_df = make_edge_case_documents(spark)
    assert rows_of(mark_exact_duplicates(docs_df, counters).drop("text_sha256")) == [
        *[(None, None, 1, True)] * 2,
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 2, False),
        (4, 4, 2, True),
        *((doc_id, doc_id, 1, True) for doc_id in (7, 8, 9)),
    ]
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id > 2").distinct()
    assert rows_of(drop_exact_duplicates(docs_df, counters)) == rows_of(expected_df)


def test_tie_break_prefers_non_null_doc_id(spark):
    marked_df = mark_exact_duplicates(documents(spark, [(None, "a"), (5, "a")]))
    assert rows_of(marked_df, "doc_id", "keep_id", "kept") == [
        (None, 5, False),
        (5, 5, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
