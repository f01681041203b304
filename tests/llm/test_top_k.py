"""Tests for exact top-k search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from commerce_marts.llm import duckdb_sql, queries
from commerce_marts.llm.cover_tree import (
    EXPANSION_BASE,
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    euclidean_distances,
)
from commerce_marts.llm.top_k import quantize, top_inner_products
from tests.comparing import rows_of
from tests.llm.builders import assert_matches_duckdb, with_conflicting_columns


def generate_clustered_vectors(
    seed: int, num_rows: int, dim: int, spread: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-500, 500, (12, dim))
    return centres[rng.integers(0, 12, num_rows)] + rng.integers(
        -spread, spread, (num_rows, dim)
    )


def brute_force_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_nearest_embeddings_query_matches_duckdb(spark, corpus_dir):
    result = queries.nearest_embeddings(spark, str(corpus_dir))
    assert_matches_duckdb(result, duckdb_sql.NEAREST_EMBEDDINGS_SQL, corpus_dir)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(0, 400, 3, 60)
    tree = CoverTree(points, leaf_points=4)
    for node in np.flatnonzero(tree.child_count):
        children = tree.children([node])
        scale = tree.radius[node] / EXPANSION_BASE
        assert (tree.centre[children[0]] == tree.centre[node]).all()
        assert sorted(tree.points(children)) == sorted(tree.points([node]))
        for child in children:
            assert (
                euclidean_distances(
                    points[tree.points([child])], tree.centre[child]
                ).max()
                <= scale
            )
            assert (
                euclidean_distances(tree.centre[children], tree.centre[child]) <= scale
            ).sum() == 1


@pytest.mark.parametrize(
    ("width", "spread", "most_scored"), [(3, 2, 0.2), (6, 40, 0.2), (40, 900, 1)]
)
def test_dual_tree_search_is_exact_and_prunes_clustered_data(
    width, spread, most_scored
):
    vectors = generate_clustered_vectors(1, 2000, width, spread)
    ids = np.arange(2000)
    query_ids = ids[::20]
    lower_bounds = np.full(len(query_ids), NO_SCORE)
    search = DualTreeSearch(
        query_ids, vectors[query_ids], lower_bounds, ids, vectors, 4, leaf_points=16
    ).run()
    expected = brute_force_top_k(vectors, query_ids, 4)
    assert list(zip(search.ids.ravel(), search.scores.ravel())) == [
        row[2:] for row in expected
    ]
    assert search.scored_pairs <= most_scored * len(query_ids) * len(ids)


def run_top_k_search(vectors: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    lower_bounds = np.full(len(query_ids), NO_SCORE)
    ids = np.arange(len(vectors))
    search = DualTreeSearch(
        query_ids, vectors[query_ids], lower_bounds, ids, vectors, k, leaf_points=32
    ).run()
    return list(zip(search.ids.ravel(), search.scores.ravel()))


def test_unclustered_queries_are_batched_for_tree_traversal(monkeypatch):
    score_leaves = DualTreeSearch._score_leaves
    groups = set()

    def score_leaves_spy(search, members, leaves):
        groups.add(tuple(members))
        score_leaves(search, members, leaves)

    monkeypatch.setattr(DualTreeSearch, "_score_leaves", score_leaves_spy)
    vectors = np.random.default_rng(3).integers(-50, 50, (1500, 200))
    query_ids = np.arange(320)
    assert run_top_k_search(vectors, query_ids, 3) == [
        row[2:] for row in brute_force_top_k(vectors, query_ids, 3)
    ]
    assert len(groups) <= 40 and max(map(len, groups)) <= 32


@pytest.mark.parametrize("offset", [0, 1400, 2100, 2**24, 2**26, 2**30])
def test_close_scores_and_ties_stay_exact_at_every_magnitude(offset):
    vectors = offset + np.random.default_rng(4).integers(-3, 3, (300, 4))
    query_ids = np.arange(50)
    assert run_top_k_search(vectors, query_ids, 5) == [
        row[2:] for row in brute_force_top_k(vectors, query_ids, 5)
    ]


def test_scores_saturate_on_int64_overflow():
    vectors = np.array([[2**40], [-(2**40)], [2**41], [2**42]])
    assert run_top_k_search(vectors, np.arange(1), 3) == [
        (2, ~NO_SCORE),
        (3, ~NO_SCORE),
        (1, NO_SCORE + 1),
    ]


def test_candidates_are_computed_at_most_twice(spark):
    computed_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            computed_rows.add(len(batch))
            yield batch

    df = spark.range(100, numPartitions=1).selectExpr(
        "id AS vec_id", "array(id, 1) AS vector"
    )
    result = top_inner_products(
        df.filter("vec_id = 1"), df.mapInArrow(count_rows, df.schema), 1
    )
    assert rows_of(result) == [(1, 1, 99, 100)]
    assert computed_rows.value <= 200


@pytest.mark.parametrize("shard_rows", [2, 1000])
@pytest.mark.parametrize("large", [2**15 - 1, 2**15])
def test_handles_rare_wide_null_and_duplicate_rows_with_and_without_sampling(
    spark, shard_rows, large
):
    input_rows = [(vec_id, [1]) for vec_id in range(10, 30)]
    input_rows += [
        (0, [1, 5, 1, 7]),
        *[(1, [None, 0, large])] * 2,
        (2, None),
        (None, [9] * 6),
        (3, []),
    ]
    df = spark.createDataFrame(input_rows, "vec_id long, vector array<long>").coalesce(
        2
    )
    result = top_inner_products(
        df.filter("vec_id IN (0, 2)"), df, 3, shard_rows=shard_rows
    )
    assert rows_of(result) == [(0, 1, 1, large), (0, 2, 1, large), (0, 3, 10, 1)]


def test_matches_brute_force_across_cells_shards_and_blocks_with_duplicate_vectors(
    spark,
):
    vectors = generate_clustered_vectors(2, 600, 5, 30)
    vectors[::3] = vectors[1] * 2
    df = spark.createDataFrame(
        pa.table({"vec_id": range(600), "vector": vectors.tolist()})
    )
    query_df = df.filter("vec_id % 10 = 0")
    result = top_inner_products(query_df, df, 3, shard_rows=50, block_queries=8)
    assert rows_of(result) == brute_force_top_k(vectors, range(0, 600, 10), 3)


def test_handles_edge_case_rows(spark):
    input_rows = [
        *[(0, [1.0, -0.3])] * 2,
        *[(1, [2.0])] * 2,
        (2, [2.0, 0.0, 5.0]),
        (3, []),
        (4, [2.0**58 + 256, 1.0]),
        (None, [9.0, 9.0]),
        *(
            (5, invalid)
            for invalid in (None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0])
        ),
    ]
    embeddings = spark.createDataFrame(
        input_rows, "vec_id long, embedding array<double>"
    ).coalesce(1)
    vectors = with_conflicting_columns(
        quantize(with_conflicting_columns(embeddings), 2)
    )
    assert rows_of(
        top_inner_products(vectors.filter("vec_id IN (0, 5)"), vectors, 9)
    ) == [
        (0, 1, 4, 2**60 + 1022),
        (0, 2, 1, 8),
        (0, 3, 1, 8),
        (0, 4, 2, 8),
        (0, 5, 3, 0),
    ]
    assert top_inner_products(vectors.limit(0), vectors, 2).collect() == []
    assert top_inner_products(vectors, vectors.limit(0), 2).collect() == []
