"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from commerce_marts.llm import jaccard_join, minhash, queries
from commerce_marts.llm.cliques import assured_similarity
from commerce_marts.llm.components import connected_components
from commerce_marts.llm.corpus import read_corpus_table, stored
from commerce_marts.llm.jaccard_join import mark_near_duplicates
from commerce_marts.llm.minhash import SimilarityConfig
from commerce_marts.llm.words import hash_words
from commerce_marts.operators import skew
from tests.comparing import rows_of
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

COLUMNS = ("doc_id", "class_id", "class_size", "n_links", "kept")


def shingles(text: str) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def find_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 9 * n >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    roots = find_component_roots(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    sizes = Counter(roots.values())
    return [
        (node, roots[node], sizes[roots[node]], degrees[node], node == roots[node])
        for node in sorted(sets)
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    rows = rows_of(read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text")
    result_df = queries.near_duplicate_classes(spark, str(corpus_dir))
    assert rows_of(result_df, *COLUMNS) == brute_force_jaccard_join(rows)


def test_handles_large_clusters_chains_and_threshold_boundary_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    rng = Random(1)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 400).split()
    edits = [{rng.randrange(120) for _ in range(rng.randint(0, 3))} for _ in range(90)]
    texts = [
        " ".join(
            "edit" if i in positions else word for i, word in enumerate(base_words)
        )
        for positions in edits
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 200, 10)]
    texts += [" ".join(chain_words[start : start + 94]) for start in (295, 306)]
    texts += [
        f"{' '.join(base_words[:60])} {generate_text(seed, 30)}"
        for seed in range(10, 40)
    ]
    result_df = mark_near_duplicates(documents(spark, texts), part_nodes=8)
    assert rows_of(result_df, *COLUMNS) == brute_force_jaccard_join(
        list(enumerate(texts))
    )


def test_clique_members_are_paired_only_with_non_members(spark, monkeypatch):
    captured_dfs = {}

    def spy_stored(df, label):
        captured_dfs[label] = stored(df, label)
        return captured_dfs[label]

    monkeypatch.setattr(jaccard_join, "stored", spy_stored)
    texts = [
        f"{generate_text(seed, 100)} copy {number}"
        for seed in (1, 2)
        for number in range(60)
    ]
    texts += [texts[0], texts[60], f"{generate_text(2, 100)} {generate_text(3, 18)}"]
    result_df = mark_near_duplicates(documents(spark, texts), part_nodes=8)
    assert rows_of(result_df, *COLUMNS) == brute_force_jaccard_join(
        list(enumerate(texts))
    )
    verified_df = result_df.join(captured_dfs["unsettled"], "row_key", "left_semi")
    assert rows_of(verified_df, "doc_id") == [
        (doc_id,) for doc_id in (*range(60, 120), 122)
    ]


def test_assured_similarity_is_lower_bound_on_jaccard():
    rng = np.random.default_rng(3)
    inclusion_probs = np.where(np.arange(60) < 40, 0.95, 0.1)
    sets = [np.flatnonzero(rng.random(60) < inclusion_probs) for _ in range(80)]
    for core in (np.arange(40), np.arange(25, 60), np.arange(0)):
        for a, b in combinations(sets, 2):
            jaccard = len(set(a) & set(b)) / len(set(a) | set(b))
            assert jaccard >= min(
                assured_similarity(a, core), assured_similarity(b, core)
            )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, LONG_TEXT + " and more"),
        (20, "Two words"),
        (21, "two\nWORDS"),
    ]
    assert rows_of(
        mark_near_duplicates(with_conflicting_columns(documents(spark, rows))), *COLUMNS
    ) == [
        *[(None, None, 1, 0, True)] * 2,
        (None, 7, 2, 1, False),
        *((doc_id, 1, 3, 2, doc_id == 1) for doc_id in (1, 2, 3)),
        (4, 4, 2, 1, False),
        (4, 4, 2, 1, True),
        (7, 7, 2, 1, True),
        *((doc_id, doc_id, 1, 0, True) for doc_id in (8, 9)),
        *((doc_id, 20, 2, 1, doc_id == 20) for doc_id in (20, 21)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config, num_pairs = SimilarityConfig(), 2000
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 94)).encode()
        for pair in range(num_pairs)
        for start in (0, 10, 39)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(texts, 5), config.values)
    left = np.arange(num_pairs) * 3
    match_rate = (signatures[left] == signatures[left + 1]).mean(axis=1)
    assert match_rate.mean() == pytest.approx(0.8, abs=0.005)
    assert match_rate.std() == pytest.approx(
        (0.8 * 0.2 / config.values) ** 0.5, rel=0.1
    )
    assert (
        len(minhash.prune_pairs_by_signature(signatures, left, left + 1, config)[0])
        == num_pairs
    )
    assert (
        len(minhash.prune_pairs_by_signature(signatures, left, left + 2, config)[0])
        == 0
    )


def test_pruning_cutoff_is_where_posterior_falls_below_tolerance():
    config = SimilarityConfig(tolerance=0.001)
    grid = np.linspace(0, 1, 200_001)

    def posterior_above_threshold(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = config.fewest_matches(64)
    assert (
        posterior_above_threshold(min_matches - 1)
        < 0.001
        <= posterior_above_threshold(min_matches)
    )
    with pytest.raises(ValueError, match="shorter bands"):
        SimilarityConfig(threshold=0.5)


@pytest.mark.parametrize("advantage", [0, 10**9])
def test_matrix_and_pairwise_verification_agree(monkeypatch, advantage):
    monkeypatch.setattr(minhash, "MATRIX_ADVANTAGE", advantage)
    monkeypatch.setattr(minhash, "MATRIX_CELLS", 9)
    sets = [np.arange(start, start + 10, dtype=np.uint64) for start in (0, 2, 10)]
    similarities = minhash.jaccard_similarity(
        sets, np.array([0, 0, 1]), np.array([1, 2, 2])
    )
    assert list(similarities) == [8 / 12, 0, 2 / 18]


def test_connected_components_match_reference_on_random_graph(spark):
    rng = Random(4)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(2)
    )
    assert rows_of(result_df) == [
        pair
        for pair in find_component_roots(range(80), edges).items()
        if pair[0] != pair[1]
    ]


def test_word_hashes_are_case_insensitive_and_do_not_collide():
    words = [
        b"a" * size + suffix
        for size in range(60)
        for suffix in (b"b", b"B", b"c", b"\0", b"b\0")
    ]
    hashes, counts = hash_words([b" ".join(words), b"", b"\n".join(reversed(words))])
    assert list(counts) == [len(words), 0, len(words)]
    pairs = set(zip(map(bytes.lower, words + words[::-1]), hashes))
    assert len(pairs) == len(set(hashes)) == 4 * 60
