"""Tests for Sainte-Lague apportionment against a sequential reference, and for source mixing."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from commerce_marts.llm import queries
from commerce_marts.llm.apportionment import allocate_sainte_lague
from commerce_marts.llm.corpus import read_corpus_table
from commerce_marts.llm.mixing import MixConfig, mix_sources, plan_mix
from commerce_marts.operators import skew
from tests.comparing import sort_rows, rows_of
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    get_python_plan_nodes,
    split_words,
)


def compute_expected_targets(sizes: dict) -> dict:
    """Compute the production mix's targets by capping sources and redistributing the excess."""
    names = sorted(sizes, key=lambda source: (source is None, source))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)}
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [name for name in weights if weights[name] * scale > 2 * sizes[name]]
        for name in over_cap or list(weights):
            targets[name] = min(weights.pop(name) * scale, 2 * sizes[name])
    return targets


def assert_meets_targets(plan, input_rows: list[tuple]) -> None:
    rows = plan.collect()
    sizes = Counter()
    taken = Counter()
    expected = sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in input_rows
    )
    assert sort_rows((row.doc_id, row["size"]) for row in rows) == expected
    for row in rows:
        assert 0 <= row.taken <= 2 * row["size"]
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(taken) == pytest.approx(targets, rel=0.005, abs=1)


def test_source_mix_query_meets_every_source_target(spark, corpus_dir):
    input_rows = rows_of(
        read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text", "source"
    )
    plan = queries.source_mix(spark, str(corpus_dir))
    assert_meets_targets(plan, input_rows)
    assert get_python_plan_nodes(plan) == []


def test_sainte_lague_allocates_seats_to_highest_quotients(spark):
    rng, parties, expected = Random(7), [], []
    for election in range(60):
        party_ids = range(election % 12 + 1)
        votes = [rng.choice([1, 3, 9, rng.randint(1, 10**6)]) for _ in party_ids]
        total_seats, seats = rng.choice([0, 1, 5, 200]), [0] * len(votes)
        for _ in range(total_seats):
            quotients = [
                Fraction(n_votes, 2 * n_seats + 1)
                for n_votes, n_seats in zip(votes, seats)
            ]
            seats[quotients.index(max(quotients))] += 1
        parties += [
            (election, party, n_votes, total_seats)
            for party, n_votes in enumerate(votes)
        ]
        expected += [(election, party, n_seats) for party, n_seats in enumerate(seats)]
    parties_df = spark.createDataFrame(
        parties, "election int, party int, votes long, house long"
    )
    result = allocate_sainte_lague(parties_df, ["election"], F.col("party"))
    assert rows_of(result, "election", "party", "seats") == expected


def test_sharded_plan_meets_targets_and_depends_on_seed_not_partitioning(spark):
    input_rows = [
        (n, generate_text(n, 10 + n % 40), "large" if n % 3 else f"small{n % 4}")
        for n in range(300)
    ]
    docs = documents(spark, input_rows)
    config = replace(queries.TRAINING_MIX, shard_documents=20)
    plan = plan_mix(docs, config)
    assert_meets_targets(plan, input_rows)
    assert rows_of(plan_mix(docs.repartition(3), config)) == rows_of(plan)
    assert rows_of(plan_mix(docs, replace(config, seed=1))) != rows_of(plan)


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs = documents(
        spark, [(n, "a b c d", ["x", "y", None][n % 3]) for n in range(30)]
    )
    plan = plan_mix(docs, MixConfig({"x": 1, None: 2, "absent": 5}, volume=0.25))
    assert rows_of(plan.groupBy("source").sum("taken")) == [
        (None, 20),
        ("x", 10),
        ("y", 0),
    ]


def test_cut_texts_match_planned_spans_for_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    plan = plan_mix(docs, queries.TRAINING_MIX)
    assert_meets_targets(plan, EDGE_CASE_ROWS)
    words = {
        (doc_id, source): split_words(text) for doc_id, text, source in EDGE_CASE_ROWS
    }
    planned = [
        (row.doc_id, words[row.doc_id, row.source][start : start + length])
        for row in plan.collect()
        for start, length in row.spans
    ]
    mixed = mix_sources(docs, queries.TRAINING_MIX, cut_texts=True)
    rows = mixed.collect()
    assert mixed.dtypes == docs.dtypes
    assert sort_rows((row.doc_id, split_words(row.text)) for row in rows) == sort_rows(
        planned
    )
    assert all(row.n_chars == len(row.text) and row["size"] == "theirs" for row in rows)


def test_mix_repeats_whole_rows_by_rounded_planned_count(spark):
    input_rows = [
        *EDGE_CASE_ROWS[:3],
        *((n, generate_text(n, 5 + n), f"source{n % 3}") for n in range(10, 70)),
    ]
    docs = documents(spark, input_rows)
    config = replace(queries.TRAINING_MIX, shard_documents=5)
    plan = rows_of(plan_mix(docs, config).filter("size > 0"), "doc_id", "taken", "size")
    assert any(taken % size for _, taken, size in plan)
    mixed = rows_of(mix_sources(docs, config))
    assert set(mixed) <= set(rows_of(docs))
    expected_repeats = {doc_id: int(taken / size + 0.5) for doc_id, taken, size in plan}
    assert Counter(row[0] for row in mixed) == Counter(expected_repeats)


def test_whole_documents_are_mixed_without_a_shuffle(spark):
    docs = documents(
        spark, [(n, generate_text(n, 5 + n), f"source{n % 3}") for n in range(30)]
    )
    plan = (
        mix_sources(docs, queries.TRAINING_MIX)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "hashpartitioning" not in plan


def test_quota_cutoff_within_duplicate_rows_is_respected(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    docs = documents(
        spark, [(None, "a b c", "x"), (1, "d e f", "y")] * 40 + [(2, " ", "y")]
    )
    mixed = mix_sources(docs, MixConfig({"x": 3, "y": 1}, max_repeats=2))
    assert Counter(rows_of(mixed, "doc_id", "source")) == {
        (None, "x"): 60,
        (1, "y"): 20,
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    plan = plan_mix(documents(spark, texts), queries.TRAINING_MIX)
    assert rows_of(plan, "size", "target", "taken") == [(0, 0, 0)] * len(texts)
    assert mix_sources(documents(spark, texts), queries.TRAINING_MIX).collect() == []
