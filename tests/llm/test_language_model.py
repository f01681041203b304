"""Tests for the Pitman-Yor language model's sampler, probabilities and message serialization."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from commerce_marts.llm import duckdb_sql, queries
from commerce_marts.llm.language_model import score_texts
from commerce_marts.llm.parcels import ASCENDING, SMALL, MessageFormat
from commerce_marts.llm.pitman_yor import PitmanYorModel, Restaurants
from tests.comparing import sort_rows, rows_of
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    assert_matches_duckdb,
    documents,
    make_edge_case_documents,
    split_words,
)

SHORT_CHAIN_MODEL = PitmanYorModel(burn_in=0, samples=1)


def compute_table_count_probabilities(
    num_customers: int, discount: float, new_table_weight: float
) -> np.ndarray:
    """Compute the exact table count distribution of the Chinese restaurant process.

    Sums the weights of all seating arrangements by adding one customer at a time.
    """
    weights = np.array([1.0])
    for num_seated in range(num_customers):
        existing_table_weights = weights * (
            num_seated - discount * np.arange(len(weights))
        )
        weights = np.append(existing_table_weights, 0) + np.append(
            0, weights * new_table_weight
        )
        weights /= weights.sum()
    return weights


def test_query_matches_duckdb_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir
):
    scores_df = queries.language_model_scores(spark, str(corpus_dir))
    assert_matches_duckdb(scores_df, duckdb_sql.UNIGRAM_SCORES_SQL, corpus_dir)
    base_scores, scores = np.array(
        rows_of(scores_df.filter("held_out"), "base_score", "score")
    ).T
    assert base_scores.sum() < scores.sum() < 0
    assert np.mean(scores > base_scores) > 0.5


@pytest.mark.parametrize(
    ("customers", "new_table"), [(2, 0.1), (7, 2.0), (100, 0.5), (128, 300.0)]
)
def test_sampled_table_counts_follow_chinese_restaurant_process(customers, new_table):
    draws = Restaurants(0.7, 1.0).draw_tables(
        np.full(20_000, customers), np.full(20_000, new_table), np.random.default_rng(1)
    )
    frequencies = np.bincount(draws, minlength=customers + 1) / len(draws)
    assert frequencies == pytest.approx(
        compute_table_count_probabilities(customers, 0.7, new_table), abs=0.012
    )


@pytest.mark.parametrize("new_table", [1e-9, 0.5, 40.0, 1e5])
def test_mean_table_count_matches_expectation_for_large_customer_counts(new_table):
    customers = np.array([0, 1, *[600] * 5000])
    weights = np.full(len(customers), new_table)
    draws = Restaurants(0.7, 1.0).draw_tables(
        customers, weights, np.random.default_rng(2)
    )
    expected = compute_table_count_probabilities(600, 0.7, new_table) @ np.arange(601)
    assert list(draws[:2]) == [0, 1]
    assert draws[2:].mean() == pytest.approx(expected, rel=0.05)


def test_scores_match_closed_form_when_seating_is_deterministic(spark):
    model = PitmanYorModel(
        Restaurants(0.6, 2.0), Restaurants(0.3, 1.5), burn_in=0, samples=2
    )
    texts = ["a b c", "A c unseen", ""]
    bigram_counts = Counter(pairwise([None, "a", "b", "c", None]))

    def log_prob(context, word) -> float:
        unigram_prob = ((word != "unseen") * (1 - 0.3) + (1.5 + 0.3 * 4) / 5) / (
            1.5 + 4
        )
        bigram_prob = (
            bigram_counts[context, word] * (1 - 0.6) + (2 + 0.6) * unigram_prob
        ) / (2 + 1)
        return math.log10(unigram_prob if context == "unseen" else bigram_prob)

    scores_df = score_texts(
        documents(spark, texts), F.col("doc_id") == 0, model, block_bytes=4
    )
    bigrams = [pairwise([None, *split_words(text), None]) for text in texts]
    expected = [
        sum(log_prob(*bigram) for bigram in doc_bigrams) for doc_bigrams in bigrams
    ]
    assert [
        score for _, score in rows_of(scores_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_probabilities_sum_to_one_across_tiles_and_are_independent_of_partitioning(
    spark,
):
    rng = Random(3)
    train_texts = [
        " ".join(rng.choices("aab", k=rng.randint(0, 9))) for _ in range(300)
    ]
    eval_texts = [
        "",
        "a",
        "b",
        "x",
        "a a",
        "a b",
        "a x",
        "b a",
        "b b",
        "b x",
        "x a",
        "x b",
        "x x",
    ]
    docs_df = documents(spark, eval_texts + train_texts)
    is_training = F.col("doc_id") >= len(eval_texts)
    model = PitmanYorModel(burn_in=1, samples=1)
    scores, repartitioned_scores = (
        rows_of(score_texts(df, is_training, model, block_bytes=400), "doc_id", "score")
        for df in (docs_df, docs_df.repartition(3, "text"))
    )
    assert np.array(scores) == pytest.approx(np.array(repartitioned_scores))

    # Each extra word multiplies the probabilities by a matrix, so they sum as a geometric series.
    probs = 10 ** np.array(scores)[: len(eval_texts), 1]
    one_word_probs = probs[1:4]
    transition_matrix = probs[4:].reshape(3, 3) / one_word_probs[:, None]
    non_empty_prob = (
        one_word_probs @ np.linalg.inv(np.eye(3) - transition_matrix)
    ).sum()
    assert probs[0] + non_empty_prob == pytest.approx(1, 1e-4)


def test_handles_edge_case_rows(spark):
    scores_df = score_texts(
        make_edge_case_documents(spark), F.col("doc_id") < 8, SHORT_CHAIN_MODEL
    )
    train_tokens = [
        word
        for row in EDGE_CASE_ROWS
        if (row[0] or 8) < 8
        for word in [*split_words(row[1]), None]
    ]
    vocabulary = set(train_tokens)
    tokenized_docs = [
        (doc_id, [*split_words(text), None]) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert rows_of(
        scores_df, "doc_id", "n_tokens", "n_known", "train_tokens"
    ) == sort_rows(
        (
            doc_id,
            len(tokens),
            sum(word in vocabulary for word in tokens),
            len(train_tokens),
        )
        for doc_id, tokens in tokenized_docs
    )
    assert all(
        1 < perplexity < math.inf for (perplexity,) in rows_of(scores_df, "perplexity")
    )


@pytest.mark.parametrize("texts", [[], ["never learned"]])
def test_handles_empty_training_set(spark, texts):
    scores_df = score_texts(documents(spark, texts), F.lit(False), SHORT_CHAIN_MODEL)
    actual = rows_of(scores_df, "n_known", "train_tokens", "unigram_score", "score")
    assert actual == [(0, 0, 0, 0)] * len(texts)


def test_message_pack_unpack_round_trip():
    message_format = MessageFormat(
        small=SMALL, rising=ASCENDING, raw="<u8", unused=SMALL
    )
    values = np.array([0, 127, 128, 2**62, 5, 5, 16_384])
    lengths = np.array([4, 1, 2])
    fields = dict.fromkeys(("small", "rising", "raw"), (values, lengths))
    packed = message_format.pack("test", 0, np.arange(3), **fields)
    for field in fields:
        assert [list(array) for array in message_format.unpack(packed, field)] == [
            list(values),
            [4, 1, 2],
        ]
        assert [list(array) for array in message_format.unpack(packed[1:], field)] == [
            [5, 5, 16_384],
            [1, 2],
        ]
