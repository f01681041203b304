"""Tests for the quality classifier. The low-quality texts in these tests are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from commerce_marts.llm import quality, queries
from commerce_marts.llm.corpus import read_corpus_table
from tests.comparing import rows_of
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

HIGH_QUALITY_TEXTS = [generate_text(seed, 20 + 7 * seed) for seed in range(20)]
LOW_QUALITY_TEXTS = [text.replace(" ", "### ") for text in HIGH_QUALITY_TEXTS[:5]] + [
    "buy " * 30 * n for n in range(1, 6)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def test_held_out_documents_are_classified_accurately(spark, corpus_dir):
    scores = queries.quality_scores(spark, str(corpus_dir))
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    held_out_df = scores.filter("held_out").join(labels_df, "doc_id")
    y_true, y_pred = np.array(rows_of(held_out_df, "quality", "predicted")).T
    assert scores.count() == read_corpus_table(spark, corpus_dir, "documents").count()
    assert y_pred[y_true == 1].mean() >= 0.98
    assert y_pred[y_true == 0].mean() <= 0.1


def test_held_out_labels_are_excluded_from_training(spark, corpus_dir):
    scores = queries.quality_scores(spark, str(corpus_dir))
    train_labels = queries.training_labels(spark, str(corpus_dir))
    assert rows_of(
        scores.join(train_labels, "doc_id").select("held_out").distinct()
    ) == [(False,)]


def test_scores_match_regularized_discriminant_analysis(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, len(quality.TEXT_FEATURES)))
    classes = np.arange(60) % 3 > 0
    features[classes] *= 1.3
    examples = pa.table({"quality": classes.astype(int), "statistics": list(features)})
    model = quality.fit_quality_model(
        spark.createDataFrame(examples), pooling=0.3, ridge=0.2
    )

    class_samples = [features[~classes], features[classes]]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 60
    )
    densities = []
    for samples in class_samples:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + 0.2 * np.diag(features.var(axis=0))
        centered = features - samples.mean(0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        densities.append(
            len(samples)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probability(features) == pytest.approx(densities[1] / sum(densities))


def test_features_cover_full_text_and_are_independent_of_batch():
    texts = [
        (HIGH_QUALITY_TEXTS[19] * 50).encode(),
        (HIGH_QUALITY_TEXTS[19] * 50 + LOW_QUALITY_TEXTS[0]).encode(),
        b"",
        b"a",
        b"a",
    ]
    batch_features = quality.extract_text_features(texts)
    assert batch_features == pytest.approx(
        np.vstack([quality.extract_text_features([text]) for text in texts])
    )
    symbols = batch_features[:, quality.TEXT_FEATURES.index("symbols")]
    assert symbols[1] > symbols[0] == 0


def test_handles_edge_case_rows_and_noisy_labels(spark):
    examples = [
        (100 + i, text, None)
        for i, text in enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, *examples, (None, LOW_QUALITY_TEXTS[7], None)]
        )
    )
    label_rows = [
        (doc_id, int(text in HIGH_QUALITY_TEXTS)) for doc_id, text, _ in examples
    ]
    scores = rows_of(
        quality.score_quality(docs, labels(spark, label_rows)), "doc_id", "score"
    )
    assert len(scores) == docs.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]

    noisy_labels = labels(
        spark, [*label_rows, *label_rows, (None, 0), (4, None), (7, 5), (999, 0)]
    )
    filtered_df = quality.drop_low_quality(docs, noisy_labels, 0.7)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.7
    ]
    texts = {text for (text,) in rows_of(filtered_df, "text")}
    assert texts >= {
        *HIGH_QUALITY_TEXTS,
        generate_text(4, 30),
        generate_text(5, 30),
    } and not texts & set(LOW_QUALITY_TEXTS)


@pytest.mark.parametrize(("given", "score"), [([], 1), ([(4, 1)], 1), ([(4, 0)], 0)])
def test_scores_are_constant_when_a_class_is_missing(spark, given, score):
    scores = quality.score_quality(
        make_edge_case_documents(spark), labels(spark, given)
    )
    assert rows_of(scores, "score") == [(score,)] * len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.score_quality(documents(spark, []), labels(spark, [(1, 1)])).collect()
        == []
    )


def test_trains_on_bounded_sample_and_ignores_unmatched_labels(spark):
    label_rows = [
        (doc_id, int(text in HIGH_QUALITY_TEXTS))
        for doc_id, text in enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    ]
    label_rows += [(doc_id, 1) for doc_id in range(100, 1000)]
    model = quality.train_quality_model(
        documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
        labels(spark, label_rows),
        24,
    )
    probabilities = model.probability(
        quality.extract_text_features(
            [text.encode() for text in HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS]
        )
    )
    assert list(probabilities > 0.7) == [
        text in HIGH_QUALITY_TEXTS for text in HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS
    ]
