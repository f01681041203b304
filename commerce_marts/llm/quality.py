"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Good and bad documents are each modelled as a Gaussian over the text features. The class moments
are sums over the labelled examples, so fitting takes one aggregation. Covariances are shrunk
towards the pooled covariance and a diagonal (Friedman, "Regularized Discriminant Analysis", 1989),
and are factorised once before scoring. Scoring and filtering run in the scan, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.llm.arrays import to_list_array, run_indices
from commerce_marts.llm.corpus import (
    limit_arrow_batch_size,
    iter_text_blocks,
    text_or_empty,
    get_utf8_texts,
)
from commerce_marts.llm.words import hash_shingles, hash_words

BLOCK_BYTES = 1024**2
MAX_EXAMPLES = 50_000
COVARIANCE_POOLING = 0.2
RIDGE = 0.1
MIN_VARIANCE = 1e-3
# Pseudocounts added to the ratio denominators, so very short texts do not produce extreme values.
PRIOR_WORDS, PRIOR_CHARS = 4, 24
# Number of symbols to ignore per text, since a short text may contain an address or a formula.
STRAY_SYMBOLS = 2

TEXT_FEATURES = (
    "word_count",
    "word_length",
    "symbols",
    "capital_runs",
    "exclamations",
    "sentence_marks",
    "lone_symbols",
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian. ``whitening`` is the inverse Cholesky factor of the covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        """Factorise the covariance and combine its log determinant with the log class prior."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to an additive constant."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary QDA classifier. A class with no training examples is None."""

    bad: Gaussian | None
    good: Gaussian | None

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each row is good.

        This is 1 if there were no bad training examples, and 0 if there were only bad ones.
        """
        if self.bad is None or self.good is None:
            return np.full(len(features), float(self.bad is None))
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column) -> Column:
        """Compute :meth:`probability` for a non-null text column."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probability(_extract_column_features(texts)))

        return quality_score(text)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and score every document from 0 to 1.

    Returns ``doc_id`` and ``score``, which depends only on the full text. Null text is treated as
    empty. Duplicate rows and rows with a null id are scored normally. Labels are deduplicated and
    values other than 0 and 1 are ignored; a document with both labels trains both classes. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    return docs.select(
        "doc_id",
        train_quality_model(docs, labels).score(text_or_empty()).alias("score"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, min_score: float) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``min_score``, with all columns."""
    return docs.filter(
        train_quality_model(docs, labels).score(text_or_empty()) >= min_score
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on the documents for up to ``max_examples`` labels, sampled by a hash of ``doc_id``.

    The limit also bounds the only broadcast, which avoids shuffling the text. Scoring is lazy, so
    the session keeps the reduced Arrow batch size afterwards unless it configures its own.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def text_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _extract_column_features(texts).ravel(),
            np.full(len(texts), len(TEXT_FEATURES)),
        )

    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(
        max_examples
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return fit_quality_model(
        examples.select("quality", text_features("text").alias("statistics"))
    )


def fit_quality_model(
    examples: DataFrame, pooling: float = COVARIANCE_POOLING, ridge: float = RIDGE
) -> QualityModel:
    """Fit a Gaussian per class from the ``quality`` (label) and ``statistics`` (feature) columns.

    ``pooling`` is the weight of the pooled covariance in each class covariance. ``ridge`` is the
    weight of the diagonal of per-feature variances across both classes, and must be positive.
    """
    terms = ["1.0D", *(f"statistics[{index}]" for index in range(len(TEXT_FEATURES)))]
    upper_indices = np.triu_indices(len(terms))
    products = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(*upper_indices)
    )
    sums = examples.groupBy("quality").agg(F.expr(f"array({products})"))

    moments = {}
    for quality, values in sums.collect():
        matrix = moments[int(quality)] = np.empty((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
    if not moments:
        return QualityModel(None, None)
    total_count, _, overall_cov = _summarize_moments(sum(moments.values()))
    class_stats = {
        quality: _summarize_moments(matrix) for quality, matrix in moments.items()
    }
    pooled_cov = (
        sum(count * covariance for count, _, covariance in class_stats.values())
        / total_count
    )
    diagonal_cov = np.diag(np.maximum(np.diag(overall_cov), MIN_VARIANCE))
    gaussians = {}
    for quality, (count, mean, covariance) in class_stats.items():
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        regularised_cov = (1 - ridge) * blended_cov + ridge * diagonal_cov
        gaussians[quality] = Gaussian.of(mean, regularised_cov, count / total_count)
    return QualityModel(gaussians.get(0), gaussians.get(1))


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of ``TEXT_FEATURES`` per text: log sizes and square roots of ratios."""
    byte_classes = (
        b" " + text.translate(_BYTE_CLASSES, _CONTINUATION_BYTES) + b" "
        for text in texts
    )
    chars, symbols, capitals, exclamations, punctuation, lone_symbols, short_words = (
        np.transpose([_count_byte_classes(classes) for classes in byte_classes])
    )
    symbols, lone_symbols = np.maximum(
        [symbols - STRAY_SYMBOLS, lone_symbols - STRAY_SYMBOLS], 0
    )
    word_hashes, word_counts = hash_words(texts)
    text_indices = run_indices(word_counts)
    is_adjacent_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    adjacent_repeats = np.bincount(
        text_indices[1:][is_adjacent_repeat], minlength=len(texts)
    )
    repeats = _count_repeated_hashes(word_hashes, word_counts), _count_repeated_hashes(
        *hash_shingles(word_hashes, word_counts, 3)
    )

    smoothed_words = word_counts + PRIOR_WORDS
    smoothed_chars = chars + PRIOR_CHARS
    per_char = np.sqrt(np.array([symbols, capitals, exclamations]) / smoothed_chars)
    per_word = np.sqrt(
        np.array([punctuation, lone_symbols, short_words, adjacent_repeats, *repeats])
        / smoothed_words
    )
    return np.column_stack(
        [
            np.log(smoothed_words),
            np.log(smoothed_chars / smoothed_words),
            *per_char,
            *per_word,
        ]
    )


def _extract_column_features(texts: pa.Array) -> np.ndarray:
    blocks = iter_text_blocks([pa.record_batch({"text": texts})], BLOCK_BYTES)
    return np.vstack([extract_text_features(get_utf8_texts(block)) for block in blocks])


def _classify_byte(byte: int) -> str:
    character = chr(byte)
    if byte >= 128 or character.islower() or character.isdigit():
        return "a"
    if character.isupper():
        return "A"
    if character.isspace():
        return " "
    return "." if character in ".,;:'\"()-" else "!" if character in "!?" else "#"


_BYTE_CLASSES = "".join(map(_classify_byte, range(256))).encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _count_byte_classes(byte_classes: bytes) -> tuple[int, ...]:
    space_gaps = np.diff(
        np.flatnonzero(np.frombuffer(byte_classes, np.uint8) == ord(" "))
    )
    short_words = np.count_nonzero((space_gaps > 1) & (space_gaps <= 4))
    patterns = (b"#", b"AA", b"!", b".", b" #")
    return (
        len(byte_classes) - len(space_gaps) - 1,
        *map(byte_classes.count, patterns),
        short_words,
    )


def _count_repeated_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count duplicate hashes within each text. The sort key's high bits hold the text index."""
    sorted_keys = np.sort(run_indices(counts).astype(np.uint64) << 42 | hashes >> 22)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    return np.bincount((duplicate_keys >> 42).astype(np.int64), minlength=len(counts))


def _summarize_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute count, mean and covariance from the summed outer products of (1, features)."""
    count = moments[0, 0]
    mean = moments[0, 1:] / count
    return count, mean, moments[1:, 1:] / count - np.outer(mean, mean)
