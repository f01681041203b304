"""License detection using a positional inverted index of rare words.

Texts are scanned once and reduced to the positions of words that occur in license templates. Each
word is weighted by its inverse document frequency (IDF). Only the highest-IDF key words of each
template (its anchors) are looked up, and each hit implies a start position for the template. Where
all anchors imply the same start, the key phrases are verified and the remaining words are scored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.llm.arrays import (
    find_sorted_indices,
    to_list_array,
    concat_ranges,
    run_indices,
)
from commerce_marts.llm.corpus import (
    materialize_with_row_number,
    iter_text_blocks,
    text_or_empty,
    get_utf8_texts,
)
from commerce_marts.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from commerce_marts.llm.words import PUNCTUATION_TRANSLATION, hash_words

BLOCK_BYTES = 1024**2
NUM_ANCHORS = 2
MIN_COVERAGE = 0.6
# IDF is quantized to integer multiples of this step so that sums are independent of row order.
IDF_STEP = 1e-6


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` of each row, in text order.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Each match
    has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index and ``label``,
    and ``coverage``: the fraction of the template's total IDF found at the expected positions.
    Words outside key phrases may be substituted, and only count if they form a template bigram with
    an adjacent word.

    All occurrences are reported, regardless of text length. Null and empty texts have zero words.
    Rows are scanned independently, including duplicates and rows with a null ID. Other columns are
    ignored, and empty input produces empty output.
    """
    template_words, vocabulary = _tokenize_templates(templates)
    postings = materialize_with_row_number(
        _build_postings(docs, template_words, vocabulary), "license-postings"
    )
    template_index = docs.sparkSession.createDataFrame(
        pa.Table.from_pandas(_with_idf_weights(template_words, postings))
    )
    hits = postings.select("row_number", F.inline(F.arrays_zip("position", "word")))
    candidate_keys = ["row_number", "template", "start"]

    anchor_hits = hits.join(F.broadcast(template_index.where("is_anchor")), "word")
    candidates = (
        anchor_hits.withColumn("start", F.col("position") - F.col("offset"))
        .groupBy(*candidate_keys, "anchors")
        .count()
        .where("count = anchors")
        .select(*candidate_keys)
    )
    expected_words = candidates.join(F.broadcast(template_index), "template")
    matched_words = expected_words.withColumn(
        "position", F.col("start") + F.col("offset")
    ).join(hits, ["row_number", "position", "word"], "left_semi")
    verified = (
        matched_words.groupBy(*candidate_keys, "label", "key_words", "total_idf")
        .agg(
            F.min("position").alias("first_word"),
            F.max("position").alias("last_word"),
            F.count_if("is_key").alias("keys_found"),
            (F.sum("idf") / F.col("total_idf")).alias("coverage"),
        )
        .where(
            (F.col("keys_found") == F.col("key_words"))
            & (F.col("coverage") >= min_coverage)
        )
    )
    match = F.struct("first_word", "last_word", "template", "label", "coverage")
    matches = verified.groupBy("row_number").agg(
        F.sort_array(F.collect_list(match)).alias("all")
    )
    return postings.join(matches, "row_number", "left").select(
        "doc_id", "n_words", F.coalesce("all", F.array()).alias("matches")
    )


def _tokenize_templates(
    templates: Sequence[LicenseTemplate],
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return one row per template word, and the sorted word hashes that ``word`` indexes into."""
    frames = []
    for template_id, (label, wording) in enumerate(templates):
        word_hashes, word_counts = hash_words(
            re.split(rb"[\[\]]", wording.encode()), PUNCTUATION_TRANSLATION
        )
        is_key = run_indices(word_counts) % 2 == 1
        if not is_key.any():
            raise ValueError(f"The template {wording!r} has no key phrase.")
        columns = {
            "template": template_id,
            "label": label,
            "word": word_hashes,
            "is_key": is_key,
        }
        frames.append(pd.DataFrame(columns).reset_index(names="offset"))
    template_words = pd.concat(frames, ignore_index=True)
    vocabulary, template_words["word"] = np.unique(
        template_words["word"], return_inverse=True
    )
    return template_words, vocabulary


def _build_postings(
    docs: DataFrame, template_words: pd.DataFrame, vocabulary: np.ndarray
) -> DataFrame:
    """Return each row's distinct template words (``holds``) and postings (``position``, ``word``).

    An occurrence is indexed only if it is part of a template bigram or is a single-word key phrase.
    This retains every key phrase while dropping most occurrences of stop words like "the" and "of".
    """
    vocab_size = len(vocabulary)
    by_template = template_words.groupby("template")
    bigrams = np.unique(
        (template_words["word"] * vocab_size + by_template["word"].shift(-1))
        .dropna()
        .astype(int)
    )
    neighbor_is_key = [
        by_template["is_key"].shift(step, fill_value=False) for step in (-1, 1)
    ]
    unigram_keys = template_words["word"][
        template_words["is_key"] & ~neighbor_is_key[0] & ~neighbor_is_key[1]
    ].to_numpy()

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            word_hashes, word_counts = hash_words(
                get_utf8_texts(block), PUNCTUATION_TRANSLATION
            )
            vocab_indices = find_sorted_indices(vocabulary, word_hashes)
            in_vocab = vocab_indices >= 0
            word_ids = vocab_indices[in_vocab]
            row_ids = run_indices(word_counts)[in_vocab]
            positions = concat_ranges(0, word_counts)[in_vocab]
            is_adjacent = (np.diff(row_ids) == 0) & (np.diff(positions) == 1)
            is_bigram = is_adjacent & (
                find_sorted_indices(bigrams, word_ids[:-1] * vocab_size + word_ids[1:])
                >= 0
            )
            is_indexed = np.isin(word_ids, unigram_keys)
            is_indexed[:-1] |= is_bigram
            is_indexed[1:] |= is_bigram
            distinct_word_rows, distinct_words = np.divmod(
                np.unique(row_ids * vocab_size + word_ids), vocab_size
            )
            postings_per_row = np.bincount(
                row_ids[is_indexed], minlength=len(word_counts)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": word_counts,
                    "holds": to_list_array(
                        distinct_words,
                        np.bincount(distinct_word_rows, minlength=len(word_counts)),
                    ),
                    "position": to_list_array(positions[is_indexed], postings_per_row),
                    "word": to_list_array(word_ids[is_indexed], postings_per_row),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        index_batches,
        "doc_id long, n_words long, holds array<long>, position array<long>, word array<long>",
    )


def _with_idf_weights(
    template_words: pd.DataFrame, postings: DataFrame
) -> pd.DataFrame:
    """Add corpus-wide IDF weights, anchor flags and per-template totals to the template words."""
    num_docs = postings.count()
    doc_freqs = dict(
        postings.select(F.explode("holds").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    idf = [
        math.log1p((num_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in template_words["word"]
    ]
    index = template_words.assign(idf=[round(value / IDF_STEP) for value in idf])
    key_idf = index["idf"].where(index["is_key"]).groupby(index["template"])
    index["is_anchor"] = key_idf.rank(method="first", ascending=False) <= NUM_ANCHORS
    totals = index.groupby("template")[["idf", "is_key", "is_anchor"]].transform("sum")
    return index.join(totals.set_axis(["total_idf", "key_words", "anchors"], axis=1))
