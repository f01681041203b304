"""Turn raw documents into training sequences: filter, deduplicate (exact and near), mix and pack.

Each stage consumes the full output of the previous one. All stages but the last return rows of
``documents`` with every column preserved, including extra ones. See each operator's docstring for
how it handles null, empty and very long texts, missing ids, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.llm.corpus import read_corpus_table
from commerce_marts.llm.exact_dedup import drop_exact_duplicates
from commerce_marts.llm.jaccard_join import drop_near_duplicates
from commerce_marts.llm.mixing import mix_sources
from commerce_marts.llm.quality import drop_low_quality
from commerce_marts.llm.queries import (
    MIN_QUALITY,
    TRAINING_MIX,
    plan_sequences,
    training_labels,
)
from commerce_marts.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the folder's ``labels`` table."""
    return drop_low_quality(docs, training_labels(spark, sf_dir), MIN_QUALITY)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(docs, TRAINING_MIX)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including repeats, a position in a training sequence."""
    return plan_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
