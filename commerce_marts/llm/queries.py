"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.corpus import in_fold, read_corpus_table, tokenizer_path
from commerce_marts.llm.exact_dedup import mark_exact_duplicates
from commerce_marts.llm.jaccard_join import mark_near_duplicates
from commerce_marts.llm.language_model import score_texts
from commerce_marts.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from commerce_marts.llm.licenses import find_licenses
from commerce_marts.llm.mixing import MixConfig, plan_mix
from commerce_marts.llm.packing import SequenceCapacity, pack_documents
from commerce_marts.llm.quality import score_quality
from commerce_marts.llm.token_counts import count_tokens
from commerce_marts.llm.top_k import quantize, top_inner_products

EMBEDDING_SCALE = 256
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5
TOKEN_COUNT_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# (number of folds, held-out fold)
QUALITY_HOLD_OUT = (4, 2)
LANGUAGE_MODEL_HOLD_OUT = (7, 2)
MIN_QUALITY = 0.7
TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_repeats=2)
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048)
EOS_TOKEN_ID = 0


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(_read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = quantize(
        read_corpus_table(spark, data_dir, "embeddings"), EMBEDDING_SCALE
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return top_inner_products(queries, vectors, NUM_NEIGHBOURS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(TOKEN_COUNT_MODEL)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training without the held-out fold."""
    scores = score_quality(
        _read_documents(spark, data_dir), training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*QUALITY_HOLD_OUT).alias("held_out"), "score", predicted
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and locate mentions of the three most common ones by name.

    ``score`` is the coverage of the best match, or 0 if there is no match.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    findings = find_licenses(
        _read_documents(spark, data_dir), LICENSE_NAMES + LICENSE_NOTICES
    )
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(LICENSE_NAMES)
    )
    return findings.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["first_word"]).alias("first_word"),
        F.array_max(name_matches["first_word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return plan_mix(_read_documents(spark, data_dir), TRAINING_MIX).drop("spans")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained without the held-out fold."""
    scores = score_texts(
        _read_documents(spark, data_dir), ~in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    )
    return scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return mark_near_duplicates(_read_documents(spark, data_dir)).drop("row_key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and position assigned to each document piece."""
    return plan_sequences(_read_documents(spark, data_dir))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLD_OUT)
    )


def plan_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with production settings, returning checksums instead of token ids."""
    return pack_documents(
        docs,
        tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_CAPACITY,
        EOS_TOKEN_ID,
        keep_ids=False,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
