"""Train a hierarchical Pitman-Yor bigram language model on a corpus and score its documents.

The model retains every training bigram, partitioned across a grid of tiles that scales with the
corpus, and is never broadcast or collected. Texts are tokenized once. Each Gibbs sweep resamples
the seating of all tiles in parallel and then aggregates table counts by word and by context, so
only those aggregates are shuffled. Counts are pre-aggregated within each text block before any
shuffle, so frequent words do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.llm.bigram_tiles import (
    MESSAGE_FORMAT,
    TileGrid,
    RootTotals,
    sum_scores,
)
from commerce_marts.llm.corpus import (
    BATCH_BYTES_SETTING,
    release_shuffle_files,
    iter_text_blocks,
    text_or_empty,
)
from commerce_marts.llm.pitman_yor import PitmanYorModel
from commerce_marts.session import cached, new_scratch_path, session_settings

# Bytes of text per block, and per tile on average. This bounds the memory used by each task.
BLOCK_BYTES = 12 * 1024**2

# Each message row is several megabytes, so avoid reading or caching thousands of rows per batch.
_LARGE_ROW_CONF = {
    "spark.sql.parquet.enableVectorizedReader": "false",
    "spark.sql.inMemoryColumnarStorage.batchSize": "16",
    # Blocks never span Arrow batches, so smaller batches would reduce pre-aggregation.
    BATCH_BYTES_SETTING: str(64 * 1024**2),
}
_TOTALS_SCHEMA = MESSAGE_FORMAT.schema + "".join(
    f", {name} long" for name in RootTotals._fields
)
_SCORES_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, "
    "unigram_score double, score double"
)


def score_texts(
    docs: DataFrame,
    is_training: Column,
    model: PitmanYorModel = PitmanYorModel(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Texts are split on ASCII whitespace with A-Z lowercased, and an end-of-text token is appended.
    Tokens are identified by 64-bit hashes. Returns ``doc_id``, ``is_training``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``unigram_score`` (baseline log10
    probability with add-one smoothing), ``score`` (the model's log10 probability) and ``perplexity``.

    Null and empty texts contain only the end-of-text token, and texts are never truncated. Every row
    is counted and scored separately, including duplicates and rows with a null id. With no training
    rows, every token is out of vocabulary and scores 0. Other columns are ignored, and empty input
    gives empty output. Results are deterministic for the same settings, regardless of partitioning.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_training.eqNullSafe(True).alias("is_training"),
        text_or_empty().alias("text"),
    )
    corpus_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    grid = TileGrid(math.ceil(math.sqrt(corpus_bytes / block_bytes)), model)
    with session_settings(spark, _LARGE_ROW_CONF):
        bigram_counts = _count_bigrams(texts, grid, block_bytes)
        release_shuffle_files(spark)
        root_totals, tile_totals = _run_chain(bigram_counts, grid)
        release_shuffle_files(spark)
        scores = _score(bigram_counts, grid, root_totals, tile_totals)
    return scores.withColumns(
        {
            "train_tokens": F.lit(root_totals[0].train_tokens).cast("long"),
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
        }
    )


def _count_bigrams(texts: DataFrame, grid: TileGrid, block_bytes: int) -> DataFrame:
    """Partition the bigrams of all texts by tile and materialize the inputs for later stages."""

    def partition_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Hash the content into the block id so that a block never receives another's responses.
        hasher = xxhash.xxh3_64(seed=TaskContext.get().partitionId())
        for block in iter_text_blocks(batches, block_bytes):
            hasher.update(block["content"].to_numpy())
            block_id = -1 - (hasher.intdigest() >> 1)
            yield from grid.deal(block.drop_columns("content"), block_id).to_batches()

    messages = texts.withColumn("content", F.xxhash64("*")).mapInArrow(
        partition_bigrams, MESSAGE_FORMAT.schema
    )
    tiles = messages.groupBy("receiver").applyInArrow(
        lambda group: grid.gather(group), MESSAGE_FORMAT.schema
    )
    return _materialize_large_rows(tiles, "kind")


def _run_chain(
    bigram_counts: DataFrame, grid: TileGrid
) -> tuple[list[RootTotals], list[DataFrame]]:
    """Run the Gibbs sampler; return root and tile totals for the initial state and each sweep."""
    tile_counts = _filter_by_kind(bigram_counts, "dishes").repartition("receiver")
    reports = _filter_by_kind(bigram_counts, "report").repartition("receiver")
    with cached(tile_counts), cached(reports):
        grouped_reports = reports.groupBy("receiver")
        tile_totals = [
            _materialize_large_rows(
                grouped_reports.applyInArrow(
                    lambda group: grid.total((), group, group), _TOTALS_SCHEMA
                )
            )
        ]
        root_totals = [_collect_root_totals(tile_totals[-1])]
        for _ in range(grid.model.burn_in + grid.model.samples):
            table_counts = _exchange_messages(
                tile_counts,
                tile_totals[-1],
                grid.reseat,
                tuple(root_totals),
                MESSAGE_FORMAT.schema,
            )
            tile_totals.append(
                _materialize_large_rows(
                    _exchange_messages(
                        reports,
                        table_counts,
                        grid.total,
                        tuple(root_totals),
                        _TOTALS_SCHEMA,
                    )
                )
            )
            root_totals.append(_collect_root_totals(tile_totals[-1]))
    return root_totals, tile_totals


def _score(
    bigram_counts: DataFrame,
    grid: TileGrid,
    root_totals: list[RootTotals],
    tile_totals: list[DataFrame],
) -> DataFrame:
    sampled_totals = reduce(DataFrame.union, tile_totals[grid.model.burn_in :])
    tiles = _filter_by_kind(bigram_counts, "dishes", "route")
    responses = _exchange_messages(
        tiles, sampled_totals, grid.answer, tuple(root_totals), MESSAGE_FORMAT.schema
    )
    return _materialize_large_rows(
        _exchange_messages(
            _filter_by_kind(bigram_counts, "layout"),
            responses,
            sum_scores,
            root_totals[0],
            _SCORES_SCHEMA,
        )
    )


def _exchange_messages(
    local_state: DataFrame, incoming: DataFrame, handler, shared_state, schema: str
) -> DataFrame:
    """Cogroup by receiver and call ``handler`` with shared state, local state and incoming messages."""
    cogrouped = local_state.groupBy("receiver").cogroup(incoming.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda state, messages: handler(shared_state, state, messages), schema
    )


def _filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(F.col("kind").isin(*kinds))


def _collect_root_totals(totals: DataFrame) -> RootTotals:
    sums = totals.agg(*map(F.sum, RootTotals._fields)).first()
    return RootTotals(*(value or 0 for value in sums))


def _materialize_large_rows(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Like ``materialize``, but write small Parquet row groups and check their size after each row."""
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "bigrams")
    options = {
        "parquet.block.size": 16 * 1024**2,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": "false",
        "compression": "zstd",
    }
    df.write.options(**options).partitionBy(*partition_keys).parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)
