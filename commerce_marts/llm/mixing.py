"""Sample sources to match target mixture weights, in blocks with a fixed word count.

Each source is hash-partitioned into shards of a few thousand documents, so a large source becomes
many small groups. A shard's documents, in seeded random order, form a circular sequence of words
(a ring). The Sainte-Lague method allocates the blocks of the mix to sources, then each source's
blocks to its shards. Each shard contributes its quota of consecutive blocks from a seeded starting
block, wrapping around if the quota exceeds the ring size. Documents are therefore repeated evenly,
and at most two per shard cross the boundaries of the sampled range.

Unpartitioned windows process only one or a few rows per source, never document rows. Within a ring,
the repeat count changes at only a few points (``steps``). These are computed from document sizes
and looked up while scanning the texts, so whole documents can be mixed without sorting them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from commerce_marts.llm.apportionment import (
    allocate_capped_shares,
    allocate_sainte_lague,
)
from commerce_marts.llm.corpus import WHITE_SPACE, text_or_empty
from commerce_marts.operators.skew import LookupTable
from commerce_marts.session import materialize

WORD_PATTERN = f"[^{WHITE_SPACE}]+"
# Bounds the per-source cost of quota allocation and the number of change points. Beyond this limit,
# shards get larger instead.
MAX_SHARDS_PER_SOURCE = 8192
# The block size is reduced until the smallest target has this many blocks, to limit rounding error.
MIN_BLOCKS_PER_SOURCE = 1000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling parameters for a data mixture.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The total word budget is ``volume``
    times the corpus word count, with each source capped at ``max_repeats`` times its own word
    count. ``block_words`` is the maximum block size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 1
    seed: int = 0
    block_words: int = 2048
    shard_documents: int = 2048

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_repeats < 1:
            raise ValueError(
                "A recipe needs weights, nothing negative, and at least one repeat."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sampling plan, with one row per input row.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``spans``.
    ``size`` is the number of words delimited by ASCII whitespace, for any text length. ``spans``
    lists the ``start`` and ``length`` of each sampled word range; ``taken`` is their total length.

    Null and empty texts have zero words and are never sampled. A null source is treated as a
    separate source. Duplicates and rows with a null ID are treated like any other document. Ties in
    quota allocation go to the source or shard that sorts first. Other columns are ignored, and
    empty input produces empty output. The result is deterministic.
    """
    doc_sizes = materialize(docs.select(*_size_and_source_columns()), "sizes")
    sharded_sizes = _assign_shards(
        doc_sizes, _compute_source_quotas(doc_sizes, config), config
    )
    plan = _with_sampled_spans(sharded_sizes, sharded_sizes, config)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, cut_texts: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`plan_mix`, with all columns unchanged.

    Each row is emitted ``taken / size`` times, rounded to the nearest integer, so each shard meets
    its quota to within the size of its longest document. Repeated rows keep their ``doc_id``.

    With ``cut_texts``, quotas are met exactly by emitting one row per span. If a span covers part
    of a document, ``text`` is sliced to that span and ``n_chars``, if present, is recomputed.
    """
    doc_sizes = materialize(docs.select(*_size_and_source_columns()), "sizes")
    source_quotas = _compute_source_quotas(doc_sizes, config)
    sharded_sizes = _assign_shards(doc_sizes, source_quotas, config)
    sharded_docs = _assign_shards(
        docs.select(*_size_and_source_columns(), F.struct("*").alias("row")),
        source_quotas,
        config,
    )
    if not cut_texts:
        return _replicate_rows(
            sharded_docs, _with_sampled_spans(sharded_sizes, sharded_sizes, config)
        )
    spans = _with_sampled_spans(sharded_docs, sharded_sizes, config).select(
        "row", "size", F.inline("spans")
    )
    words = F.regexp_extract_all(
        "row.text", F.lit(f"{WORD_PATTERN}[{WHITE_SPACE}]*"), 0
    )
    span_text = F.array_join(F.slice(words, F.col("start") + 1, F.col("length")), "")
    sliced_row = F.col("row").withField("text", span_text)
    if "n_chars" in docs.columns:
        sliced_row = sliced_row.withField(
            "n_chars", F.length(span_text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("length") == F.col("size"), F.col("row")).otherwise(
        sliced_row
    )
    return spans.select(F.inline(F.array(output_row)))


def _size_and_source_columns() -> list[Column]:
    """Return the document ID, source, word count and text hash columns used for planning.

    ``source_key`` is a non-null join key that sorts like ``source`` with nulls last.
    """
    return [
        F.col("doc_id"),
        F.col("source"),
        F.coalesce(F.concat(F.lit("+"), "source"), F.lit("null")).alias("source_key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _with_sampled_spans(
    df: DataFrame, sharded_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``spans`` and ``taken`` to ``df``, using quotas from the stored ``sharded_sizes``."""
    with_quotas = LookupTable.stored(
        _compute_shard_quotas(sharded_sizes), "shard", "quotas"
    ).join(df, "left")
    shard_window = Window.partitionBy("shard").orderBy("draw", "doc_id", "text_hash")
    cumulative_words = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ring_words = F.col("ring_words")
    block_words = F.col("block_words")
    first_block = F.pmod(
        F.xxhash64(F.lit(config.seed), "shard"), F.ceil(ring_words / block_words)
    )
    sampled_words = F.least(
        F.col("blocks") * block_words, ring_words * config.max_repeats
    )
    with_offsets = with_quotas.withColumns(
        {
            "offset": cumulative_words - F.col("size"),
            "chosen_from": first_block * block_words,
            "chosen_to": first_block * block_words + sampled_words,
        }
    )

    def compute_overlap(epoch: Column) -> Column:
        doc_start = F.col("offset") + epoch * ring_words
        start = F.greatest(F.col("chosen_from") - doc_start, F.lit(0))
        stop = F.least(F.coalesce(F.col("chosen_to") - doc_start, F.lit(0)), "size")
        return F.struct(start.alias("start"), (stop - start).alias("length"))

    overlaps = F.transform(
        F.sequence(F.lit(0), F.lit(config.max_repeats)), compute_overlap
    )
    spans = F.filter(overlaps, lambda span: span["length"] > 0)
    total_length = F.aggregate(
        "spans.length", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return with_offsets.withColumn("spans", spans).withColumn("taken", total_length)


def _replicate_rows(sharded_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by the repeat count of the last change point at or before it in its shard.

    Duplicate rows share the same ``draw`` sort key. They are shuffled and numbered only when a
    change point falls within their group.
    """
    shard_window = Window.partitionBy("shard").orderBy("offset")
    tie_window = Window.partitionBy("shard", "draw")
    repeats = F.round(F.try_divide("taken", "size")).cast("int")
    with_repeats = plan.filter("size > 0").withColumns(
        {
            "copy": F.row_number().over(tie_window.orderBy("offset")),
            "repeats": repeats,
            "is_step": ~F.lag(repeats).over(shard_window).eqNullSafe(repeats),
        }
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("draw", "copy", "repeats")))
    steps = (
        with_repeats.filter("is_step").groupBy("shard").agg(sorted_steps.alias("steps"))
    )
    observation = Observation()
    steps = steps.observe(
        observation, F.count_if(F.array_max("steps.copy") > 1).alias("among_ties")
    )
    steps = LookupTable.stored(steps, "shard", "steps")

    non_empty_docs = sharded_docs.filter(F.col("row.text").rlike(WORD_PATTERN))
    with_steps = steps.join(non_empty_docs, "inner").withColumn("copy", F.lit(1))
    if observation.get["among_ties"]:
        steps_within_ties = F.filter("steps", lambda step: step["copy"] > 1)
        needs_tiebreak = F.array_contains(steps_within_ties["draw"], F.col("draw"))
        copy_number = F.row_number().over(
            tie_window.orderBy("doc_id", "text_hash", F.to_json("row"))
        )
        with_steps = with_steps.filter(~needs_tiebreak).union(
            with_steps.filter(needs_tiebreak).withColumn("copy", copy_number)
        )
    sort_key = F.struct("draw", "copy")
    preceding_steps = F.filter(
        "steps", lambda step: step.dropFields("repeats") <= sort_key
    )
    return with_steps.select(
        F.inline(F.array_repeat("row", F.element_at(preceding_steps, -1)["repeats"]))
    )


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(0.0))
    rank = F.row_number().over(Window.orderBy("source_key")) - 1
    return F.get(
        F.lit([float(weight) for weight in config.weights]), rank % len(config.weights)
    )


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> LookupTable:
    """Compute each source's word count, target, shard count, block size and block quota."""
    num_shards = F.least(
        F.ceil(F.count("*") / config.shard_documents), F.lit(MAX_SHARDS_PER_SOURCE)
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), num_shards.alias("shards")
    )
    global_window = Window.partitionBy()
    budget = F.sum("source_size").over(global_window) * float(config.volume)
    weighted_sources = sources.withColumns(
        {"weight": _source_weight(config), "budget": budget}
    )
    cap = F.col("source_size") * config.max_repeats
    targets = allocate_capped_shares(
        weighted_sources, F.col("budget"), F.col("weight"), cap
    )

    min_target = F.min(F.when(F.col("target") > 0, F.col("target"))).over(global_window)
    max_block_words = F.greatest(F.floor(min_target / MIN_BLOCKS_PER_SOURCE), F.lit(1))
    targets = targets.withColumn(
        "block_words", F.least(max_block_words, F.lit(config.block_words))
    )
    total_blocks = F.round(
        F.sum("target").over(global_window) / F.col("block_words")
    ).cast("long")
    eligible_sources = targets.filter("target > 0").select(
        "source_key", F.col("target").alias("votes"), total_blocks.alias("house")
    )
    allocations = allocate_sainte_lague(eligible_sources, [], F.col("source_key"))
    quotas = targets.join(allocations, "source_key", "left").select(
        "source_key",
        "source_size",
        "target",
        "shards",
        "block_words",
        F.coalesce("seats", F.lit(0)).alias("source_blocks"),
    )
    return LookupTable.stored(quotas, "source_key", "source-quotas")


def _assign_shards(
    df: DataFrame, source_quotas: LookupTable, config: MixConfig
) -> DataFrame:
    """Join the source quotas and add ``shard`` and ``draw``, the sort key within the shard."""
    shard_hash, order_hash = (
        F.xxhash64(F.lit(salt), F.lit(config.seed), "doc_id", "text_hash")
        for salt in ("shard", "order")
    )
    shard = F.concat_ws("/", F.pmod(shard_hash, "shards").cast("string"), "source_key")
    return source_quotas.join(df, "inner").withColumns(
        {"shard": shard, "draw": order_hash}
    )


def _compute_shard_quotas(sharded_sizes: DataFrame) -> DataFrame:
    """Compute the word count and block quota of each shard with at least one word."""
    shard_totals = sharded_sizes.groupBy(
        "source_key", "shard", F.col("source_blocks").alias("house")
    ).agg(F.sum("size").alias("votes"))
    allocations = allocate_sainte_lague(
        shard_totals.filter("votes > 0"), ["source_key"], F.col("shard")
    )
    return allocations.select(
        "shard", F.col("votes").alias("ring_words"), F.col("seats").alias("blocks")
    )
