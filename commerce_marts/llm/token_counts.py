"""Count tokens with a finite-state transducer, processing long texts as parallel chunks.

A chunk's entry state depends on the preceding text, so it is not known up front. Each chunk is
therefore summarized as a map from every candidate entry state to its exit state and token count.
These maps compose associatively, so a prefix scan gives the cumulative count after each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.llm.corpus import text_or_empty
from commerce_marts.llm.transducer import MergeTables, Transducer, compile_model
from commerce_marts.operators.skew import spread
from commerce_marts.session import materialize

CHUNK_CHARS = 32_768
LOOK_BACK_CHARS = 256
START_STATE = "start"

_TEXT_KEY_COLUMNS = ["doc_id", "text_digest", "n_bytes"]
_STATE_MAP_TYPE = "map<string, struct<state: string, tokens: bigint>>"


def count_tokens(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    look_back: int = LOOK_BACK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (SentencePiece) for each row.

    No BOS or EOS token is added, and their literal strings are treated as ordinary text. Null and
    empty texts have zero tokens. Every row is counted separately, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns an empty DataFrame. The model
    file is read only on the driver. Single-chunk texts need no shuffle, and neither
    ``chunk_chars`` nor ``look_back`` affects the counts.
    """
    tables = compile_model(model_path)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.col("n_bytes") > chunk_chars
    counts = _count_unchunked(spread(texts.filter(~is_long), "doc_id"), tables)

    long_texts = texts.filter(is_long).withColumn("text_digest", F.sha2("text", 256))
    cumulative_counts = scan_chunks(long_texts, tables, chunk_chars, look_back)
    totals = materialize(cumulative_counts.filter("is_last"), "token-totals")
    tokens_per_row = F.explode(
        F.array_repeat("tokens_so_far", F.col("copies").cast("int"))
    )
    resolved = totals.filter(F.col("tokens_so_far").isNotNull())
    counts = counts.unionByName(
        resolved.select("doc_id", "n_bytes", tokens_per_row.alias("n_tokens"))
    )

    unresolved = totals.filter(F.col("tokens_so_far").isNull())
    if not unresolved.isEmpty():
        fallback_texts = long_texts.join(unresolved, "text_digest", "left_semi")
        counts = counts.unionByName(_count_unchunked(fallback_texts, tables))
    return counts


def scan_chunks(
    texts: DataFrame, tables: MergeTables, chunk_chars: int, look_back: int
) -> DataFrame:
    """Compute ``tokens_so_far``, the cumulative token count at the end of each ``chunk``.

    Some piece must start within the first few of the ``look_back`` characters preceding a chunk, so
    restarting the transducer at each of those offsets yields the candidate entry states. The true
    state is missed only if a chain of merges spans the entire look-back. The count is then null.
    """
    chunks = _split_into_chunks(texts, chunk_chars, look_back).repartition(
        "text_digest", "doc_id", "chunk"
    )
    state_map = _make_state_map_udf(tables)("chunk", "before", "text")
    chunk_maps = chunks.select(
        *_TEXT_KEY_COLUMNS, "chunk", "is_last", state_map.alias("moves")
    )
    deduplicated = chunk_maps.groupBy(*_TEXT_KEY_COLUMNS, "chunk", "is_last").agg(
        F.first("moves").alias("moves"), F.count("*").alias("copies")
    )
    state_maps = materialize(deduplicated, "state-maps")

    chunk_window = Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("chunk")
    max_chunk_index = state_maps.agg(F.max("chunk")).first()[0] or 0
    for step in range(max_chunk_index.bit_length()):
        state_maps = state_maps.withColumn(
            "earlier", F.lag("moves", 2**step).over(chunk_window)
        )
        composed = _compose_state_maps(F.col("earlier"), F.col("moves"))
        state_maps = state_maps.withColumn("moves", F.coalesce(composed, "moves"))
    tokens = F.try_element_at("moves", F.lit(START_STATE))["tokens"]
    return state_maps.select(
        *_TEXT_KEY_COLUMNS, "chunk", "is_last", "copies", tokens.alias("tokens_so_far")
    )


def _compose_state_maps(first: Column, second: Column) -> Column:
    def compose_transition(_: Column, transition: Column) -> Column:
        next_transition = F.try_element_at(second, transition["state"])
        return next_transition.withField(
            "tokens", transition["tokens"] + next_transition["tokens"]
        )

    return F.transform_values(first, compose_transition)


def _count_unchunked(texts: DataFrame, tables: MergeTables) -> DataFrame:
    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = Transducer(tables)
        for batch in batches:
            batch_texts = (text.as_py() for text in batch)
            counts = [
                transducer.run(transducer.start(), " " + text)[1] if text else 0
                for text in batch_texts
            ]
            yield pa.array(counts, pa.int64())
        transducer.forget()

    return texts.select("doc_id", "n_bytes", token_count("text").alias("n_tokens"))


def _split_into_chunks(texts: DataFrame, chunk_chars: int, look_back: int) -> DataFrame:
    """Split texts into chunks in one regex pass, with each chunk's look-back in ``before``."""
    chunk_texts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    chunks = F.transform(
        "pieces",
        lambda text, index: F.struct(
            index.alias("chunk"),
            (index == F.size("pieces") - 1).alias("is_last"),
            F.right(F.get("pieces", index - 1), F.lit(look_back)).alias("before"),
            text.alias("text"),
        ),
    )
    split_texts = texts.select(
        *_TEXT_KEY_COLUMNS, F.explode(F.array(chunk_texts)).alias("pieces")
    )
    return split_texts.select(*_TEXT_KEY_COLUMNS, F.inline_outer(chunks))


def _make_state_map_udf(tables: MergeTables):
    arrow_type = pa.map_(
        pa.string(), pa.struct({"state": pa.string(), "tokens": pa.int64()})
    )

    def build_state_map(
        transducer: Transducer, chunk_index: int, context: str | None, text: str
    ) -> list[tuple]:
        if chunk_index == 0:
            entry_states = {START_STATE: transducer.start()}
            text = " " + text
        else:
            offsets = range(tables.longest_piece)
            states = [
                transducer.run(transducer.start(), context[offset:])[0]
                for offset in offsets
            ]
            entry_states = {transducer.name(state): state for state in states}
        results = {
            name: transducer.run(state, text) for name, state in entry_states.items()
        }
        return [
            (name, (transducer.name(state), tokens))
            for name, (state, tokens) in results.items()
        ]

    @F.arrow_udf(_STATE_MAP_TYPE)
    def state_map(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        transducer = Transducer(tables)
        for columns in batches:
            rows = zip(*(column.to_pylist() for column in columns))
            yield pa.array(
                [build_state_map(transducer, *row) for row in rows], arrow_type
            )
        transducer.forget()

    return state_map
