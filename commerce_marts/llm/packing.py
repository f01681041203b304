"""Pack documents into training sequences using best-fit decreasing vector bin packing.

Each document piece consumes three resources in a sequence: tokens, one document slot, and an
attention cost equal to its squared length. Pieces are hash-partitioned into shards of a few
thousand, so each shard reflects the corpus length distribution and can be packed independently.
In descending order of length, each piece is assigned to the sequence with the least weighted
remaining capacity among those that satisfy all three limits.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commerce_marts.llm.corpus import (
    materialize_with_row_number,
    iter_text_blocks,
    text_or_empty,
)
from commerce_marts.llm.token_ids import ID_BYTES, text_encoder
from commerce_marts.operators.skew import spread

BLOCK_BYTES = 1024**2
PIECES_PER_SHARD = 16_384

_PIECE_FIELDS = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
    "ids": pa.binary(),
}


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence resource limits, and the ``weights`` used to score remaining capacity.

    If unset, ``documents`` and ``attention`` default to the limits implied by ``tokens``. With the
    default weights, they only break ties between sequences with the same token count.
    """

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)

    def __post_init__(self):
        if min(self.limits) < 1 or min(self.weights) < 0:
            raise ValueError("Limits must be positive, and weights not negative.")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention capacity of an empty sequence."""
        documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in a sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: SequenceCapacity,
    eos_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize and split documents with :func:`split_into_pieces`, then apply :func:`pack_pieces`.

    A null or empty text produces only the EOS token, and a text is split only if it does not fit in
    one sequence. All rows are packed, including duplicates and rows with a null ID. Pieces of equal
    length are ordered by document ID and piece index. Other columns are ignored, and empty input
    produces empty output. If ``keep_ids`` is false, the packing plan is returned without token IDs.
    """
    pieces = split_into_pieces(docs, tokenizer_file, capacity.longest_piece, eos_id)
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity)


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_piece_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split it into one row per piece.

    Returns ``doc_id``, zero-based ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.
    ``ids`` holds token IDs as little-endian uint32. The tokenizer file is read only on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    max_piece_bytes = max_piece_tokens * ID_BYTES

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            encoded = text_encoder(tokenizer_json)(block["text"])
            rows = []
            for doc_id, text_ids in zip(block["doc_id"].to_pylist(), encoded):
                all_ids = text_ids + eos_bytes
                for piece_index, byte_offset in enumerate(
                    range(0, len(all_ids), max_piece_bytes)
                ):
                    ids = all_ids[byte_offset : byte_offset + max_piece_bytes]
                    piece_metadata = (
                        piece_index,
                        byte_offset // ID_BYTES,
                        len(ids) // ID_BYTES,
                    )
                    rows.append((doc_id, *piece_metadata, zlib.crc32(ids), ids))
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_PIECE_FIELDS))
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return spread(texts, "doc_id").mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: SequenceCapacity, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`split_into_pieces`.

    Pieces are contiguous within a sequence. They are sharded by a hash of their materialized row
    number, so even duplicate rows are distributed across all shards.
    """
    materialized = materialize_with_row_number(pieces, "pieces")
    num_shards = max(1, math.ceil(materialized.count() / shard_pieces))
    tiebreakers = [(key, "ascending") for key in ("doc_id", "piece", "ids_crc32")]

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), *tiebreakers])
        sequence_ids, offsets = pack_best_fit(table["length"].to_numpy(), capacity)
        return (
            table.drop_columns("shard")
            .append_column(
                "sequence_id", [sequence_ids * num_shards + table["shard"][0].as_py()]
            )
            .append_column("offset", [offsets])
        )

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    sharded = materialized.withColumn(
        "shard", F.pmod(F.xxhash64("row_number"), F.lit(num_shards))
    )
    return sharded.drop("row_number").groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return the sequence index and offset of each.

    A sequence's slack is the weighted sum of its remaining capacity fractions. A piece reduces
    slack by the same amount in any sequence, so the best fit is the feasible one with least slack.
    """
    limits = np.array(capacity.limits)
    weights = np.array(capacity.weights) / limits
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    slack = weights @ remaining
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece_index, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(remaining[0, : num_sequences + 1] >= length)
        feasible = candidates[
            (remaining[1, candidates] >= 1) & (remaining[2, candidates] >= demand[2])
        ]
        if not len(feasible):
            raise ValueError(
                f"A piece of {length} tokens does not fit an empty sequence."
            )
        best = feasible[slack[feasible].argmin()]
        sequence_ids[piece_index], offsets[piece_index] = (
            best,
            limits[0] - remaining[0, best],
        )
        remaining[:, best] -= demand
        slack[best] = weights @ remaining[:, best]
        num_sequences = max(num_sequences, best + 1)
    return sequence_ids, offsets
