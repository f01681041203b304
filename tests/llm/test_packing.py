"""Tests for token ids against the tokenizers library, and for sequence packing limits."""

from __future__ import annotations

import math
import struct
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from commerce_marts.llm import packing, queries, token_ids
from commerce_marts.llm.corpus import read_corpus_table, tokenizer_path
from commerce_marts.llm.packing import SequenceCapacity
from commerce_marts.llm.token_ids import text_encoder
from tests.comparing import sort_rows, rows_of
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path(queries.PACKING_TOKENIZER)


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def compute_reference_pieces(
    input_rows: list[tuple], tokenizer_file: str
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text, *_ in input_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_ids),
                    zlib.crc32(token_ids_to_bytes(piece_ids)),
                )
            )
    return sort_rows(pieces)


def get_contiguous_piece_lengths(placements: list[tuple]) -> list[list[int]]:
    """Return piece lengths per sequence, asserting sorted (sequence, offset, length) rows are contiguous."""
    sequences = defaultdict(list)
    for sequence, offset, length in placements:
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    return list(sequences.values())


def test_packing_query_matches_reference_ids_with_minimal_padding(
    spark, corpus_dir, tokenizer_file
):
    input_rows = rows_of(
        read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    packed = queries.packed_pieces(spark, str(corpus_dir))
    assert rows_of(packed, *PIECE_COLUMNS) == compute_reference_pieces(
        input_rows, tokenizer_file
    )
    sequence_lengths = list(
        map(
            sum,
            get_contiguous_piece_lengths(
                rows_of(packed, "sequence_id", "offset", "length")
            ),
        )
    )
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 2048)


@pytest.mark.parametrize("file_name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [token_ids.REMEMBERED_BYTES, 2000])
def test_cached_word_encoding_matches_full_text_encoding(
    monkeypatch, file_name, memory
):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", memory)
    tokenizer_json = Path(tokenizer_path(file_name)).read_text(encoding="utf-8")
    encode = text_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = Random(2)
    parts = [*map(chr, range(256)), *"İΣǅ語̸́ 　", *["word", " ", "'s", "'LL"] * 30]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "é", "J̌"] * 5
    texts = pa.array(
        "".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(3000)
    )
    for start in range(0, len(texts), 50):
        batch = texts[start : start + 50]
        for text, ids in zip(batch.to_pylist(), encode(batch), strict=True):
            assert ids == token_ids_to_bytes(
                tokenizer.encode(text, add_special_tokens=False).ids
            ), text
    assert encode(pa.array(["", ""])) == [b"", b""]


def test_best_fit_respects_all_limits_and_minimizes_remaining_capacity():
    capacity = SequenceCapacity(
        100, documents=4, attention=4000, weights=(1.0, 0.37, 0.61)
    )
    lengths = np.sort(
        np.random.default_rng(3).integers(1, capacity.longest_piece + 1, 300)
    )[::-1]

    def remaining_capacity(pieces: list[int]) -> float:
        remaining = (
            1
            - np.array([sum(pieces), len(pieces), np.square(pieces).sum()])
            / capacity.limits
        )
        return remaining @ capacity.weights if remaining.min() >= 0 else math.inf

    sequences = defaultdict(list)
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_best_fit(lengths, capacity)
    ):
        min_remaining = min(
            remaining_capacity([*pieces, length])
            for pieces in [[], *sequences.values()]
        )
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
        assert remaining_capacity(sequences[sequence_id]) == pytest.approx(
            min_remaining
        )
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack_best_fit(np.array([64]), capacity)


def test_sequences_are_unique_across_shards_and_contain_piece_ids(
    spark, tokenizer_file
):
    docs = documents(spark, [generate_text(seed, seed % 30) for seed in range(200)])
    pieces = packing.split_into_pieces(docs, tokenizer_file, 64, 0).cache()
    packed = packing.pack_pieces(
        pieces, SequenceCapacity(64, documents=3), shard_pieces=40
    )
    sequences = get_contiguous_piece_lengths(
        rows_of(packed, "sequence_id", "offset", "length")
    )
    assert max(map(sum, sequences)) == 64 and max(map(len, sequences)) == 3
    ids_by_sequence = dict(
        rows_of(packing.assemble_sequences(packed), "sequence_id", "ids")
    )
    for sequence, offset, piece_ids in rows_of(packed, "sequence_id", "offset", "ids"):
        assert ids_by_sequence[sequence][4 * offset :].startswith(piece_ids)
    pieces.unpersist()


def test_duplicate_rows_are_spread_across_shards(spark, tokenizer_file):
    pieces = packing.split_into_pieces(
        documents(spark, [(None, "")] * 200), tokenizer_file, 64, 0
    )
    packed = packing.pack_pieces(pieces, SequenceCapacity(1000), shard_pieces=40)
    assert (
        len(
            get_contiguous_piece_lengths(
                rows_of(packed, "sequence_id", "offset", "length")
            )
        )
        == 5
    )


def test_handles_edge_case_rows(spark, tokenizer_file):
    packed = queries.plan_sequences(make_edge_case_documents(spark))
    assert rows_of(packed, *PIECE_COLUMNS) == compute_reference_pieces(
        EDGE_CASE_ROWS, tokenizer_file
    )
    assert get_contiguous_piece_lengths(
        rows_of(packed, "sequence_id", "offset", "length")
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.plan_sequences(documents(spark, [])).collect() == []
