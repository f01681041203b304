"""Tests for transducer and prefix-scan token counts against the SentencePiece library."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from commerce_marts.llm import queries
from commerce_marts.llm.corpus import read_corpus_table, tokenizer_path
from commerce_marts.llm.token_counts import count_tokens, scan_chunks
from commerce_marts.llm.transducer import Transducer, compile_model, compile_ranks
from tests.comparing import sort_rows, rows_of
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Repeated runs whose tokenization depends on where the run starts, however far back that is.
REPETITIVE_TEXTS = [
    " " * 777 + "a",
    "a" * 1001,
    "x" + "-" * 500,
    "ab" * 400 + " ",
    "=" * 333 + "\n" * 50,
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_path(queries.TOKEN_COUNT_MODEL)


@pytest.fixture(scope="module")
def library_count(model_path):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module")
def tables(model_path):
    return compile_model(model_path)


def test_token_count_query_matches_sentencepiece(spark, corpus_dir, library_count):
    input_rows = rows_of(
        read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    counts = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text in input_rows
    ]
    actual = rows_of(queries.document_token_counts(spark, str(corpus_dir)))
    assert actual == [(*row, row[2] > 4096) for row in counts]


def test_transducer_matches_naive_bpe_on_small_vocabulary():
    ranks = {
        "a": 9,
        "b": 9,
        "c": 9,
        "aa": 0,
        "bc": 1,
        "ab": 2,
        "aaa": 3,
        "aaaa": 3,
        "abc": 4,
    }

    def count_bpe_tokens(symbols: list[str]) -> int:
        pairs = enumerate(map("".join, pairwise(symbols)))
        candidates = [(ranks[pair], pos) for pos, pair in pairs if pair in ranks]
        if not candidates:
            return len(symbols)
        pos = min(candidates)[1]
        return count_bpe_tokens(
            [*symbols[:pos], symbols[pos] + symbols[pos + 1], *symbols[pos + 2 :]]
        )

    transducer = Transducer(compile_ranks(ranks))
    for symbols in product("abc", repeat=8):
        assert transducer.run(transducer.start(), "".join(symbols))[
            1
        ] == count_bpe_tokens(list(symbols))
    with pytest.raises(ValueError, match="ranks before"):
        compile_ranks({"a": 9, "aa": 2, "aaa": 1})


def test_random_texts_match_sentencepiece_with_state_cache_eviction(
    tables, library_count
):
    rng = Random(5)
    pieces = [*tables.right_edges, "\n", "\U0001f9ff", *[" "] * 2000]
    transducer = Transducer(tables, max_transitions=5000)
    for _ in range(1500):
        text = "".join(rng.choices(pieces, k=8)).replace(
            "▁", rng.choice(["", " ", "▁"])
        )
        assert transducer.run(transducer.start(), " " + text)[1] == library_count(
            text
        ), text


def test_scan_returns_cumulative_count_for_each_chunk(spark, tables, library_count):
    texts = [*REPETITIVE_TEXTS, generate_text(2, 300), "\U0001f600日本語 " * 90]
    docs = documents(spark, texts).withColumns(
        {"text_digest": F.lit(""), "n_bytes": F.lit(0)}
    )
    scanned = scan_chunks(docs, tables, chunk_chars=100, look_back=64)
    assert rows_of(scanned, "doc_id", "chunk", "tokens_so_far") == [
        (doc_id, chunk, library_count(text[: start + 100]))
        for doc_id, text in enumerate(texts)
        for chunk, start in enumerate(range(0, len(text), 100))
    ]


def test_counts_are_exact_with_insufficient_look_back(spark, model_path, library_count):
    counts = count_tokens(
        documents(spark, REPETITIVE_TEXTS * 2), model_path, chunk_chars=50, look_back=2
    )
    assert rows_of(counts, "doc_id", "n_tokens") == list(
        enumerate(map(library_count, REPETITIVE_TEXTS * 2))
    )


def test_handles_edge_case_rows(spark, model_path, library_count):
    docs = make_edge_case_documents(spark)
    expected = [
        (row[0], len((row[1] or "").encode()), library_count(row[1]))
        for row in EDGE_CASE_ROWS
    ]
    assert rows_of(count_tokens(docs.union(docs), model_path)) == sort_rows(
        expected * 2
    )


def test_empty_input_returns_no_rows(spark, model_path):
    assert count_tokens(documents(spark, []), model_path).collect() == []
