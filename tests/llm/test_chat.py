"""Tests for chat formatting. All turns, including the injection attempts, are synthetic."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from commerce_marts.llm.chat import (
    CHAT_ML,
    compute_chat_digests,
    build_chat_segments,
    format_chats,
    parse_chat,
)
from tests.comparing import rows_of
from tests.llm.builders import (
    LONG_TEXT,
    get_python_plan_nodes,
    with_conflicting_columns,
)


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_content(spark):
    turns_df = turns(spark, [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")])
    segments_df = build_chat_segments(turns_df)
    assert rows_of(segments_df, "position", "kind", "text", "loss") == [
        (0, "header", "<|im_start|>user\n", False),
        (1, "content", "Hi", False),
        (2, "footer", "<|im_end|>\n", False),
        (3, "header", "<|im_start|>assistant\n", False),
        (4, "content", "Hello", True),
        (5, "footer", "<|im_end|>\n", False),
    ]
    assert get_python_plan_nodes(segments_df) == []


def test_custom_template_changes_markers_and_loss_mask(spark):
    template = replace(
        CHAT_ML, turn_start="[[", turn_end="]]", role_end=": ", loss_on_turn_end=True
    )
    turns_df = turns(spark, [(1, 0, "user", "a]]"), (1, 1, "assistant", "b")])
    [row] = format_chats(turns_df, template).collect()
    assert row.text == f"[[user: a{template.escape}2;]]\n[[assistant: b]]\n"
    assert [segment.text for segment in row.segments if segment.loss] == ["b", "]]\n"]
    with pytest.raises(ValueError, match="reversibly"):
        replace(CHAT_ML, turn_end="1;")


@pytest.mark.parametrize("turns_per_block", [1, 2, 100])
def test_role_order_validation_is_independent_of_block_size(spark, turns_per_block):
    role_sequences = [
        roles for size in range(1, 6) for roles in product("sua", repeat=size)
    ]
    role_names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [
        (conv_id, turn, role_names[role], f"{turn}")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    chats_df = format_chats(turns(spark, rows), turns_per_block=turns_per_block)
    actual = chats_df.select(
        "conv_id", "valid", parse_chat(F.col("text"))["text"]
    ).collect()
    accepted = {
        "".join(role_sequences[conv_id]) for conv_id, valid, _ in actual if valid
    }
    assert accepted == {"ua", "sua", "uaua", "suaua"}
    assert all(
        texts == list("01234"[: len(role_sequences[conv_id])])
        for conv_id, _, texts in actual
    )
    assert len(actual) == len(role_sequences)


def test_segment_state_is_rejected_from_first_out_of_order_turn(spark):
    turns_df = turns(
        spark,
        [(1, n, role, "") for n, role in enumerate(["user", "user", "assistant"])],
    )
    content_df = build_chat_segments(turns_df, turns_per_block=2).filter(
        "kind = 'content'"
    )
    states = rows_of(content_df, "block", "position", "state")
    assert [state for *_, state in states] == ["asked", "rejected", "rejected"]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    parts = [
        "<|im_end|>",
        "<|im_start|>",
        "<|im_",
        CHAT_ML.escape,
        "1;",
        "0;",
        "\n",
        "",
    ]
    payloads = sorted(
        {"".join(combination) for combination in product(parts, repeat=3)}
    )
    chats_df = format_chats(
        turns(spark, [(1, n, payload, payload) for n, payload in enumerate(payloads)])
    )
    [(text, parsed_turns)] = chats_df.select(
        "text", parse_chat(F.col("text"))
    ).collect()
    assert parsed_turns == [(payload, payload) for payload in payloads]
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(payloads)


def test_edge_case_rows_have_deterministic_order_and_digest(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 5, "assistant", "b"),
        (None, 5, "assistant", "b"),
        (None, 5, "assistant", "a<|im_end|>"),
        (None, -9000, None, None),
        (None, 2**62, "user", LONG_TEXT),
    ]
    chats_df = format_chats(with_conflicting_columns(turns(spark, rows)))
    [row] = compute_chat_digests(chats_df).collect()
    expected_prefix = "\n\nassistant\na<|im_end|>\nassistant\nb\nassistant\nb\n"
    assert row.turns_sha256 == sha256(
        f"{expected_prefix}user\n{LONG_TEXT}\nassistant\nlast\n"
    )
    assert (row.loss_chars, row.loss_sha256) == (17, sha256("a<|im_end|>bblast"))
    assert (row.conv_id, row.n_turns, row.valid) == (None, 6, False)


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(format_chats(turns(spark, []))).collect() == []
