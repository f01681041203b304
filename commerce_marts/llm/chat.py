"""Chat formatting: render turns as text segments with a loss mask, and validate the role order.

Conversations are processed in blocks of turn numbers and validated by a state machine. Each block
is summarized as a map from entry state to exit state. Only these small maps are collected in one
task, so the text of a very long conversation stays distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_BLOCK = 4096
REJECTED_STATE = "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are rendered, which roles count toward the loss, and the valid role order.

    A turn is rendered as ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``.
    ``transitions`` maps a state and a role to the next state; any unlisted transition leads to the
    absorbing ``rejected`` state. Within roles and texts, ``escape`` and every control string are
    encoded as ``escape``, a number and a semicolon.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str
    loss_roles: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    first_state: str = "opening"
    loss_on_turn_end: bool = False
    further_controls: tuple[str, ...] = ()
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        if len(self.escape) != 1 or self.escape in "0123456789;":
            raise ValueError(
                "The escape must be one character, and no digit or semicolon."
            )
        for control in self._reserved(in_role=True)[1:]:
            if not control or self.escape in control or control[0] in "0123456789;":
                raise ValueError(f"{control!r} could not be escaped reversibly.")

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        """Return ``text`` with every control string escaped."""
        for index, reserved in enumerate(self._reserved(in_role)):
            text = F.replace(text, F.lit(reserved), F.lit(f"{self.escape}{index};"))
        return text

    def unescaped(self, text: Column, in_role: bool = False) -> Column:
        """Return ``text`` with its control strings restored; the inverse of :meth:`escaped`."""
        for index, reserved in reversed(list(enumerate(self._reserved(in_role)))):
            text = F.replace(text, F.lit(f"{self.escape}{index};"), F.lit(reserved))
        return text

    def next_state(self, state: Column, role: Column) -> Column:
        """Return the state reached from ``state`` after a turn by ``role``."""
        case_expr = F.when(state == REJECTED_STATE, REJECTED_STATE)
        for source, targets_by_role in self.transitions.items():
            for allowed_role, target in targets_by_role.items():
                case_expr = case_expr.when(
                    (state == source) & (role == allowed_role), target
                )
        return case_expr.otherwise(REJECTED_STATE)

    def _reserved(self, in_role: bool) -> list[str]:
        controls = [self.escape, self.turn_start, self.turn_end, *self.further_controls]
        return [*controls, self.role_end] if in_role else controls


CHAT_ML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>",
    separator="\n",
    further_controls=("<|endoftext|>",),
    loss_roles=("assistant",),
    transitions={
        "opening": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
)


def build_chat_segments(
    turns: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as three segments each.

    Returns ``conv_id``, ``valid``, the sort keys ``block`` and ``position``, ``kind`` (header,
    content or footer), ``text``, ``loss`` and the state machine's ``state`` after the turn. A
    conversation is ``valid`` if it ends in a final state; invalid ones are still formatted.

    Null roles and texts are treated as empty strings, and texts are never truncated. Null turn
    numbers sort last, and ties are broken by role, then text. Duplicate rows are kept as separate
    turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input gives empty output.
    """
    blocks = _format_blocks(turns, template, turns_per_block)
    segments = F.posexplode("segments").alias("position", "segment")
    exploded = blocks.select("conv_id", "valid", "block", segments)
    return exploded.select("conv_id", "valid", "block", "position", "segment.*")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Format ``turns`` as one row per conversation, with ``valid``, ``text`` and ``segments``.

    Each row must fit in memory; use :func:`build_chat_segments` for conversations that do not. Only
    multi-block conversations are shuffled a second time.
    """
    blocks = _format_blocks(turns, template, turns_per_block)
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "segments")))
    multi_block_chats = (
        blocks.filter(~F.col("alone"))
        .groupBy("conv_id", "valid")
        .agg(F.flatten(sorted_blocks["segments"]).alias("segments"))
    )
    chats = (
        blocks.filter("alone")
        .select(*multi_block_chats.columns)
        .unionByName(multi_block_chats)
    )
    text = F.array_join("segments.text", "").alias("text")
    return chats.select("conv_id", "valid", text, "segments")


def parse_chat(text: Column, template: ChatTemplate = CHAT_ML) -> Column:
    """Parse a formatted conversation back into each turn's original ``role`` and ``text``."""

    def parse_turn(raw_turn: Column) -> Column:
        body = F.substring_index(raw_turn, template.turn_end, 1)
        role = F.substring_index(body, template.role_end, 1)
        content = F.substr(body, F.length(role) + len(template.role_end) + 1)
        return F.struct(
            template.unescaped(role, in_role=True).alias("role"),
            template.unescaped(content).alias("text"),
        )

    raw_turns = F.split(text, rf"\Q{template.turn_start}\E")
    return F.transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Compute counts and digests from :func:`format_chats` output, to reconcile it with its source.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = chats.select(
        "conv_id",
        "valid",
        parse_chat(F.col("text"), template).alias("turns"),
        template.unescaped(F.array_join(loss_texts, "")).alias("learned"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )


def _format_blocks(
    turns: DataFrame, template: ChatTemplate, turns_per_block: int
) -> DataFrame:
    last_block = F.lit(2**63 - 1)
    block = F.coalesce(
        F.expr(f"CAST(turn AS BIGINT) DIV {turns_per_block}"), last_block
    )
    # A struct join key is null-safe: structs compare equal even when their fields are null.
    keyed_turns = turns.select(
        F.struct("conv_id", block.alias("block")).alias("place"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    blocks = _collect_block_turns(keyed_turns, "turn", "role", "text").join(
        _compute_entry_states(keyed_turns, template), "place"
    )
    states = _scan_states(
        F.col("turns.role"),
        F.col("entry"),
        lambda state, role: template.next_state(state, role),
    )
    segments = F.zip_with(
        "turns",
        F.slice(states, 2, F.size("turns")),
        lambda turn, state: _build_turn_segments(turn, state, template),
    )
    return blocks.select(
        "place.*", "valid", "alone", F.flatten(segments).alias("segments")
    )


def _collect_block_turns(keyed_turns: DataFrame, *fields: str) -> DataFrame:
    turns = F.sort_array(F.collect_list(F.struct(*fields)))
    return keyed_turns.groupBy("place").agg(turns.alias("turns"))


def _compute_entry_states(keyed_turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each block's entry state from the roles alone, without reading the text."""
    states = F.array(*map(F.lit, template.transitions))
    exit_states = F.transform(
        states,
        lambda entry_state: F.aggregate(
            "turns.role",
            entry_state,
            lambda state, role: template.next_state(state, role),
        ),
    )
    summary = F.struct("place", exit_states.alias("exits"))
    summaries = _collect_block_turns(keyed_turns, "turn", "role").select(
        "place.conv_id", summary.alias("summary")
    )
    chats = summaries.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("summary")).alias("all")
    )

    def get_exit_state(state: Column, exit_states: Column) -> Column:
        exit_state = F.try_element_at(F.map_from_arrays(states, exit_states), state)
        return F.coalesce(exit_state, F.lit(REJECTED_STATE))

    scanned = chats.withColumn(
        "path",
        _scan_states(F.col("all.exits"), F.lit(template.first_state), get_exit_state),
    )
    entries = F.transform(
        "all.place",
        lambda block_key, index: F.struct(
            block_key.alias("place"), F.get("path", index).alias("entry")
        ),
    )
    return scanned.select(
        F.element_at("path", -1).isin(*template.final_states).alias("valid"),
        (F.size("all") == 1).alias("alone"),
        entries.alias("entries"),
    ).select("valid", "alone", F.inline_outer("entries"))


def _scan_states(inputs: Column, initial_state: Column, transition) -> Column:
    """Fold ``transition`` over ``inputs`` and return every state, including the initial one."""
    return F.aggregate(
        inputs,
        F.array(initial_state),
        lambda acc, x: F.array_append(acc, transition(F.element_at(acc, -1), x)),
    )


def _build_turn_segments(turn: Column, state: Column, template: ChatTemplate) -> Column:
    is_loss_role = turn["role"].isin(*template.loss_roles)
    role = template.escaped(turn["role"], in_role=True)
    parts = {
        "header": (
            F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)),
            False,
        ),
        "content": (template.escaped(turn["text"]), True),
        "footer": (
            F.lit(template.turn_end + template.separator),
            template.loss_on_turn_end,
        ),
    }
    return F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                text.alias("text"),
                (is_loss_role & F.lit(is_loss_eligible)).alias("loss"),
                state.alias("state"),
            )
            for kind, (text, is_loss_eligible) in parts.items()
        )
    )
