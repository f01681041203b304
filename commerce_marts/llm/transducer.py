"""Compile a SentencePiece BPE vocabulary into a deterministic transducer that counts tokens.

A sequence of pieces is the BPE encoding of its text if and only if no merge would cross the
boundary between two adjacent pieces (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024). A state therefore only needs the last piece of the input so far and the
partial matches that could still be completed. Each transition outputs the change in token count,
which is zero or negative when its character merges earlier pieces into one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import sentencepiece
import xxhash

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# States are built lazily. The state cache is cleared once it holds this many transitions.
MAX_TRANSITIONS = 1_000_000


@dataclass(frozen=True)
class MergeTables:
    """Vocabulary lookup tables for the transducer. Piece sets are bitmasks in sorted piece order."""

    longest_piece: int
    # Prefix -> (index of the first piece with it, number of pieces with it, whether it is a piece).
    prefixes: dict[str, tuple[int, int, bool]]
    # Piece -> its successive rightmost symbols, each with the rank of the merge that consumes it.
    right_edges: dict[str, list[tuple[str, float]]]
    # (symbol, next character) -> each merge's rank and the mask of following pieces it rules out.
    crossings: dict[tuple[str, str], list[tuple[float, int]]]


def compile_model(model_path: str) -> MergeTables:
    """Compile a BPE model that uses byte fallback and no normalization except escaping spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ranks = {
        model.id_to_piece(piece_id): -model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    tables = compile_ranks(ranks)
    probe_text = "  \N{LATIN SMALL LIGATURE FFI}\t\U0010fffd\U0010fffd " + "".join(
        list(ranks)[::50]
    )
    transducer = Transducer(tables)
    if transducer.run(transducer.start(), " " + probe_text)[1] != len(
        model.encode(probe_text)
    ):
        raise ValueError(f"{model_path} is not a plain BPE model with byte fallback.")
    return tables


def compile_ranks(ranks: dict[str, float]) -> MergeTables:
    """Build merge tables from piece ranks. The lowest-rank pair merges first, leftmost on ties."""
    right_edges = {}
    left_edges = {}
    merges = defaultdict(list)
    for piece in sorted(ranks):
        symbols, left_ranks, right_ranks, rank = list(piece), {}, {}, -math.inf
        if not all(symbol in ranks for symbol in symbols):
            raise ValueError(f"A character of {piece!r} is not a piece.")
        while len(symbols) > 1:
            pair_ranks = [
                ranks.get(left + right, math.inf) for left, right in pairwise(symbols)
            ]
            if min(pair_ranks) < rank:
                raise ValueError(f"{piece!r} ranks before one of its parts.")
            rank = min(pair_ranks)
            if rank == math.inf:
                break
            left_ranks[symbols[0]] = right_ranks[symbols[-1]] = rank
            if len(symbols) == 2:
                merges[symbols[1]].append((rank, symbols[0]))
            pos = pair_ranks.index(rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            left_edges[piece] = {**left_ranks, piece: math.inf}
            right_edges[piece] = [*right_ranks.items(), (piece, math.inf)]

    prefixes = {}
    pieces_by_left_symbol = defaultdict(list)
    for piece_index, piece in enumerate(left_edges):
        for length in range(1, len(piece) + 1):
            first_index, count, is_piece = prefixes.get(
                piece[:length], (piece_index, 0, length == len(piece))
            )
            prefixes[piece[:length]] = first_index, count + 1, is_piece
        for symbol, consumed_rank in left_edges[piece].items():
            pieces_by_left_symbol[symbol].append(
                (consumed_rank, piece_index - prefixes[piece[0]][0])
            )

    crossings = defaultdict(list)
    for right, left_merges in merges.items():
        pending = sorted(pieces_by_left_symbol[right])
        blocked_mask = 0
        for rank, left in sorted(left_merges, reverse=True):
            while pending and pending[-1][0] >= rank:
                blocked_mask |= 1 << pending.pop()[1]
            crossings[left, right[0]].append((rank, blocked_mask))
    return MergeTables(
        max(map(len, right_edges)), prefixes, right_edges, dict(crossings)
    )


class Transducer:
    """Token-counting transducer for one vocabulary, with lazily built and cached states.

    A state is a dict mapping a character to the next state and the change in token count. Its
    ``None`` entry holds the state key: the last piece and the partial matches. Each partial match
    has its prefix, a mask of the pieces it may become, and the token count at its start minus the
    current count.
    """

    def __init__(self, tables: MergeTables, max_transitions: int = MAX_TRANSITIONS):
        self._tables = tables
        self._max_transitions = max_transitions
        self._states: dict[tuple, dict] = {}
        self._transitions = 0

    def start(self) -> dict:
        """Return the initial state."""
        return self._state(("", ()))

    @staticmethod
    def name(state: dict) -> str:
        """Return an identifier for ``state`` that is stable across processes."""
        last_piece, partials = state[None]
        serialized = [
            (prefix, hex(allowed_mask), count_offset)
            for prefix, allowed_mask, count_offset in partials
        ]
        return xxhash.xxh3_128_hexdigest(ascii((last_piece, serialized)).encode())

    def run(self, state: dict, text: str) -> tuple[dict, int]:
        """Consume ``text`` from ``state``, returning the final state and the net tokens added."""
        tokens = 0
        for character in text:
            try:
                state, delta = state[character]
            except KeyError:
                state, delta = self._build_transition(state, character)
            tokens += delta
        return state, tokens

    def forget(self) -> None:
        """Clear the state cache and break its reference cycles. States still in use stay valid."""
        for state_key, state in self._states.items():
            state.clear()
            state[None] = state_key
        self._states, self._transitions = {}, 0

    def _state(self, state_key: tuple) -> dict:
        return self._states.setdefault(state_key, {None: state_key})

    def _build_transition(self, state: dict, character: str) -> tuple[dict, int]:
        if self._transitions >= self._max_transitions:
            self.forget()
        state_key, delta = self._step(
            *state[None], WORD_BOUNDARY_MARKER if character == " " else character
        )
        self._transitions += 1
        state[character] = self._state(state_key), delta
        return state[character]

    def _step(
        self, last_piece: str, partials: tuple, character: str
    ) -> tuple[tuple, int]:
        prefixes = self._tables.prefixes
        if character not in prefixes:
            return ("", ()), len(character.encode())
        candidates = [(character, ~self._cut_by(last_piece, character), 0)]
        for prefix, allowed_mask, count_offset in partials:
            if (extended := prefix + character) in prefixes:
                candidates.append(
                    (
                        extended,
                        allowed_mask >> prefixes[extended][0] - prefixes[prefix][0],
                        count_offset,
                    )
                )
        # Every text has a unique encoding, so exactly one candidate completes a piece here.
        [(last_piece, delta)] = [
            (prefix, count_offset + 1)
            for prefix, allowed_mask, count_offset in candidates
            if allowed_mask & 1 and prefixes[prefix][2]
        ]
        next_partials = []
        for prefix, allowed_mask, count_offset in candidates:
            _, count, is_piece = prefixes[prefix]
            if remaining_mask := allowed_mask & ((1 << count) - 1 - is_piece):
                next_partials.append((prefix, remaining_mask, count_offset - delta))
        return (last_piece, tuple(next_partials)), delta

    def _cut_by(self, last_piece: str, character: str) -> int:
        """Return the mask of pieces starting with ``character`` that cannot follow ``last_piece``."""
        blocked_mask = 0
        for symbol, consumed_rank in self._tables.right_edges.get(last_piece, ()):
            for rank, mask in self._tables.crossings.get((symbol, character), ()):
                if rank < consumed_rank:
                    blocked_mask |= mask
        return blocked_mask
