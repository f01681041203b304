"""Task-level logic of the bigram language model, run on messages that Spark shuffles between tasks.

There are three kinds of task. A *block* is a batch of texts. A *tile* holds the bigrams whose word
hash falls in one band and whose context hash falls in another, so even the most frequent word's
bigrams are spread over a whole row or column of tiles. An *owner* aggregates the tiles' reports for
a narrow range of word hashes, and so holds that shard of the root or context statistics.

Within a message or a tile, a bigram is encoded as ``word_index * num_contexts + context_index``,
using local indices. Responses list their values in request order, so they need no keys.

Customers, tables and seating are the Chinese restaurant process terms for the Pitman-Yor model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from commerce_marts.llm.arrays import (
    find_equal_runs,
    run_indices,
    run_offsets,
    sum_by_group,
)
from commerce_marts.llm.corpus import iter_text_blocks, get_utf8_texts
from commerce_marts.llm.parcels import ASCENDING, SMALL, MessageFormat
from commerce_marts.llm.pitman_yor import PitmanYorModel
from commerce_marts.llm.words import hash_words

# End-of-text token, also used as the context of a text's first token.
END = np.uint64(0)
HASH_BLOCK_BYTES = 1024**2

MESSAGE_FORMAT = MessageFormat(
    keys="<u8",
    context_keys="<u8",
    bigrams=ASCENDING,
    counts=SMALL,
    tables=SMALL,
    root_tables=SMALL,
    scores="<f4",
    documents="u1",
)


class RootTotals(NamedTuple):
    """Totals over all words after one sampling sweep."""

    train_tokens: int
    vocabulary: int
    root_customers: int
    root_table_count: int

    @property
    def base(self) -> float:
        """Uniform base probability of each known word, and of all unknown words combined."""
        return 1 / (self.vocabulary + 1)


@dataclass(frozen=True)
class TileGrid:
    """A ``bands`` x ``bands`` grid of tiles, with equally many word owners and context owners."""

    bands: int
    model: PitmanYorModel

    def deal(self, block: pa.RecordBatch, block_id: int) -> pa.Table:
        """Block task: partition distinct bigrams and their training counts into per-tile requests.

        Also emits a layout message that maps the bigrams back to their documents.
        """
        vocabulary, word_idx, lengths = _tokenize_block(block)
        vocab_size = len(vocabulary)
        doc_idx = run_indices(lengths).astype(np.int32)
        bigrams, bigram_idx = np.unique(
            word_idx * vocab_size + np.roll(word_idx, 1), return_inverse=True
        )
        word_idx, context_idx = np.divmod(bigrams, vocab_size)
        band_ids = self._owners(vocabulary) // self.bands
        tile_ids = band_ids[word_idx] * self.bands + band_ids[context_idx]
        order = np.argsort(tile_ids, kind="stable")
        tile_ids = tile_ids[order]
        word_idx = word_idx[order]
        context_idx = context_idx[order]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(inverse_order))
        bigram_idx = inverse_order[bigram_idx]

        starts, sizes = find_equal_runs(tile_ids)
        words, word_counts, word_idx = _factorize_runs(word_idx, sizes, vocab_size)
        contexts, context_counts, context_idx = _factorize_runs(
            context_idx, sizes, vocab_size
        )
        is_training = block["is_training"].to_numpy(zero_copy_only=False)[doc_idx]
        requests = MESSAGE_FORMAT.pack(
            "question",
            block_id,
            tile_ids[starts],
            keys=(vocabulary[words], word_counts),
            context_keys=(vocabulary[contexts], context_counts),
            bigrams=(word_idx * np.repeat(context_counts, sizes) + context_idx, sizes),
            counts=(
                np.bincount(bigram_idx[is_training], minlength=len(tile_ids)),
                sizes,
            ),
        )
        documents = _serialize_rows(block.drop_columns("text"))
        layout = MESSAGE_FORMAT.pack(
            "layout",
            block_id,
            block_id,
            bigrams=(np.sort(bigram_idx * len(block) + doc_idx), len(bigram_idx)),
            documents=(documents, len(documents)),
        )
        return pa.concat_tables([requests, layout])

    def gather(self, messages: pa.Table) -> pa.Table:
        """Tile task: merge the requests, record response routes, and report counts to the owners.

        Layout messages pass through unchanged. They are included so texts are tokenized only once.
        """
        if messages["kind"][0].as_py() == "layout":
            return messages
        tile_id = messages["receiver"][0].as_py()
        block_ids = messages["sender"].to_numpy()
        requested, sizes = MESSAGE_FORMAT.unpack(messages, "bigrams")
        word_keys, word_counts = MESSAGE_FORMAT.unpack(messages, "keys")
        context_keys, context_counts = MESSAGE_FORMAT.unpack(messages, "context_keys")
        word_keys, word_inverse = np.unique(word_keys, return_inverse=True)
        context_keys, context_inverse = np.unique(context_keys, return_inverse=True)
        word_idx, context_idx = np.divmod(requested, np.repeat(context_counts, sizes))
        word_idx = word_inverse[word_idx + np.repeat(run_offsets(word_counts), sizes)]
        context_idx = context_inverse[
            context_idx + np.repeat(run_offsets(context_counts), sizes)
        ]
        bigrams, requested = np.unique(
            word_idx * len(context_keys) + context_idx, return_inverse=True
        )
        counts = sum_by_group(
            requested, MESSAGE_FORMAT.unpack(messages, "counts")[0], len(bigrams)
        )

        tile = _TileBigrams(bigrams, counts, len(word_keys), len(context_keys))
        owner_ids = np.append(
            self._owners(word_keys), self._owners(context_keys) + self.bands**2
        )
        starts, keys_per_owner = find_equal_runs(owner_ids)
        report = MESSAGE_FORMAT.pack(
            "report",
            tile_id,
            owner_ids[starts],
            keys=(np.append(word_keys, context_keys), keys_per_owner),
            counts=(tile.margins(counts), keys_per_owner),
            tables=(tile.margins(counts > 0), keys_per_owner),
        )
        tile_fields = {
            "bigrams": (bigrams, len(bigrams)),
            "counts": (counts, len(counts)),
        }
        routes = MESSAGE_FORMAT.pack(
            "route", block_ids, tile_id, bigrams=(requested, sizes)
        )
        return pa.concat_tables(
            [
                MESSAGE_FORMAT.pack("dishes", tile_id, tile_id, **tile_fields),
                routes,
                report,
            ]
        )

    def total(
        self, root_history: Sequence[RootTotals], reports: pa.Table, seatings: pa.Table
    ) -> pa.Table:
        """Owner task: sum table counts per key, sample root tables, and send both to the tiles."""
        sweep = len(root_history)
        owner_id = reports["receiver"][0].as_py()
        reports = reports.sort_by("sender")
        seatings = seatings.sort_by("sender")
        keys, keys_per_tile = MESSAGE_FORMAT.unpack(reports, "keys")
        keys, key_idx = np.unique(keys, return_inverse=True)
        counts = sum_by_group(
            key_idx, MESSAGE_FORMAT.unpack(reports, "counts")[0], len(keys)
        )
        tables = sum_by_group(
            key_idx, MESSAGE_FORMAT.unpack(seatings, "tables")[0], len(keys)
        )

        fields, subtotals = {"tables": tables}, RootTotals(0, 0, 0, 0)
        if sweep == self.model.burn_in:
            fields["counts"] = counts
        if owner_id < self.bands**2:
            root = self.model.root
            root_tables = np.minimum(tables, 1)
            if root_history:
                new_table_weight = root.draw_openness(
                    root_history[-1].root_table_count, self._random(sweep, 0)
                )
                word_weights = np.full(
                    len(keys), new_table_weight * root_history[-1].base
                )
                root_tables = root.draw_tables(
                    tables, word_weights, self._random(sweep, 1, owner_id)
                )
            fields["root_tables"] = root_tables
            subtotals = RootTotals(
                counts.sum(), np.count_nonzero(counts), tables.sum(), root_tables.sum()
            )

        fields = {
            name: (values[key_idx], keys_per_tile) for name, values in fields.items()
        }
        answers = MESSAGE_FORMAT.pack(
            f"totals {sweep}", owner_id, reports["sender"].to_numpy(), **fields
        )
        is_first = np.arange(len(answers)) == 0
        for name, value in subtotals._asdict().items():
            answers = answers.append_column(name, [is_first * np.int64(value)])
        return answers

    def reseat(
        self, root_history: Sequence[RootTotals], tile_data: pa.Table, totals: pa.Table
    ) -> pa.Table:
        """Tile task: resample table counts from the latest totals and report them to the owners."""
        tile_id = tile_data["receiver"][0].as_py()
        totals = totals.sort_by("sender")
        tile, keys_per_owner = self._dishes(tile_data, totals)
        state = self._state(tile, totals, root_history[-1])
        tables = tile.margins(self._seating(tile, *state, len(root_history), tile_id))
        return MESSAGE_FORMAT.pack(
            "seating",
            tile_id,
            totals["sender"].to_numpy(),
            tables=(tables, keys_per_owner),
        )

    def answer(
        self, root_history: Sequence[RootTotals], tile_data: pa.Table, totals: pa.Table
    ) -> pa.Table:
        """Tile task: send each block its bigrams' log mean probabilities and their word counts.

        Seatings are not stored. They are recomputed from the same totals and seeds.
        """
        tile_id = tile_data["receiver"][0].as_py()
        totals = totals.sort_by("sender")
        burn_in = self.model.burn_in
        context_level = self.model.contexts
        burn_in_totals = _filter_by_kind(totals, f"totals {burn_in}")
        tile, _ = self._dishes(_filter_by_kind(tile_data, "dishes"), burn_in_totals)
        word_counts, context_counts = np.split(
            MESSAGE_FORMAT.unpack(burn_in_totals, "counts")[0], [tile.words]
        )
        context_counts = context_counts[tile.context]

        state = self._state(tile, burn_in_totals, root_history[burn_in])
        prob_sums = np.zeros(len(tile.counts))
        for sweep in range(burn_in + 1, len(root_history)):
            tables = self._seating(tile, *state, sweep, tile_id)
            state = self._state(
                tile, _filter_by_kind(totals, f"totals {sweep}"), root_history[sweep]
            )
            parent_probs = state[0]
            context_tables = state[1][tile.context]
            prob_sums += context_level.predict(
                tile.counts, tables, context_counts, context_tables, parent_probs
            )

        routes = _filter_by_kind(tile_data, "route")
        requested, sizes = MESSAGE_FORMAT.unpack(routes, "bigrams")
        return MESSAGE_FORMAT.pack(
            "answer",
            tile_id,
            routes["sender"].to_numpy(),
            scores=(np.log10(prob_sums / self.model.samples)[requested], sizes),
            counts=(word_counts[tile.word[requested]], sizes),
        )

    def _owners(self, keys: np.ndarray) -> np.ndarray:
        """Range-partition hashes over owners, so sorted keys are also sorted by owner and band."""
        return ((keys >> 32) * np.uint64(self.bands**2) >> 32).astype(np.int64)

    def _random(self, *stream: int) -> np.random.Generator:
        return np.random.default_rng([self.model.seed, *stream])

    def _dishes(
        self, tile_data: pa.Table, totals: pa.Table
    ) -> tuple[_TileBigrams, np.ndarray]:
        """Unpack a tile's bigrams and the number of its keys that each owner holds."""
        keys_per_owner = MESSAGE_FORMAT.unpack(totals, "tables")[1]
        num_words = keys_per_owner[totals["sender"].to_numpy() < self.bands**2].sum()
        bigrams, counts = (
            MESSAGE_FORMAT.unpack(tile_data, field)[0]
            for field in ("bigrams", "counts")
        )
        return (
            _TileBigrams(bigrams, counts, num_words, keys_per_owner.sum() - num_words),
            keys_per_owner,
        )

    def _state(self, tile: _TileBigrams, totals: pa.Table, root: RootTotals) -> tuple:
        """Return the root probability of each bigram's word and the total tables per context."""
        word_tables, context_tables = np.split(
            MESSAGE_FORMAT.unpack(totals, "tables")[0], [tile.words]
        )
        word_totals = totals.filter(pc.field("sender") < self.bands**2)
        parent_probs = self.model.root.predict(
            word_tables,
            MESSAGE_FORMAT.unpack(word_totals, "root_tables")[0],
            root.root_customers,
            root.root_table_count,
            root.base,
        )
        return parent_probs[tile.word], context_tables

    def _seating(
        self,
        tile: _TileBigrams,
        parent_probs: np.ndarray,
        context_tables: np.ndarray,
        sweep: int,
        tile_id: int,
    ) -> np.ndarray:
        context_level = self.model.contexts
        rng = self._random(sweep, 2, tile_id)
        new_table_weights = context_level.draw_openness(context_tables, rng)[
            tile.context
        ]
        return context_level.draw_tables(
            tile.counts, new_table_weights * parent_probs, rng
        )


def sum_scores(root: RootTotals, layout: pa.Table, answers: pa.Table) -> pa.Table:
    """Block task: aggregate the tiles' responses into token counts and scores per document."""
    if not len(layout) or not len(answers):
        raise RuntimeError(
            "The rows of an input partition changed between attempts of a task."
        )
    serialized = MESSAGE_FORMAT.unpack(layout, "documents")[0]
    documents = pa.ipc.open_stream(serialized).read_all()
    answers = answers.sort_by("sender")
    bigram_idx, doc_idx = np.divmod(
        MESSAGE_FORMAT.unpack(layout, "bigrams")[0], len(documents)
    )
    counts = MESSAGE_FORMAT.unpack(answers, "counts")[0][bigram_idx]
    unigram_scores = np.log10((counts + 1) / (root.train_tokens + root.vocabulary + 1))
    columns = {
        "n_tokens": np.bincount(doc_idx),
        "n_known": sum_by_group(doc_idx, counts > 0, len(documents)),
        "unigram_score": np.bincount(doc_idx, unigram_scores),
        "score": np.bincount(
            doc_idx, MESSAGE_FORMAT.unpack(answers, "scores")[0][bigram_idx]
        ),
    }
    return pa.table(dict(zip(documents.column_names, documents.columns)) | columns)


class _TileBigrams:
    """The bigrams of one tile, each with its word index, context index and training count."""

    def __init__(
        self, bigrams: np.ndarray, counts: np.ndarray, num_words: int, num_contexts: int
    ):
        self.word, self.context = np.divmod(bigrams, num_contexts)
        self.counts = counts
        self.words = num_words
        self.contexts = num_contexts

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the marginal sums of per-bigram ``values`` by word, followed by those by context."""
        by_word = sum_by_group(self.word, values, self.words)
        return np.append(by_word, sum_by_group(self.context, values, self.contexts))


def _tokenize_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct token hashes, each token's index into them, and tokens per text."""
    hashed = [
        hash_words(get_utf8_texts(chunk))
        for chunk in iter_text_blocks([block], HASH_BLOCK_BYTES)
    ]
    word_hashes, counts = map(np.concatenate, zip(*hashed))
    return (
        *np.unique(np.insert(word_hashes, np.cumsum(counts), END), return_inverse=True),
        counts + 1,
    )


def _factorize_runs(
    values: np.ndarray, sizes: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, ...]:
    """Return each run's distinct values, how many there are, and each value's index into them."""
    distinct, inverse = np.unique(
        run_indices(sizes) * upper_bound + values, return_inverse=True
    )
    counts = np.bincount(distinct // upper_bound)
    return (
        distinct % upper_bound,
        counts,
        inverse - np.repeat(run_offsets(counts), sizes),
    )


def _serialize_rows(batch: pa.RecordBatch) -> np.ndarray:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write(batch)
    return np.frombuffer(sink.getvalue(), np.uint8)


def _filter_by_kind(messages: pa.Table, kind: str) -> pa.Table:
    return messages.filter(pc.field("kind") == kind)
