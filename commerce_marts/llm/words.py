"""Vectorized word splitting and 64-bit hashing of words and shingles for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from commerce_marts.llm.arrays import concat_ranges, run_offsets

SPACE = ord(" ")
# Longer words are hashed individually, which keeps the vectorized loop short.
VECTORIZED_WORD_BYTES = 48
# Constants from the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITE_SPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * MIX_A
    values = (values ^ (values >> 27)) * MIX_B
    return values ^ (values >> 31)


def hash_words(
    texts: Sequence[bytes], translation_table: bytes = WHITE_SPACE_TRANSLATION
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in ``texts``, in order, and the word count of each text."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(joined, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN
    pending = np.arange(len(starts))
    for offset in range(0, VECTORIZED_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        block = uint64_view[starts[pending] + offset] << excess_bits
        hashes[pending] = mix_hash64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            joined[starts[index] : starts[index] + lengths[index]]
        )

    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count of each text.

    A text with fewer than ``width`` words, including an empty one, yields one zero-padded shingle.
    """
    padded_counts = np.maximum(word_counts, width)
    starts = run_offsets(padded_counts)
    padded = np.zeros(padded_counts.sum(), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    num_windows = len(padded) - width + 1
    hashes = padded[:num_windows]
    for offset in range(1, width):
        hashes = hashes * GOLDEN + padded[offset : offset + num_windows]
    shingle_counts = padded_counts - width + 1
    return mix_hash64(hashes[concat_ranges(starts, shingle_counts)]), shingle_counts
