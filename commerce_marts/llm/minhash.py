"""Task-local MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from commerce_marts.llm.arrays import find_equal_runs, run_indices, run_offsets
from commerce_marts.llm.words import GOLDEN, hash_shingles, hash_words, mix_hash64

VALUE_BYTES = 2
# Maximum number of document-by-shingle matrix cells held in memory at once.
MATRIX_CELLS = 4 * 1024**2
# Approximate per-operation speedup of matrix multiplication over merging two sorted sets.
MATRIX_ADVANTAGE = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the LSH parameters that control recall.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``threshold``. A pair is a candidate if it matches in any of ``bands`` bands of
    ``band_values`` MinHash values; the defaults miss about 3 in a million pairs at the threshold.
    Signatures are compared ``step`` values at a time, and a pair is pruned once its posterior
    probability of reaching the threshold is below ``tolerance`` (Satuluri and Parthasarathy,
    "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        false_negative_rate = (1 - self.threshold**self.band_values) ** self.bands
        if not 0 < self.threshold < 1 or false_negative_rate > 0.001:
            raise ValueError(
                "Use a threshold below 1, and more or shorter bands for a low one."
            )

    @property
    def values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_values

    def fewest_matches(self, num_compared: int) -> int:
        """Return the minimum matches out of ``num_compared`` values needed to avoid pruning.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its tail probability above the threshold equals a binomial CDF evaluated at m.
        """
        trials, p = num_compared + 1, self.threshold
        tail_probs = accumulate(
            math.comb(trials, matches) * p**matches * (1 - p) ** (trials - matches)
            for matches in range(num_compared)
        )
        return sum(tail_prob < self.tolerance for tail_prob in tail_probs)


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    shingles, counts = hash_shingles(*hash_words(texts), shingle_words)
    sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts)[:-1]))
    return [
        hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in sorted_shingles
    ]


def signatures(sets: Sequence[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute one MinHash signature row per set.

    Values are truncated to 16 bits, which can add false matches but never removes true ones.
    """
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = run_offsets(np.array([len(shingle_set) for shingle_set in sets]))
    seeds = mix_hash64(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN)
    multipliers = seeds.astype(np.uint32) | 1
    increments = (seeds >> 32).astype(np.uint32)
    min_hashes = np.empty((num_hashes, len(sets)), np.uint32)
    permuted = np.empty_like(shingles)
    for row, multiplier, increment in zip(min_hashes, multipliers, increments):
        np.multiply(shingles, multiplier, out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, starts, out=row)
    return mix_hash64(min_hashes.T + seeds).astype("<u2", order="C")


def filter_first_band_matches(
    band_keys: np.ndarray, left: np.ndarray, right: np.ndarray, band: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also match in an earlier band, so each pair is processed exactly once."""
    for earlier_band in range(band[left].max(initial=0)):
        keys = band_keys[earlier_band]
        is_new = (keys[left] != keys[right]) | (band[left] <= earlier_band)
        left, right = left[is_new], right[is_new]
    return left, right


def hash_bands(rows: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    """Hash each band of each signature in ``rows``, returning one row of LSH keys per band."""
    keys = np.zeros((config.bands, len(rows)), np.uint64)
    for offset in range(config.band_values):
        keys = mix_hash64(keys + GOLDEN) ^ rows[:, offset :: config.band_values].T
    return np.ascontiguousarray(keys)


def prune_pairs_by_signature(
    rows: np.ndarray, left: np.ndarray, right: np.ndarray, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally and return the pairs that may still reach the threshold."""
    matches = np.zeros(len(left), np.int64)
    for start in range(0, config.values, config.step):
        chunk = rows[:, start : start + config.step]
        matches += np.count_nonzero(chunk[left] == chunk[right], axis=1)
        is_candidate = matches >= config.fewest_matches(start + chunk.shape[1])
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def jaccard_similarity(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the given pairs of sets.

    Uses pairwise intersections or matrix multiplication, whichever is estimated to be faster.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = find_equal_runs(shingles[order])[1]
    is_shared = doc_freqs > 1
    if (
        len(sets) ** 2 * is_shared.sum()
        > MATRIX_ADVANTAGE * (sizes[left] + sizes[right]).sum()
    ):
        intersections = (
            np.intersect1d(sets[a], sets[b], assume_unique=True)
            for a, b in zip(left, right)
        )
        intersection_sizes = np.array(list(map(len, intersections)))
    else:
        rows = run_indices(sizes)[order][np.repeat(is_shared, doc_freqs)]
        block_width = max(1, MATRIX_CELLS // len(sets))
        block_ids, columns = np.divmod(run_indices(doc_freqs[is_shared]), block_width)
        intersection_sizes = np.zeros(len(left))
        for start, length in zip(*find_equal_runs(block_ids)):
            cells = slice(start, start + length)
            matrix = np.zeros((len(sets), columns[cells][-1] + 1), np.float32)
            matrix[rows[cells], columns[cells]] = 1
            intersection_sizes += (matrix @ matrix.T)[left, right]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
