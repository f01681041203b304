"""NumPy helpers for ragged arrays: many short runs of values concatenated into one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run."""
    return np.cumsum(lengths) - lengths


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(starts - run_offsets(lengths), lengths)


def sum_by_group(groups: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the integer sum of ``values`` for each of ``num_groups`` groups."""
    return np.bincount(groups, values, num_groups).astype(np.int64)


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert the runs to an Arrow list array."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the runs of consecutive equal values."""
    starts = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return starts, np.diff(starts, append=len(values))
