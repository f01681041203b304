"""Compact serialization of arrays exchanged between tasks, at a few bytes per value.

A message is a row with a ``kind``, a ``sender``, a ``receiver``, and binary fields that each encode
an array. All of a task's messages are serialized and deserialized in one batch, which keeps the
per-value overhead low even on large clusters, where each message holds only a few values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from commerce_marts.llm.arrays import run_offsets

# SMALL encodes non-negative integers as varints (7 bits per byte). ASCENDING delta-encodes sorted
# integers and stores the deltas as varints.
SMALL, ASCENDING = "small", "ascending"


class MessageFormat:
    """A message schema of optional fields, encoded as ``SMALL``, ``ASCENDING`` or a NumPy dtype."""

    def __init__(self, **encodings: str):
        self._encodings = encodings
        fields_ddl = "".join(f", {name} binary" for name in encodings)
        self.schema = f"kind string, sender long, receiver long{fields_ddl}"

    def pack(self, kind: str, senders, receivers, **fields: tuple) -> pa.Table:
        """Serialize messages, given each field as (flattened values, per-message lengths)."""
        senders, receivers = np.broadcast_arrays(*np.atleast_1d(senders, receivers))
        columns = {
            "kind": pa.repeat(kind, len(senders)),
            "sender": senders,
            "receiver": receivers,
        }
        for name, encoding in self._encodings.items():
            columns[name] = pa.nulls(len(senders), pa.binary())
            if name in fields:
                values, lengths = fields[name]
                columns[name] = _encode(values, np.atleast_1d(lengths), encoding)
        return pa.table(columns)

    def unpack(self, messages: pa.Table, field: str) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize a field into its flattened values and per-message lengths."""
        column = messages[field].cast(pa.large_binary()).combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        return _decode(data, offsets - offsets[0], self._encodings[field])


def _encode(values: np.ndarray, lengths: np.ndarray, encoding: str) -> pa.Array:
    """Encode values as one binary element per message. Each message must be non-empty."""
    bounds = np.append(0, np.cumsum(lengths))
    if encoding == ASCENDING:
        deltas = np.diff(values, prepend=0)
        deltas[bounds[:-1]] = values[bounds[:-1]]
        values = deltas
    if encoding in (SMALL, ASCENDING):
        byte_counts = np.ones(len(values), np.int64)
        for bits in range(7, int(values.max()).bit_length(), 7):
            byte_counts += values >= 1 << bits
        positions = np.append(0, np.cumsum(byte_counts))
        data = np.empty(positions[-1], np.uint8)
        offsets = positions[bounds]
        positions = positions[:-1]
        while len(values):
            has_more = values >= 128
            data[positions] = (
                values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
            )
            values = values[has_more] >> 7
            positions = positions[has_more] + 1
    else:
        data = values.astype(encoding)
        offsets = bounds * np.dtype(encoding).itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _decode(
    data: np.ndarray, offsets: np.ndarray, encoding: str
) -> tuple[np.ndarray, np.ndarray]:
    if encoding not in (SMALL, ASCENDING):
        return (
            data.copy().view(encoding),
            np.diff(offsets) // np.dtype(encoding).itemsize,
        )
    ends = np.flatnonzero(data < 128)
    lengths = np.diff(np.searchsorted(ends, offsets))
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] >= 128)
    lookback = 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - lookback] & 127
        lookback += 1
        pending = pending[data[ends[pending] - lookback] >= 128]
    if encoding == ASCENDING:
        prefix_sums = np.cumsum(values)
        starts = run_offsets(lengths)
        values = prefix_sums - np.repeat(prefix_sums[starts] - values[starts], lengths)
    return values, lengths
