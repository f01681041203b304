"""Which fields the landed files hold, at any depth.

SQL cannot descend to an unknown depth in one pass, so tasks walk their files in Python. Only the
tallies, a few dozen rows per batch of files, come back to be summed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.json_values import (
    RawJson,
    parse_json,
    sanitize_surrogates,
)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    RawJson: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_fields(files: DataFrame) -> DataFrame:
    """Each JSON path and type in the landed orders: how often, in how many files and since when."""
    readable = files.filter(F.is_valid_utf8("body")).select("body", "uploaded_at")
    tallies = readable.mapInArrow(
        _profile_file_batches,
        "path string, json_type string, occurrences bigint, files bigint, uploaded_at timestamp",
    )
    return tallies.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("files").alias("files"),
        F.min("uploaded_at").alias("first_uploaded_at"),
    )


def _profile_file_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("uploaded_at")
        occurrences, holders = Counter(), defaultdict(set)
        for position, body in enumerate(batch["body"]):
            for path, kind, count in _count_json_paths(body.as_py()):
                occurrences[path, kind] += count
                holders[path, kind].add(position)
        if occurrences:
            yield pa.record_batch(
                {
                    "path": [path for path, _ in occurrences],
                    "json_type": [_JSON_TYPES[kind] for _, kind in occurrences],
                    "occurrences": list(occurrences.values()),
                    "files": list(map(len, holders.values())),
                    "uploaded_at": batch["uploaded_at"].take(
                        list(map(min, holders.values()))
                    ),
                }
            )


def _count_json_paths(body: str) -> Iterator[tuple[str, type, int]]:
    """Count the values inside a file's orders by path and type; none unless it is a valid array."""
    try:
        elements = parse_json(body)
    except ValueError:
        return
    pending = _group_values_by_path("", elements) if isinstance(elements, list) else []
    while pending:
        path, values = pending.pop()
        kinds = Counter(map(type, values))
        yield from ((path, kind, count) for kind, count in kinds.items())
        if dict in kinds:
            pending += _group_values_by_path(f"{path}.", values)
        if list in kinds:
            entries = [
                entry for value in values if isinstance(value, list) for entry in value
            ]
            pending.append((f"{path}[]", entries))


def _group_values_by_path(prefix: str, values: list) -> list[tuple[str, list]]:
    """What the objects among ``values`` hold, gathered by path."""
    by_key = defaultdict(list)
    for value in values:
        if isinstance(value, dict):
            for key, member in value.items():
                by_key[key].append(member)
    return [
        (prefix + sanitize_surrogates(key), members) for key, members in by_key.items()
    ]
