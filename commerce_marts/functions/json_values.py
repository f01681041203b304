"""Parse and serialize arbitrarily nested JSON in Python, preserving number literals verbatim."""

from __future__ import annotations

import json
import sys
from json.scanner import py_make_scanner


class RawJson(str):
    """A string that is already serialized JSON, such as a number literal."""


def parse_json(text: str):
    """Parse a single, strictly valid JSON value. Raise ``ValueError`` for any other input."""
    # ``int`` rejects NaN and Infinity, which Python would accept although JSON does not.
    decoder = json.JSONDecoder(
        parse_int=RawJson, parse_float=RawJson, parse_constant=int
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        # Fall back to the pure-Python scanner, which is slower but not limited by the C stack.
        decoder.scan_once, original_limit = (
            py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
        sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
        try:
            return decoder.decode(text)
        finally:
            sys.setrecursionlimit(original_limit)


def to_compact_json(value) -> str:
    """Serialize a parsed value as compact JSON."""
    chunks, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, (dict, list)):
            stack += reversed(_expand_container(value))
        else:
            chunks.append(
                value if isinstance(value, RawJson) else _to_json_literal(value)
            )
    return "".join(chunks)


def sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but string columns cannot store."""
    return text.encode(errors="replace").decode()


def _expand_container(container: dict | list) -> list:
    """Return the members of an object or array, interleaved with its JSON delimiters."""
    if isinstance(container, dict):
        brackets = "{}"
        members = [
            (f"{_to_json_literal(key)}:", value) for key, value in container.items()
        ]
    else:
        brackets = "[]"
        members = [("", value) for value in container]
    parts = [RawJson(brackets[0])]
    for index, (prefix, value) in enumerate(members):
        parts += [RawJson(f",{prefix}" if index else prefix), value]
    return [*parts, RawJson(brackets[1])]


def _to_json_literal(value: str | bool | None) -> str:
    return json.dumps(value, ensure_ascii=False)
