"""Encode texts as token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

from __future__ import annotations

import json
import re
import string
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
# Word cache size limit. Above it the newer half is evicted, since words seen later tend to be rarer.
REMEMBERED_BYTES = 16 * 1024**2
SUFFIX_CACHE_SIZE = 4096
MAX_CHUNKS = 256

# Tokenizer settings under which a text's ids are the concatenation of its words' ids.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters, which normalize independently of any adjacent letters from the same set.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_LETTERS_THEN_PUNCTUATION = re.compile(
    f"([{_LETTERS}]+)([{re.escape(string.punctuation)}].{{,8}})?"
)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[pa.Array], list[bytes]]:
    """Build a function that encodes texts as little-endian uint32 ids, given a tokenizer's JSON.

    Special tokens, truncation and padding are disabled. If tokens may depend on surrounding
    whitespace, each text is encoded whole, which is several times slower. Each worker caches its
    most recent encoder across tasks.
    """
    encode_per_word = _supports_per_word_encoding(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if encode_per_word:
        return _WordIdCache(tokenizer).encode
    return lambda texts: [_encode(tokenizer, text) for text in texts.to_pylist()]


class _WordIdCache:
    """Cache of token ids by word, stored in an Arrow table to use far less memory than a dict."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenizer = tokenizer.pre_tokenizer
        self._symbols = {
            ord(letter): pre_tokenizer.pre_tokenize_str(normalize(letter))[0][0]
            for letter in _LETTERS
        }
        self._ending_ids = lru_cache(SUFFIX_CACHE_SIZE)(
            lambda text: _encode(tokenizer, text)
        )
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._of(dict_encoded.dictionary).take(dict_encoded.indices)
        ids_by_text = pa.ListArray.from_arrays(words.offsets, ids)
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids.type)).to_pylist()

    def _of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the ids of each word, tokenizing and caching any cache misses.

        Cached words are probed against the requested words, which keeps the hash tables small.
        """
        hits = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, hits["word"]))
        )
        new_entries = pa.table(
            [misses, list(map(self._tokenize, misses.to_pylist()))], schema=hits.schema
        )
        self._remember(new_entries)
        entries = pa.concat_tables([hits, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_words, entries["word"]))
        )

    def _remember(self, new: pa.Table) -> None:
        cache = pa.concat_tables([self._known, new])
        while cache.nbytes > REMEMBERED_BYTES:
            cache = cache[: len(cache) // 2]
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > MAX_CHUNKS else cache
        )
        pa.default_memory_pool().release_unused()

    def _tokenize(self, word: str) -> bytes:
        """Tokenize one word. As a fast path, plain letters are passed directly to the model."""
        match = _LETTERS_THEN_PUNCTUATION.fullmatch(word)
        if not match:
            return _encode(self._tokenizer, word)
        ids = _pack_ids(
            [token.id for token in self._merge(match[1].translate(self._symbols))]
        )
        return ids + self._ending_ids(match[2]) if match[2] else ids


def _supports_per_word_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) and not token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
