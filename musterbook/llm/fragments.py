"""Split texts into fragments that a byte-level tokenizer encodes independently of their neighbours.

A fragment is roughly one word with its leading space. Words repeat, so a task processes each distinct
fragment once and reuses the result for its other occurrences.
"""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from musterbook.llm.texts import utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Limits on the cache a task keeps across batches: number of fragments, and characters per fragment.
_MAX_CACHED_FRAGMENTS = 400_000
_MAX_CACHED_FRAGMENT_LENGTH = 48

# Character classes that can be inferred from a character's last two bytes. Each class implies the previous ones.
_UNKNOWN, _NOT_SPACE, _ALPHANUMERIC, _IMPOSSIBLE = range(4)


def read_tokenizer(path: str | None) -> str:
    """Read the JSON of a `tokenizers` file, defaulting to `DEFAULT_TOKENIZER` in the TOKENIZER_DIR directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def is_plain_byte_level(spec: dict) -> bool:
    """Return whether a tokenizer only matches added tokens verbatim and splits the rest by the byte-level regex."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


class FragmentSplitter:
    """Splits texts at positions that are guaranteed to be token boundaries.

    The byte-level regex never matches across the start of a whitespace run, or from a letter or digit into
    punctuation. Added tokens are never split, and texts for other tokenizer types are left whole.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._kind_of_ending = _build_char_class_table()
        self._kind_needed_before = np.full(256, _IMPOSSIBLE, np.uint8)
        if is_plain_byte_level(spec):
            self._kind_needed_before[list(string.whitespace.encode())] = _NOT_SPACE
            self._kind_needed_before[list(string.punctuation.encode())] = _ALPHANUMERIC
            for token in spec["added_tokens"]:
                self._kind_needed_before[list(token["content"].encode()[1:])] = (
                    _IMPOSSIBLE
                )

    @property
    def cuts_at_spaces(self) -> bool:
        """Whether space-prefixed words can be concatenated without changing their tokens."""
        return self._kind_needed_before[ord(" ")] != _IMPOSSIBLE

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the fragments of all texts in order, and the offsets of each text into those fragments."""
        data, offsets = utf8_bytes(texts)
        required_class = self._kind_needed_before.take(data)
        candidates = np.flatnonzero(required_class[2:] != _IMPOSSIBLE) + 2
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates] = (
            self._kind_of_ending[data[candidates - 2], data[candidates - 1]]
            >= required_class[candidates]
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        fragments = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        return fragments.dictionary_encode(), np.searchsorted(splits, offsets)


def _build_char_class_table() -> np.ndarray:
    char_classes = np.full((256, 256), _NOT_SPACE, np.uint8)
    char_classes[:, : ord("!")] = _UNKNOWN
    char_classes[:, list((string.ascii_letters + string.digits).encode())] = (
        _ALPHANUMERIC
    )
    for letter in filter(str.isalpha, map(chr, range(0xC0, 0x250))):
        char_classes[tuple(letter.encode())] = _ALPHANUMERIC
    # U+180E was whitespace in older versions of Unicode.
    for space in [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "\u180e"]:
        char_classes[tuple(space.encode()[-2:])] = _UNKNOWN
    return char_classes


class FragmentCache:
    """Memoizes a batch function over fragments within a task, computing results only for cache misses."""

    def __init__(
        self, compute_fn: Callable[[list[str]], list], result_type: pa.DataType
    ):
        self._work_out = compute_fn
        self._result_type = result_type
        self._known: dict[str, object] = {}

    def apply(self, fragments: pa.DictionaryArray) -> pa.Array:
        """Return the cached or newly computed result for each fragment."""
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct))
        miss_positions = [
            position for position, result in enumerate(results) if result is None
        ]
        if len(self._known) + len(miss_positions) > _MAX_CACHED_FRAGMENTS:
            self._known.clear()
        uncached = [distinct[position] for position in miss_positions]
        for position, fragment, result in zip(
            miss_positions, uncached, self._work_out(uncached), strict=True
        ):
            results[position] = result
            if len(fragment) <= _MAX_CACHED_FRAGMENT_LENGTH:
                self._known[fragment] = result
        return pa.array(results, self._result_type).take(fragments.indices)
