"""Count BPE tokens without materializing token ids."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from musterbook.llm.arrays import sizes_to_offsets
from musterbook.llm.fragments import (
    FragmentCache,
    FragmentSplitter,
    is_plain_byte_level,
    read_tokenizer,
)
from musterbook.llm.texts import Kernel, apply_text_kernel, sanitized_text

MergeRanks = dict[tuple[str, str], int]

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, in a single pass without a shuffle.

    Counts match the `tokenizers` library with no BOS/EOS tokens, truncation or padding. Each occurrence
    of an added token counts as one token. Null and empty texts have a count of 0, long texts are never
    truncated, and rows with null or duplicate ids are processed like any other row.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        tokenizer_path: Path to a byte-level BPE tokenizer JSON file. Other tokenizer types raise ValueError.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    tokenizer_config = json.loads(tokenizer_json)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        _parse_merge_ranks(tokenizer_config)
    )
    added_tokens = sorted(
        (token["content"] for token in tokenizer_config["added_tokens"]),
        key=len,
        reverse=True,
    )
    added_token_pattern = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
    splitter = FragmentSplitter(tokenizer_json)

    def make_kernel() -> Kernel:
        ranks = broadcast_ranks.value
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

        def count_fragment_tokens(fragment: str) -> int:
            parts = added_token_pattern.split(fragment)
            return (
                len(parts)
                - 1
                + sum(
                    [
                        count_bpe_tokens(word, ranks)
                        for part in parts
                        for word, _ in pre_tokenize(part)
                    ]
                )
            )

        cache = FragmentCache(
            lambda fragments: list(map(count_fragment_tokens, fragments)), pa.int64()
        )

        def kernel(texts: pa.Array) -> pa.Array:
            fragments, offsets = splitter.cut(texts)
            return pa.array(
                np.diff(sizes_to_offsets(cache.apply(fragments).to_numpy())[offsets])
            )

        return kernel

    n_bytes = F.octet_length(sanitized_text()).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        apply_text_kernel(make_kernel, "long").alias("n_tokens"),
    )


def _parse_merge_ranks(tokenizer_config: dict) -> MergeRanks:
    model = tokenizer_config["model"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and is_plain_byte_level(tokenizer_config)
        and not any(map(model.get, _UNSUPPORTED_OPTIONS))
    )
    if (
        not is_plain_bpe
        or set(pre_tokenizers.ByteLevel.alphabet()) - model["vocab"].keys()
    ):
        raise ValueError("tokens can be counted only for a plain byte-level BPE")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {tuple(pair): rank for rank, pair in enumerate(pairs)}


def count_bpe_tokens(word: str, ranks: MergeRanks) -> int:
    """Count a word's BPE tokens in O(n log n), as the number of symbols minus the number of merges.

    Symbols form a doubly linked list, and a min-heap orders adjacent pairs by rank, then position. The heap
    uses lazy deletion: pairs invalidated by an earlier merge are skipped when popped.
    """
    get_rank, n_symbols = ranks.get, len(word)
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the word, since index -1 also refers to it.
    symbols = [*word, None]
    next_index = list(range(1, n_symbols + 2))
    prev_index = list(range(-1, n_symbols))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_symbols - n_merges
