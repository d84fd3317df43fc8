"""Count all n-grams of a corpus in Spark and store the counts as sharded hash maps (see `hash_arrays`).

The first pass counts words and assigns their ids, giving frequent words the lowest. The second pass counts the
highest-order n-grams. The task that aggregates a shard of one order also writes it, then emits the statistics that
Kneser-Ney smoothing needs at the next lower order: one continuation per suffix, and follower counts per context.

Every shuffle is partitioned by the hash of the whole n-gram and follows a map-side aggregation, so neither a
frequent n-gram nor a word with many followers causes skew. Partial sums are shuffled as blocks of compressed
columns, which takes about four bytes per trigram instead of twenty for a separate row.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from musterbook.llm.arrays import (
    apply_blockwise,
    sizes_to_offsets,
    extend_hash,
    downcast_unsigned,
    concat_ranges,
    find_run_starts,
    sort_with_indices,
    stable_argsort,
)
from musterbook.llm.hash_arrays import ShardedHashMap, assign_shards, get_shard_slices
from musterbook.llm.planes import compress_byte_planes, expand_planes
from musterbook.llm.texts import (
    hash_words,
    limit_arrow_batch_size,
    slices,
    sanitized_text,
)
from musterbook.operators.frames import union_all
from musterbook.storage.scratch import materialize, write_parquet

# Bytes of input text per shard. Every order has the same number of shards.
SHARD_TEXT_BYTES = 10_000_000
# A task aggregates and flushes its buffered n-grams once it has this many rows.
_BUFFERED_ROWS = 1_200_000

# The vocabulary is stored as order 0. Word ids start at `_FIRST_WORD`; unknown words have id 0.
VOCABULARY_ORDER = 0
_BEGIN, _FIRST_WORD = 1, 2
_END_TOKEN_HASH = np.uint64(0)

# Statistics for a stored shard. `frequencies` holds the number of n-grams with a count of 1, 2, 3, 4 and 5 or more.
_MANIFEST_ENTRY_TYPE = pa.struct(
    [
        ("order", pa.int32()),
        ("total", pa.int64()),
        ("frequencies", pa.list_(pa.int64())),
    ]
)
# A shuffled row carries either a block of partial sums for a shard or a manifest entry being forwarded.
_MESSAGE_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.list_(pa.list_(pa.binary()))),
        ("entry", _MANIFEST_ENTRY_TYPE),
    ]
)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's words followed by an end token, and the token count per text."""
    word_hashes, word_counts = hash_words(texts)
    return (
        np.insert(word_hashes, np.cumsum(word_counts), _END_TOKEN_HASH),
        word_counts + 1,
    )


def pad_tokens(
    token_indices: np.ndarray, token_counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text's token indices from `lookup_token_ids` with `order - 1` begin tokens.

    Returns:
        The padded sequence and the positions of the original tokens within it.
    """
    offsets = sizes_to_offsets(token_counts + order - 1)
    padded = np.full(offsets[-1], -1, np.intp)
    positions = concat_ranges(offsets[:-1] + order - 1, token_counts)
    padded[positions] = token_indices
    return padded, positions


def hash_keys(*columns: np.ndarray) -> np.ndarray:
    """Compute the storage hash of each key, given one column per word position."""
    return apply_blockwise(
        lambda *column_blocks: reduce(
            extend_hash, column_blocks, np.zeros(1, np.uint64)
        ),
        *columns,
    )


def _argsort_for_shuffle(
    hashes: np.ndarray, first_words: np.ndarray, shards: int
) -> np.ndarray:
    """Return indices that sort by shard, then first word, then as many hash bits as still fit in a 64-bit key."""
    word_bits = int(first_words.max(initial=1)).bit_length()
    hash_bits = 64 - shards.bit_length() - word_bits

    def build_sort_keys(hash_block: np.ndarray, word_block: np.ndarray) -> np.ndarray:
        return (
            assign_shards(hash_block, shards) << word_bits | word_block
        ) << hash_bits | hash_block & np.uint64((1 << hash_bits) - 1)

    return stable_argsort(apply_blockwise(build_sort_keys, hashes, first_words))


def _sum_runs(
    values: np.ndarray, order: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    """Sum `values[order]` between each pair of consecutive offsets."""
    max_value = int(values.max(initial=0))
    if not max_value:
        return np.zeros(len(run_offsets) - 1, np.uint8)
    if max_value == 1 and values.all():
        return downcast_unsigned(np.diff(run_offsets))
    prefix_sums = np.zeros(
        len(values) + 1, np.uint32 if max_value * len(values) < 1 << 32 else np.uint64
    )
    np.cumsum(values.take(order), dtype=prefix_sums.dtype, out=prefix_sums[1:])
    return downcast_unsigned(np.diff(prefix_sums.take(run_offsets)))


@dataclass
class _PartialSums:
    """Key columns in word order, and value columns to be summed by key."""

    keys: list[np.ndarray]
    values: list[np.ndarray]

    @classmethod
    def stacked(cls, parts: list[Self]) -> Self:
        keys = zip(*(part.keys for part in parts), strict=True)
        values = zip(*(part.values for part in parts), strict=True)
        return cls(list(map(np.concatenate, keys)), list(map(np.concatenate, values)))

    def summed(self, for_shards: int | None = None) -> tuple[Self, np.ndarray]:
        """Aggregate to one row per key and return the result with the key hashes.

        Rows to be shuffled are sorted by shard and first word, so that the first word compresses well.
        """
        hashes = hash_keys(*self.keys)
        if for_shards and self.keys[0].itemsize < 8:
            hashes = hashes.take(
                sort_indices := _argsort_for_shuffle(hashes, self.keys[0], for_shards)
            )
        else:
            hashes, sort_indices = sort_with_indices(hashes)
        run_starts = find_run_starts(hashes)
        first_rows = sort_indices.take(run_starts)
        run_offsets = np.append(run_starts, len(sort_indices))
        values = [
            _sum_runs(column, sort_indices, run_offsets) for column in self.values
        ]
        return _PartialSums(
            [column.take(first_rows) for column in self.keys], values
        ), hashes.take(run_starts)

    def messages(self, shards: int) -> list[dict]:
        """Aggregate the rows and encode them as one compressed block per shard."""
        sums, hashes = self.summed(for_shards=shards)
        outgoing = []
        for shard, rows in get_shard_slices(hashes, shards):
            first_words, *other_columns = (
                column[rows] for column in sums.keys + sums.values
            )
            deltas = first_words.copy()
            deltas[1:] -= first_words[:-1]
            outgoing.append(
                {
                    "shard": shard,
                    "block": [
                        compress_byte_planes(downcast_unsigned(column), 1)
                        for column in (deltas, *other_columns)
                    ],
                }
            )
        return outgoing

    @classmethod
    def received(cls, messages: pa.Table, key_columns: int) -> Self:
        parts = []
        for block in messages["block"].drop_null().to_pylist():
            deltas, *other_columns = map(expand_planes, block)
            columns = [
                downcast_unsigned(np.cumsum(deltas, dtype=np.uint64)),
                *other_columns,
            ]
            parts.append(cls(columns[:key_columns], columns[key_columns:]))
        return (
            cls.stacked(parts)
            if parts
            else cls([np.empty(0, np.uint8)], [np.empty(0, np.uint8)])
        )


def open_ngram_table(
    model_dir: str, shards: int, length: int, order: int
) -> ShardedHashMap:
    """Open a model's table of n-grams of the given `length`, or its vocabulary if that is `VOCABULARY_ORDER`.

    A vocabulary row holds the word's id and count. A row of the model's highest `order` holds the n-gram's count.
    A lower-order row holds the continuation count (distinct preceding words), the number of followers with a count
    of 1, 2 and 3 or more, and the total count of that last group.
    """
    if length == VOCABULARY_ORDER:
        return ShardedHashMap(f"{model_dir}/words", shards, 2)
    return ShardedHashMap(
        f"{model_dir}/{length}-grams", shards, 1 if length == order else 5
    )


def lookup_token_ids(
    texts: pa.Array, vocabulary: ShardedHashMap
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Look up the distinct tokens of `texts` in the vocabulary.

    Returns:
        The ids of the distinct tokens, followed by the begin token's id; their training counts; each token's index
        into the distinct tokens; and the token count per text.
    """
    hashes, token_counts = _hash_tokens(texts)
    encoded = pa.array(hashes).dictionary_encode()
    token_ids, train_counts = vocabulary.look_up(
        hash_keys(encoded.dictionary.to_numpy())
    )
    return (
        downcast_unsigned(np.append(token_ids, np.uint8(_BEGIN))),
        train_counts,
        encoded.indices.to_numpy().astype(np.intp),
        token_counts,
    )


def count_ngrams(docs: DataFrame, model_dir: str, order: int) -> None:
    """Write the vocabulary and the n-gram counts of every order to `model_dir`.

    The Parquet table `manifest` is written last and marks the model as complete. It has one row per `order`, with
    the number of `shards`, the `total` count and the count-of-counts (`frequencies`).
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitized_text().alias("text"))
    total_bytes = docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0]
    shards = ceil((total_bytes or 1) / SHARD_TEXT_BYTES)

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def count_words(text_slice: pa.Array) -> _PartialSums:
            hashes, counts = np.unique(_hash_tokens(text_slice)[0], return_counts=True)
            return _PartialSums([hashes], [downcast_unsigned(counts)])

        return _emit_message_batches(
            map(count_words, _iter_text_slices(batches)), shards
        )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = open_ngram_table(model_dir, shards, VOCABULARY_ORDER, order)

        def extract_ngrams(text_slice: pa.Array) -> _PartialSums:
            token_ids, _, token_indices, token_counts = lookup_token_ids(
                text_slice, vocabulary
            )
            padded_indices, positions = pad_tokens(token_indices, token_counts, order)
            padded_ids = token_ids.take(padded_indices)
            starts = positions - (order - 1)
            keys = [padded_ids[offset:].take(starts) for offset in range(order)]
            return _PartialSums(keys, [np.ones(len(positions), np.uint8)])

        return _emit_message_batches(
            map(extract_ngrams, _iter_text_slices(batches)), shards
        )

    def write_tables(count_fn: Callable, lengths: Iterable[int]) -> DataFrame:
        # Send an empty message to every shard so that it is written even if no n-gram hashes to it.
        empty_messages = docs.sparkSession.range(shards, numPartitions=1).selectExpr(
            "int(id) AS shard"
        )
        messages = union_all(
            [
                texts.mapInArrow(count_fn, from_arrow_schema(_MESSAGE_SCHEMA)),
                empty_messages,
            ]
        )
        for length in lengths:
            messages = _aggregate_and_store(
                messages,
                length,
                open_ngram_table(model_dir, shards, length, order),
                shards,
            )
        return messages.select("entry.*")

    entries = materialize(
        write_tables(count_partition_words, [VOCABULARY_ORDER]), "vocabulary"
    ).union(write_tables(count_partition_ngrams, range(order, 0, -1)))
    frequencies = F.array(*[F.sum(F.col("frequencies")[index]) for index in range(5)])
    manifest = entries.groupBy("order").agg(
        F.sum("total").alias("total"), frequencies.alias("frequencies")
    )
    write_parquet(manifest.withColumn("shards", F.lit(shards)), f"{model_dir}/manifest")


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (batch["text"][rows] for batch in batches for rows in slices(batch["text"]))


def _emit_message_batches(
    parts: Iterable[_PartialSums], shards: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(len(sums.keys[0]) for sums in buffer) >= _BUFFERED_ROWS:
            yield pa.RecordBatch.from_pylist(
                _PartialSums.stacked(buffer).messages(shards), _MESSAGE_SCHEMA
            )
            buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(
            _PartialSums.stacked(buffer).messages(shards), _MESSAGE_SCHEMA
        )


def _aggregate_and_store(
    messages: DataFrame, length: int, table: ShardedHashMap, shards: int
) -> DataFrame:
    """Shuffle one order's blocks by shard, aggregate and write each shard, and return the next order's messages."""

    def process_shard(incoming: pa.Table) -> pa.Table:
        shard = incoming["shard"][0].as_py()
        is_vocabulary = length == VOCABULARY_ORDER
        sums, hashes = _PartialSums.received(incoming, max(length, 1)).summed()
        counts = sums.values[0]
        values = (
            [_assign_word_ids(counts, shard, shards), counts]
            if is_vocabulary
            else sums.values
        )
        table.write_shard(shard, hashes, values, whole_hashes=is_vocabulary)
        frequencies = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[
            1:
        ].tolist()
        shard_entry = {
            "order": length,
            "total": int(counts.sum()),
            "frequencies": frequencies,
        }
        entries = [
            {"shard": shard, "entry": entry}
            for entry in [shard_entry, *incoming["entry"].drop_null().to_pylist()]
        ]
        blocks = [
            block
            for part in _derive_lower_order_sums(sums)
            for block in part.messages(shards)
        ]
        return pa.Table.from_pylist(entries + blocks, _MESSAGE_SCHEMA)

    return (
        messages.repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, messages.schema)
    )


def _assign_word_ids(counts: np.ndarray, shard: int, shards: int) -> np.ndarray:
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")[::-1]] = np.arange(len(counts))
    return ranks * np.uint64(shards) + np.uint64(shard + _FIRST_WORD)


def _derive_lower_order_sums(sums: _PartialSums) -> Iterator[_PartialSums]:
    # An n-gram made up entirely of begin tokens only occurs as a context, so its count is zero.
    nonzero_rows = np.flatnonzero(sums.values[0])
    if len(sums.keys) == 1 or not len(nonzero_rows):
        return
    keys = [column[nonzero_rows] for column in sums.keys]
    counts = sums.values[0][nonzero_rows]
    ones = np.ones(len(nonzero_rows), np.uint8)
    zeros = np.zeros(len(nonzero_rows), np.uint8)
    yield _PartialSums(keys[1:], [ones, zeros, zeros, zeros, zeros])
    yield _PartialSums(
        keys[:-1], [zeros, counts == 1, counts == 2, counts > 2, counts * (counts > 2)]
    )
