"""Read-only maps from 64-bit hashes to rows of integers, stored as sorted arrays and memory-mapped by workers.

The high 32 bits of a hash select a shard and, within it, a bucket of about `_BUCKET_SIZE` entries. A shard is an
Arrow file with four arrays:

    directory     the start offset of each bucket
    fingerprints  the low 32 bits of each hash, or the full hash, sorted by full hash
    row_numbers   for each entry, the index of its row of values
    rows          the deduplicated rows, which are few when the values are counts

With 32-bit fingerprints an entry takes about six bytes, and the false positive rate for absent keys
is `_BUCKET_SIZE / 2**32`.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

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
from musterbook.llm.shared_files import memory_map_file, write_atomically

_BUCKET_SIZE = 16
# NumPy reads this many adjacent fingerprints about as fast as one. A lookup first probes two such groups.
_GROUP_SIZE = 4
_PROBE_WINDOW_SIZE = 2 * _GROUP_SIZE
# Memory mappings are limited per process. At this limit, the most recently mapped shard is evicted.
_MAX_MAPPED_FILES = 8192
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each hash. Shard ids are non-decreasing in the hash."""
    return ((hashes >> 32) * np.uint64(shards)) >> 32


def group_by_shard(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each non-empty shard with the indices of its hashes in ascending order."""
    shard_ids = apply_blockwise(
        lambda block: downcast_unsigned(assign_shards(block, shards)), hashes
    )
    order = np.argsort(shard_ids, kind="stable")
    for start, end in pairwise([*find_run_starts(shard_ids.take(order)), len(order)]):
        yield int(shard_ids[order[start]]), order[start:end]


def get_shard_slices(hashes: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    """Like `group_by_shard`, but return slices. The hashes must already be sorted by shard."""
    return [
        (shard, slice(int(indices[0]), int(indices[-1]) + 1))
        for shard, indices in group_by_shard(hashes, shards)
    ]


def _buckets(
    hashes: np.ndarray, shards: int, buckets: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of each hash and its relative position in that bucket's range, scaled to 2**32."""
    scaled = (((hashes >> 32) * np.uint64(shards)) & _LOW_32_BITS_MASK) * np.uint64(
        buckets
    )
    return (scaled >> 32).view(np.int64), (scaled & _LOW_32_BITS_MASK).view(np.int64)


class _Shard(NamedTuple):
    """A memory-mapped shard. `groups` views the fingerprints as rows of `_GROUP_SIZE`, excluding the remainder."""

    directory: np.ndarray
    fingerprints: np.ndarray
    groups: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray


class ShardedHashMap:
    """A hash map stored as `shards` files in `folder`, with `width` values per row. Files are mapped lazily."""

    def __init__(self, folder: str, shards: int, width: int):
        self._folder = folder
        self._shards = shards
        self._width = width
        self._mapped: dict[int, _Shard] = {}

    def write_shard(
        self,
        shard: int,
        hashes: np.ndarray,
        values: Sequence[np.ndarray],
        whole_hashes: bool,
    ) -> None:
        """Write a shard from its distinct hashes and one column per value. Empty shards must also be written."""
        n_buckets = len(hashes) // _BUCKET_SIZE + 1
        buckets = apply_blockwise(
            lambda block: _buckets(block, self._shards, n_buckets)[0], hashes
        )
        order = (
            slice(None) if (hashes[:-1] < hashes[1:]).all() else stable_argsort(hashes)
        )
        row_hashes = reduce(extend_hash, values[1:], values[0].astype(np.uint64))
        distinct = np.sort(row_hashes)
        distinct = distinct[find_run_starts(distinct)]
        row_numbers = np.searchsorted(distinct, row_hashes)
        representatives = np.empty(len(distinct), np.int64)
        representatives[row_numbers] = np.arange(len(hashes))
        arrays = {
            "directory": downcast_unsigned(
                sizes_to_offsets(np.bincount(buckets, minlength=n_buckets))
            ),
            "fingerprints": hashes.astype(np.uint64 if whole_hashes else np.uint32)[
                order
            ],
            "row_numbers": downcast_unsigned(row_numbers)[order],
            "rows": downcast_unsigned(
                np.stack([column[representatives] for column in values], axis=1).ravel()
            ),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )
        with pa.ipc.new_file(sink := pa.BufferOutputStream(), batch.schema) as writer:
            writer.write_batch(batch)
        write_atomically(self._folder, f"{shard:06d}.arrow", sink.getvalue())

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one unsigned array per value column, no wider than the stored dtype, with zeros for absent hashes."""
        if not len(hashes):
            return np.zeros((self._width, 0), np.uint8)
        sorted_hashes, order = sort_with_indices(hashes)
        inverse = np.zeros(len(hashes), np.min_scalar_type(len(hashes)))
        inverse[order[1:]] = np.cumsum(
            sorted_hashes[1:] != sorted_hashes[:-1], dtype=inverse.dtype
        )
        return apply_blockwise(
            self._search, sorted_hashes.take(find_run_starts(sorted_hashes))
        ).take(inverse, axis=1)

    def _shard(self, shard_id: int) -> _Shard:
        if shard_id not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED_FILES:
                self._mapped.popitem()
            with memory_map_file(self._folder, f"{shard_id:06d}.arrow") as file:
                arrays = [
                    array.values.to_numpy()
                    for array in pa.ipc.open_file(file).get_batch(0).columns
                ]
            directory, fingerprints, row_numbers, rows = arrays
            if len(fingerprints) < _PROBE_WINDOW_SIZE:
                # The padding is outside every bucket, so it can be read but is never returned as a match.
                fingerprints = np.pad(fingerprints, (0, _PROBE_WINDOW_SIZE))
                row_numbers = np.pad(row_numbers, (0, _PROBE_WINDOW_SIZE))
                rows = np.pad(rows, (0, self._width))
            groups = fingerprints[
                : len(fingerprints) // _GROUP_SIZE * _GROUP_SIZE
            ].reshape(-1, _GROUP_SIZE)
            self._mapped[shard_id] = _Shard(
                directory, fingerprints, groups, row_numbers, rows
            )
        return self._mapped[shard_id]

    def _search(self, hashes: np.ndarray) -> np.ndarray:
        """Look up sorted hashes. Only the reads are per shard; the arithmetic is vectorized across all shards."""
        shard_spans = [
            (self._shard(shard_id), span)
            for shard_id, span in get_shard_slices(hashes, self._shards)
        ]
        offsets = [span.start for _, span in shard_spans] + [len(hashes)]
        bucket_counts = np.repeat(
            [len(shard.directory) - 1 for shard, _ in shard_spans], np.diff(offsets)
        )
        buckets, fractions = _buckets(hashes, self._shards, bucket_counts)
        bucket_starts = np.concatenate(
            [shard.directory.take(buckets[span]) for shard, span in shard_spans],
            dtype=np.int64,
        )
        bucket_ends = np.concatenate(
            [shard.directory[1:].take(buckets[span]) for shard, span in shard_spans],
            dtype=np.int64,
        )
        sizes = bucket_ends - bucket_starts
        query_fingerprints = hashes.astype(shard_spans[0][0].fingerprints.dtype)

        # Hashes are uniform within a bucket, so most entries fall in the window around their interpolated position.
        estimate = bucket_starts + np.maximum(
            (fractions * sizes >> 32) - _GROUP_SIZE // 2, 0
        )
        max_group = np.repeat(
            [len(shard.groups) - 2 for shard, _ in shard_spans], np.diff(offsets)
        )
        start_group = np.clip(
            np.minimum(estimate, bucket_ends - _GROUP_SIZE - 1) // _GROUP_SIZE,
            0,
            max_group,
        )
        group_pairs = np.stack([start_group, start_group + 1], axis=1)
        windows = np.concatenate(
            [
                shard.groups.take(group_pairs[span], axis=0)
                for shard, span in shard_spans
            ]
        )
        matches = np.flatnonzero(
            windows.ravel() == np.repeat(query_fingerprints, _PROBE_WINDOW_SIZE)
        )
        entries = np.full(len(hashes), -1)
        query_indices = matches // _PROBE_WINDOW_SIZE
        entries[query_indices] = (
            start_group.take(query_indices) * _GROUP_SIZE
            + matches
            - query_indices * _PROBE_WINDOW_SIZE
        )

        # Fall back to a full bucket scan for the remaining hashes.
        misses = np.flatnonzero((entries < bucket_starts) | (entries >= bucket_ends))
        positions = concat_ranges(bucket_starts[misses], sizes[misses])
        query_indices = np.repeat(misses, sizes[misses])
        scan_ranges = zip(
            shard_spans,
            pairwise(np.searchsorted(query_indices, offsets).tolist()),
            strict=True,
        )
        candidates = np.concatenate(
            [
                shard.fingerprints.take(positions[start:stop])
                for (shard, _), (start, stop) in scan_ranges
            ]
        )
        matches = np.flatnonzero(candidates == query_fingerprints.take(query_indices))
        entries[misses] = -1
        entries[query_indices[matches]] = positions[matches]

        row_numbers = np.concatenate(
            [shard.row_numbers.take(entries[span]) for shard, span in shard_spans],
            dtype=np.int64,
        )
        value_indices = row_numbers * self._width + np.arange(self._width)[:, None]
        return np.concatenate(
            [shard.rows.take(value_indices[:, span]) for shard, span in shard_spans],
            axis=1,
        ) * (entries >= 0)
