"""NumPy helpers shared by the operators' executor-side code."""

from collections.abc import Callable

import numpy as np
import xxhash

# Longer spans are hashed individually, which at that length is faster than another vectorized pass.
_SHORT_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BLOCK_ROWS = 1 << 14


def apply_blockwise(
    function: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply a row-wise `function` to columns (or stacked columns) in small blocks to keep temporaries in CPU cache."""
    starts = range(0, columns[0].shape[-1] or 1, _BLOCK_ROWS)
    blocks = [
        function(*(column[..., start : start + _BLOCK_ROWS] for column in columns))
        for start in starts
    ]
    return np.concatenate(blocks, axis=-1)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more value. The result depends on the order of the values."""
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + values + np.uint64(1))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, eight bytes at a time, vectorized across spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = extend_hash(
        lengths.astype(np.uint64),
        mix(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        next_words = (
            u64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = extend_hash(hashes[pending], next_words)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(padded[starts[span] : ends[span]])
    return hashes


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of uint64 keys. Fast when distinct keys mostly differ in their high bits."""
    return sort_with_indices(keys)[1]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in ascending order, along with their `stable_argsort` indices.

    NumPy's `sort` is several times faster than `argsort`, so each index is packed into the low bits of its key.
    """
    index_bits = len(keys).bit_length()
    index_mask = np.uint64((1 << index_bits) - 1)
    packed = keys << np.uint64(64 - int(keys.max(initial=1)).bit_length())
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_keys = keys.take(order)
    # Keys that differ only in the overwritten bits are adjacent but may be out of order, so re-sort those runs.
    unsorted_prefixes = np.unique(
        packed[np.flatnonzero(sorted_keys[1:] < sorted_keys[:-1])] & ~index_mask
    )
    starts = np.searchsorted(packed, unsorted_prefixes)
    targets = concat_ranges(
        starts,
        np.searchsorted(packed, unsorted_prefixes | index_mask, "right") - starts,
    )
    sources = targets[np.argsort(sorted_keys[targets], kind="stable")]
    sorted_keys[targets], order[targets] = sorted_keys[sources], order[sources]
    return sorted_keys, order


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of sorted rows that differ from the previous row, including the first row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)
