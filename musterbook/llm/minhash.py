"""Shingle sets, min-max hash signatures, and exact Jaccard comparison of a bounded number of sets.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and the maximum
shingle under each permutation. Each matches between two sets with probability equal to their Jaccard similarity, so
a signature needs half as many permutations, and sampling the two without replacement lowers the variance.
"""

from fractions import Fraction
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa

from musterbook.llm.arrays import sizes_to_offsets, extend_hash, mix, concat_ranges
from musterbook.llm.texts import hash_words

ROWS_PER_BAND = 6


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the offsets of each set.

    A text with fewer than `shingle_size` words has one shingle, and a text without words has none.
    """
    word_hashes, word_counts = hash_words(texts)
    starts = sizes_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = padded[:-shingle_size]
    for shift in range(1, shingle_size):
        hashes = extend_hash(hashes, padded[shift : shift - shingle_size])
    sizes = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    shingles = hashes[concat_ranges(starts[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def required_band_count(threshold: float, miss_probability: float) -> int:
    """Return the even number of LSH bands needed to miss a pair at `threshold` with at most `miss_probability`."""
    if threshold == 1:
        return 2
    return 2 * ceil(log(miss_probability) / log(1 - threshold**ROWS_PER_BAND) / 2)


def compute_min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one column per set: its minimum under each permutation, then its maxima. Empty sets get zeros."""
    signatures = np.zeros((2, n_permutations, len(offsets) - 1), np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    values = (shingles >> 32).astype(np.uint32)
    starts = offsets[non_empty]
    permuted = np.empty_like(values)
    coefficients = (
        mix(np.arange(1, 2 * n_permutations + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(-1, 2)
    )
    for i, (multiplier, increment) in enumerate(coefficients):
        # Multiplying by an odd number permutes the 32-bit integers.
        np.multiply(values, multiplier | 1, out=permuted)
        permuted += increment
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, -1)


def compute_lsh_buckets(
    shingles: np.ndarray, offsets: np.ndarray, n_bands: int
) -> np.ndarray:
    """Return one row per set, with its LSH bucket in each band.

    A band holds only minima or only maxima, so that its rows come from different permutations and are independent.
    """
    signatures = compute_min_max_signatures(
        shingles, offsets, n_bands * ROWS_PER_BAND // 2
    ).reshape(n_bands, ROWS_PER_BAND, -1)
    buckets = np.arange(n_bands, dtype=np.uint64)[:, None]
    for row in range(ROWS_PER_BAND):
        buckets = extend_hash(buckets, signatures[:, row])
    return buckets.T.astype(np.int64)


def find_spanning_edges(
    shingles: np.ndarray,
    sizes: np.ndarray,
    components: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a spanning forest over the `components` linked by similar sets, as one row of two ids per edge.

    Each set in `probes` is compared with all others through an inverted index. A shingle present in most sets is
    indexed by the sets that lack it instead. This preserves the symmetric differences between sets and keeps the
    index small for near-duplicates.
    """
    n_sets = len(sizes)
    set_ids = np.repeat(np.arange(n_sets), sizes)
    _, term_ids, doc_freq = np.unique(shingles, return_inverse=True, return_counts=True)
    common_terms = np.flatnonzero(2 * doc_freq > n_sets)
    is_common = (2 * doc_freq > n_sets)[term_ids]
    is_absent = np.ones((n_sets, len(common_terms)), bool)
    is_absent[
        set_ids[is_common], np.searchsorted(common_terms, term_ids[is_common])
    ] = False
    absent_rows, absent_cols = np.nonzero(is_absent)
    set_ids = np.append(set_ids[~is_common], absent_rows)
    term_ids = np.append(term_ids[~is_common], common_terms[absent_cols])
    term_counts = np.bincount(set_ids, minlength=n_sets)
    posting_counts = np.bincount(term_ids)
    terms_by_set = term_ids[np.argsort(set_ids, kind="stable")]
    term_offsets = sizes_to_offsets(term_counts)
    postings = set_ids[np.argsort(term_ids)]
    posting_offsets = sizes_to_offsets(posting_counts)

    components, edges = components.copy(), []
    for probe in probes:
        if not (is_candidate := (components != components[probe]) & (sizes > 0)).any():
            break
        probe_terms = terms_by_set[term_offsets[probe] : term_offsets[probe + 1]]
        overlap = np.bincount(
            postings[
                concat_ranges(posting_offsets[probe_terms], posting_counts[probe_terms])
            ],
            minlength=n_sets,
        )
        symmetric_diff = term_counts + term_counts[probe] - 2 * overlap
        size_sum = sizes + sizes[probe]
        is_similar = (size_sum - symmetric_diff) * threshold.denominator >= (
            size_sum + symmetric_diff
        ) * threshold.numerator
        if len(matched_components := np.unique(components[is_similar & is_candidate])):
            edges += [(components[probe], other) for other in matched_components]
            components[np.isin(components, matched_components)] = components[probe]
    return np.array(edges, np.int64).reshape(-1, 2)
