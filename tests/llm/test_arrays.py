"""Test the array helpers against their standard NumPy equivalents."""

import numpy as np
import pytest

from musterbook.llm.arrays import sort_with_indices, stable_argsort


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 5000])
def test_sort_matches_numpy_when_keys_differ_only_in_low_bits(size):
    rng = np.random.default_rng(size)
    full_range_keys, small_keys = (
        rng.integers(0, upper_bound, size, np.uint64) for upper_bound in (1 << 64, 50)
    )
    for keys in (
        full_range_keys,
        small_keys,
        small_keys * np.uint64(0),
        full_range_keys >> 60 << 60 | small_keys,
        ~small_keys,
    ):
        assert np.array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))
        assert np.array_equal(sort_with_indices(keys)[0], np.sort(keys))
