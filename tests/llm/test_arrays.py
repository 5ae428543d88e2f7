"""Test that chunked hashing matches hashing the whole array at once."""

import numpy as np
import pytest

from tradeloom.llm.arrays import ngram_buckets, rolling_hashes


@pytest.mark.parametrize("width", [1, 3, 8])
@pytest.mark.parametrize("count", [0, 2, 8, 2**15, 2**15 + 7, 100_000])
def test_ngram_buckets_match_high_bits_of_rolling_hashes(count, width):
    values = np.random.default_rng(count).integers(2**21, size=count, dtype=np.uint32)
    assert np.array_equal(
        ngram_buckets(values, width, 24), rolling_hashes(values, width) >> 40
    )
