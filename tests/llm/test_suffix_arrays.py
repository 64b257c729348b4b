from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.suffix_arrays import (
    build_lcp_array,
    build_suffix_array,
    append_sentinels,
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=5))
def test_suffix_and_lcp_arrays_match_brute_force(sequences):
    symbols = append_sentinels(
        np.array(sum(sequences, []), int), np.array(list(map(len, sequences)))
    )
    suffixes = sorted(symbols[start:].tolist() for start in range(len(symbols)))
    suffix_array = build_suffix_array(symbols)
    assert [symbols[start:].tolist() for start in suffix_array] == suffixes
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert build_lcp_array(symbols, suffix_array).tolist() == expected_lcp


def test_long_periodic_sequence_avoids_quadratic_runtime():
    size = 200_000
    symbols = append_sentinels(np.arange(size) % 3, np.array([size]))
    assert build_lcp_array(symbols, build_suffix_array(symbols)).max() == size - 3
