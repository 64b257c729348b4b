"""Suffix arrays and longest-common-prefix (LCP) arrays for a batch of integer sequences."""

import numpy as np


def append_sentinels(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append a unique low sentinel to each concatenated sequence so matches stop at its end."""
    shifted = symbols.astype(np.int64) + len(lengths)
    return np.insert(shifted, np.cumsum(lengths), np.arange(len(lengths)))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, given ``append_sentinels`` output.

    Uses prefix doubling: each pass doubles the prefix length and re-sorts only the tied suffixes.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    rank = np.empty(size, np.int64)
    active_idx = np.arange(size)
    keys = symbols[suffix_array]
    prefix_length = 1
    while len(active_idx):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[suffix_array[active_idx]] = np.maximum.accumulate(
            np.where(is_group_start, active_idx, 0)
        )
        active_idx = active_idx[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = suffix_array[active_idx]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[active_idx], keys = tied_suffixes[sort_order], keys[sort_order]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length between each suffix array entry and its predecessor.

    Only left-maximal matches are computed directly; any other match ends at the same position as
    the match one symbol earlier. This takes O(n log n) comparisons even on periodic text.
    """
    size = len(symbols)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    is_left_maximal = np.roll(symbols, 1) != symbols[predecessor - 1]
    active_idx = np.flatnonzero(is_left_maximal & (symbols == symbols[predecessor]))
    match_end, width = np.arange(size), 1
    while len(active_idx):
        width = min(2 * width, size // len(active_idx))
        suffix_pos = match_end[active_idx, None] + np.arange(width)
        predecessor_pos = suffix_pos + (predecessor[active_idx] - active_idx)[:, None]
        matches = symbols.take(suffix_pos, mode="clip") == symbols.take(
            predecessor_pos, mode="clip"
        )
        all_match = matches.all(axis=1)
        match_end[active_idx] += np.where(all_match, width, matches.argmin(axis=1))
        active_idx = active_idx[all_match]
    return np.maximum.accumulate(match_end)[suffix_array] - suffix_array
