"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting for a batch of texts.

A byte window is a trigger if its first or last rolling hash is the minimum in the window. This
depends only on the window's content, so identical strings are split identically, and it bounds the
distance between triggers. A phrase runs from one trigger to the end of the next, so no phrase
suffix longer than a trigger is a prefix of another. Corpus suffixes can therefore be sorted by the
remainder of their phrase (dictionary suffix array), then by the following phrases (parse suffix
array).

A *context* starts just after one trigger's start and ends ``length`` bytes after the start of the
next. It contains every substring of ``length`` bytes whose first trigger is the latter. Its *lead*
is the part before that trigger, and its *tail* is the remainder.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.frames import lengths_to_offsets
from quayside.llm.suffix_arrays import (
    build_lcp_array,
    build_suffix_array,
    append_sentinels,
)

_HASHED_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TRIGGER_SYMBOL = 256


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits texts so that every substring of ``length`` bytes contains a complete phrase."""

    length: int

    def __post_init__(self):
        if self.max_gap < 1:
            raise ValueError(f"repeats must be at least {_HASHED_BYTES + 2} bytes long")

    @property
    def max_gap(self) -> int:
        """The number of consecutive windows guaranteed to include a trigger."""
        return (self.length - _HASHED_BYTES + 1) // 3

    @property
    def window(self) -> int:
        return self.max_gap + _HASHED_BYTES

    def triggers(
        self, data: bytes, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of each trigger in the concatenated texts."""
        if len(data) < self.window:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # Reading eight bytes as an integer at every offset gives a base-256 rolling hash.
        rolling_hashes = np.ndarray(
            len(data) - _HASHED_BYTES + 1, "<u8", data, strides=(1,)
        )
        hashes = (rolling_hashes * _HASH_MULTIPLIER >> 32).astype(np.uint32)
        window_min, width = hashes, 1
        while width <= self.max_gap:
            step = min(width, self.max_gap + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        is_trigger = (
            np.minimum(hashes[: -self.max_gap], hashes[self.max_gap :]) == window_min
        )
        starts = np.flatnonzero(is_trigger)
        text_idx = np.searchsorted(text_offsets, starts, side="right") - 1
        in_bounds = starts + self.window <= text_offsets[text_idx + 1]
        return starts[in_bounds], text_idx[in_bounds]

    def repeated_offsets(
        self, contexts: list[bytes], lead_lengths: list[int], bucket_ids: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's first and last offset of a substring shared with another context.

        Contexts are compared only within a bucket, where all tails start with the same phrase.
        The last offset is -1 for a context with no repeats.
        """
        lead_ranks, lead_starts = _rank_dictionary_suffixes(
            contexts, lead_lengths, bucket_ids
        )
        tail_ranks, tail_lcp = self._rank_parse_suffixes(
            [c[n:] for c, n in zip(contexts, lead_lengths)]
        )

        n_substrings = np.array(
            [len(context) - self.length + 1 for context in contexts]
        )
        context_starts = lengths_to_offsets(n_substrings)[:-1]
        context_idx = np.repeat(np.arange(len(contexts)), n_substrings)
        offset = np.arange(len(context_idx)) - context_starts[context_idx]
        lead_rank = lead_ranks[lead_starts[context_idx] + offset]
        tail_rank = tail_ranks[context_idx]
        suffix_order = np.argsort(lead_rank * len(contexts) + tail_rank)

        same_lead_idx = np.flatnonzero(np.diff(lead_rank[suffix_order]) == 0)
        left = suffix_order[same_lead_idx]
        right = suffix_order[same_lead_idx + 1]
        lcp = np.array(lead_lengths)[context_idx[left]] - offset[left]
        lcp += _range_minima(tail_lcp, tail_rank[left], tail_rank[right])
        is_repeated = np.zeros(len(context_idx), bool)
        is_repeated[left[lcp >= self.length]] = is_repeated[
            right[lcp >= self.length]
        ] = True
        return (
            np.minimum.reduceat(
                np.where(is_repeated, offset, self.length), context_starts
            ),
            np.maximum.reduceat(np.where(is_repeated, offset, -1), context_starts),
        )

    def _rank_parse_suffixes(self, tails: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the tails' ranks in parse suffix order, and the LCP in bytes of adjacent tails."""
        data = b"".join(tails)
        tail_offsets = lengths_to_offsets([len(tail) for tail in tails])
        starts, tail_idx = self.triggers(data, tail_offsets)
        ends = np.minimum(
            np.append(starts[1:], len(data)) + self.window, tail_offsets[tail_idx + 1]
        )
        phrases = pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        n_phrases = np.bincount(tail_idx)
        parse = append_sentinels(
            pc.rank(phrases, tiebreaker="dense").to_numpy(), n_phrases
        )
        order = np.argsort(
            np.argsort(build_suffix_array(parse))[
                lengths_to_offsets(n_phrases + 1)[:-1]
            ]
        )

        padded = np.array(tails, f"S{self.length + 1}")[order, None].view(np.uint8)
        mismatches = padded[:-1] != padded[1:]
        mismatches[:, -1] = True
        sizes = np.diff(tail_offsets)[order]
        return np.argsort(order), np.minimum.reduce(
            [mismatches.argmax(axis=1), sizes[:-1], sizes[1:]]
        )


def _rank_dictionary_suffixes(
    contexts: list[bytes], lead_lengths: list[int], bucket_ids: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix ranks of the distinct leads, and each context's offset into those ranks.

    All leads in a bucket are followed by the same trigger, so it is encoded as a single symbol.
    """
    dictionary: dict[tuple[int, bytes], int] = {}
    entry_ids = [
        dictionary.setdefault((bucket_id, context[:lead_length]), len(dictionary))
        for bucket_id, context, lead_length in zip(bucket_ids, contexts, lead_lengths)
    ]
    entry_buckets, leads = zip(*dictionary)
    sizes = np.array([len(lead) + 1 for lead in leads])
    codes = np.frombuffer(b"".join(leads), np.uint8).astype(np.int64)
    codes = np.insert(codes, np.cumsum(sizes - 1), _TRIGGER_SYMBOL)
    symbols = append_sentinels(
        codes + np.repeat(entry_buckets, sizes) * (_TRIGGER_SYMBOL + 1), sizes
    )

    entry_offsets = lengths_to_offsets(sizes + 1)
    suffix_lengths = np.repeat(entry_offsets[1:] - 1, sizes + 1) - np.arange(
        len(symbols)
    )
    suffix_array = build_suffix_array(symbols)
    ranks = np.empty_like(suffix_array)
    ranks[suffix_array] = np.cumsum(
        build_lcp_array(symbols, suffix_array) < suffix_lengths[suffix_array]
    )
    return ranks, entry_offsets[entry_ids]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range. Ranges must be non-empty."""
    minima, width = np.zeros(len(starts), np.int64), 1
    while (active := ends - starts >= width).any():
        minima[active] = np.minimum(
            values[starts[active]], values[ends[active] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
