"""Quality rules that filter out repetitive texts using a word-level suffix array.

Suffixes that start with a repeated word sequence form an interval of the text's suffix array whose
longest-common-prefix (LCP) values are at least the sequence's length. The deepest interval
containing a suffix gives the longest repeat starting there, and the maximal repeats among these
cover all repeated words. Each text is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once, column
from quayside.llm.frames import (
    WORD_PATTERN,
    with_arrow_columns,
    to_list_array,
    pack_passthrough_columns,
    lengths_to_offsets,
    text_or_empty,
)
from quayside.llm.suffix_arrays import (
    build_lcp_array,
    build_suffix_array,
    append_sentinels,
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_repeat_words long, longest_repeat long,
    covered_fraction double, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must satisfy to pass the repetition filter.

    Base rules: the text has at least ``min_words`` words, of which at most ``max_repeat_percent``
    are in repeated n-grams of ``window_words`` words. Suffix-array rules: maximal repeats of at
    least ``min_repeat_words`` cover at most ``max_covered_fraction`` of the characters in its
    words, and no repeat is longer than ``max_repeat_words``.
    """

    min_words: int = 50
    window_words: int = 3
    max_repeat_percent: int = 50
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def evaluate_repetition_rules(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and the ``base_failed`` and ``kept`` flags to each document.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``longest_repeat`` (in words), ``covered_fraction`` and ``repeat_spans``
    (the union of the maximal repeats, as end-exclusive word offsets). Occurrences may overlap, and
    the first occurrence is counted too. Null or empty texts have zero metrics and fail the minimum
    word count.
    """
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    within_limits = (F.col("covered_fraction") <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_repeat_words
    )
    n_dup_lines = evaluate_once(
        lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )
    return with_arrow_columns(
        documents, partial(_compute_metrics, rules), [text_or_empty()], _METRICS_SCHEMA
    ).withColumns(
        {
            "n_symbols": F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)).cast(
                "long"
            ),
            "n_dup_lines": n_dup_lines.cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_repetition_rules``, with all columns unchanged."""
    packed = documents.select(
        column("text"), pack_passthrough_columns(documents.columns)
    )
    return evaluate_repetition_rules(packed, rules).filter("kept").select("carried.*")


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> list:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    word_lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    is_word = word_lengths > 0
    text_idx = pc.list_parent_indices(word_lists).to_numpy()[is_word].astype(np.int64)
    n_words = np.bincount(text_idx, minlength=len(texts))

    # Give each text a disjoint range of word ids so the whole batch can share one suffix array.
    word_ids = words.dictionary_encode().indices.to_numpy()[is_word]
    repeat_lengths = _maximal_repeats(
        append_sentinels(text_idx * len(words) + word_ids, n_words)
    )
    word_lengths = np.insert(word_lengths[is_word], np.cumsum(n_words), 0)
    text_offsets = lengths_to_offsets(n_words + 1)
    text_starts = text_offsets[:-1]

    is_covered = _coverage_mask(repeat_lengths, rules.min_repeat_words)
    word_chars = np.add.reduceat(word_lengths, text_starts)
    return [
        n_words,
        word_chars,
        np.add.reduceat(
            _coverage_mask(repeat_lengths, rules.window_words),
            text_starts,
            dtype=np.int64,
        ),
        np.maximum.reduceat(repeat_lengths, text_starts),
        np.add.reduceat(word_lengths * is_covered, text_starts)
        / np.maximum(word_chars, 1),
        _mask_to_spans(is_covered, text_offsets),
    ]


def _maximal_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the longest repeat length at each position, or 0 if another repeat contains it."""
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    interval_depth = np.empty_like(lcp)
    interval_depth[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return np.where(interval_depth >= np.roll(interval_depth, 1), interval_depth, 0)


def _coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    pos = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, pos + repeat_lengths, 0)
        )
        > pos
    )


def _mask_to_spans(mask: np.ndarray, text_offsets: np.ndarray) -> pa.ListArray:
    starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    list_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_array(spans, list_offsets)
