"""Distributed training of an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Orders are counted from highest to lowest. Each text block's partial counts are shuffled to buckets
by n-gram key. A bucket aggregates them and returns each total to exactly one block containing the
n-gram, which then counts it towards its suffix and its context in the next lower order. No n-grams
are pruned, and no task holds more than one block or bucket at a time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import interim_steps
from quayside.llm.ngram_blocks import (
    MESSAGE_SCHEMA,
    SMALL_ROW_GROUP_OPTIONS,
    TokenBlock,
    assign_buckets,
    read_message_counts,
    map_blocks,
    read_message_keys,
    pack_counts,
    pack_keys,
    read_reply_counts,
    build_replies,
    store_blocks,
    unpack_keys,
)
from quayside.session import default_settings

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Adjusted counts are binned as 0, 1, 2, 3, 4 and 5+.
_COUNT_KINDS = 6


@dataclass(frozen=True)
class NgramTable:
    """The ``size`` n-grams of one order. ``rows`` holds each bucket's packed keys and counts.

    Each n-gram has ``width`` counts: its adjusted count and, below the highest order, the sum of
    its continuations' adjusted counts and how many of those are 1, 2 and 3+. ``discounts`` holds
    the discounts for adjusted counts of 0, 1, 2 and 3+.
    """

    rows: DataFrame
    size: int
    width: int
    discounts: tuple[float, ...]


@dataclass(frozen=True)
class NgramModel:
    """A model with one table per order, unigrams first, partitioned into ``buckets`` key ranges.

    ``total`` is the sum of the adjusted unigram counts. ``unknown`` is the probability of an unseen
    word, and the base of the interpolation for every token.
    """

    tables: tuple[NgramTable, ...]
    buckets: int
    bucket_size: int
    total: int
    unknown: float

    @property
    def order(self) -> int:
        return len(self.tables)

    @property
    def log10_unknown(self) -> float:
        return math.log10(self.unknown)

    @property
    def weights(self) -> DataFrame:
        """One row per n-gram, with its ``key``, ``discounted`` count and ``back_off`` weight."""
        schema = "key long, discounted double, back_off double"
        discounts = [table.discounts for table in self.tables]
        weights_by_order = (
            table.rows.mapInArrow(
                partial(_compute_ngram_weights, table.width, discounts[index:]), schema
            )
            for index, table in enumerate(self.tables)
        )
        return reduce(DataFrame.union, weights_by_order)


def fit_kneser_ney(
    trusted: DataFrame, order: int = 3, shards: int = 4, bucket_size: int = 1 << 19
) -> NgramModel:
    """Fit a model on the full text of every row in ``trusted``. Words are not normalised.

    Each order has three discounts, estimated from its counts of counts; with too little data they
    fall back to 0.5, 1 and 1.5. Unseen words share one entry in the uniform base distribution, so
    a model trained on no rows gives every text probability 1. Each task counts about
    ``bucket_size`` n-grams at a time, and buckets are processed in ``shards`` sequential groups.
    These two settings limit memory and disk usage and do not affect the results.
    """
    spark = trusted.sparkSession
    tables = []
    replies = None
    with default_settings(spark, SMALL_ROW_GROUP_OPTIONS), interim_steps(
        spark
    ) as store_result:
        blocks, n_tokens = store_blocks(trusted, order, block_size(bucket_size))
        buckets = n_tokens // bucket_size + 1
        for length in range(order, 0, -1):
            shard_results = []
            for shard in range(min(shards, buckets)):
                count_ngrams = partial(
                    _count_block_ngrams, length, buckets, shard, shards
                )
                messages = map_blocks(
                    blocks, order, count_ngrams, MESSAGE_SCHEMA, replies
                )
                shard_results.append(
                    store_result(_aggregate_bucket_counts(messages, share=length > 1))
                )
            aggregated = reduce(DataFrame.union, shard_results)
            replies = aggregated.filter("block IS NOT NULL").drop("keys", "sums")
            bucket_rows = aggregated.filter("block IS NULL").drop("block", "sums")
            sums = aggregated.agg(
                *(F.sum(F.col("sums")[k]) for k in range(_COUNT_KINDS + 1))
            )
            *counts_of_counts, total = (value or 0 for value in sums.first())
            discounts = _estimate_discounts(counts_of_counts)
            tables.insert(
                0,
                NgramTable(
                    bucket_rows,
                    sum(counts_of_counts),
                    1 if length == order else 5,
                    discounts,
                ),
            )
    discount_mass = sum(
        discounts[min(k, 3)] * n_words for k, n_words in enumerate(counts_of_counts)
    )
    unknown_prob = (
        discount_mass / total / (sum(counts_of_counts[1:]) + 1) if total else 1.0
    )
    return NgramModel(tuple(tables), buckets, bucket_size, total, unknown_prob)


def block_size(bucket_size: int) -> int:
    """Return the tokens per block. A token uses about twice the memory of a bucketed n-gram."""
    return math.ceil(bucket_size / 2)


def read_buckets(
    rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``NgramTable`` rows into sorted keys and their counts."""
    rows = rows.sort_by("bucket") if len(rows) > 1 else rows
    keys = np.concatenate(
        [unpack_keys(packed) for packed in [b"", *rows["keys"].to_pylist()]]
    )
    return keys, read_message_counts(rows).reshape(-1, width)


def smooth_counts(
    counts: np.ndarray, discounts: Sequence[Sequence[float]]
) -> tuple[np.ndarray, ...]:
    """Return each n-gram's discounted count, context total and back-off weight.

    The last two are 1 if the n-gram is never a context. ``discounts`` starts at the n-gram's order.
    """
    adjusted, *context_stats = counts.T
    discounted = adjusted - np.take(discounts[0], np.minimum(adjusted, 3))
    if not context_stats:
        return discounted, np.ones(len(counts)), np.ones(len(counts))
    total, *counts_of_counts = context_stats
    discount_mass = sum(
        discount * n
        for discount, n in zip(discounts[1][1:], counts_of_counts, strict=True)
    )
    divisor = np.maximum(total, 1)
    return discounted, divisor, np.where(total > 0, discount_mass / divisor, 1.0)


def _count_block_ngrams(
    length: int,
    buckets: int,
    shard: int,
    shards: int,
    block: TokenBlock,
    shares: pa.Table | None,
) -> pa.Table:
    """Compute a block's partial counts for the n-grams in one shard.

    Below the highest order, the adjusted count is the number of distinct words preceding the
    n-gram, except at the start of a text, where there can be none. It is 0 for a run of
    beginning-of-sequence tokens, which only occurs as a context.
    """
    positions, keys = block.ngrams(length)
    in_shard = assign_buckets(keys, buckets) % shards == shard
    positions = positions[in_shard]
    keys, inverse = np.unique(keys[in_shard], return_inverse=True)
    increments = [np.ones(len(positions))]
    if shares is not None:
        ends, higher_order_keys = block.ngrams(length + 1)
        higher_order_counts = np.zeros(len(block.tokens) + 1)
        higher_order_counts[
            ends[
                _representative_indices(
                    *np.unique(higher_order_keys, return_inverse=True)
                )
            ]
        ] = read_reply_counts(shares)
        word_index = block.position[positions] - (block.order - 1)
        next_counts = higher_order_counts[positions + 1]
        is_counted = (word_index >= 0) & (word_index < length - 1) | (
            higher_order_counts[positions] > 0
        )
        increments = [
            is_counted,
            next_counts,
            next_counts == 1,
            next_counts == 2,
            next_counts > 2,
        ]
    partial_counts = np.stack(
        [np.bincount(inverse, weights) for weights in increments], axis=1
    )
    return block.parcels(keys, buckets, partial_counts)


def _aggregate_bucket_counts(messages: DataFrame, share: bool) -> DataFrame:
    """Aggregate partial counts into one row per bucket, plus replies to the blocks if ``share``.

    Bucket rows have a null ``block``. Their ``sums`` holds the bucket's counts of counts, followed
    by the sum of its adjusted counts.
    """

    def aggregate_bucket(bucket_messages: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            read_message_keys(bucket_messages), return_inverse=True
        )
        partial_counts = read_message_counts(bucket_messages).reshape(len(inverse), -1)
        counts = np.stack(
            [np.bincount(inverse, weights) for weights in partial_counts.T], axis=1
        )
        adjusted = counts[:, 0].astype(np.int64)
        count_bins = np.minimum(adjusted, _COUNT_KINDS - 1)
        row = {
            "block": pa.nulls(1, pa.int64()),
            "bucket": bucket_messages["bucket"][:1],
            "keys": [pack_keys(keys)],
            **pack_counts(counts, np.array([0, len(keys)])),
            "sums": [
                [
                    *np.bincount(count_bins, minlength=_COUNT_KINDS).tolist(),
                    int(adjusted.sum()),
                ]
            ],
        }
        if not share:
            return pa.table(row)
        reply_counts = np.zeros(len(inverse))
        reply_counts[_representative_indices(keys, inverse)] = adjusted
        return pa.concat_tables(
            [pa.table(row), build_replies(bucket_messages, reply_counts)],
            promote_options="default",
        )

    return messages.groupBy("bucket").applyInArrow(
        aggregate_bucket, f"{MESSAGE_SCHEMA}, sums array<long>"
    )


def _representative_indices(keys: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each key, given ``np.unique``'s inverse indices."""
    indices = np.empty(len(keys), np.intp)
    indices[inverse] = np.arange(len(inverse))
    return indices


def _estimate_discounts(n: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for an order in which ``n[k]`` n-grams have adjusted count ``k``."""
    if all(n[1:5]):
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        if min(estimates) > 0:
            return (0.0, *estimates)
    return (0.0, *_FALLBACK_DISCOUNTS)


def _compute_ngram_weights(
    width: int, discounts: Sequence[Sequence[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = read_buckets(batch, width)
        discounted, _, back_off = smooth_counts(counts, discounts)
        columns = {
            "key": keys.view(np.int64),
            "discounted": discounted,
            "back_off": back_off,
        }
        yield pa.record_batch(columns)
