"""Classify text quality by Kneser-Ney perplexity, with per-language thresholds.

Each block of texts looks up the counts of its distinct n-grams in the model's buckets through a
shuffle; only the tables of small n-gram orders are broadcast instead. Document shards and n-gram
orders are processed sequentially, so that only one such shuffle is on disk at a time.
"""

from collections.abc import Sequence
from contextvars import copy_context
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.frames import (
    pack_passthrough_columns,
    interim_steps,
    lengths_to_offsets,
    store,
    unpack_passthrough_columns,
    text_or_empty,
)
from quayside.llm.kneser_ney import (
    NgramModel,
    block_size,
    fit_kneser_ney,
    read_buckets,
    smooth_counts,
)
from quayside.llm.ngram_blocks import (
    MESSAGE_SCHEMA,
    SMALL_ROW_GROUP_OPTIONS,
    TokenBlock,
    map_blocks,
    read_message_keys,
    read_reply_counts,
    build_replies,
    store_blocks,
)
from quayside.operators.keyed import join_lookup
from quayside.session import default_settings
from quayside.workspace import scratch_scope

# Weights are fixed-point log10 values at this scale, so a text's sum does not depend on its block.
WEIGHT_SCALE = 1 << 24

_LEVELS_PER_DECADE = 10_000


def select_trusted_texts(
    documents: DataFrame, labels: DataFrame, max_documents: int | None = None
) -> DataFrame:
    """Return the distinct texts of all documents labelled ``quality`` 1 and not ``toxic`` 1.

    Set ``max_documents`` to sample at most that many ids by hash, e.g. for a trial run.
    """
    trusted_ids = labels.filter(_is_trusted()).select("doc_id").distinct()
    if max_documents is not None:
        trusted_ids = F.broadcast(
            trusted_ids.orderBy(F.xxhash64("doc_id")).limit(max_documents)
        )
    # Materialize so the full-corpus shuffle is freed before the next one and is not recomputed.
    return store(
        documents.join(trusted_ids, "doc_id", "semi").select("text")
    ).distinct()


def fit_on_trusted(
    documents: DataFrame, labels: DataFrame
) -> tuple[NgramModel, DataFrame]:
    """Fit a model on all trusted texts and return it with their ``text_hash`` values.

    No copy of the training texts is left on disk.
    """
    outer_context = copy_context()
    with scratch_scope(documents.sparkSession):
        training = select_trusted_texts(documents, labels)
        hashes = outer_context.run(store, training.select(text_hash()))
        return outer_context.run(fit_kneser_ney, training), hashes


def score_perplexity(
    documents: DataFrame,
    model: NgramModel,
    keep_columns: Sequence[str] = ("doc_id", "lang"),
    shards: int = 6,
    broadcast_ngrams: int = 1 << 18,
) -> DataFrame:
    """Return ``keep_columns``, ``n_tokens``, ``log10_probability`` and ``perplexity`` per document.

    The end marker counts as a token, so a null or empty text has one token. Results do not depend
    on ``shards`` or the ``broadcast_ngrams`` limit. ``documents`` is scanned once per shard.
    """
    spark = documents.sparkSession
    cumulative_sizes = accumulate(table.size for table in model.tables)
    small_tables = [
        table
        for table, size in zip(model.tables, cumulative_sizes)
        if size <= broadcast_ngrams
    ]
    local_tables = spark.sparkContext.broadcast(
        [read_buckets(table.rows.toArrow(), table.width) for table in small_tables]
    )
    discounts = [table.discounts for table in model.tables]
    score_block = partial(
        _sum_ngram_weights, local_tables, discounts, model.total, model.unknown
    )

    shard_results = []
    for shard in range(shards):
        texts = documents.filter(
            F.pmod(F.xxhash64(text_or_empty()), F.lit(shards)) == shard
        )
        with default_settings(spark, SMALL_ROW_GROUP_OPTIONS), interim_steps(
            spark
        ) as store_result:
            blocks, n_tokens = store_blocks(
                texts, model.order, block_size(model.bucket_size), keep_columns
            )
            lengths = range(model.order, len(small_tables), -1)
            lookups = [
                store(_lookup_block_ngrams(blocks, n_tokens, model, length))
                for length in lengths
            ]
            replies = reduce(DataFrame.union, lookups) if lookups else None
            schema = "block long, place long, n_tokens long, total long"
            weight_sums = map_blocks(blocks, model.order, score_block, schema, replies)
            if keep_columns:
                passthrough = blocks.select(
                    "block", F.posexplode("carried").alias("place", "carried")
                )
                weight_sums = weight_sums.join(
                    passthrough.hint("merge"), ["block", "place"]
                )
            shard_results.append(store_result(weight_sums.drop("block", "place")))
    local_tables.destroy(blocking=True)

    log10_probability = (
        F.col("total") / WEIGHT_SCALE + F.col("n_tokens") * model.log10_unknown
    )
    scored = reduce(DataFrame.union, shard_results).withColumns(
        {
            "log10_probability": log10_probability,
            "perplexity": F.pow(10.0, -log10_probability / F.col("n_tokens")),
        }
    )
    score_columns = ["n_tokens", "log10_probability", "perplexity"]
    return (
        unpack_passthrough_columns(scored, *score_columns)
        if keep_columns
        else scored.select(score_columns)
    )


def text_hash() -> Column:
    """Return the hash column that ``select_held_out_examples`` uses to identify a scored text."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def select_held_out_examples(
    scored: DataFrame, labels: DataFrame, training: DataFrame
) -> DataFrame:
    """Return ``lang``, ``perplexity`` and ``is_good`` for held-out trusted and low-quality texts.

    Low-quality texts are labelled ``quality`` 0. ``scored`` must have ``doc_id`` and ``text_hash``;
    ``training`` must have ``text_hash`` or ``text``. Examples are deduplicated, and any text that
    also appears in ``training`` is excluded.
    """
    doc_labels = labels.filter(_is_trusted() | (F.col("quality") == 0))
    doc_labels = doc_labels.select("doc_id", _is_trusted().alias("is_good")).distinct()
    examples = scored.join(doc_labels, "doc_id").select(
        "text_hash", "lang", "perplexity", "is_good"
    )
    train_hashes = training.select(
        "text_hash" if "text_hash" in training.columns else text_hash()
    )
    return examples.distinct().join(train_hashes, "text_hash", "anti").drop("text_hash")


def apply_language_thresholds(
    scored: DataFrame, quantile: float = 0.9, examples: DataFrame | None = None
) -> DataFrame:
    """Add ``threshold``, the maximum ``perplexity`` for the row's ``lang``, and a ``kept`` flag.

    The threshold is the ``quantile`` of the language's positive (``is_good``) ``examples``, so any
    amount of low-quality text above it is rejected. If there are also negative examples, it is
    raised to the midpoint of the gap that best separates the two classes, so that good text is not
    rejected just to meet a quota. Without ``examples``, every scored row is treated as positive,
    which only drops a fixed fraction.

    A language with no positive examples falls back to the highest threshold of the others; if no
    language has any, the threshold is null and all rows are kept. The threshold is inclusive, and
    null is treated as its own language.
    """
    rows = store(
        scored.select(pack_passthrough_columns(scored.columns), "lang", "perplexity")
    )
    if examples is None:
        examples = rows.withColumn("is_good", F.lit(True))
    thresholds = store(_compute_thresholds(examples, quantile))
    max_threshold = F.lit(thresholds.agg(F.max("threshold")).first()[0])
    joined = join_lookup(rows, thresholds, ["lang"])
    joined = joined.withColumn("threshold", F.coalesce("threshold", max_threshold))
    within_threshold = F.isnull("threshold") | (
        F.col("perplexity") <= F.col("threshold")
    )
    return unpack_passthrough_columns(
        joined.withColumn("kept", within_threshold), "threshold", "kept"
    )


def _is_trusted() -> Column:
    return (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)


def _compute_thresholds(examples: DataFrame, quantile: float) -> DataFrame:
    """Choose each language's threshold to maximize TPR - FPR, subject to TPR >= ``quantile``.

    Examples are pre-aggregated into bins 0.023 percent of perplexity wide, so the single task that
    handles a language receives only its histogram.
    """
    bin_index = F.ceil(F.log10("perplexity") * _LEVELS_PER_DECADE)
    histogram = examples.groupBy("lang", bin_index.alias("level")).agg(
        F.count_if("is_good").alias("good"),
        F.count_if(~F.col("is_good")).alias("junk"),
        F.min("perplexity").alias("lowest"),
        F.max("perplexity").alias("highest"),
    )
    lang_window = Window.partitionBy("lang")
    ordered_window = lang_window.orderBy("level")
    tpr, fpr = (
        F.try_divide(F.sum(label).over(ordered_window), F.sum(label).over(lang_window))
        for label in ("good", "junk")
    )
    midpoint = F.sqrt(F.col("highest") * F.lead("lowest").over(ordered_window))
    candidates = histogram.select(
        "lang",
        tpr.alias("reached"),
        F.coalesce(fpr - tpr, F.lit(0.0)).alias("loss"),
        F.coalesce(F.when(fpr.isNotNull(), midpoint), "highest").alias("cut"),
    )
    best_threshold = F.min_by("cut", F.struct("loss", "cut")).alias("threshold")
    return (
        candidates.filter(F.col("reached") >= quantile)
        .groupBy("lang")
        .agg(best_threshold)
    )


def _lookup_block_ngrams(
    blocks: DataFrame, n_tokens: int, model: NgramModel, length: int
) -> DataFrame:
    """Look up each block's n-grams of the given ``length`` and return their counts as replies.

    When the input is larger than the training set, requests are salted by block and each bucket is
    replicated, so a task handles about ``bucket_size`` keys at a time however small the model is.
    """
    table = model.tables[length - 1]
    n_buckets = model.buckets
    width = table.width
    n_replicas = n_tokens // (n_buckets * model.bucket_size) + 1

    def build_requests(block: TokenBlock, _: None) -> pa.Table:
        keys = np.sort(block.ngrams(length)[1])
        return block.parcels(keys[np.append(True, keys[1:] != keys[:-1])], n_buckets)

    def handle_requests(messages: pa.Table, rows: pa.Table) -> pa.Table:
        return build_replies(
            messages,
            _lookup_counts(*read_buckets(rows, width), read_message_keys(messages)),
        )

    requests = map_blocks(blocks, model.order, build_requests, MESSAGE_SCHEMA)
    requests = requests.withColumn(
        "copy", F.pmod(F.xxhash64("block"), F.lit(n_replicas)).cast("int")
    )
    replicas = table.rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    cogrouped = requests.groupBy("bucket", "copy").cogroup(
        replicas.groupBy("bucket", "copy")
    )
    return (
        cogrouped.applyInArrow(handle_requests, MESSAGE_SCHEMA)
        .drop("keys")
        .withColumn("length", F.lit(length))
    )


def _lookup_counts(
    keys: np.ndarray, counts: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the counts of ``query_keys`` in sorted ``keys``. Unseen n-grams get zeros."""
    result = np.zeros((len(query_keys), counts.shape[1]), np.int64)
    if len(keys):
        indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        matched = np.flatnonzero(keys[indices] == query_keys)
        result[matched] = counts.take(indices[matched], axis=0)
    return result


def _sum_ngram_weights(
    local_tables: Broadcast,
    discounts: Sequence[Sequence[float]],
    total: int,
    unknown: float,
    block: TokenBlock,
    replies: pa.Table | None,
) -> pa.Table:
    """Return each text's token count and the sum of its n-gram weights across all orders.

    An n-gram's weight is the log ratio of its last word's probability to the backed-off
    probability, plus the log of its backoff weight as a context. Unseen n-grams contribute 0.
    """
    n_tokens = len(block.tokens)
    p = unknown
    context_total = total or 1
    context_backoff = 1.0
    weights = np.zeros(n_tokens, np.int64)
    for length in range(1, block.order + 1):
        end_indices, keys = block.ngrams(length)
        keys, inverse = np.unique(keys, return_inverse=True)
        if length <= len(local_tables.value):
            counts = _lookup_counts(*local_tables.value[length - 1], keys)
        else:
            counts = read_reply_counts(
                replies.filter(pc.equal(replies["length"], length))
            )
            counts = counts.reshape(len(keys), -1)
        # Positions where no n-gram of this length ends point to a trailing row of zero padding.
        key_indices = np.full(n_tokens, len(keys))
        key_indices[end_indices] = inverse
        smoothed = smooth_counts(
            np.pad(counts, [(0, 1), (0, 0)]), discounts[length - 1 :]
        )
        discounted, totals, backoff = (values[key_indices] for values in smoothed)
        p_backoff = context_backoff * p
        p = discounted / context_total + p_backoff
        weights += np.rint(np.log10(p / p_backoff * backoff) * WEIGHT_SCALE).astype(
            np.int64
        )
        context_total = np.roll(totals, 1)
        context_backoff = np.roll(backoff, 1)
    return pa.table(
        {
            "block": np.full(len(block.lengths), block.number),
            "place": np.arange(len(block.lengths)),
            "n_tokens": np.diff(block.bounds) - (block.order - 1),
            "total": np.diff(lengths_to_offsets(weights)[block.bounds]),
        }
    )
