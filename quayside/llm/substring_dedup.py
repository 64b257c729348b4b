"""Corpus-wide deduplication of long substrings using prefix-free parsing.

Every substring of the minimum length contains a complete phrase, so repeats can only occur in the
*contexts* (see ``prefix_free``) of repeated phrases. Identical contexts are deduplicated by digest,
so a more repetitive corpus leaves less to sort. The remaining contexts are extracted from the texts
and suffix-sorted in one bucket per phrase, which makes identical substrings adjacent.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import (
    DOCUMENT_KEY,
    with_arrow_columns,
    to_list_array,
    pack_passthrough_columns,
    interim_steps,
    select_with_document_key,
    lengths_to_offsets,
    iter_slice_bounds,
    store,
    unpack_passthrough_columns,
    text_or_empty,
)
from quayside.llm.prefix_free import PrefixFreeParser
from quayside.operators.keyed import join_lookup

_LOCATION_KEY = [*DOCUMENT_KEY, "begin"]
_PHRASES_SCHEMA = "phrases array<struct<phrase: long, digest: long, begin: int, lead: int, size: int>>"
_REPEAT_OFFSETS_SCHEMA = "id_key long, text_key long, begin int, first long, last long"
_CONTEXT_BATCH_SIZE = 2048


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    keep: Sequence[str] = ("doc_id",),
    bucket_size: int = 8192,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` bytes that
    also occurs in another row (including a duplicate row) or elsewhere in the same text (including
    overlaps). All occurrences are removed. Spans are the maximal removed ranges, end-exclusive, and
    may split a multi-byte character. Nothing is removed from null, empty or short texts. A phrase
    with more than ``bucket_size`` distinct contexts is partitioned by substring rather than sorted
    in a single task, which does not affect the result.
    """
    texts = select_with_document_key(
        documents,
        pack_passthrough_columns(keep),
        text_or_empty().cast("binary").alias("text"),
    )
    with interim_steps(documents.sparkSession) as store_result:
        repeat_spans = store_result(
            _find_repeats(
                texts.drop("carried"), PrefixFreeParser(min_bytes), bucket_size
            )
        )
    deduplicated = with_arrow_columns(
        texts.join(repeat_spans, DOCUMENT_KEY, "left"),
        _remove_spans,
        ["text", "found"],
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        drop=["text", "found"],
    )
    return unpack_passthrough_columns(deduplicated, "n_bytes", "spans", "kept")


def _find_repeats(
    texts: DataFrame, parser: PrefixFreeParser, bucket_size: int
) -> DataFrame:
    """Return the spans covered by repeated substrings in each text, omitting texts with none."""
    contexts = _contexts_of_repeated_phrases(texts, parser)
    # Contexts unmatched by the left join are duplicates, so they are removed in full.
    last_offset = F.coalesce("last", F.col("size") - parser.length)
    span = F.struct(
        (F.col("begin") + F.coalesce("first", F.lit(0))).alias("start"),
        (F.col("begin") + last_offset + parser.length).alias("end"),
    )
    return (
        contexts.join(
            _find_repeats_in_unique_contexts(contexts, texts, parser, bucket_size),
            _LOCATION_KEY,
            "left",
        )
        .filter(last_offset >= 0)
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set(span).alias("found"))
    )


def _contexts_of_repeated_phrases(
    texts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Locate repeated phrases' contexts, using 64-bit phrase and context hashes for their bytes."""
    parsed = with_arrow_columns(
        texts, partial(_parse_phrases, parser), ["text"], _PHRASES_SCHEMA, drop=["text"]
    )
    phrases = parsed.select(*DOCUMENT_KEY, F.inline("phrases"))
    repeated_phrases = store(
        phrases.groupBy("phrase").count().filter("count > 1").select("phrase")
    )
    return store(
        phrases.filter(F.col("size") >= parser.length).join(
            repeated_phrases, "phrase", "semi"
        )
    )


def _find_repeats_in_unique_contexts(
    contexts: DataFrame, texts: DataFrame, parser: PrefixFreeParser, bucket_size: int
) -> DataFrame:
    """Return the location and first and last repeat offsets of each context that occurs once."""
    occurrence_aggs = (
        F.first(name).alias(name) for name in (*_LOCATION_KEY, "lead", "size")
    )
    is_unique = (F.count("*") == 1).alias("is_unique")
    distinct_contexts = store(
        contexts.groupBy("phrase", "digest").agg(is_unique, *occurrence_aggs)
    )
    buckets = (
        distinct_contexts.groupBy("phrase")
        .agg(
            (F.count("*") > bucket_size).alias("crowded"),
            F.bool_or("is_unique").alias("open"),
        )
        .filter("open")
    )
    contexts_with_bytes = store(
        _with_context_bytes(
            join_lookup(distinct_contexts, buckets, ["phrase"], "inner"), texts
        )
    )
    repeat_offsets = store(
        contexts_with_bytes.filter("NOT crowded")
        .groupBy("phrase")
        .agg(
            F.collect_list(
                F.struct("context", "lead", "is_unique", *_LOCATION_KEY)
            ).alias("members")
        )
        .mapInArrow(partial(_sort_buckets, parser), _REPEAT_OFFSETS_SCHEMA)
    )
    if (skewed_contexts := contexts_with_bytes.filter("crowded")).isEmpty():
        return repeat_offsets
    return repeat_offsets.unionByName(
        _find_repeats_by_digest(skewed_contexts, parser.length)
    )


def _with_context_bytes(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``context`` using Arrow, as Spark's substring would copy the full text for each slice."""
    location = F.struct("begin", "size", "lead", "phrase", "is_unique", "crowded")
    locations = contexts.groupBy(DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(location)).alias("places")
    )
    matched_texts = texts.join(store(locations), DOCUMENT_KEY).dropDuplicates(
        DOCUMENT_KEY
    )
    extracted = with_arrow_columns(
        matched_texts,
        _extract_contexts,
        ["text", "places"],
        "context array<binary>",
        ["text"],
    )
    exploded = extracted.select(
        *DOCUMENT_KEY, F.inline(F.arrays_zip("places", "context"))
    )
    return exploded.select(*DOCUMENT_KEY, "places.*", "context")


def _find_repeats_by_digest(contexts: DataFrame, length: int) -> DataFrame:
    """Find repeat offsets in oversized buckets by counting 128-bit substring digests."""
    offsets = F.sequence(F.lit(0), F.octet_length("context") - length)
    substring = F.substring("context", F.col("offset") + 1, length)
    substrings = contexts.withColumn("offset", F.explode(offsets)).withColumns(
        {"high": F.xxhash64(substring), "low": F.xxhash64(F.lit(1), substring)}
    )
    repeated_digests = store(
        substrings.groupBy("high", "low").count().filter("count > 1")
    )
    repeat_offset = F.when(F.col("count").isNotNull(), F.col("offset"))
    return store(
        substrings.filter("is_unique")
        .join(repeated_digests, ["high", "low"], "left")
        .groupBy(_LOCATION_KEY)
        .agg(
            F.min(repeat_offset).alias("first"),
            F.coalesce(F.max(repeat_offset), F.lit(-1)).alias("last"),
        )
    )


def _parse_phrases(parser: PrefixFreeParser, texts: pa.Array) -> list:
    """Parse each text into complete phrases, each paired with the context whose tail it starts."""
    data = b"".join(texts.to_pylist())
    text_offsets = lengths_to_offsets(pc.binary_length(texts))

    def hash_ranges(range_starts: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
        ranges = zip(range_starts.tolist(), range_ends.tolist())
        digests = [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in ranges]
        return np.array(digests, np.uint64).view(np.int64)

    triggers, text_idx = parser.triggers(data, text_offsets)
    phrase_idx = np.flatnonzero(text_idx[:-1] == text_idx[1:])
    phrase_starts = triggers[phrase_idx]
    text_starts = text_offsets[text_idx[phrase_idx]]
    context_starts = np.maximum(np.append(-1, triggers)[phrase_idx] + 1, text_starts)
    context_ends = np.minimum(
        phrase_starts + parser.length, text_offsets[text_idx[phrase_idx] + 1]
    )
    fields = {
        "phrase": hash_ranges(phrase_starts, triggers[phrase_idx + 1] + parser.window),
        "digest": hash_ranges(context_starts, context_ends),
        "begin": context_starts - text_starts,
        "lead": phrase_starts - context_starts,
        "size": context_ends - context_starts,
    }
    return [
        to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(phrase_starts, text_offsets),
        )
    ]


def _extract_contexts(texts: pa.Array, places: pa.ListArray) -> list:
    data = b"".join(texts.to_pylist())
    counts = places.value_lengths().to_numpy()
    relative_starts, sizes = (
        places.flatten().field(name).to_numpy() for name in ("begin", "size")
    )
    starts = (
        np.repeat(lengths_to_offsets(pc.binary_length(texts))[:-1], counts)
        + relative_starts
    )
    contexts = [
        data[start : start + size]
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return [to_list_array(pa.array(contexts), lengths_to_offsets(counts))]


def _sort_buckets(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in iter_slice_bounds(batch["members"], _CONTEXT_BATCH_SIZE):
            buckets = batch["members"][start:end]
            members = pa.RecordBatch.from_struct_array(buckets.flatten())
            first, last = parser.repeated_offsets(
                members["context"].to_pylist(),
                members["lead"].to_pylist(),
                pc.list_parent_indices(buckets).to_pylist(),
            )
            repeat_offsets = {name: members[name] for name in _LOCATION_KEY} | {
                "first": first,
                "last": last,
            }
            yield pa.record_batch(repeat_offsets).filter(members["is_unique"])


def _remove_spans(texts: pa.Array, found: pa.ListArray) -> list:
    spans, cleaned = [], texts.to_pylist()
    starts, ends = (values.to_numpy() for values in found.flatten().flatten())
    list_offsets = lengths_to_offsets(found.value_lengths().fill_null(0))
    for i, (low, high) in enumerate(pairwise(list_offsets)):
        spans.append(
            _merge_intervals(starts[low:high], ends[low:high]) if high > low else []
        )
        bounds = [0, *chain.from_iterable(spans[i]), None]
        cleaned[i] = b"".join(
            cleaned[i][start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    return [pc.binary_length(texts), spans, cleaned]


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )
