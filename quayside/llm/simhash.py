"""Near-duplicate detection using SimHash fingerprints and covering LSH (Pagh, 2016).

Each bit position gets a non-zero label of ``radius + 1`` bits, and each non-zero vector of that
length defines a mask: the positions whose label has an odd dot product with it. For any ``radius``
positions, some vector is orthogonal to all their labels, so two fingerprints within that Hamming
distance collide under at least one mask. There are no false negatives.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively on their
unmasked bits, halving the number of those bits each time, until they fit the size limit. Each
bucket then emits a spanning forest of its members rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.frames import (
    DOCUMENT_KEY,
    with_arrow_columns,
    pack_passthrough_columns,
    select_with_document_key,
    store,
    text_or_empty,
)
from quayside.operators.keyed import join_lookup, top_row_per_key

MAX_RADIUS = 7

_SEED = 42
_VOTE_BATCH_SIZE = (1 << 16) - 1


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return a covering family of signed 64-bit masks that all include ``fixed_mask``.

    For any ``radius`` other bits, at least one mask excludes them all.
    """
    vectors = range(1, 2 << radius)
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    bit_labels = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(free_bits)
    ]
    masks = {
        sum(bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    }
    return sorted(fixed_mask | (mask - (mask >> 63 << 64)) for mask in masks)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` for every row.

    Only ASCII letters are lower-cased. A fingerprint bit is set if it is set in more than half of
    the XXH64 hashes of the text's shingles, so ties give 0. A text shorter than a shingle counts as
    one shingle, and a text with no words has fingerprint 0. Fingerprints within Hamming distance
    ``radius`` are connected. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and is null only if all its ids are null. Buckets larger than ``bucket_size`` are
    split, which does not affect the result.
    """
    doc_fingerprints, groups = _cluster_fingerprints(
        documents, shingle_words, radius, bucket_size
    )
    component_ids = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = join_lookup(groups, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(
        doc_fingerprints.select("doc_id", "fingerprint"), labels, ["fingerprint"]
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept (nulls last). Ties are broken by the text hash.
    """
    doc_fingerprints, groups = _cluster_fingerprints(
        documents, shingle_words, radius, bucket_size
    )
    # top_row_per_key selects the maximum, so invert the ids to get the smallest.
    inverted = doc_fingerprints.withColumn("doc_id", F.bitwise_not("doc_id"))
    candidates = top_row_per_key(inverted, ["fingerprint"], "doc_id")
    representatives = top_row_per_key(
        candidates.join(groups, "fingerprint"), ["root"], "doc_id", "text_key"
    )
    return (
        select_with_document_key(documents, pack_passthrough_columns(documents.columns))
        .join(store(representatives.select(DOCUMENT_KEY)), DOCUMENT_KEY, "semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("carried.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges that transitively connect all distinct fingerprints within ``radius`` bits."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    # A bucket with at most `radius` free bits cannot be split further.
    bucket_size = max(bucket_size, 1 << radius)
    bucket_keys, forests = ["mask", "bucket"], []
    pending = fingerprints.select(
        "fingerprint", F.lit(covering_masks(radius)).cast("array<long>").alias("masks")
    )
    while True:
        bucketed = pending.select(
            "fingerprint", F.explode("masks").alias("mask")
        ).withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
        bucket_counts = store(bucketed.groupBy(bucket_keys).count().filter("count > 1"))
        small_buckets, oversized_buckets = (
            bucket_counts.filter(f"count {op} {bucket_size}") for op in ("<=", ">")
        )
        buckets = join_lookup(bucketed, small_buckets, bucket_keys, "semi").groupBy(
            bucket_keys
        )
        members = buckets.agg(F.collect_set("fingerprint").alias("members")).select(
            "members"
        )
        forests.append(
            members.mapInArrow(
                partial(_build_spanning_forests, radius), "one long, other long"
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, forests)
        remaining = join_lookup(
            bucketed, oversized_buckets, bucket_keys, "semi"
        ).distinct()
        pending = store(
            remaining.mapInArrow(
                partial(_refine_covering_masks, radius), pending.schema.toNullable()
            )
        )


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and ``first_id`` and component ``root`` per distinct value."""
    texts = select_with_document_key(
        documents, "doc_id", text_or_empty().cast("binary").alias("text")
    )
    simhash_fn = partial(_compute_simhash_batch, shingle_words)
    doc_fingerprints = store(
        with_arrow_columns(
            texts, simhash_fn, ["text"], "fingerprint long", drop=["text"]
        )
    )
    nodes = store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(link_fingerprints(nodes, radius, bucket_size))
    groups = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return doc_fingerprints, groups.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> list:
    return [
        [
            _compute_simhash(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        ]
    ]


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view("<i8").item()


def _refine_covering_masks(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["mask"].dictionary_encode()
        mask_families = [
            covering_masks(radius, mask) for mask in encoded.dictionary.to_pylist()
        ]
        masks = pa.array(mask_families, pa.list_(pa.int64())).take(encoded.indices)
        yield pa.record_batch({"fingerprint": batch["fingerprint"], "masks": masks})


def _build_spanning_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for members in batch["members"]
            for edge in _spanning_forest(np.sort(members.values.to_numpy()), radius)
        ]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"one": src, "other": dst})


def _spanning_forest(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield edges from a sorted bucket's members to the smallest member of their component."""
    while len(members) > 1:
        root, members = members[0], members[1:]
        frontier = [root]
        while frontier and len(members):
            within_radius = (
                np.bitwise_count((members ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbours = members[within_radius].tolist()
            members = members[~within_radius]
            frontier += neighbours
            yield from zip(neighbours, repeat(root))
