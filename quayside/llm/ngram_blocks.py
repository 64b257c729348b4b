"""Encode texts as blocks of word hashes and batch their n-grams into shuffle messages.

Shuffling one row per n-gram costs far more than counting them. Instead, each block sorts its
distinct n-gram keys, range-partitions them into buckets, and sends one message row per bucket.
Replies list counts in the same key order, so they need neither keys nor positions. N-grams are
deduplicated within each block, so frequent n-grams do not become hot keys.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quayside.llm.frames import (
    to_list_array,
    pack_passthrough_columns,
    limit_arrow_batches,
    lengths_to_offsets,
    iter_slice_bounds,
    split_words,
    store_with_row_ids,
    text_or_empty,
)

MESSAGE_SCHEMA = (
    "block long, bucket long, keys binary, counts binary, large_counts binary"
)

# Parquet's defaults assume small rows and would make a reader load thousands of blocks at once.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Words never contain whitespace, so these markers cannot collide with a real word.
_BEGIN, _END = " begin", " end"
_COUNT_OVERFLOW_MARKER = 255


class TokenBlock:
    """A batch of whole texts, each padded with ``order - 1`` begin markers and one end marker."""

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int) -> None:
        self.number = row["block"][0].as_py()
        self.order = order
        token_ids = _from_byte_planes(row["uses"][0].as_py(), np.uint32)
        self.tokens = unpack_keys(row["words"][0].as_py())[token_ids]
        self.lengths = row["lengths"][0].values.to_numpy()
        self.bounds = lengths_to_offsets(self.lengths)
        self.position = np.arange(len(token_ids)) - np.repeat(
            self.bounds[:-1], self.lengths
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end indices and hash keys of all n-grams of the given length."""
        keys = self.tokens
        for _ in range(1, length):
            keys = np.roll(keys << 1 | keys >> 63, 1) ^ self.tokens
        # Include the last begin marker: its n-grams are the contexts of the first word.
        end_indices = np.flatnonzero(self.position >= max(length - 1, self.order - 2))
        return end_indices, keys[end_indices]

    def parcels(
        self, keys: np.ndarray, n_buckets: int, counts: np.ndarray | None = None
    ) -> pa.Table:
        """Partition sorted ``keys`` and optional per-key ``counts`` into one message per bucket."""
        bucket_ids = assign_buckets(keys, n_buckets)
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        bounds = np.append(starts, len(keys))
        header = {
            "block": np.full(len(starts), self.number),
            "bucket": bucket_ids[starts],
        }
        return pa.table(
            {
                **header,
                "keys": _split_to_binary_array(keys, bounds),
                **pack_counts(counts, bounds),
            }
        )


def store_blocks(
    documents: DataFrame, order: int, block_size: int, keep_columns: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Materialize blocks of about ``block_size`` tokens and return them with the total token count.

    Any ``keep_columns`` are passed through in the ``carried`` array, with one entry per text.
    """
    limit_arrow_batches(documents.sparkSession)
    begin_markers = F.array_repeat(F.lit(_BEGIN), order - 1)
    padded = F.concat(begin_markers, split_words(text_or_empty()), F.array(F.lit(_END)))
    hashes = F.transform(padded, lambda token: F.xxhash64(token)).alias("tokens")
    texts = documents.select(
        hashes, *([pack_passthrough_columns(keep_columns)] if keep_columns else [])
    )
    schema = StructType.fromDDL(
        "n_tokens long, words binary, uses binary, lengths array<int>"
    )
    for field in texts.schema[1:]:
        schema.add(field.name, ArrayType(field.dataType))

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(batch["tokens"], block_size):
                tokens, *passthrough = batch.slice(start, end - start).columns
                flat = tokens.flatten().to_numpy().view(np.uint64)
                vocab, token_ids = np.unique(flat, return_inverse=True)
                packed = [
                    [len(flat)],
                    [pack_keys(vocab)],
                    [_to_byte_planes(token_ids.astype(np.uint32))],
                ]
                list_columns = [
                    to_list_array(col, [0, len(col)])
                    for col in (tokens.value_lengths(), *passthrough)
                ]
                yield pa.record_batch(
                    [*map(pa.array, packed), *list_columns], names=schema.names
                )

    blocks = store_with_row_ids(
        texts.mapInArrow(encode_blocks, schema)
    ).withColumnRenamed("row", "block")
    return blocks, blocks.agg(F.sum("n_tokens")).first()[0] or 0


def map_blocks(
    blocks: DataFrame,
    order: int,
    func: Callable[[TokenBlock, pa.Table | None], pa.Table],
    schema: str,
    replies: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each block, cogrouped with its ``replies`` if provided."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from func(TokenBlock(batch.slice(i, 1), order), None).to_batches()

    def map_cogroup(row: pa.Table, block_replies: pa.Table) -> pa.Table:
        return func(TokenBlock(row, order), block_replies)

    token_blocks = blocks.select("block", "words", "uses", "lengths")
    if replies is None:
        return token_blocks.mapInArrow(map_batches, schema)
    cogrouped = token_blocks.groupBy("block").cogroup(replies.groupBy("block"))
    return cogrouped.applyInArrow(map_cogroup, schema)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the bucket index of each unsigned key, using ``n_buckets`` equal-width ranges."""
    return ((keys >> 32) * n_buckets >> 32).view(np.int64)


def read_message_keys(messages: pa.Table) -> np.ndarray:
    """Concatenate the keys of all ``messages`` into a flat array."""
    return _concat_binary_array(messages["keys"], np.uint64)


def read_message_counts(messages: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the counts of all ``messages`` into a flat array."""
    small_counts = _concat_binary_array(messages["counts"], np.uint8)
    counts = small_counts.astype(np.int64)
    counts[small_counts == _COUNT_OVERFLOW_MARKER] = _concat_binary_array(
        messages["large_counts"], np.int64
    )
    return counts


def build_replies(requests: pa.Table, counts: np.ndarray) -> pa.Table:
    """Build replies to the requesting blocks, with one row of ``counts`` per requested key."""
    bounds = lengths_to_offsets(pc.binary_length(requests["keys"]).to_numpy() // 8)
    header = {"block": requests["block"], "bucket": requests["bucket"]}
    null_keys = pa.nulls(len(requests), pa.binary())
    return pa.table({**header, "keys": null_keys, **pack_counts(counts, bounds)})


def read_reply_counts(replies: pa.Table) -> np.ndarray:
    """Return the counts from a block's replies, in the order of its sorted keys."""
    return read_message_counts(replies.sort_by("bucket"))


def pack_counts(counts: np.ndarray | None, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode rows of ``counts`` as binary columns, split at ``bounds``.

    Each count takes one byte; the few that overflow are stored separately in ``large_counts``.
    """
    if counts is None:
        return dict.fromkeys(
            ["counts", "large_counts"], pa.nulls(len(bounds) - 1, pa.binary())
        )
    flat = counts.ravel()
    bounds = bounds * counts[:1].size
    overflow_indices = np.flatnonzero(flat >= _COUNT_OVERFLOW_MARKER)
    return {
        "counts": _split_to_binary_array(
            np.minimum(flat, _COUNT_OVERFLOW_MARKER).astype(np.uint8), bounds
        ),
        "large_counts": _split_to_binary_array(
            flat[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, bounds),
        ),
    }


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode sorted keys. The deltas compress even though the keys are random."""
    return _to_byte_planes(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_from_byte_planes(packed, np.uint64))


def _split_to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _concat_binary_array(array: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(array.to_numpy(zero_copy_only=False)), dtype)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Group bytes by position (byte stream split), so that unused high bytes form a single run."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_byte_planes(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(planes, axis=1).view(dtype).ravel()
