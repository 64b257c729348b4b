"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary table.

Spark splits the texts into words and each distinct word is encoded once. The most frequent words
would be hot join keys, so they are broadcast: each text is shuffled only as compressed indices into
those words, with a placeholder for every other word. The remaining words are looked up with a
shuffle join, and their token IDs replace the placeholders by position.
"""

import json
import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.functions.columns import with_column_evaluated_once
from quayside.llm.frames import (
    DOCUMENT_KEY,
    with_arrow_columns,
    to_list_array,
    pack_passthrough_columns,
    interim_steps,
    select_with_document_key,
    hot_key_condition,
    lengths_to_offsets,
    split_words_batch,
    split_words,
    store,
    unpack_passthrough_columns,
    text_or_empty,
)
from quayside.sources.tables import create_local_dataframe

_BROADCAST_WORD_BYTES = 32
_MAX_SLICE_BYTES = 8 << 20
_IDS_PER_ROW = 8
_PLACEHOLDER_INDEX = -1


def build_word_table(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Split on ASCII whitespace and return each distinct ``word``, its ``count`` and token ``ids``."""
    definition = documents.sparkSession.sparkContext.broadcast(
        _read_tokenizer_json(tokenizer_path)
    )
    counts = (
        documents.select(F.explode(split_words(_valid_utf8_text())).alias("word"))
        .groupBy("word")
        .count()
    )
    schema = "word string, count long, ids array<int>"
    return store(counts.mapInArrow(partial(_encode_words, definition), schema))


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    passthrough_columns: Sequence[str] = ("doc_id",),
    broadcast_words: int = 1 << 19,
) -> DataFrame:
    """Tokenize each full text, adding no special tokens; return ``passthrough_columns`` and ``ids``.

    ``tokenizer_path`` is a ``tokenizers`` file whose tokens never span whitespace. Special-token
    strings in the text are encoded as those tokens, and null or blank text yields no IDs. At most
    ``broadcast_words`` words of up to 32 bytes are broadcast; this limit does not affect results.
    """
    word_table = build_word_table(documents, tokenizer_path)
    is_short = F.octet_length("word") <= _BROADCAST_WORD_BYTES
    is_frequent = hot_key_condition(word_table, broadcast_words, is_short)
    frequent_table = (
        word_table.filter(is_frequent).toArrow().sort_by([("count", "descending")])
    )
    frequent_words, frequent_ids = (
        documents.sparkSession.sparkContext.broadcast(
            frequent_table[name].combine_chunks()
        )
        for name in ("word", "ids")
    )

    indexed_docs = with_arrow_columns(
        select_with_document_key(
            documents,
            pack_passthrough_columns(passthrough_columns),
            _valid_utf8_text().alias("text"),
        ),
        partial(_index_frequent_words, frequent_words),
        ["text"],
        "draft binary, gaps array<struct<position: int, word: string>>",
        drop=["text"],
        slice_size=_MAX_SLICE_BYTES,
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    with interim_steps(documents.sparkSession) as store_result:
        rare_words = indexed_docs.select(*DOCUMENT_KEY, F.inline("gaps"))
        rare_ids = store(
            rare_words.join(word_table.filter(~is_frequent), "word").drop(
                "word", "count"
            )
        )
        rare_ids_by_doc = store_result(
            rare_ids.groupBy(DOCUMENT_KEY).agg(ordered_ids.alias("fillings"))
        )
    encoded = with_arrow_columns(
        indexed_docs.drop("gaps").join(rare_ids_by_doc, DOCUMENT_KEY, "left"),
        partial(_assemble_token_ids, frequent_ids),
        ["draft", "fillings"],
        "ids array<int>",
        drop=["draft", "fillings", *DOCUMENT_KEY],
    )
    return unpack_passthrough_columns(encoded, "ids")


def decode(
    encoded: DataFrame,
    tokenizer_path: str,
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode ``ids`` to space-separated tokens; return ``passthrough_columns`` and ``decoded``.

    Special tokens are kept, null and unknown IDs are skipped, and a null array yields empty text.
    The vocabulary is broadcast, which avoids a shuffle and keeps a row's tokens together in order.
    """
    vocabulary = Tokenizer.from_str(_read_tokenizer_json(tokenizer_path)).get_vocab()
    vocab_table = store(
        create_local_dataframe(
            encoded.sparkSession, vocabulary.items(), "piece string, id int"
        )
    )
    packed = with_column_evaluated_once(
        encoded.select(pack_passthrough_columns(passthrough_columns), "ids"),
        "carried",
        F.col("carried"),
    )
    # Extra rows cost more than extra joins, so explode into chunks of IDs and join once per slot.
    starts = F.sequence(
        F.lit(1), F.greatest(F.array_size("ids"), F.lit(1)), F.lit(_IDS_PER_ROW)
    )
    chunks = F.transform(starts, lambda start: F.slice("ids", start, _IDS_PER_ROW))
    tokens = packed.select("carried", F.posexplode(chunks).alias("position", "run"))
    token_columns = [f"piece_{slot}" for slot in range(_IDS_PER_ROW)]
    for slot, name in enumerate(token_columns):
        with_id = tokens.withColumn("id", F.get("run", slot))
        tokens = with_id.join(F.broadcast(vocab_table.toDF(name, "id")), "id", "left")
    decoded_chunks = tokens.select(
        F.when(F.col("position") == 0, F.col("carried")).alias("carried"),
        F.concat_ws(" ", *token_columns).alias("decoded"),
    )
    return unpack_passthrough_columns(
        decoded_chunks.mapInArrow(_concat_chunks, decoded_chunks.schema), "decoded"
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _read_tokenizer_json(path: str) -> str:
    """Read tokenizer JSON, disable truncation and padding, and check it can encode word by word."""
    definition = json.loads(Path(path).read_bytes()) | {
        "truncation": None,
        "padding": None,
    }
    model = definition["model"]
    if (
        not model.get("end_of_word_suffix")
        or model.get("dropout")
        or definition.get("decoder")
    ):
        raise ValueError(f"{path} is not plain BPE with word ends")
    return json.dumps(definition)


def _encode_words(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition.value)
    for batch in batches:
        encodings = tokenizer.encode_batch_fast(
            batch["word"].to_pylist(), add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        yield batch.append_column("ids", ids)


def _index_frequent_words(frequent_words: Broadcast, texts: pa.Array) -> list:
    """Return each text's compressed frequent-word indices, and its other words with positions."""
    words, offsets = split_words_batch(texts)
    word_indices = (
        pc.index_in(words, frequent_words.value)
        .fill_null(_PLACEHOLDER_INDEX)
        .to_numpy()
        .astype("<i4")
    )
    # Group bytes by significance to improve compression.
    byte_planes = word_indices.view(np.uint8).reshape(-1, 4).T
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_indices = [
        compress(byte_planes[:, start:end].tobytes())
        for start, end in pairwise(offsets)
    ]

    rare_indices = np.flatnonzero(word_indices == _PLACEHOLDER_INDEX)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    positions = rare_indices - np.repeat(offsets[:-1], np.diff(rare_offsets))
    rare_words = pa.StructArray.from_arrays(
        [positions, words.take(rare_indices)], ["position", "word"]
    )
    return [compressed_indices, to_list_array(rare_words, rare_offsets)]


def _assemble_token_ids(
    frequent_ids: Broadcast, drafts: pa.Array, fillings: pa.ListArray
) -> list:
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
        for blob in drafts.to_pylist()
    ]
    word_indices = np.hstack(byte_planes).T.flatten().view("<i4")
    is_rare = word_indices == _PLACEHOLDER_INDEX
    matched_ids = frequent_ids.value.take(word_indices[~is_rare])
    word_order = (
        np.where(is_rare, len(matched_ids) + np.cumsum(is_rare), np.cumsum(~is_rare))
        - 1
    )
    ids_per_word = pa.concat_arrays(
        [matched_ids, fillings.flatten().cast(matched_ids.type)]
    ).take(word_order)
    word_offsets = lengths_to_offsets(
        [doc_planes.shape[1] for doc_planes in byte_planes]
    )
    return [
        to_list_array(
            ids_per_word.flatten(),
            lengths_to_offsets(ids_per_word.value_lengths())[word_offsets],
        )
    ]


def _concat_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's chunks, which start at a non-null ``carried`` and may span batches."""
    pending = []
    for batch in batches:
        doc_starts = pc.indices_nonzero(batch["carried"].is_valid())
        if len(doc_starts) and pending:
            last_start = doc_starts[-1].as_py()
            yield _merge_runs(pa.concat_batches([*pending, batch[:last_start]]))
            pending, batch = [], batch[last_start:]
        pending.append(batch)
    if pending:
        yield _merge_runs(pa.concat_batches(pending))


def _merge_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    passthrough, chunks = batch.columns
    doc_starts = pc.indices_nonzero(passthrough.is_valid()).to_numpy().astype(np.int64)
    is_nonempty = pc.binary_length(chunks).to_numpy() > 0
    offsets = lengths_to_offsets(is_nonempty)[np.append(doc_starts, len(batch))]
    texts = pc.binary_join(
        to_list_array(chunks.filter(is_nonempty), offsets), pa.scalar(" ", chunks.type)
    )
    return pa.record_batch([passthrough.take(doc_starts), texts], schema=batch.schema)
