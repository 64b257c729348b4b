"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams are counted per partition and then aggregated. The model is a matrix of languages by hash
buckets, so its size does not depend on the corpus. It is broadcast, and each batch of texts is
scored against it as a sparse matrix without a shuffle.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import (
    with_arrow_columns,
    limit_arrow_batches,
    lengths_to_offsets,
    iter_slice_bounds,
    text_or_empty,
)

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihoods`` has a row per language, in sorted order, and a column per bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    bucket_bits: int


def fit_language_model(
    labelled: DataFrame,
    max_order: int = 3,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a classifier for ``lang`` on character n-grams of length 1 to ``max_order``.

    Rows with a null ``lang`` or no letters are ignored. Raises ``ValueError`` if the model would
    exceed ``MAX_MODEL_CELLS`` (256 languages with the default buckets).
    """
    examples = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    document_counts = dict(
        examples.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(document_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages; use fewer bucket_bits")
    languages = sorted(document_counts)

    limit_arrow_batches(labelled.sparkSession)
    cell_counts = (
        examples.select(F.make_valid_utf8("text").alias("text"), "lang")
        .mapInArrow(
            partial(_count, languages, max_order, bucket_bits), "cell long, count long"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << bucket_bits), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    # Skip buckets unseen in training; smoothing them would favour the language with the least data.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods = np.zeros_like(counts)
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    class_counts = np.array(
        [document_counts[language] for language in languages], float
    )
    return LanguageModel(
        languages,
        np.log(class_counts / class_counts.sum()),
        log_likelihoods,
        max_order,
        bucket_bits,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the text alone, and its posterior probability ``score``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has
    no languages. Ties go to the first language in code point order.
    """
    matrix = documents.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    predict = partial(
        _predict,
        model.languages,
        model.log_priors,
        matrix,
        model.max_order,
        model.bucket_bits,
    )
    return with_arrow_columns(
        documents,
        predict,
        [F.make_valid_utf8(text_or_empty())],
        "lang_pred string, score double",
    )


def _count(
    languages: list[str],
    max_order: int,
    bucket_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's n-gram counts as the non-zero cells of the flattened matrix."""
    counts = defaultdict(lambda: np.zeros(1 << bucket_bits, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for start, end in iter_slice_bounds(texts):
                chars, starts, _ = _normalize_texts(texts[start:end])
                for buckets in _ngram_buckets(chars, starts, max_order, bucket_bits):
                    counts[language] += np.bincount(buckets, minlength=1 << bucket_bits)
    for language, row in counts.items():
        nonzero_buckets = np.flatnonzero(row)
        cell_indices = (languages.index(language) << bucket_bits) + nonzero_buckets
        yield pa.record_batch({"cell": cell_indices, "count": row[nonzero_buckets]})


def _predict(
    languages: list[str],
    log_priors: np.ndarray,
    matrix: Broadcast,
    max_order: int,
    bucket_bits: int,
    texts: pa.Array,
) -> list:
    if not languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    chars, starts, has_letter = _normalize_texts(texts)
    scores = np.repeat(log_priors[:, None], len(texts), axis=1)
    # ``buckets`` and ``starts`` are the indices and row pointers of a sparse count matrix.
    for buckets in _ngram_buckets(chars, starts, max_order, bucket_bits):
        for language_scores, log_likelihoods in zip(scores, matrix.value):
            language_scores += np.add.reduceat(
                log_likelihoods.take(buckets), starts, dtype=np.float64
            )
    predictions = np.array(languages, object)[scores.argmax(axis=0)]
    posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    return [
        np.where(has_letter, predictions, UNDETERMINED),
        np.where(has_letter, posterior, 0.0),
    ]


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts to lower-case words delimited by single spaces.

    Returns the concatenated code points, per-text start offsets and a mask of texts with a letter.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]

    occurrences = np.bincount(code_points)
    char_map = np.full_like(occurrences, _SPACE, np.uint32)
    is_letter = np.zeros_like(occurrences, bool)
    for code_point in np.flatnonzero(occurrences).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    chars = char_map.take(code_points)
    keep_mask = (chars != _SPACE) | (np.roll(chars, 1) != _SPACE)
    keep_mask[starts] = True
    return (
        chars[keep_mask],
        lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))[:-1],
        np.logical_or.reduceat(is_letter.take(code_points), starts),
    )


def _ngram_buckets(
    chars: np.ndarray, starts: np.ndarray, max_order: int, bucket_bits: int
) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram ending at each character.

    N-grams never cross text boundaries.
    """
    prefix_hashes = np.zeros_like(chars)
    for order in range(1, max_order + 1):
        hashes = (prefix_hashes ^ chars) * _HASH_MULTIPLIER
        yield (hashes >> (32 - bucket_bits)).astype(np.intp)
        prefix_hashes = np.roll(hashes ^ (hashes >> 15), 1)
        prefix_hashes[starts] = order
