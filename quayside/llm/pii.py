"""Detect PII using weak supervision, without any labelled text.

Pattern, gazetteer and context labelers vote on candidate spans. Spark counts each vote pattern
over the whole corpus, and expectation-maximisation uses the labelers' agreement to estimate their
accuracy for each PII kind (Dawid and Skene, 1979). The resulting soft labels train a logistic span
classifier, which also uses the span's shape and the preceding word as features.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import (
    with_arrow_columns,
    pack_passthrough_columns,
    store,
    unpack_passthrough_columns,
    text_or_empty,
)
from quayside.llm.pii_labelers import KINDS, LABELERS, Candidate, generate_candidates

_FEATURE_BUCKETS = 1 << 16
_PRIOR_VOTES = 20
_PRIOR_FRACTION = 0.5
_EM_STEPS = 50
_TRAINING_STEPS = 150
_L2_PENALTY = 1.0
_UNSUPPORTED_LOG_ODDS = -8.0
_SHAPE_SUBSTITUTIONS = [
    (re.compile(r"[^\W\d_]+"), "a"),
    (re.compile(r"\d+"), "9"),
]

_EXAMPLES_SCHEMA = (
    "examples array<struct<kind: int, votes: array<tinyint>, traits: array<int>>>"
)
_SPANS_SCHEMA = """
    spans array<struct<kind: string, start: long, end: long, is_base: boolean, probability: double>>
"""


@dataclass(frozen=True)
class PiiModel:
    """``accuracies`` by kind and labeler, and the classifier's hashed feature ``weights``."""

    accuracies: np.ndarray
    weights: np.ndarray


def fit_pii_model(documents: DataFrame, max_examples: int = 50_000) -> PiiModel:
    """Estimate the labelers' accuracies from all texts, and train the span classifier.

    Accuracies are estimated from the counts of all vote patterns (at most 729 per kind).
    The classifier is trained on at most ``max_examples`` distinct spans, sampled by hash.
    """
    texts = documents.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    examples = store(
        with_arrow_columns(
            texts, _extract_examples, ["text"], _EXAMPLES_SCHEMA, drop=["text"]
        )
        .select(F.inline("examples"))
        .groupBy("kind", "votes", "traits")
        .count()
    )
    pattern_counts = sorted(
        examples.groupBy("kind", "votes").agg(F.sum("count")).collect()
    )
    accuracies = np.array(
        [
            estimate_accuracies(
                {
                    tuple(votes): n
                    for row_kind, votes, n in pattern_counts
                    if row_kind == kind
                }
            )
            for kind in range(len(KINDS))
        ]
    )
    hash_ordered = examples.drop("count").orderBy(F.xxhash64("kind", "votes", "traits"))
    return PiiModel(
        accuracies, _train_classifier(hash_ordered.take(max_examples), accuracies)
    )


def estimate_accuracies(pattern_counts: dict[tuple[int, ...], int]) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote pattern counts.

    The prior adds pseudo-counts that scale with a labeler's vote count. Without it, two labelers
    that only overlap when they agree would both be estimated as perfectly accurate.
    """
    votes = np.array(list(pattern_counts), np.int8).reshape(-1, len(LABELERS))
    counts = np.array(list(pattern_counts.values()), float)
    priors = accuracies = np.array(list(LABELERS.values()))
    n_votes = counts @ (votes != 0)
    pseudo_counts = _PRIOR_VOTES + _PRIOR_FRACTION * n_votes
    for _ in range(_EM_STEPS):
        p_pii = _soft_labels(votes, accuracies)
        n_correct = (counts * p_pii) @ (votes > 0) + (counts * (1 - p_pii)) @ (
            votes < 0
        )
        accuracies = np.maximum(
            (n_correct + pseudo_counts * priors) / (n_votes + pseudo_counts), 0.5
        )
    return accuracies


def find_pii(
    documents: DataFrame, model: PiiModel, threshold: float = 0.6
) -> DataFrame:
    """Add PII ``spans``, each with ``kind``, ``start``, ``end``, ``is_base`` and ``probability``.

    Offsets are in code points and end-exclusive, and spans are ordered by kind and start. Base
    spans (e-mail and IP addresses, card and international phone numbers that pass validation)
    are always included and may overlap. Any other span is included if its probability exceeds
    ``threshold`` and it does not overlap a base span or an accepted span of higher probability.
    A null or empty text has no spans.
    """
    find_spans = partial(_find_spans_batch, model.weights, threshold)
    return with_arrow_columns(
        documents, find_spans, [F.make_valid_utf8(text_or_empty())], _SPANS_SCHEMA
    )


def redact_pii(
    documents: DataFrame, model: PiiModel, threshold: float = 0.6
) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged. Texts without spans, including nulls, are returned unchanged.
    """
    redacted = with_arrow_columns(
        documents.select(pack_passthrough_columns(documents.columns), "text"),
        partial(_redact_batch, model.weights, threshold),
        [F.make_valid_utf8(text_or_empty())],
        "redacted string",
        drop=["text"],
    )
    updated_row = F.col("carried").withField(
        "text", F.coalesce("redacted", "carried.text")
    )
    return unpack_passthrough_columns(redacted.withColumn("carried", updated_row))


def _soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each span is PII, or 0 if it has no positive votes."""
    log_odds = (votes * np.log(accuracies / (1 - accuracies))).sum(axis=1)
    return _sigmoid(log_odds) * (votes > 0).any(axis=1)


def _train_classifier(examples: list[tuple], accuracies: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to the soft labels using AdaGrad.

    Weights are initialized from the label model's vote weights and L2-regularized towards them, so
    a PII kind that is absent from the corpus is classified by its votes alone.
    """
    unsupported = np.full((len(KINDS), 1), _UNSUPPORTED_LOG_ODDS)
    log_odds = np.hstack([np.log(accuracies / (1 - accuracies)), unsupported])
    initial_weights = np.append(np.zeros(_FEATURE_BUCKETS), log_odds)
    if not examples:
        return initial_weights
    kinds, votes, hashed_features = map(np.array, zip(*examples))
    labels = _soft_labels(votes, accuracies[kinds])
    indices, values = _build_sparse_features(kinds, votes, hashed_features)
    weights = initial_weights.copy()
    squared_grad_sum = np.ones_like(initial_weights)
    for _ in range(_TRAINING_STEPS):
        errors = _sigmoid((weights[indices] * values).sum(axis=1)) - labels
        gradient = np.bincount(
            indices.ravel(), (errors[:, None] * values).ravel(), len(weights)
        )
        gradient += _L2_PENALTY * (weights - initial_weights)
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum) / 2
    return weights


def _build_sparse_features(
    kinds: np.ndarray, votes: np.ndarray, hashed_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the sparse feature matrix.

    Hashed features come first, followed by each kind's votes and a no-positive-vote indicator.
    """
    vote_values = np.column_stack([votes, ~(votes > 0).any(axis=1)])
    vote_indices = (
        _FEATURE_BUCKETS
        + kinds[:, None] * vote_values.shape[1]
        + np.arange(vote_values.shape[1])
    )
    return np.hstack([hashed_features, vote_indices]), np.hstack(
        [np.ones_like(hashed_features), vote_values]
    )


def _extract_span_features(span: Candidate) -> tuple[int, list[int], list[int]]:
    """Return a span's kind index, votes and hashed features (bias, shape, length, prior word)."""
    shape = span.value
    for pattern, replacement in _SHAPE_SUBSTITUTIONS:
        shape = pattern.sub(replacement, shape)
    features = ["", shape, len(span.value).bit_length(), span.words_before()[-1:]]
    hashes = [
        zlib.crc32(f"{span.kind}{i}{feature}".encode())
        for i, feature in enumerate(features)
    ]
    votes = [labeler(span) for labeler in LABELERS]
    return KINDS.index(span.kind), votes, [value % _FEATURE_BUCKETS for value in hashes]


def _extract_examples(texts: pa.Array) -> list:
    return [
        [
            list(map(_extract_span_features, generate_candidates(text)))
            for text in texts.to_pylist()
        ]
    ]


def _predict_spans(weights: np.ndarray, threshold: float, text: str) -> list[tuple]:
    candidates = list(generate_candidates(text))
    if not candidates:
        return []
    indices, values = _build_sparse_features(
        *map(np.array, zip(*map(_extract_span_features, candidates)))
    )
    scored = zip(candidates, _sigmoid((weights[indices] * values).sum(axis=1)).tolist())
    spans, covered = [], np.zeros(len(text), bool)
    for span, probability in sorted(
        scored, key=lambda pair: (-pair[0].is_base, -pair[1])
    ):
        if (
            span.is_base
            or probability > threshold
            and not covered[span.start : span.end].any()
        ):
            covered[span.start : span.end] = True
            spans.append((span.kind, span.start, span.end, span.is_base, probability))
    return sorted(
        spans, key=lambda prediction: (KINDS.index(prediction[0]), prediction[1])
    )


def _find_spans_batch(weights: np.ndarray, threshold: float, texts: pa.Array) -> list:
    return [[_predict_spans(weights, threshold, text) for text in texts.to_pylist()]]


def _redact_batch(weights: np.ndarray, threshold: float, texts: pa.Array) -> list:
    return [
        [
            _replace(text, _predict_spans(weights, threshold, text))
            for text in texts.to_pylist()
        ]
    ]


def _replace(text: str, spans: Sequence[tuple]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
