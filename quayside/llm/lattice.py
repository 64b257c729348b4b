"""Language-model scores as the marginal probability of a text over its subword segmentations.

A unigram model over an existing subword vocabulary scores each segmentation as the product of its
piece probabilities. No piece spans whitespace, so a text's lattice is a chain of word lattices. The
forward algorithm therefore runs once per distinct word. Scores for frequent words are broadcast
and summed map-side; the remaining words use a shuffle join.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import (
    with_arrow_columns,
    to_list_array,
    pack_passthrough_columns,
    hot_key_condition,
    lengths_to_offsets,
    iter_slice_bounds,
    split_words_batch,
    split_words,
    store,
    store_with_row_ids,
    unpack_passthrough_columns,
    text_or_empty,
)

# End-of-text token. It cannot collide with a word.
END_TOKEN = "\n"

_WORD_START = b" "
_BROADCAST_WORD_BYTES = 32
_MAX_SLICE_BYTES = 8 << 20
_SUM_COLUMNS = ("n_known", "base_score", "score")


class PieceModel:
    """Subword piece probabilities, with a trie for matching pieces in a batch of words."""

    def __init__(self, weights: Mapping[bytes, float]):
        """``weights`` are unnormalised. The end token and missing bytes default to the minimum."""
        word_bytes = [
            bytes([byte]) for byte in range(256) if not bytes([byte]).isspace()
        ]
        required = [_WORD_START, _WORD_START + END_TOKEN.encode(), *word_bytes]
        weights = dict.fromkeys(required, min(weights.values(), default=1.0)) | dict(
            weights
        )
        prefixes = {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: index for index, prefix in enumerate(nodes)}
        # A node's lookup key is 256 * parent id + last byte, so the keys are sorted in node order.
        self.branches = np.array(
            [-1, *(node_ids[node[:-1]] * 256 + node[-1] for node in nodes[1:])]
        )
        self.is_piece = np.array([node in weights for node in nodes])
        self.probabilities = np.array([weights.get(node, 0.0) for node in nodes])
        self.probabilities /= self.probabilities.sum()

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model file, converting merge ranks (as in BPE) to Zipf weights."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        are_ranks = np.array_equal(scores, scores.round())
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        return cls(dict(zip(pieces, 1 / ranks if are_ranks else np.exp(scores))))

    def with_probabilities(self, probabilities: np.ndarray) -> "PieceModel":
        adapted = copy(self)
        adapted.probabilities = probabilities / probabilities.sum()
        return adapted


class Lattices:
    """Lattices for a batch of words. Each piece occurrence is an edge between byte boundaries."""

    def __init__(self, model: PieceModel, words: pa.Array):
        encoded_words = [
            _WORD_START + word for word in words.cast(pa.large_binary()).to_pylist()
        ]
        sizes = np.array([len(word) + 1 for word in encoded_words])
        offsets = lengths_to_offsets(sizes)
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        self.word_at = np.repeat(np.arange(len(sizes)), sizes)
        self._depth = np.arange(offsets[-1]) - self.firsts[self.word_at]

        data = np.frombuffer(b"\0".join(encoded_words), np.uint8)
        remaining_bytes = sizes[self.word_at] - 1 - self._depth
        starts = np.flatnonzero(remaining_bytes)
        edges = []
        length = 1
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            branch_keys = nodes * 256 + data[starts + length - 1]
            nodes = np.searchsorted(model.branches, branch_keys, side="right") - 1
            in_trie = model.branches[nodes] == branch_keys
            is_match = in_trie & model.is_piece[nodes]
            edges.append((starts[is_match], starts[is_match] + length, nodes[is_match]))
            can_extend = in_trie & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            length = length + 1
        self.starts, self.ends, self.pieces = map(np.concatenate, zip(*edges))
        self.scores = np.log(model.probabilities[self.pieces])

    def forward(self) -> np.ndarray:
        """Return the total log-probability of all paths from a word's start to each boundary."""
        return self._sweep(
            self.firsts, self.starts, self.ends, self._depth[self.starts]
        )

    def posteriors(self) -> np.ndarray:
        """Return each edge's posterior probability, using the forward-backward algorithm."""
        log_alpha = self.forward()
        log_beta = self._sweep(
            self.lasts, self.ends, self.starts, -self._depth[self.ends]
        )
        log_marginals = log_alpha[self.lasts][self.word_at[self.starts]]
        return np.exp(
            log_alpha[self.starts] + self.scores + log_beta[self.ends] - log_marginals
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Sum path probabilities in log space. Each step advances all words by one boundary."""
        log_probs = np.full(len(self.word_at), -np.inf)
        log_probs[origins] = 0.0
        order = np.argsort(steps)
        sources = sources[order]
        targets = targets[order]
        scores = self.scores[order]
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(steps[order])) + 1, len(order)]
        ):
            step_targets = targets[start:end]
            log_probs[step_targets] = np.logaddexp(
                log_probs[step_targets],
                log_probs[sources[start:end]] + scores[start:end],
            )
        return log_probs


@dataclass(frozen=True)
class LatticeModel:
    """Piece probabilities and training token counts: per token (``seen``), total and distinct."""

    pieces: PieceModel
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def fit_lattice_model(
    training: DataFrame,
    vocabulary: PieceModel,
    passes: int = 2,
    prior_strength: float = 10_000,
) -> LatticeModel:
    """Count all training tokens and fit the vocabulary's piece probabilities to them.

    Tokens are the ASCII-lower-cased words plus one end token per text. Each of the ``passes``
    expectation-maximisation iterations adds the expected piece counts to ``prior_strength``
    pseudo-counts, distributed by the vocabulary's original probabilities. The set of pieces is
    fixed; with no passes or no rows, the probabilities are unchanged too.
    """
    counts = store(
        _count_distinct_words(training)
        .groupBy("token")
        .agg(F.sum("count").alias("seen"))
    )
    n_tokens, n_distinct = counts.agg(F.sum("seen"), F.count("*")).first()
    piece_model = vocabulary
    for _ in range(passes):
        expected_counts = (
            counts.mapInArrow(
                partial(_expected_piece_counts, piece_model), "piece long, uses double"
            )
            .groupBy("piece")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        piece_counts = prior_strength * vocabulary.probabilities
        piece_counts[expected_counts["piece"].to_numpy()] += expected_counts[
            "uses"
        ].to_numpy()
        piece_model = vocabulary.with_probabilities(piece_counts)
    return LatticeModel(piece_model, counts, n_tokens or 0, n_distinct)


def score_documents(
    documents: DataFrame,
    model: LatticeModel,
    keep: Sequence[str] = ("doc_id",),
    broadcast_words: int = 1 << 18,
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the log10 probability over all segmentations.

    For comparison, also returns ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``base_score``, from a word-level model with add-one smoothing. A null or empty text is scored
    as just the end token. At most ``broadcast_words`` words of up to 32 bytes are broadcast; this
    limit does not affect the results.
    """
    word_counts = _count_distinct_words(documents).join(model.counts, "token", "left")
    scored = with_arrow_columns(
        word_counts, partial(_log10_marginals, model.pieces), ["token"], "score double"
    )
    training_count = F.coalesce("seen", F.lit(0))
    word_scores = store(
        scored.select(
            "word",
            "count",
            (training_count > 0).cast("long").alias("n_known"),
            F.log10(
                (training_count + 1) / (model.n_tokens + model.n_distinct + 1)
            ).alias("base_score"),
            "score",
        )
    )
    is_short = F.octet_length("word") <= _BROADCAST_WORD_BYTES
    is_frequent = hot_key_condition(word_scores, broadcast_words, is_short) | (
        F.col("word") == END_TOKEN
    )
    frequent_scores = word_scores.filter(is_frequent).toArrow().combine_chunks()
    partial_scores = store_with_row_ids(
        with_arrow_columns(
            documents.select(
                pack_passthrough_columns(keep), text_or_empty().alias("text")
            ),
            partial(
                _sum_frequent_word_scores,
                documents.sparkSession.sparkContext.broadcast(frequent_scores),
            ),
            ["text"],
            "n_tokens long, n_known long, base_score double, score double, rare array<string>",
            drop=["text"],
            slice_size=_MAX_SLICE_BYTES,
        )
    )
    rare_scores = partial_scores.select("row", F.explode("rare").alias("word")).join(
        word_scores, "word"
    )
    totals = (
        partial_scores.select("row", *_SUM_COLUMNS)
        .union(rare_scores.select("row", *_SUM_COLUMNS))
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    return unpack_passthrough_columns(
        partial_scores.drop(*_SUM_COLUMNS).join(totals, "row"),
        "n_tokens",
        *_SUM_COLUMNS,
    )


def _sum_frequent_word_scores(frequent: Broadcast, texts: pa.Array) -> list:
    """Return each text's token count, sums over frequent and end tokens, and unmatched words."""
    lookup, (words, offsets) = frequent.value, split_words_batch(texts)
    word_indices = pc.index_in(words, lookup["word"])
    is_matched = word_indices.is_valid().to_numpy(zero_copy_only=False)
    matched_offsets = lengths_to_offsets(is_matched)[offsets]
    end_token_index = pc.index(lookup["word"], END_TOKEN).as_py()
    token_indices = np.insert(
        word_indices.drop_null().to_numpy(), matched_offsets[1:], end_token_index
    )
    starts = matched_offsets[:-1] + np.arange(len(texts))
    sums = (
        np.add.reduceat(lookup[name].to_numpy()[token_indices], starts)
        for name in _SUM_COLUMNS
    )
    return [
        np.diff(offsets) + 1,
        *sums,
        to_list_array(words.filter(~is_matched), offsets - matched_offsets),
    ]


def _words_with_end_token() -> Column:
    return F.concat(split_words(text_or_empty()), F.array(F.lit(END_TOKEN)))


def _count_distinct_words(documents: DataFrame) -> DataFrame:
    """Count each distinct ``word``, then add its ``token``, so it is only lower-cased once."""
    counts = (
        documents.select(F.explode(_words_with_end_token()).alias("word"))
        .groupBy("word")
        .count()
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return counts.withColumn("token", lowercased)


def _log10_marginals(model: PieceModel, tokens: pa.Array) -> list:
    lattices = Lattices(model, tokens)
    return [lattices.forward()[lattices.lasts] / np.log(10)]


def _expected_piece_counts(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros_like(model.probabilities)
    for batch in batches:
        for start, end in iter_slice_bounds(batch["token"]):
            lattices = Lattices(model, batch["token"][start:end])
            token_counts = batch["seen"][start:end].to_numpy()[
                lattices.word_at[lattices.starts]
            ]
            piece_counts += np.bincount(
                lattices.pieces, token_counts * lattices.posteriors(), len(piece_counts)
            )
    nonzero_pieces = np.flatnonzero(piece_counts)
    yield pa.record_batch(
        {"piece": nonzero_pieces, "uses": piece_counts[nonzero_pieces]}
    )
