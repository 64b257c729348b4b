import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.lattice import (
    END_TOKEN,
    Lattices,
    PieceModel,
    fit_lattice_model,
    score_documents,
)
from quayside.llm.queries import PIECE_VOCABULARY, lattice_scores, get_tokenizer_path
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    is_held_out,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import read_table_rows

PIECES = {
    b" ": 50,
    b" th": 30,
    b"th": 20,
    b"er": 25,
    b"ing": 9,
    b"her": 4,
    b"aa": 7,
    b"a": 1,
}
ALL_PIECES = (
    {bytes([b]): 1 for b in range(256) if b not in b"\t\n\v\f\r"} | {b" \n": 1} | PIECES
)
TOTAL_PIECE_COUNT = sum(ALL_PIECES.values())


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        yield ()
    for end in range(1, min(len(word_bytes), 3) + 1):
        if word_bytes[:end] in ALL_PIECES:
            yield from (
                (word_bytes[:end], *rest)
                for rest in enumerate_segmentations(word_bytes[end:])
            )


def probability(pieces):
    return math.prod(ALL_PIECES[piece] / TOTAL_PIECE_COUNT for piece in pieces)


@cache
def log10_marginal(token):
    return math.log10(
        sum(map(probability, enumerate_segmentations(f" {token}".encode())))
    )


def assert_base_scores(result_df, rows):
    train_counts = Counter(
        t for i, text in rows if not is_held_out(i, 7) for t in tokenize_text(text)
    )
    n_train_tokens = train_counts.total()
    expected = []
    for doc_id, text in rows:
        counts = [train_counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((count + 1) / (n_train_tokens + len(train_counts) + 1))
            for count in counts
        )
        n_in_vocab = sum(count > 0 for count in counts)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id, 7),
                len(counts),
                n_in_vocab,
                n_train_tokens,
                base_score,
            )
        )
    actual = sorted(result_df.collect(), key=lambda row: str(row[:5]))
    for row, expected_row in zip(
        actual, sorted(expected, key=lambda row: str(row[:5])), strict=True
    ):
        assert row[:5] == expected_row[:5] and row.base_score == pytest.approx(
            expected_row[5], rel=1e-10
        )
        assert -math.inf < row.score < 0


def test_score_marginalizes_over_all_segmentations(spark):
    rows = [row for row in make_edge_case_rows(3000) if row[1] != "a" * 3000]
    docs_df = create_documents_df(spark, rows)
    model = fit_lattice_model(docs_df, PieceModel(PIECES), passes=0)
    scored_rows = score_documents(
        docs_df, model, ["text", "score"], broadcast_words=30
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.score == pytest.approx(
            sum(map(log10_marginal, tokenize_text(row.text)))
        )


def test_edge_posteriors_sum_to_expected_piece_count():
    words = ["thering", "aaaaa", "é"]
    lattices = Lattices(PieceModel(PIECES), pa.array(words))
    piece_counts = np.bincount(lattices.word_at[lattices.starts], lattices.posteriors())
    for word, n_pieces in zip(words, piece_counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        expected = np.average(
            list(map(len, paths)), weights=list(map(probability, paths))
        )
        assert n_pieces == pytest.approx(expected)


def test_training_improves_held_out_score(spark):
    vocabulary = PieceModel.from_sentencepiece(get_tokenizer_path(PIECE_VOCABULARY))
    train_df = create_documents_df(
        spark, [(i, generate_text(i, 300)) for i in range(30)]
    )
    held_out_df = create_documents_df(spark, [(1, generate_text("held out", 300))])
    score_before, score_after = (
        score_documents(held_out_df, fit_lattice_model(train_df, vocabulary, passes))
        .first()
        .score
        for passes in (0, 2)
    )
    assert score_after > 0.7 * score_before


def test_base_scores_on_edge_case_rows(spark, folder_of):
    assert_base_scores(
        lattice_scores(spark, folder_of(make_edge_case_rows())), make_edge_case_rows()
    )


def test_base_scores_on_sample_documents(spark, given_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(given_dir, "documents")
    ]
    assert_base_scores(lattice_scores(spark, given_dir), rows)


def test_handles_empty_input(spark, folder_of):
    assert lattice_scores(spark, folder_of([])).count() == 0
