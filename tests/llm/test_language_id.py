import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.llm.language_id import fit_language_model, identify_languages
from quayside.llm.queries import language_predictions
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    is_held_out,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_rows, get_physical_plan, read_table_rows

LABELLED_ROWS = [
    (1000 + 50 * language_index + i, generate_text(i, 60, language), language)
    for language_index, language in enumerate(SYLLABLES)
    for i in range(10 + 5 * language_index)
]


def test_held_out_accuracy_on_sample_documents(spark, given_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(given_dir, "documents")
    }
    predictions_df = language_predictions(spark, given_dir)
    rows = predictions_df.collect()
    assert [row.held_out for row in rows] == [
        is_held_out(row.doc_id, 4) for row in rows
    ]
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) / len(is_correct) >= 0.97
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_held_out_labels_do_not_leak_into_training(spark, folder_of):
    rows = [
        (i, text, "xx" if is_held_out(i, 4) else lang)
        for i, text, lang in LABELLED_ROWS
    ]
    predictions_df = language_predictions(spark, folder_of(rows)).select(
        "doc_id", "lang_pred"
    )
    assert_rows(predictions_df, [(i, lang) for i, _, lang in LABELLED_ROWS])


def test_posterior_matches_reference_naive_bayes(spark):
    def normalize_text(text):
        return re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")

    counts = {language: Counter() for language in SYLLABLES}
    for _, text, language in LABELLED_ROWS:
        counts[language].update(normalize_text(text))
    alphabet = set().union(*counts.values())
    joint_scores = {
        language: sum(row[2] == language for row in LABELLED_ROWS)
        * math.prod(
            (char_counts[c] + 1) / (char_counts.total() + len(alphabet))
            for c in normalize_text("Hen, 1 SET")
        )
        for language, char_counts in counts.items()
    }
    model = fit_language_model(
        create_documents_df(spark, LABELLED_ROWS), max_order=1, smoothing=1
    )
    row = identify_languages(
        create_documents_df(spark, [(1, "Hen, 1 SET")]), model
    ).first()
    assert row.lang_pred == max(joint_scores, key=joint_scores.get)
    assert row.score == pytest.approx(
        max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    rows = [
        *make_edge_case_rows(),
        (300, "12 ?! ́"),
        (301, generate_text(1, 2000) + generate_text(2, 50_000, "de")),
    ]
    model = fit_language_model(create_documents_df(spark, LABELLED_ROWS + rows))
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES and 0 < row.score <= 1) == has_letter
        assert has_letter or (row.lang_pred, row.score) == ("und", 0)
        assert row.doc_id != 301 or row.lang_pred == "de"


def test_breaks_language_ties_alphabetically(spark):
    docs_df = create_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    predictions_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert_rows(predictions_df.select("lang_pred", "score"), [("a", 0.5)] * 2)


def test_handles_empty_training_set(spark, folder_of):
    docs_df = create_documents_df(spark, [(1, "no label")])
    assert (
        identify_languages(docs_df, fit_language_model(docs_df)).first().lang_pred
        == "und"
    )
    assert language_predictions(spark, folder_of([])).count() == 0


def test_rejects_model_too_large_to_broadcast(spark):
    docs_df = spark.range(300).select(
        F.lit("a").alias("text"), F.hex("id").alias("lang")
    )
    with pytest.raises(ValueError, match="more than 256 languages"):
        fit_language_model(docs_df)
