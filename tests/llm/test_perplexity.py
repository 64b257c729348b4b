import math
import re
from collections import Counter, defaultdict
from statistics import mean
from zlib import crc32

import pytest

from quayside.llm.kneser_ney import fit_kneser_ney
from quayside.llm.perplexity import (
    score_perplexity,
    text_hash,
    apply_language_thresholds,
    select_trusted_texts,
    select_held_out_examples,
)
from quayside.llm.queries import perplexity_filter_results
from quayside.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows, read_table_rows

TRUSTED_TEXTS = [generate_text(f"trusted {i}", 400) for i in range(60)] + [
    None,
    "",
    "one",
    "ha ha ha",
]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the recursive Kneser-Ney formula."""

    def __init__(self, texts, order):
        self.order = order
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(1, order + 1):
            raw_counts = Counter(ngram[-n:] for ngram in ngrams)
            continuation_counts = Counter(
                extended[1:] for extended in {ngram[-n - 1 :] for ngram in ngrams}
            )
            counts = {
                g: (
                    raw_counts[g]
                    if n == order or g[0] is None
                    else continuation_counts[g]
                )
                for g in raw_counts
            }
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n - 1] = self.estimate(Counter(counts.values()))

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        tokens = [None] * (self.order - 1) + split_words(text) + [""]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, context, word):
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(context[1:], word) if context else uniform_prob
        counts = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not counts:
            return backoff_prob
        count = counts.get(word, 0)
        discounted_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * backoff_prob
        ) / sum(counts.values())


def test_reference_model_sums_to_one_and_estimates_discounts():
    model = ReferenceKneserNey(TRUSTED_TEXTS[:8], 3)
    words = [*model.followers[()], "never seen"]
    for context in [(None, None), ("th", "er"), ("never", "seen")]:
        assert sum(model.probability(context, word) for word in words) == pytest.approx(
            1
        )
    assert ReferenceKneserNey(TRUSTED_TEXTS, 3).discounts[1] != [0, 0.5, 1, 1.5]


@pytest.mark.parametrize(
    "order, shards, broadcast_ngrams",
    [(1, 1, 0), (2, 1, 50), (3, 2, 300), (4, 1, 10**6)],
)
def test_sharded_joins_match_reference_model(spark, order, shards, broadcast_ngrams):
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order)
    model = fit_kneser_ney(
        create_documents_df(spark, list(enumerate(TRUSTED_TEXTS))), order
    )
    keys = model.weights.toArrow()["key"]
    assert len(keys.unique()) == len(keys)
    rows = [*make_edge_case_rows(1000), (300, TRUSTED_TEXTS[0])]
    scored_df = score_perplexity(
        create_documents_df(spark, rows), model, ["text"], shards, broadcast_ngrams
    )
    assert scored_df.count() == len(rows)
    for text, n_tokens, log10_probability, perplexity in scored_df.collect():
        log_probs = [
            math.log10(reference.probability(g[:-1], g[-1]))
            for g in reference.grams(text)
        ]
        assert n_tokens == len(log_probs) and log10_probability == pytest.approx(
            sum(log_probs)
        )
        assert perplexity == pytest.approx(10 ** (-sum(log_probs) / len(log_probs)))


def test_multiple_blocks_and_replicated_buckets_match_reference_model(spark):
    reference = ReferenceKneserNey(TRUSTED_TEXTS[-12:], 3)
    model = fit_kneser_ney(
        create_documents_df(spark, list(enumerate(TRUSTED_TEXTS[-12:]))),
        3,
        2,
        bucket_size=500,
    )
    assert model.buckets > 4
    docs_df = create_documents_df(spark, list(enumerate(TRUSTED_TEXTS)))
    scored_rows = score_perplexity(
        docs_df, model, ["text"], shards=1, broadcast_ngrams=0
    ).collect()
    assert Counter(row.text for row in scored_rows) == Counter(TRUSTED_TEXTS)
    for text, _, log10_probability, _ in scored_rows:
        log_probs = [
            math.log10(reference.probability(g[:-1], g[-1]))
            for g in reference.grams(text)
        ]
        assert log10_probability == pytest.approx(sum(log_probs))


def test_thresholds_are_per_language_and_inclusive(spark):
    perplexities = {"en": range(1, 11), "de": [500, 700, 700, 700, 900], None: [3, 4]}
    rows = [
        (lang, float(value), "clash")
        for lang, values in perplexities.items()
        for value in values
    ]
    scored_df = create_local_dataframe(
        spark, rows, "lang string, perplexity double, kept string"
    )
    thresholds = {"en": 5.0, "de": 700.0, None: 3.0}
    expected = [
        (lang, value, thresholds[lang], value <= thresholds[lang])
        for lang, value, _ in rows
    ]
    assert_rows(apply_language_thresholds(scored_df, 0.5), expected)


def test_examples_calibrate_thresholds_regardless_of_noise_ratio(spark):
    good_rows = [
        (lang, float(value), True) for lang in ("en", "de") for value in range(1, 11)
    ]
    labelled_rows = [
        *good_rows,
        ("en", 2.0, False),
        ("en", 40.0, False),
        ("fr", 5.0, False),
    ]
    examples_df = create_local_dataframe(
        spark, labelled_rows, "lang string, perplexity double, is_good boolean"
    )
    thresholds = {"en": 20.0, "de": 9.0, "fr": 20.0}
    rows = [
        (lang, float(value))
        for lang in thresholds
        for value in [*range(1, 11), *range(50, 55)]
    ]
    scored_df = create_local_dataframe(spark, rows, "lang string, perplexity double")
    expected = [
        (lang, value, thresholds[lang], value <= thresholds[lang])
        for lang, value in rows
    ]
    assert_rows(apply_language_thresholds(scored_df, examples=examples_df), expected)
    uncalibrated_df = apply_language_thresholds(
        scored_df, examples=examples_df.filter("NOT is_good")
    )
    assert_rows(uncalibrated_df, [(*row, None, True) for row in rows])


def test_held_out_examples_are_distinct_labelled_texts_not_in_training(spark):
    docs_df = create_documents_df(
        spark, list(enumerate(["seen", "seen", "new", "new", "x", "no label"]))
    )
    label_rows = [(doc_id, int(doc_id < 4), 0) for doc_id in range(5)]
    labels_df = create_local_dataframe(
        spark, label_rows, "doc_id long, quality int, toxic int"
    )
    scored_df = docs_df.select(
        "doc_id", "lang", text_hash(), docs_df.n_chars.alias("perplexity")
    )
    examples_df = select_held_out_examples(
        scored_df, labels_df, docs_df.filter("doc_id = 0")
    )
    assert_rows(examples_df, [(None, 3, True), (None, 1, False)])


def test_trusted_texts_require_good_labels_and_respect_limit(spark):
    docs_df = create_documents_df(spark, [(i, f"text {i}") for i in range(6)])
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels_df = create_local_dataframe(
        spark, label_rows, "doc_id long, quality int, toxic int"
    )
    assert_rows(
        select_trusted_texts(docs_df, labels_df, None), [("text 0",), ("text 1",)]
    )
    assert select_trusted_texts(docs_df, labels_df, 1).count() <= 1


def test_every_trusted_text_is_used_for_training_or_calibration(spark, folder_of):
    ids = range(13_000)
    input_dir = folder_of([(doc_id, f"word{doc_id}") for doc_id in ids])
    labels_df = spark.range(len(ids)).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    results = perplexity_filter_results(spark, input_dir).collect()
    train_ids = {doc_id for doc_id in ids if crc32(str(doc_id).encode()) % 5 != 2}
    assert len(train_ids) > 10_000 and len(results) == len(ids)
    # Each text is a unique word, so all held-out texts score exactly at the threshold.
    assert {
        row.doc_id for row in results if row.perplexity < row.threshold
    } == train_ids


def test_filter_separates_unseen_noise_from_clean_text(spark, given_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(given_dir, "documents")
    }
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(given_dir, "labels")
    }
    results = perplexity_filter_results(spark, given_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    unseen_rows = [row for row in results if row.doc_id not in quality_labels]
    noisy_rows = [
        row for row in unseen_rows if re.search(r"[!#*$%&]{2}| \| ", texts[row.doc_id])
    ]
    clean_rows = [row for row in unseen_rows if row not in noisy_rows]
    correctly_ranked = [
        n.perplexity > c.perplexity
        for n in noisy_rows
        for c in clean_rows
        if n.lang == c.lang
    ]
    assert mean(correctly_ranked) > 0.97 and mean(row.kept for row in clean_rows) > 0.95
    assert mean(not row.kept for row in noisy_rows) > 0.95
    assert (
        mean(not row.kept for row in results if quality_labels.get(row.doc_id) == 0)
        > 0.9
    )


def test_handles_empty_training_set_empty_input_and_long_text(spark):
    model = fit_kneser_ney(create_documents_df(spark, []))
    scored_df = score_perplexity(
        create_documents_df(spark, [(1, "word " * 300_000)]), model, shards=1
    )
    assert_rows(scored_df.select("n_tokens", "perplexity"), [(300_001, 1.0)])
    assert (
        apply_language_thresholds(
            score_perplexity(create_documents_df(spark, []), model)
        ).count()
        == 0
    )
