import re
from collections import Counter
from itertools import count, groupby

from quayside.llm.queries import repetition_filter_results
from quayside.llm.repetition import drop_repetitive, evaluate_repetition_rules
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)

PASSAGE = generate_text("passage", 30)
LONG_PASSAGE = generate_text("long passage", 201)
REPETITIVE_ROWS = [
    (300, f"{PASSAGE} {generate_text(1, 90)} {PASSAGE}"),
    (301, f"{LONG_PASSAGE} {generate_text(2, 3000)} {LONG_PASSAGE}"),
    (302, f"{PASSAGE}\n" * 4),
    (303, f"a # line\n \n \na # line\r\na # line\n{generate_text(3, 80)} <&>"),
]


def find_repeated_positions(words, n):
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(n)
    }


def compute_expected_result(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = sum(map(len, words))
    n_repeat = len(find_repeated_positions(words, 3))
    coverage = sum(len(words[i]) for i in find_repeated_positions(words, 5)) / max(
        word_chars, 1
    )
    longest = find_longest_repeat(words)
    failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base = (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )
    return (
        doc_id,
        *base,
        not failed and coverage <= 0.3 and longest <= 200,
        coverage,
        longest,
    )


def find_longest_repeat(words):
    ngram_ids = dict.fromkeys(range(len(words)), 0)
    for n in count():
        keys = {
            i: (ngram_id, words[i + n])
            for i, ngram_id in ngram_ids.items()
            if i + n < len(words)
        }
        counts, first_index = Counter(keys.values()), {}
        ngram_ids = {
            i: first_index.setdefault(key, i)
            for i, key in keys.items()
            if counts[key] > 1
        }
        if not ngram_ids:
            return n


def test_edge_case_metrics_match_brute_force(spark, folder_of):
    rows = make_edge_case_rows() + REPETITIVE_ROWS
    assert_rows(
        repetition_filter_results(spark, folder_of(rows)),
        [compute_expected_result(*row) for row in rows],
    )


def test_sample_document_metrics_match_brute_force_without_shuffle(spark, given_dir):
    result_df = repetition_filter_results(spark, given_dir)
    expected = [
        compute_expected_result(row["doc_id"], row["text"])
        for row in read_table_rows(given_dir, "documents")
    ]
    assert_rows(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_each_threshold_rejects_independently_and_retained_rows_are_unchanged(spark):
    documents_df = create_documents_df(spark, REPETITIVE_ROWS)
    evaluated_df = evaluate_repetition_rules(documents_df).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows(
        evaluated_df,
        [
            (300, False, False),
            (301, False, False),
            (302, True, False),
            (303, False, True),
        ],
    )
    assert_rows(
        drop_repetitive(documents_df), collect_rows(documents_df.filter("doc_id = 303"))
    )


def test_repeat_spans_match_contiguous_repeated_positions(spark):
    evaluated_df = evaluate_repetition_rules(
        create_documents_df(spark, make_edge_case_rows(500) + REPETITIVE_ROWS)
    )
    for text, spans in evaluated_df.select("text", "repeat_spans").collect():
        positions = sorted(find_repeated_positions(split_words(text), 5))
        runs = [
            list(run)
            for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0])
        ]
        assert list(map(tuple, spans)) == [(run[0][1], run[-1][1] + 1) for run in runs]


def test_empty_input_returns_no_rows(spark, folder_of):
    assert repetition_filter_results(spark, folder_of([])).count() == 0
