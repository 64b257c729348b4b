"""Tests for PII detection and redaction. All addresses, numbers, names and keys are synthetic."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.pii import estimate_accuracies, find_pii, fit_pii_model, redact_pii
from quayside.llm.pii_labelers import BASE_KINDS, generate_candidates
from quayside.llm.queries import pii_spans
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support.compare import assert_rows, read_table_rows

PII_CASES = {
    "😀 write to jo.doe+x@mail.example.org.": ("email", "jo.doe+x@mail.example.org"),
    "or jo [at] example [dot] com now": ("email", "jo [at] example [dot] com"),
    "from 192.0.2.44 at noon": ("ip", "192.0.2.44"),
    "host 2001:db8::8a2e:370:7334 is up": ("ip", "2001:db8::8a2e:370:7334"),
    "paid with 4111 1111 1111 1111 today": ("card", "4111 1111 1111 1111"),
    "my amex card 3782 822463 10005 expired": ("card", "3782 822463 10005"),
    "ring +1 (202) 555-0143 soon": ("phone", "+1 (202) 555-0143"),
    "call (202) 555-0199 soon": ("phone", "(202) 555-0199"),
    "ssn 078-05-1120 on file": ("ssn", "078-05-1120"),
    "to GB82 WEST 1234 5698 7654 32 please": ("iban", "GB82 WEST 1234 5698 7654 32"),
    'token = "00ff00ff00ff00ff00ff00ff"': ("secret", "00ff00ff00ff00ff00ff00ff"),
    "signed by Maria Exampleton today": ("name", "Maria Exampleton"),
    "ask Dr. Quorvane about it": ("name", "Dr. Quorvane"),
    "who lives at 12 Invented Road now": ("address", "12 Invented Road"),
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "version 1.2.3.400 is out",
    "order 4111111111111112 has shipped",
    "commit 00ff00ff00ff00ff00ff00ff00ff00ff00ff00ff",
    "counts 100 200 3000 4000 in 1999",
    "Two Capitals in a row. And Another pair.",
]


def find_base_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def assert_base_results(result_df, rows):
    expected = []
    for doc_id, text in rows:
        spans = find_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(result_df.drop("spans"), expected)


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from([*"@._+- (aé0٣", "a.b", "@c.d", "25.", "256", "0000", "4111"])
    )
)
def test_base_spans_match_reference_regexes(parts):
    text = "".join(parts * 3)
    assert [
        span[:3] for span in generate_candidates(text) if span.is_base
    ] == find_base_spans(text)


def test_scans_long_adversarial_texts_in_linear_time():
    for fragment in ["a", "1", "1.", "1 ", "a@", "+1", "ab:", "Aa ", "a-", "a[at]"]:
        assert sum(1 for _ in generate_candidates(fragment * 60_000 + " 1")) < 60_000


def test_accuracy_estimates_identify_unreliable_labeler():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (20_000, 1))
    accuracies = [0.95, 0.9, 0.5, 0.85, 0.9, 0.8]
    votes = np.where(rng.random((20_000, 6)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    priors = estimate_accuracies({})
    estimates = estimate_accuracies(Counter(map(tuple, votes)))
    assert priors[0] == priors[2] and estimates[0] > 0.83 and estimates[2] < 0.6


def test_detects_pii_without_false_positives(spark):
    docs_df = create_documents_df(spark, list(enumerate([*PII_CASES, *NON_PII_TEXTS])))
    for train_df in (docs_df, create_documents_df(spark, [])):
        for row in find_pii(docs_df, fit_pii_model(train_df)).collect():
            detected = [
                (span.kind, row.text[span.start : span.end]) for span in row.spans
            ]
            assert detected == ([PII_CASES[row.text]] if row.text in PII_CASES else [])


def test_redaction_merges_overlapping_spans_and_preserves_non_pii_texts(spark):
    expected_redactions = {
        "a 10.0.0.1@example.org b +12025550143": "a [EMAIL] b [PHONE]",
        "run together: +1 (202) 555-0143 4111111111111111": "run together: [PHONE] [CARD]",
    }
    rows = [
        *make_edge_case_rows(500),
        *enumerate([*expected_redactions, *NON_PII_TEXTS]),
    ]
    docs_df = create_documents_df(spark, rows)
    redacted_df = redact_pii(docs_df, fit_pii_model(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(i, expected_redactions.get(t, t)) for i, t in rows],
    )


def test_base_spans_on_edge_case_rows(spark, folder_of):
    rows = [
        *make_edge_case_rows(),
        *enumerate([*PII_CASES, *NON_PII_TEXTS, " ".join(PII_CASES) * 50]),
    ]
    assert_base_results(pii_spans(spark, folder_of(rows)), rows)


def test_detects_pii_in_sample_documents_without_flagging_clean_text(spark, given_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(given_dir, "documents")
    }
    result_df = pii_spans(spark, given_dir)
    assert_base_results(result_df, texts.items())
    for doc_id, spans in result_df.select("doc_id", "spans").collect():
        secret_spans = [
            ("secret", *m.span(1))
            for m in re.finditer(r'token = "(\w+)"', texts[doc_id])
        ]
        expected = {
            ":".join(map(str, span))
            for span in find_base_spans(texts[doc_id]) + secret_spans
        }
        assert expected <= set(spans.split(","))
        assert not spans or re.search(r"\d\d", texts[doc_id])


def test_handles_empty_input(spark, folder_of):
    assert pii_spans(spark, folder_of([])).count() == 0
