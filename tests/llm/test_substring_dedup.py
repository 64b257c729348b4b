import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.prefix_free import PrefixFreeParser
from quayside.llm.queries import repeated_substrings
from quayside.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows, read_table_rows


def compute_expected_removals(rows, length):
    """Yield each row's ID, size, removed spans and retained bytes by counting all substrings."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_substrings(data):
        return [
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        ]

    counts = Counter(
        substring_hash
        for _, data in encoded_docs
        for substring_hash in hash_substrings(data)
    )
    for doc_id, data in encoded_docs:
        removal_mask = np.zeros(len(data), bool)
        for start, substring_hash in enumerate(hash_substrings(data)):
            if counts[substring_hash] > 1:
                removal_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(data), spans.tolist(), np.frombuffer(data, np.uint8)[
            ~removal_mask
        ].tobytes()


def compute_expected_digests(rows):
    return [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in compute_expected_removals(rows, 200)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(10, 220), st.binary(min_size=1, max_size=220))
def test_every_minimum_length_string_contains_a_complete_phrase(length, pattern):
    starts, _ = PrefixFreeParser(length).triggers(
        (pattern * length)[:length], np.array([0, length])
    )
    assert len(starts) >= 2


def test_edge_cases_and_passages_near_minimum_length_match_brute_force(
    spark, folder_of
):
    rows = make_edge_case_rows()
    for size in (199, 200, 201, 450):
        passage = generate_text(size, 200)[:size]
        rows += [
            (size, f"{generate_text(-size, 50)}1{passage}2"),
            (size + 1000, f"{passage}ü{size}"),
        ]
    full_text = generate_text("split", 100)[:300]
    rows += [
        (1, full_text),
        (2, full_text[:150]),
        (3, full_text[150:]),
        (4, "é" * 100),
        (5, "ü" * 101),
    ]
    assert_rows(
        repeated_substrings(spark, folder_of(rows)), compute_expected_digests(rows)
    )


@pytest.mark.parametrize("length, bucket_size", [(10, 8192), (31, 8192), (31, 3)])
def test_mutated_copies_over_small_alphabet_match_brute_force(
    spark, length, bucket_size
):
    rng = random.Random(length)
    base_chars = rng.choices("ab\x00", k=400)
    mutated_copies = (
        [rng.choice("abc") if rng.random() < 0.06 else char for char in base_chars]
        for _ in range(40)
    )
    rows = [
        (i, "".join(chars)[rng.randrange(200) :][:250])
        for i, chars in enumerate(mutated_copies)
    ]
    result_df = remove_repeated_substrings(
        create_documents_df(spark, rows), length, bucket_size=bucket_size
    )
    assert_rows(result_df, list(compute_expected_removals(rows, length)))


def test_sample_documents_match_brute_force(spark, given_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(given_dir, "documents")
    ]
    assert_rows(repeated_substrings(spark, given_dir), compute_expected_digests(rows))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_input_without_phrases(spark, folder_of, rows):
    assert_rows(
        repeated_substrings(spark, folder_of(rows)), compute_expected_digests(rows)
    )
