from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from quayside.llm import bpe
from quayside.llm.queries import WORD_TOKENIZER, bpe_round_trip, get_tokenizer_path
from quayside.sources.tables import create_local_dataframe
from tests.llm.corpus import create_documents_df, make_edge_case_rows, split_words
from tests.support.compare import assert_rows, get_physical_plan, read_table_rows


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_expected_digests(tokenizer, doc_id, text):
    ids = encode_token_ids(tokenizer, text)
    outputs = " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
    return (
        doc_id,
        len(ids),
        *(sha256(output.encode()).hexdigest() for output in outputs),
    )


def test_edge_case_rows_match_whole_text_encoding(spark, folder_of, tokenizer):
    rows = make_edge_case_rows()
    assert_rows(
        bpe_round_trip(spark, folder_of(rows)),
        [compute_expected_digests(tokenizer, *row) for row in rows],
    )


def test_sample_documents_match_whole_text_encoding(spark, given_dir, tokenizer):
    rows = read_table_rows(given_dir, "documents")
    expected = [
        compute_expected_digests(tokenizer, row["doc_id"], row["text"]) for row in rows
    ]
    assert_rows(bpe_round_trip(spark, given_dir), expected)


@pytest.mark.parametrize("broadcast_words", [0, 40])
def test_broadcast_limit_does_not_affect_token_ids(
    spark, path, tokenizer, broadcast_words
):
    rows = make_edge_case_rows(2000)
    keep_columns = ["doc_id", "draft", "ids", "odd.name`"]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows), path, keep_columns, broadcast_words
    )
    assert_rows(
        encoded_df,
        [
            (i, "draft", "odd.name`", encode_token_ids(tokenizer, text))
            for i, text in rows
        ],
    )


def test_word_table_has_one_row_per_distinct_word(spark, path):
    rows = make_edge_case_rows(2000)
    distinct_words = {word for _, text in rows for word in split_words(text)}
    words_df = bpe.build_word_table(create_documents_df(spark, rows), path)
    assert_rows(words_df.select("word"), [(word,) for word in distinct_words])


def test_decode_skips_unknown_ids_without_shuffle(spark, settings, path, tokenizer):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    id_lists = [
        [320, 10**6, None, 49407, 518],
        None,
        [],
        [10**6],
        [320],
        [320],
        [1, 2, 3, 4],
    ]
    encoded_df = create_local_dataframe(
        spark, [(None, ids) for ids in id_lists], "doc_id long, ids array<int>"
    )
    decoded_df = bpe.decode(encoded_df.coalesce(1), path)
    non_null_ids = ([i for i in ids or [] if i is not None] for ids in id_lists)
    assert_rows(
        decoded_df, [(None, tokenizer.decode(ids, False)) for ids in non_null_ids]
    )
    assert "hashpartitioning" not in get_physical_plan(decoded_df)


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        bpe.encode(
            create_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        )


def test_handles_empty_input(spark, folder_of):
    assert bpe_round_trip(spark, folder_of([])).count() == 0
