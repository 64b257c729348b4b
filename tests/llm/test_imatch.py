import math
from collections import Counter
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from quayside.llm.imatch import (
    format_signatures,
    build_lexicon,
    compute_signatures,
    signature_similarity,
)
from quayside.sources.tables import create_local_dataframe
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows, get_physical_plan, collect_rows

ORIGINAL_TEXT = generate_text("original", 400)
VARIANTS = [
    (300, ORIGINAL_TEXT),
    (301, ", ".join(reversed(ORIGINAL_TEXT.upper().split()))),
    (302, f"{ORIGINAL_TEXT} atypingerror th th"),
    (303, f"{ORIGINAL_TEXT} inserted"),
    (304, "inserted words"),
    (305, "inserted again"),
    (306, ORIGINAL_TEXT[: len(ORIGINAL_TEXT) // 2] + generate_text("other half", 200)),
    (307, generate_text("unrelated", 400)),
]
ROWS = make_edge_case_rows(20_000) + VARIANTS


def extract_terms(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(create_documents_df(spark, ROWS))


@pytest.fixture(scope="module")
def signed(spark, lexicon):
    return collect_rows(
        compute_signatures(
            create_documents_df(spark, ROWS), lexicon, ["doc_id", "text"]
        )
    )


def compute_expected_signature_terms(rows):
    """Map each distinct term set to its signature terms, using plain Python sets."""
    term_sets = {frozenset(extract_terms(text)) for _, text in rows}
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    lexicon_terms = {
        term
        for term, n in doc_freqs.items()
        if math.log(len(term_sets) / n, len(term_sets)) <= 0.8
    }
    idf_band = {
        term
        for term in lexicon_terms
        if math.log(len(term_sets) / doc_freqs[term], len(term_sets)) >= 0.2
    }
    covered_sets = [
        terms
        for terms in term_sets
        if len(terms & idf_band) >= len(terms & lexicon_terms) / 4
    ]
    idf_band |= {
        term
        for term in lexicon_terms
        if sum(term in terms for terms in covered_sets) <= len(covered_sets) ** 0.8
    }

    def select_signature_terms(terms):
        fallback_terms = sorted(
            terms - idf_band,
            key=lambda term: (doc_freqs[term] * (term in lexicon_terms), term),
        )
        return terms & idf_band | set(
            fallback_terms[: max(16 - len(terms & idf_band), 0)]
        )

    return {terms: select_signature_terms(terms) for terms in term_sets}


def test_full_signatures_match_iff_signature_terms_match(signed):
    signature_terms = compute_expected_signature_terms(ROWS)
    entries = [
        (signature_terms[frozenset(extract_terms(text))] or text or "", sigs)
        for _, text, sigs in signed
    ]
    assert Counter(row[:2] for row in signed) == Counter(ROWS)
    for (left_content, left_sigs), (right_content, right_sigs) in combinations(
        entries, 2
    ):
        assert (
            (left_sigs[0] == right_sigs[0])
            == (left_sigs == right_sigs)
            == (left_content == right_content)
        )


def test_similarity_decreases_with_edit_size(spark, signed):
    signatures_by_id = {doc_id: signatures for doc_id, _, signatures in signed}
    pairs = [
        (doc_id, signatures_by_id[300], signatures_by_id[doc_id])
        for doc_id, _ in VARIANTS
    ]
    pairs_df = create_local_dataframe(
        spark, pairs, "doc_id long, one array<long>, other array<long>"
    )
    similarity = dict(
        pairs_df.select("doc_id", signature_similarity("one", "other")).collect()
    )
    assert (
        1
        == similarity[301]
        == similarity[302]
        > similarity[303]
        > similarity[306]
        > similarity[307]
    )


def compute_similarity_to_first(spark, texts, lexicon):
    signatures = dict(
        compute_signatures(
            create_documents_df(spark, list(enumerate(texts))), lexicon
        ).collect()
    )
    first_signatures = F.lit(signatures[0])
    similarities = (
        signature_similarity(first_signatures, F.lit(signatures[i]))
        for i in range(1, len(texts))
    )
    return spark.range(1).select(*similarities).first()


@pytest.mark.parametrize("ending", ["", " mark{number} {word}"], ids=["exact", "near"])
def test_edited_variants_match_heavily_duplicated_text(spark, ending):
    frequent_text = generate_text("hot", 300, "de")
    words = generate_text("endings", 200).split()
    duplicates = [
        frequent_text + ending.format(number=i, word=word)
        for i, word in enumerate(words)
    ]
    other_texts = [
        generate_text(f"other {i}", 300, "en" if i < 360 else "de") for i in range(400)
    ]
    rows = list(enumerate(duplicates + other_texts))
    half_edited_text = (
        frequent_text[: len(frequent_text) // 2]
        + other_texts[0][: len(frequent_text) // 2]
    )
    texts = [
        frequent_text,
        frequent_text.upper().replace(" ", "  "),
        f"{frequent_text} thering",
        half_edited_text,
        other_texts[1],
    ]
    lexicon = build_lexicon(create_documents_df(spark, rows))
    uppercased, word_added, half_edited, unrelated = compute_similarity_to_first(
        spark, texts, lexicon
    )
    assert uppercased == 1 and word_added > 0.5 > half_edited > unrelated == 0


def test_duplicates_do_not_affect_lexicon(spark, lexicon):
    duplicates = [(1000 + i, ORIGINAL_TEXT + " " * i) for i in range(100)]
    assert_rows(
        build_lexicon(create_documents_df(spark, ROWS + duplicates)),
        collect_rows(lexicon),
    )


def test_text_without_terms_in_idf_band_matches_near_duplicates(spark, lexicon):
    rare_text = generate_text("rare", 100, "ru")
    texts = [
        rare_text,
        rare_text.upper(),
        f"{rare_text} inserted",
        generate_text("other", 100, "de"),
    ]
    uppercased, word_added, unrelated = compute_similarity_to_first(
        spark, texts, lexicon
    )
    assert 1 == uppercased > word_added > 0.25 and unrelated == 0


def test_broadcast_limit_preserves_signatures_without_python_udfs(
    spark, lexicon, signed
):
    result_df = compute_signatures(
        create_documents_df(spark, ROWS),
        lexicon,
        ["doc_id", "text"],
        broadcast_terms=50,
    )
    assert_rows(result_df, signed)
    assert not regex.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_formats_signatures_as_hex(spark):
    assert (
        spark.range(1).select(format_signatures(F.lit([255, None, -1]))).first()[0]
        == "ff:-:" + "f" * 16
    )


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert compute_signatures(docs_df, build_lexicon(docs_df)).count() == 0


def test_tokenizes_each_text_once(spark, tmp_path, capsys):
    create_documents_df(spark, [(i, "the same terms") for i in range(4)]).write.parquet(
        f"{tmp_path}/table"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/table")
    compute_signatures(docs_df, build_lexicon(docs_df)).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
