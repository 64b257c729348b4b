"""I-Match document fingerprints with randomised lexicons (Chowdhury 2002; Kołcz 2004).

The lexicon holds the terms that are neither common nor rare. A signature is a hash of a text's
sorted, distinct terms in one random subset of the lexicon. It ignores word order, stop words,
typos and any other edit outside its subset. Large subsets match only near-duplicates; small ones
also match partially overlapping texts. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once
from quayside.llm.frames import (
    DOCUMENT_KEY,
    pack_passthrough_columns,
    interim_steps,
    select_with_document_key,
    hot_key_condition,
    store,
    store_with_row_ids,
    unpack_passthrough_columns,
    text_or_empty,
)

# Fraction of the lexicon sampled into each subset.
SUBSET_FRACTIONS = (1.0, *[2 / 3] * 7, *[1 / 16] * 8, *[1 / 64] * 8, *[1 / 256] * 8)

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_NO_SIGNATURE = "-"
_BROADCAST_TERMS = 1 << 20
_DENSE_BAND_FRACTION = 0.25


def build_lexicon(
    documents: DataFrame, min_idf: float = 0.2, max_idf: float = 0.8
) -> DataFrame:
    """Return ``term``, its document ``count`` and ``in_band`` for terms with IDF up to ``max_idf``.

    A term is a lower-cased run of letters and digits, stored as a 32-bit hash. Its inverse document
    frequency (IDF) is log(N / count) / log(N): 0 if it is in all N texts, and 1 if it is in one.
    Texts are deduplicated by term set before counting.

    A large cluster of near-duplicates can still make its own terms too common for the IDF band.
    A text is treated as part of such a cluster if under a quarter of its lexicon terms are in the
    band. A term is too common only if it is also too common among the remaining texts.
    """
    with interim_steps(documents.sparkSession) as store_result:
        term_sets = store_with_row_ids(
            documents.select(
                F.sort_array(_distinct_term_hashes()).alias("terms")
            ).distinct()
        )
        n_texts = term_sets.count()
        term_counts = _explode_terms(term_sets).groupBy("term").count()
        term_counts = term_counts.filter(F.col("count") >= n_texts ** (1 - max_idf))
        initial_lexicon = store(
            term_counts.withColumn(
                "in_band", F.col("count") <= n_texts ** (1 - min_idf)
            )
        )

        clustered_texts = store(
            _join_lexicon(_explode_terms(term_sets), initial_lexicon, _BROADCAST_TERMS)
            .groupBy("row")
            .agg(F.avg(F.col("in_band").cast("int")).alias("band_share"))
            .filter(F.col("band_share") < _DENSE_BAND_FRACTION)
        )
        clustered_counts = (
            _explode_terms(term_sets.join(clustered_texts, "row", "semi"))
            .groupBy("term")
            .count()
        )
        counts = initial_lexicon.join(
            clustered_counts.toDF("term", "crowded"), "term", "left"
        )
        unclustered_count = F.col("count") - F.coalesce("crowded", F.lit(0))
        in_band = F.col("in_band") | (
            unclustered_count <= (n_texts - clustered_texts.count()) ** (1 - min_idf)
        )
        return store_result(counts.select("term", "count", in_band.alias("in_band")))


def compute_signatures(
    documents: DataFrame,
    lexicon: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
    broadcast_terms: int = _BROADCAST_TERMS,
    min_terms: int = 16,
) -> DataFrame:
    """Return the ``keep`` columns and ``signatures``: one per subset, null if no term falls in it.

    Signatures use all of a text's in-band terms, padded up to ``min_terms`` with its rarest
    out-of-band terms. Only a text with no terms, such as an empty one, falls back to a hash of the
    whole text as its first signature, and so matches only exact duplicates. At most
    ``broadcast_terms`` terms are broadcast; this limit does not affect the results.
    """
    # Explode inline: with a separate terms column, Spark would re-tokenise for its non-empty check.
    document_terms = select_with_document_key(documents, "text").select(
        *DOCUMENT_KEY, F.explode(_distinct_term_hashes()).alias("term")
    )
    in_band = F.col("in_band").eqNullSafe(True)
    terms = _pad_to_min_terms(F.col("band"), F.col("others"), min_terms)
    document_signatures = (
        _join_lexicon(document_terms, lexicon, broadcast_terms)
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.collect_set(F.when(in_band, F.col("term"))).alias("band"),
            F.collect_set(F.when(~in_band, _term_sort_key())).alias("others"),
        )
        .select(
            *DOCUMENT_KEY,
            _subset_signatures(F.sort_array(terms), subset_fractions).alias(
                "signatures"
            )
        )
    )
    keyed = select_with_document_key(
        documents,
        pack_passthrough_columns(keep),
        F.xxhash64(text_or_empty()).alias("exact"),
    )
    fallback_signatures = F.array("exact", *[F.lit(None)] * (len(subset_fractions) - 1))
    signatures = F.coalesce("signatures", fallback_signatures)
    joined = keyed.join(document_signatures, DOCUMENT_KEY, "left").withColumn(
        "signatures", signatures
    )
    return unpack_passthrough_columns(joined, "signatures")


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets where both are null."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(F.isnotnull(F.nvl(a, b)), a.eqNullSafe(b))
    )
    return F.size(F.filter(matches, lambda is_equal: is_equal)) / F.size(
        F.array_compact(matches)
    )


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as colon-separated hexadecimal, with a dash for each null."""
    return F.lower(
        F.array_join(F.transform(signatures, lambda s: F.hex(s)), ":", _NO_SIGNATURE)
    )


def _distinct_term_hashes() -> Column:
    terms = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TERM_PATTERN), 0)
    return F.array_distinct(F.transform(terms, lambda term: F.hash(term)))


def _explode_terms(term_sets: DataFrame) -> DataFrame:
    return term_sets.select("row", F.explode("terms").alias("term"))


def _join_lexicon(
    document_terms: DataFrame, lexicon: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Left join the lexicon, using a broadcast join for hot terms and a shuffle for the rest."""
    is_hot = hot_key_condition(lexicon, broadcast_limit)
    hot_terms = F.broadcast(lexicon.filter(is_hot))
    cold_terms = lexicon.filter(~is_hot)
    if cold_terms.isEmpty():
        return document_terms.join(hot_terms, "term", "left")
    cold_joined = document_terms.join(hot_terms, "term", "anti").join(
        cold_terms, "term", "left"
    )
    return document_terms.join(hot_terms, "term").unionByName(cold_joined)


def _term_sort_key() -> Column:
    """Build a key ordered by ``count`` (0 if not in the lexicon); the low 32 bits are the term."""
    return F.shiftleft(F.coalesce("count", F.lit(0)), 32) + F.col("term")


def _pad_to_min_terms(
    band_terms: Column, candidate_keys: Column, min_terms: int
) -> Column:
    n_missing = min_terms - F.size(band_terms)
    rarest_keys = F.slice(F.sort_array(candidate_keys), 1, n_missing)
    padding = F.transform(
        rarest_keys, lambda key: F.shiftright(F.shiftleft(key, 32), 32).cast("int")
    )
    return F.when(n_missing > 0, F.concat(band_terms, padding)).otherwise(band_terms)


def _subset_signatures(terms: Column, subset_fractions: Sequence[float]) -> Column:
    """Hash each subset: the terms whose hash, salted with its index, is at most its threshold."""
    thresholds = F.lit(
        [int(fraction * 2**32) - 2**31 - 1 for fraction in subset_fractions]
    )

    def hash_subset(
        sorted_terms: Column, threshold: Column, subset_index: Column
    ) -> Column:
        subset = F.filter(
            sorted_terms, lambda term: F.hash(term, subset_index) <= threshold
        )
        return evaluate_once(
            subset, lambda members: F.when(F.size(members) > 0, F.xxhash64(members))
        )

    return evaluate_once(
        terms,
        lambda all_terms: F.transform(
            thresholds, lambda t, i: hash_subset(all_terms, t, i)
        ),
    )
