"""Queries that run the text operators on a dataset's ``documents`` with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe
from quayside.llm.frames import ensure_scan_parallelism
from quayside.llm.language_id import fit_language_model, identify_languages
from quayside.llm.lattice import PieceModel, fit_lattice_model, score_documents
from quayside.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from quayside.llm.perplexity import (
    fit_on_trusted,
    score_perplexity,
    text_hash,
    apply_language_thresholds,
    select_held_out_examples,
)
from quayside.llm.pii import find_pii, fit_pii_model
from quayside.llm.pii_labelers import BASE_KINDS
from quayside.llm.repetition import evaluate_repetition_rules
from quayside.llm.simhash import near_duplicate_groups
from quayside.llm.substring_dedup import remove_repeated_substrings
from quayside.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def get_tokenizer_path(filename: str) -> str:
    """Return the path to a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to utilize the cluster."""
    return ensure_scan_parallelism(read_table(spark, sf_dir, "documents"))


def compute_token_digests(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of both results."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    encoded = bpe.encode(documents, tokenizer_path).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.concat_ws(" ", F.col("ids").cast("array<string>")), 256
            ),
        }
    )
    passthrough_cols = ["doc_id", "n_tokens", "ids_sha256"] + ["ids"] * with_ids
    decoded = bpe.decode(encoded, tokenizer_path, passthrough_cols)
    return decoded.select(
        *passthrough_cols, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return compute_token_digests(read_documents(spark, sf_dir))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    ).drop("text")


def perplexity_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted text and apply per-language thresholds."""
    documents = read_documents(spark, sf_dir).select(
        "doc_id", "lang", "text", text_hash()
    )
    labels = read_table(spark, sf_dir, "labels")
    model, training_set = fit_on_trusted(documents, labels.filter(~_is_held_out(5)))
    scored = score_perplexity(documents, model, ["doc_id", "lang", "text_hash"])
    examples = select_held_out_examples(scored, labels, training_set)
    return apply_language_thresholds(scored.drop("text_hash"), examples=examples)


def lattice_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log10 probability, with one of seven folds ``held_out`` of training."""
    documents = read_documents(spark, sf_dir).withColumn("held_out", _is_held_out(7))
    vocabulary = PieceModel.from_sentencepiece(get_tokenizer_path(PIECE_VOCABULARY))
    model = fit_lattice_model(documents.filter("NOT held_out"), vocabulary)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 150 percent of the corpus size."""
    documents = read_documents(spark, sf_dir)
    doc_sizes = documents.select("doc_id", "source", word_count().alias("size"))
    mix_plan = plan_mix(
        doc_sizes, assign_cyclic_weights(documents, SOURCE_WEIGHTS), F.col("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_pii(documents, fit_pii_model(documents)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repetition_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return evaluate_repetition_rules(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal statistics."""
    return remove_repeated_substrings(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. False if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
