"""Prepare training text from raw documents: filter, deduplicate, redact, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. The first stage drops null and empty texts as too
short, the second removes duplicate rows, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import store
from quayside.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from quayside.llm.pii import fit_pii_model, redact_pii
from quayside.llm.queries import SOURCE_WEIGHTS, read_documents, compute_token_digests
from quayside.llm.repetition import drop_repetitive
from quayside.llm.simhash import drop_near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted = redact_pii(docs, fit_pii_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document up to twice to approximate each source's target share of words."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each sampled row, returning its token ``ids``, token count and digests."""
    return compute_token_digests(docs, with_ids=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mix_sources", mix_to_target_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
