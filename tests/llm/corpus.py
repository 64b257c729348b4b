"""Helpers for building small test corpora. All text here is synthetic."""

import random
import re
import zlib

from pyspark.sql import functions as F

from quayside.sources.tables import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": ["th", "er", "ing", "on", "wh", "ly", "ea", "sh"],
    "de": ["sch", "ung", "ein", "keit", "ü", "ver", "tz", "ge"],
    "ru": ["ст", "но", "ов", "ка", "ли", "пр", "ть", "ж"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  spaces\taround\n\nand between  ",
    "no break and\u0085other\x1cspaces here",
    "ÉCOLE école İstanbul ΟΔΟΣ ǅ ß ́mark",
    "😀😀 𝒜 漢字かな交じり文 \x00 nul ﻿",
    "it's <|endoftext|>they'll<|startoftext|> 12345 !!?",
    "a" * 3000,
    "ha " * 700,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """
    count word words ids id position carried id_key text_key fingerprint root node score kept size
    copies row block weight term signatures spans c0 c1 draft gaps key token start target
""".split()


def generate_text(seed, n_words, language="en"):
    """Generate words from random syllables, about twelve per line. Short words recur most often."""
    rng = random.Random(f"{language}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 2, 3, 3, 4, 5])))
        for _ in range(n_words)
    ]
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


def make_edge_case_rows(long_text_words=30_000):
    """Return (id, text) rows covering edge-case texts, a long text, duplicates and nulls."""
    shared_text = generate_text("copied", 120)
    duplicate_row_text = generate_text("repeated", 90)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + i, generate_text(i, 40 + 15 * i)) for i in range(12)),
        (200, generate_text("long", long_text_words)),
        (201, shared_text),
        (202, shared_text),
        (203, duplicate_row_text),
        (203, duplicate_row_text),
        (204, generate_text("first under one id", 70)),
        (204, generate_text("second under one id", 80)),
        (None, generate_text("without an id", 60)),
        (None, None),
        (-(2**62), generate_text("far below zero", 55)),
    ]


def create_documents_df(spark, rows, add_conflicting_columns=True):
    """Create documents from (id, text[, lang, source]) rows, with optional conflicting columns."""
    padded_rows = [(*(*row, None, None)[:4], len(row[1] or "")) for row in rows]
    df = create_local_dataframe(spark, padded_rows, SCHEMA).repartition(3, "doc_id")
    extra_columns = (
        [F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name`"]]
        if add_conflicting_columns
        else []
    )
    return df.select("*", *extra_columns)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def is_held_out(doc_id, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 2
