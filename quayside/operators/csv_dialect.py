"""Detect each CSV file's dialect from all of its records and convert it to a standard format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import csv_text
from quayside.functions.columns import evaluate_once, with_column_evaluated_once
from quayside.functions.values import is_typed, matches

# Candidate delimiters, in order of preference.
DELIMITERS = (",", ";", "\t", "|")

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Hex patterns for valid UTF-16: a BOM followed by non-surrogate code units or surrogate pairs.
_UTF_16_PATTERNS = {
    "UTF-16LE": "FFFE(?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+",
    "UTF-16BE": "FEFF(?:(?!D[89A-F])....|D[89AB]..D[C-F]..)*+",
}

# Text with valid multi-byte characters, where only the last character was replaced with U+FFFD.
_TRUNCATED_UTF_8_PATTERN = r"\p{ASCII}*+[^\uFFFD]++\uFFFD"


def detect_dialects(files_df: DataFrame) -> DataFrame:
    """Add ``encoding``, ``delimiter``, ``has_header``, ``column_count`` and ``consistency``.

    Selects the delimiter that gives the most records the same field count (at least two);
    ``consistency`` is the fraction of records with that count. ``rows`` holds the parsed fields,
    which are best-effort unless ``is_well_quoted`` is true. For a file with no records, only the
    encoding is detected.
    """
    content = F.col("file_bytes")
    encoding = F.col("encoding")
    text = F.when(
        encoding == UTF_8, F.make_valid_utf8(content.cast("string"))
    ).otherwise(F.call_function("decode", content, encoding))
    best_score = F.greatest(
        *(_score_delimiter(F.col("text"), delimiter) for delimiter in DELIMITERS)
    )

    def parse_with_delimiter(delimiter: str) -> Column:
        records = csv_text.split_records(F.col("text"), delimiter)
        rows = F.transform(
            records, lambda record: csv_text.split_fields(record, delimiter)
        )
        is_well_quoted = F.forall(
            records, lambda record: csv_text.has_valid_quoting(record, delimiter)
        )
        parsed = F.struct(rows.alias("rows"), is_well_quoted.alias("is_well_quoted"))
        return F.when(F.col("best.delimiter") == delimiter, parsed)

    detected_df = with_column_evaluated_once(
        files_df, "encoding", _detect_encoding(content)
    )
    detected_df = with_column_evaluated_once(
        detected_df, "text", evaluate_once(text, csv_text.without_mark)
    )
    detected_df = with_column_evaluated_once(detected_df, "best", best_score)
    detected_df = with_column_evaluated_once(
        detected_df, "read", F.coalesce(*map(parse_with_delimiter, DELIMITERS))
    )
    return detected_df.select(
        *files_df.columns,
        "encoding",
        "best.delimiter",
        _has_header(F.col("read.rows")).alias("has_header"),
        "best.column_count",
        "best.consistency",
        "read.*",
    )


def standardize_csv(dialects_df: DataFrame) -> DataFrame:
    """Rewrite ``file_bytes`` as comma-delimited UTF-8 with a header, which all loads accept."""

    def format_record(fields: Column) -> Column:
        def escape_field(field: Column) -> Column:
            escaped = F.replace(field, F.lit(csv_text.QUOTE), F.lit(csv_text.QUOTE * 2))
            needs_quotes = field.rlike('[",\r\n]') | (F.size(fields) == 1)
            return F.when(needs_quotes, F.format_string('"%s"', escaped)).otherwise(
                field
            )

        return F.concat(
            F.array_join(F.transform(fields, escape_field), ","), F.lit("\n")
        )

    column_numbers = F.sequence(F.lit(1), "column_count")
    default_header = F.transform(
        column_numbers, lambda number: F.format_string("column_%d", number)
    )
    rows_with_header = F.array_prepend("rows", default_header)
    rows = F.when(F.col("has_header"), F.col("rows")).otherwise(rows_with_header)
    content = F.concat_ws("", F.transform(rows, format_record)).cast("binary")
    return with_column_evaluated_once(dialects_df, "file_bytes", content).drop("rows")


def _detect_encoding(content: Column) -> Column:
    """Detect UTF-8 or UTF-16, falling back to Latin-1 because it can decode any byte."""
    encoding = F.when(F.is_valid_utf8(content.cast("string")), UTF_8)
    for name, pattern in _UTF_16_PATTERNS.items():
        encoding = encoding.when(matches(F.hex(content), pattern), name)
    is_truncated = matches(
        F.make_valid_utf8(content.cast("string")), _TRUNCATED_UTF_8_PATTERN
    )
    return encoding.when(is_truncated, UTF_8).otherwise(LATIN_1)


def _score_delimiter(text: Column, delimiter: str) -> Column:
    """Score a candidate delimiter as a sortable struct, where greater means a better fit."""

    def build_score(field_counts: Column) -> Column:
        median_count = F.get(field_counts, (F.size(field_counts) / 2).cast("int"))
        num_matching = F.size(
            F.filter(field_counts, lambda count: count == median_count)
        )
        return F.struct(
            (median_count > 1).alias("splits"),
            F.try_divide(num_matching, F.size(field_counts)).alias("consistency"),
            median_count.alias("column_count"),
            F.lit(-DELIMITERS.index(delimiter)).alias("preference"),
            F.when(median_count.isNotNull(), delimiter).alias("delimiter"),
        )

    records = csv_text.split_records(text, delimiter)
    field_counts = F.transform(
        records, lambda record: csv_text.count_fields(record, delimiter)
    )
    return evaluate_once(F.sort_array(field_counts), build_score)


def _has_header(rows: Column) -> Column:
    """Infer whether the first row is a header by summing per-column scores.

    A column scores +1 for a name above mostly typed values, such as numbers or dates, and -1 if
    its first field is a typed value or recurs in other records. A tie counts as a header.
    """
    first_row = F.get(rows, 0)

    def score_column(other_rows: Column, name: Column, index: Column) -> Column:
        def score_values(values: Column) -> Column:
            mostly_typed = F.size(F.filter(values, is_typed)) * 2 > F.size(values)
            return (
                F.when(is_typed(name), -1)
                .when(mostly_typed & (name != ""), 1)
                .when(F.array_contains(values, name), -1)
                .otherwise(0)
            )

        column_values = F.transform(other_rows, lambda row: F.get(row, index))
        return evaluate_once(
            F.filter(column_values, lambda value: value != ""), score_values
        )

    scores = evaluate_once(
        F.filter(rows, lambda row: row != first_row),
        lambda other_rows: F.transform(
            first_row, lambda name, index: score_column(other_rows, name, index)
        ),
    )
    return F.aggregate(scores, F.lit(0), lambda acc, score: acc + score) >= 0
