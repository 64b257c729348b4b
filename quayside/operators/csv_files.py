"""Parse and validate small CSV files, stored one per row with the content in ``file_bytes``.

Each file is parsed within its partition against its own header, so there is no shuffle and files
are independent of each other. ``csv_pieces`` applies the same parser to files of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import csv_text
from quayside.functions.columns import evaluate_once, with_column_evaluated_once
from quayside.functions.values import (
    ALL_TYPES_MASK,
    compatible_type_mask,
    preferred_type,
)

# Error codes for malformed files, in the order they are checked.
ERROR_UNREADABLE = "unreadable"
ERROR_ENCODING = "encoding"
ERROR_NO_HEADER = "no_header"
ERROR_QUOTING = "quoting"
ERROR_WIDTH = "width"


def with_records(files_df: DataFrame, content: Column | None = None) -> DataFrame:
    """Add ``header`` (the first record's fields) and ``records`` (the remaining raw records).

    ``record_texts`` holds all raw records, including the header. All three columns are null
    unless the content is valid UTF-8.
    """
    content = F.col("file_bytes") if content is None else content
    record_texts = F.col("record_texts")
    records_df = with_column_evaluated_once(
        files_df, "record_texts", _file_records(content)
    )
    parsed_df = with_column_evaluated_once(
        records_df, "header", csv_text.split_fields(F.get(record_texts, 0))
    )
    return parsed_df.withColumn(
        "records", F.slice(record_texts, 2, F.array_size(record_texts))
    )


def validate_files(files_df: DataFrame, content: Column | None = None) -> DataFrame:
    """Validate each file, adding ``header``, ``records`` and ``fault`` (null if well-formed).

    For a ``width`` error, ``bad_records`` is the number of data records with the wrong field
    count and ``first_bad_record`` is the 1-based position of the first one.
    """
    content = F.col("file_bytes") if content is None else content
    record_texts = F.col("record_texts")

    def get_index_if_mismatched(text: Column, index: Column) -> Column:
        return F.when(csv_text.count_fields(text) != F.size("header"), index)

    def build_result(mismatched_indices: Column) -> Column:
        error = (
            F.when(F.col("is_missing"), ERROR_UNREADABLE)
            .when(record_texts.isNull(), ERROR_ENCODING)
            .when(F.size(record_texts) == 0, ERROR_NO_HEADER)
            .when(
                ~F.forall(record_texts, lambda text: csv_text.has_valid_quoting(text)),
                ERROR_QUOTING,
            )
            .when(F.size(mismatched_indices) > 0, ERROR_WIDTH)
        )
        return F.struct(error.alias("fault"), mismatched_indices.alias("uneven"))

    parsed_df = with_records(
        files_df.withColumn("is_missing", content.isNull()), content
    )
    result = evaluate_once(
        F.array_compact(F.transform(record_texts, get_index_if_mismatched)),
        build_result,
    )
    bad_indices = F.when(F.col("verdict.fault") == ERROR_WIDTH, F.col("verdict.uneven"))
    return with_column_evaluated_once(parsed_df, "verdict", result).select(
        *files_df.columns,
        "header",
        "records",
        "verdict.fault",
        F.array_size(bad_indices).cast("long").alias("bad_records"),
        F.get(bad_indices, 0).cast("long").alias("first_bad_record"),
    )


def filter_well_formed(files_df: DataFrame) -> DataFrame:
    """Return the files that pass ``validate_files``, with their ``header`` and ``records``."""
    return validate_files(files_df).filter(F.col("fault").isNull())


def split_rows(records: Column) -> Column:
    """Split each raw record in an array into its fields."""
    return F.transform(records, lambda text: csv_text.split_fields(text))


def split_escaped_rows(records: Column) -> Column:
    """Split well-formed records faster than ``split_rows``, leaving embedded quotes doubled."""
    return F.transform(records, csv_text.split_escaped)


def profile_columns(header: Column, rows: Column) -> Column:
    """Return each column's number, name, inferred type and null count for a well-formed file."""

    def narrow_type_mask(type_mask: Column, value: Column) -> Column:
        return F.when(type_mask == 0, 0).otherwise(
            type_mask.bitwiseAND(compatible_type_mask(value))
        )

    def profile_column(data: Column, name: Column, index: Column) -> Column:
        data_type = F.aggregate(
            data,
            F.lit(ALL_TYPES_MASK),
            lambda acc, row: narrow_type_mask(acc, row[index]),
            preferred_type,
        )
        return F.struct(
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            data_type.alias("data_type"),
            F.size(F.filter(data, lambda row: row[index] == ""))
            .cast("long")
            .alias("null_count"),
        )

    return evaluate_once(
        rows,
        lambda data: F.transform(header, lambda name, i: profile_column(data, name, i)),
    )


def explode_records(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per data record, with ``keep_cols``, 1-based ``record_no`` and ``fields``."""
    records_df = parsed_df.select(
        *keep_cols, F.posexplode(split_rows(F.col("records"))).alias("at", "fields")
    )
    return records_df.select(
        *keep_cols, (F.col("at") + 1).cast("long").alias("record_no"), "fields"
    )


def last_header_index(header: Column, name: Column) -> Column:
    """Return the 0-based index of the last header field matching ``name``, or null if absent."""
    reverse_position = F.nullif(F.array_position(F.reverse(header), name), F.lit(0))
    return (F.size(header) - reverse_position).cast("int")


def _file_records(content: Column) -> Column:
    """Split content into raw records, header first. Return null if it is not valid UTF-8."""
    text = F.try_validate_utf8(content.cast("string"))
    return evaluate_once(
        text,
        lambda valid_text: csv_text.split_records(csv_text.without_mark(valid_text)),
    )
