"""Parse and validate batches of CSV files in chunks, and write them as tables.

Each chunk is a self-contained CSV file: its ``file_bytes`` hold the source file's first record
followed by a contiguous range of the remaining records. ``is_utf8`` and ``is_sound`` (valid
quoting) describe the whole source file.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions import csv_text, values
from quayside.functions.columns import (
    evaluate_once,
    nested_literal,
    with_column_evaluated_once,
)
from quayside.operators import csv_files
from quayside.operators.csv_dialect import DELIMITERS, LATIN_1
from quayside.operators.csv_files import (
    ERROR_ENCODING,
    ERROR_NO_HEADER,
    ERROR_QUOTING,
    ERROR_UNREADABLE,
    ERROR_WIDTH,
)
from quayside.operators.parquet_files import part_path, write_part
from quayside.sources.files import FileAccess

_FILE_ERRORS = [
    ERROR_UNREADABLE,
    ERROR_ENCODING,
    ERROR_NO_HEADER,
    ERROR_QUOTING,
    ERROR_WIDTH,
]
_QUOTED_TEXT_PATTERN = r'"[^"]*+"?+'


@dataclass(frozen=True)
class CsvFormat:
    """CSV read options. Defaults to comma-delimited UTF-8 with a header and inferred types.

    With ``detect_dialect``, non-UTF-8 files are read as Latin-1, and the delimiter is the most
    frequent of ``DELIMITERS`` outside quotes in the first record. That record is treated as data
    if any field is a typed value. ``types`` maps column names to types, overriding inference.
    """

    detect_dialect: bool = False
    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def delimiters(self) -> str:
        return "".join(DELIMITERS) if self.detect_dialect else ","


def parse_chunks(chunks_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse each chunk into ``header`` and ``rows``, setting ``fault`` if it is malformed.

    ``header`` is an array of nulls if the file has no header.
    """

    def parse_fields(record: Column) -> Column:
        unescaped_fields = F.transform(
            csv_text.split_escaped(record), csv_text.unescape
        )
        return F.when(record.contains(csv_text.QUOTE), unescaped_fields).otherwise(
            F.split(record, ",")
        )

    header = F.col("header")
    rows = F.transform("records", parse_fields)
    error = F.when(F.col("is_sound"), F.col("fault")).otherwise(ERROR_QUOTING)
    if csv_format.detect_dialect:
        chunks_df = _normalize_delimiter(chunks_df)
        header, rows = _restore_original_fields(header, rows)
    else:
        error = F.when(F.col("is_utf8"), error).otherwise(ERROR_ENCODING)
    validated_df = csv_files.validate_files(chunks_df).withColumn("fault", error)
    parsed_df = with_column_evaluated_once(
        validated_df, "rows", F.when(F.col("fault").isNull(), rows)
    )
    return parsed_df.withColumn("header", header)


def validate_chunks(
    chunks_df: DataFrame, keys: list[str], csv_format: CsvFormat
) -> DataFrame:
    """Return each file's ``row_count``, ``column_count`` and profiled ``columns``, or ``error``."""
    declared_types = nested_literal(dict(csv_format.types), "map<string, string>")

    def profile_column(name: Column, index: Column) -> Column:
        def compute_stats(cells: Column) -> Column:
            declared_type = F.try_element_at(declared_types, name)
            has_type_mismatch = F.exists(
                cells, lambda cell: ~values.matches_declared_type(cell, declared_type)
            )
            return F.struct(
                (index + 1).alias("column_no"),
                name.alias("column_name"),
                F.when(declared_type.isNull(), values.common_type_mask(cells)).alias(
                    "fits"
                ),
                (declared_type.isNotNull() & has_type_mismatch).alias("misfits"),
                F.size(F.filter(cells, lambda cell: cell == "")).alias("null_count"),
            )

        return evaluate_once(F.transform("rows", lambda row: row[index]), compute_stats)

    error_rank = F.array_position(F.lit(_FILE_ERRORS), F.col("fault"))
    chunk_stats_df = parse_chunks(chunks_df, csv_format).select(
        *keys,
        "piece_no",
        "first_bad_record",
        F.array_size("records").alias("n_records"),
        F.array_size("rows").alias("n_rows"),
        F.when(F.col("fault").isNotNull(), F.struct(error_rank, "fault")).alias(
            "ranked"
        ),
        F.when(F.col("fault").isNull(), F.transform("header", profile_column)).alias(
            "profiles"
        ),
    )
    cumulative_count = F.sum("n_records").over(
        Window.partitionBy(keys).orderBy("piece_no")
    )
    bad_record_no = cumulative_count - F.col("n_records") + F.col("first_bad_record")
    column_stats_df = (
        chunk_stats_df.withColumn("bad_record", bad_record_no)
        .select("*", F.inline_outer("profiles"))
        .groupBy(*keys, "column_no", "column_name")
        .agg(
            F.bit_and("fits").alias("fits"),
            F.bool_or("misfits").alias("misfits"),
            *(F.sum(name).alias(name) for name in ("null_count", "n_rows")),
            *(F.min(name).alias(name) for name in ("ranked", "bad_record")),
        )
    )

    name = F.col("column_name")
    data_type = F.coalesce(
        F.try_element_at(declared_types, name), values.preferred_type(F.col("fits"))
    )
    column_profile = F.struct(
        "column_no", name, data_type.alias("data_type"), "null_count"
    )
    error = F.min("ranked")["fault"]
    missing_columns = F.array_except(F.map_keys(declared_types), F.collect_list(name))
    error_message = F.coalesce(
        F.when(
            error == ERROR_WIDTH,
            F.format_string(f"{ERROR_WIDTH} in data record %d", F.min("bad_record")),
        ),
        error,
        F.concat(F.lit("no column "), F.get(missing_columns, 0)),
        F.concat(
            F.lit("a value of another type in "), F.min(F.when(F.col("misfits"), name))
        ),
    )
    return column_stats_df.groupBy(keys).agg(
        F.max("n_rows").alias("row_count"),
        F.max("column_no").alias("column_count"),
        F.sort_array(F.collect_list(column_profile)).alias("columns"),
        F.concat(F.lit("malformed CSV: "), error_message).alias("error"),
    )


def write_table_parts(
    chunks_df: DataFrame, csv_format: CsvFormat, file_access: FileAccess
) -> DataFrame:
    """Write each validated chunk to its ``table_location`` using that table's JSON ``schema``.

    Spark's writer supports one schema per job; this writes any number of tables in a single job.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table_location, chunk_no, schema_json, rows in zip(*batch.columns):
                if not rows.is_valid:
                    raise OSError(
                        f"the file for {table_location} changed while it was loaded"
                    )
                schema = to_arrow_schema(
                    StructType.fromJson(json.loads(schema_json.as_py()))
                )
                path = part_path(table_location.as_py(), chunk_no.as_py())
                write_part(
                    file_access, path, schema, [_to_typed_batch(rows.values, schema)]
                )
                yield pa.record_batch({"path": [path]})

    parsed_df = parse_chunks(chunks_df, csv_format).select(
        "table_location", "piece_no", "schema", "rows"
    )
    return parsed_df.mapInArrow(write_batches, "path string")


def _to_typed_batch(rows: pa.ListArray, schema: pa.Schema) -> pa.RecordBatch:
    """Cast already validated rows to ``schema``. Empty fields become null; timestamps are UTC."""
    arrays = []
    for index, data_type in enumerate(schema.types):
        column_values = pc.list_element(rows, index)
        column_values = pc.if_else(pc.equal(column_values, ""), None, column_values)
        if pa.types.is_timestamp(data_type):
            column_values = column_values.cast(pa.timestamp(data_type.unit))
        arrays.append(column_values.cast(data_type))
    return pa.record_batch(arrays, schema=schema)


def _normalize_delimiter(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's detected ``delimiter`` and convert its bytes to comma-delimited text."""
    content = F.col("file_bytes")
    text = F.when(F.col("is_utf8"), content.cast("string")).otherwise(
        F.decode(content, LATIN_1)
    )
    decoded_df = with_column_evaluated_once(chunks_df, "file_bytes", text)
    with_delimiter_df = with_column_evaluated_once(
        decoded_df, "delimiter", _detect_delimiter(content)
    )
    return with_column_evaluated_once(
        with_delimiter_df, "file_bytes", _swap_delimiter(content)
    )


def _restore_original_fields(
    first_row: Column, other_rows: Column
) -> tuple[Column, Column]:
    """Return a chunk's header and rows, undoing the swap made by ``_normalize_delimiter``."""
    is_data = F.exists(first_row, values.is_typed)
    header = F.when(is_data, F.array_repeat(F.lit(None), F.size(first_row))).otherwise(
        first_row
    )
    rows = F.when(
        is_data & (F.col("piece_no") == 0), F.array_prepend(other_rows, first_row)
    )
    restored_rows = F.transform(
        rows.otherwise(other_rows), lambda row: F.transform(row, _swap_delimiter)
    )
    return F.transform(header, _swap_delimiter), restored_rows


def _detect_delimiter(text: Column) -> Column:
    first_record_pattern = rf'\A{csv_text.BYTE_ORDER_MARK}?+(?:\r?\n)*+((?:{_QUOTED_TEXT_PATTERN}|[^"\n]++)*+)'
    unquoted_text = F.regexp_replace(
        F.regexp_extract(text, first_record_pattern, 1), _QUOTED_TEXT_PATTERN, ""
    )

    def find_most_frequent_delimiter(record: Column) -> Column:
        counts = F.array(
            *(csv_text.count_char(record, delimiter) for delimiter in DELIMITERS)
        )
        position = F.array_position(counts, F.array_max(counts)).cast("int")
        return F.element_at(F.lit(list(DELIMITERS)), position)

    return evaluate_once(unquoted_text, find_most_frequent_delimiter)


def _swap_delimiter(text: Column) -> Column:
    """Swap commas with the file's delimiter. Applied before parsing, then again to restore fields."""
    delimiter, comma = F.col("delimiter"), F.lit(",")
    translate_args = F.concat(delimiter, comma), F.concat(comma, delimiter)
    return F.when(delimiter == comma, text).otherwise(
        F.call_function("translate", text, *translate_args)
    )
