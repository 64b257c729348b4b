"""Process large CSV files as one row per record, distributing each file across all workers.

``lines_df`` has ``object_name``, ``line_no`` (the order within the file) and ``line_text``.
File statistics use partial aggregation, so a file's lines are never collected in one partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.errors import MalformedCsvError
from quayside.functions import csv_text
from quayside.functions.columns import with_column_evaluated_once
from quayside.functions.values import (
    ALL_TYPES_MASK,
    TEXT_TYPE,
    cast_field,
    compatible_type_mask,
    preferred_type,
    try_cast_field,
)
from quayside.operators.csv_files import (
    ERROR_ENCODING,
    ERROR_NO_HEADER,
    ERROR_QUOTING,
    ERROR_WIDTH,
)
from quayside.operators.keyed import join_lookup
from quayside.workspace import materialize

LOADED = "loaded"

_LINE_ERRORS = (ERROR_ENCODING, ERROR_QUOTING, ERROR_WIDTH)


def read_with_inferred_schema(lines_df: DataFrame) -> DataFrame:
    """Parse the lines of one well-formed file, inferring the schema from all of its values."""
    headers_df = read_headers(lines_df)
    records_df = parse_data_records(lines_df, headers_df)
    profile = profile_files(records_df, headers_df).first()
    if profile is None or profile.error:
        raise MalformedCsvError(profile.error if profile else ERROR_NO_HEADER)
    return records_df.select(typed_columns(profile.columns))


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with ``header_line_no``, ``header`` and ``fault``.

    ``fault`` is set if the header is missing or invalid.
    """
    text = F.col("line_text")
    join_keys = ["object_name", "line_no"]
    non_empty_line_no = F.when(
        ~text.isin("", csv_text.BYTE_ORDER_MARK), F.col("line_no")
    )
    first_lines_df = materialize(
        lines_df.groupBy("object_name").agg(
            F.min("line_no").alias("first_line_no"),
            F.min(non_empty_line_no).alias("line_no"),
        )
    )
    is_first_line = F.col("line_no") == F.col("first_line_no")
    header = F.when(is_first_line, csv_text.without_mark(text)).otherwise(text)
    error = (
        F.when(header.isNull(), ERROR_NO_HEADER)
        .when(~F.is_valid_utf8(header), ERROR_ENCODING)
        .when(~csv_text.has_valid_quoting(header), ERROR_QUOTING)
    )
    # Headers are near the start of each file, so this bound lets the second scan skip most data.
    max_header_line_no = F.lit(first_lines_df.agg(F.max("line_no")).first()[0])
    header_lines_df = lines_df.filter(F.col("line_no") <= max_header_line_no).join(
        first_lines_df, join_keys, "left_semi"
    )
    return materialize(
        first_lines_df.join(header_lines_df, join_keys, "left").select(
            "object_name",
            F.col("line_no").alias("header_line_no"),
            csv_text.split_fields(header).alias("header"),
            error.alias("fault"),
        )
    )


def parse_data_records(
    lines_df: DataFrame, headers_df: DataFrame, field_count: int | None = None
) -> DataFrame:
    """Parse the non-empty lines after each header into ``fields``, setting ``fault`` if invalid.

    Records must have ``field_count`` fields, which defaults to the header's field count.
    Embedded quotes are left doubled.
    """
    text = F.col("line_text")
    expected_count = F.size("header") if field_count is None else F.lit(field_count)
    file_metadata_df = headers_df.select(
        "object_name", "header_line_no", expected_count.alias("width")
    )
    records_df = join_lookup(
        lines_df.filter(text != ""), file_metadata_df, ["object_name"], "inner"
    ).filter(F.col("line_no") > F.col("header_line_no"))
    error = (
        F.when(~F.is_valid_utf8(text), ERROR_ENCODING)
        .when(~csv_text.has_valid_quoting(text), ERROR_QUOTING)
        .when(F.size("fields") != F.col("width"), ERROR_WIDTH)
    )
    return with_column_evaluated_once(
        records_df, "fields", csv_text.split_escaped(text)
    ).select(*lines_df.columns, "fields", error.alias("fault"))


def profile_files(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``row_count`` and profiled ``columns``, or its ``error``."""
    value, error = F.col("value"), F.col("fault")
    cells_df = records_df.select("*", F.posexplode("fields").alias("index", "value"))
    column_stats_df = (
        cells_df.filter(error.isNull() | (F.col("index") == 0))
        .groupBy("object_name", "index")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(value == "").alias("null_count"),
            F.bit_and(compatible_type_mask(value)).alias("fits"),
            *(
                F.min(F.when(error == code, F.col("line_no"))).alias(code)
                for code in _LINE_ERRORS
            ),
        )
    )
    file_stats_df = column_stats_df.groupBy("object_name").agg(
        F.max("cells").alias("cells"),
        F.sort_array(F.collect_list(F.struct("index", "null_count", "fits"))).alias(
            "found"
        ),
        *(F.min(code).cast("string").alias(code) for code in _LINE_ERRORS),
    )

    def profile_column(name: Column, index: Column) -> Column:
        stats = F.get("found", index)
        return F.struct(
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            preferred_type(F.coalesce(stats["fits"], F.lit(ALL_TYPES_MASK))).alias(
                "data_type"
            ),
            F.zeroifnull(stats["null_count"]).alias("null_count"),
        )

    error_messages = (
        F.concat(F.lit(f"{code} in line "), code) for code in _LINE_ERRORS
    )
    return headers_df.join(file_stats_df, "object_name", "left").select(
        "object_name",
        F.zeroifnull("cells").alias("row_count"),
        F.transform("header", profile_column).alias("columns"),
        F.coalesce(error, *error_messages).alias("error"),
    )


def typed_columns(column_profiles: Sequence[Row]) -> list[Column]:
    """Build expressions that convert ``fields`` to columns with the profiled names and types."""
    names = make_unique_column_names(
        [profile.column_name for profile in column_profiles]
    )
    return [
        cast_field(_get_field(index, profile.data_type), profile.data_type).alias(name)
        for index, (profile, name) in enumerate(
            zip(column_profiles, names, strict=True)
        )
    ]


def make_unique_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, using the column number for empty or duplicate header fields."""
    names: dict[str, str] = {}
    for column_no, field in enumerate(header, start=1):
        name = field or f"column_{column_no}"
        while name.lower() in names:
            name = f"{name}_{column_no}"
        names[name.lower()] = name
    return list(names.values())


def validate_against_schema(
    lines_df: DataFrame, schema: Mapping[str, str]
) -> DataFrame:
    """Cast fields to the declared types by position and assign each record a ``status``.

    The status is ``loaded``, ``bad_encoding``, ``bad_quoting``, ``bad_width`` or ``bad_value``.
    The ``typed`` struct is null unless the status is ``loaded``.
    """
    records_df = parse_data_records(lines_df, read_headers(lines_df), len(schema))
    raw_fields = {
        name: _get_field(index, dtype)
        for index, (name, dtype) in enumerate(schema.items())
    }
    typed_values = F.struct(
        *(
            try_cast_field(raw_fields[name], dtype).alias(name)
            for name, dtype in schema.items()
        )
    )
    cast_failures = F.array(
        *((raw_fields[name] != "") & F.col("typed")[name].isNull() for name in schema)
    )
    status = F.coalesce(
        F.concat(F.lit("bad_"), "fault"),
        F.when(F.array_contains(cast_failures, True), "bad_value").otherwise(LOADED),
    )
    return (
        with_column_evaluated_once(records_df, "typed", typed_values)
        .withColumn("status", status)
        .withColumn("typed", F.when(F.col("status") == LOADED, F.col("typed")))
        .select(*lines_df.columns, "status", "typed")
    )


def _get_field(index: int, data_type: str) -> Column:
    """Return the field at ``index``. Only text is unescaped, as no other type can contain quotes."""
    text = F.get("fields", index)
    return csv_text.unescape(text) if data_type == TEXT_TYPE else text
