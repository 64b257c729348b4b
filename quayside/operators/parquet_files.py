"""Validate the splits of many Parquet files in parallel and write them as table part files.

Each file has its own schema, possibly with types Spark does not support, so a single Spark scan
cannot read them. Spark distributes the splits and Arrow streams each one within a task. A split is
either a ``part`` file with its ``row_groups`` (null for all), or inline ``file_bytes``.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.operators.csv_lines import make_unique_column_names
from quayside.sources.files import CHUNK_BYTES, FileAccess, for_each_file
from quayside.sources.outputs import DEFAULT_CODEC
from quayside.sources.pieces import CORRUPT_FILE_ERRORS, open_guarded

SPLIT_COLUMNS = ["part", "row_groups", "file_bytes"]

# Lossless replacements for Arrow types that Spark does not support or names differently.
_SPARK_COMPATIBLE_TYPES = {
    pa.null(): pa.int32(),
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20),
    pa.float16(): pa.float32(),
    pa.time32("ms"): pa.int32(),
    pa.large_string(): pa.string(),
    pa.string_view(): pa.string(),
    pa.large_binary(): pa.binary(),
    pa.binary_view(): pa.binary(),
}
# Codecs and encodings that every Spark installation can read.
_SUPPORTED_CODECS_AND_ENCODINGS = set(
    "UNCOMPRESSED SNAPPY GZIP ZSTD PLAIN RLE BIT_PACKED PLAIN_DICTIONARY RLE_DICTIONARY".split()
)


class ParquetSplit(NamedTuple):
    schema: pa.Schema
    batches: Iterator[pa.RecordBatch]
    footer: pq.FileMetaData


@contextmanager
def open_piece(
    access: FileAccess,
    part: str | None,
    row_groups: list[int] | None,
    content: bytes | None,
) -> Iterator[ParquetSplit]:
    """Open a split with its source types. Legacy INT96 timestamps are read as UTC, as in Spark."""
    if part is None and content is None:
        raise ValueError("it is neither a file nor a flat folder of parts")
    with open_guarded(access, part) if part else pa.BufferReader(content) as source:
        file = pq.ParquetFile(
            source, buffer_size=CHUNK_BYTES, coerce_int96_timestamp_unit="us"
        )
        is_int96 = iter([column.physical_type == "INT96" for column in file.schema])
        utc_timestamp = pa.timestamp("us", "UTC")
        schema = _map_leaf_types(
            file.schema_arrow, lambda kind: utc_timestamp if next(is_int96) else kind
        )
        batches = file.iter_batches(row_groups=row_groups, use_threads=False)
        yield ParquetSplit(
            schema, (batch.cast(schema) for batch in batches), file.metadata
        )


def read_schema(path: str, access: FileAccess | None = None) -> pa.Schema:
    with open_piece(access or FileAccess(), path, None, None) as split:
        return split.schema


def write_part(
    access: FileAccess,
    path: str,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
    codec: str = DEFAULT_CODEC,
) -> None:
    codec = "none" if codec.lower() == "uncompressed" else codec
    with access.creating(path) as sink, pq.ParquetWriter(
        sink, schema, compression=codec
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)


def part_path(folder: str, split_index: int) -> str:
    return f"{folder}/part-{split_index:05d}.parquet"


def validate_splits(
    splits: DataFrame, keys: list[str], access: FileAccess
) -> DataFrame:
    """Return each file's ``row_count``, ``column_count`` and JSON table ``schema``, or ``error``.

    Every page is decoded and converted exactly as in ``write_table_parts``, so a file that
    passes validation can be loaded.
    """

    def validate_split(*split_args) -> tuple:
        try:
            with open_piece(access, *split_args) as split:
                schema, batches = _cast_to_table_schema(split)
                n_rows = sum(batch.num_rows for batch in batches)
                return n_rows, len(schema), from_arrow_schema(schema, True).json(), None
        except (*CORRUPT_FILE_ERRORS, TypeError) as error:
            return None, None, None, str(error)

    result_schema = "row_count bigint, column_count int, schema string, error string"
    return (
        for_each_file(
            splits, validate_split, SPLIT_COLUMNS, result_schema, drop=SPLIT_COLUMNS
        )
        .groupBy(keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("column_count").alias("column_count"),
            F.min("schema").alias("schema"),
            aggregate_split_errors().alias("error"),
        )
    )


def aggregate_split_errors() -> Column:
    """Aggregate split errors and schema mismatches into a single file-level error."""
    schema_mismatch = F.when(
        F.min("schema") != F.max("schema"), "its parts have different schemas"
    )
    return F.coalesce(F.min("error"), schema_mismatch)


def write_table_parts(splits: DataFrame, access: FileAccess) -> DataFrame:
    """Write each validated split to its ``table_location``, copying Spark-compatible files as is.

    Nanosecond timestamps, times of day and durations are stored as integers in their original unit.
    """

    def write_split(
        folder: str, split_index: int, part: str, row_groups: list, content: bytes
    ) -> tuple:
        path = part_path(folder, split_index)
        with open_piece(access, part, row_groups, content) as split:
            schema, batches = _cast_to_table_schema(split)
            is_whole_file = (
                part and len(row_groups or ()) == split.footer.num_row_groups
            )
            if (
                is_whole_file
                and schema == split.schema
                and _get_codecs_and_encodings(split.footer)
                <= _SUPPORTED_CODECS_AND_ENCODINGS
            ):
                with access.creating(path) as sink:
                    sink.writelines(access.chunks(part))
            else:
                write_part(access, path, schema, batches)
        return (path,)

    input_cols = ["table_location", "piece_no", *SPLIT_COLUMNS]
    return for_each_file(
        splits.select(input_cols),
        write_split,
        input_cols,
        "path string",
        drop=input_cols,
    )


def _cast_to_table_schema(
    split: ParquetSplit,
) -> tuple[pa.Schema, Iterator[pa.RecordBatch]]:
    if not split.schema:
        raise ValueError("the file has no columns")
    names = make_unique_column_names(split.schema.names)
    fields = _map_leaf_types(split.schema, _to_spark_compatible_type)
    schema = pa.schema(field.with_name(name) for field, name in zip(fields, names))
    for data_type in schema.types:
        _validate_unique_field_names(data_type)
    return schema, (batch.rename_columns(names).cast(schema) for batch in split.batches)


def _to_spark_compatible_type(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_dictionary(kind):
        return _to_spark_compatible_type(kind.value_type)
    if isinstance(kind, pa.BaseExtensionType):
        return _to_spark_compatible_type(kind.storage_type)
    is_ns_timestamp = pa.types.is_timestamp(kind) and kind.unit == "ns"
    if is_ns_timestamp or pa.types.is_time64(kind) or pa.types.is_duration(kind):
        return pa.int64()
    if pa.types.is_decimal(kind):
        return (
            pa.decimal128(kind.precision, kind.scale)
            if kind.precision <= 38
            else pa.string()
        )
    return (
        pa.binary()
        if pa.types.is_fixed_size_binary(kind)
        else _SPARK_COMPATIBLE_TYPES.get(kind, kind)
    )


def _map_leaf_types(
    schema: pa.Schema, convert_type: Callable[[pa.DataType], pa.DataType]
) -> pa.Schema:
    """Return the schema with ``convert_type`` applied to each Parquet leaf column, in order."""

    def convert_field(field: pa.Field) -> pa.Field:
        kind = getattr(field.type, "storage_type", field.type)
        if pa.types.is_struct(kind):
            return field.with_type(pa.struct(map(convert_field, kind)))
        if pa.types.is_map(kind):
            return field.with_type(
                pa.map_(convert_field(kind.key_field), convert_field(kind.item_field))
            )
        if pa.types.is_nested(kind):
            return field.with_type(pa.list_(convert_field(kind.value_field)))
        return field.with_type(convert_type(field.type))

    return pa.schema(map(convert_field, schema))


def _validate_unique_field_names(kind: pa.DataType) -> None:
    fields = [kind.field(index) for index in range(kind.num_fields)]
    if len({field.name.lower() for field in fields}) < len(fields):
        raise ValueError(f"nested fields differ only in case: {kind}")
    for field in fields:
        _validate_unique_field_names(field.type)


def _get_codecs_and_encodings(footer: pq.FileMetaData) -> set[str]:
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    chunks = (
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    )
    return {name for chunk in chunks for name in (chunk.compression, *chunk.encodings)}
