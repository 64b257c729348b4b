"""Label encoding jobs that replace the categorical values in Parquet exports with integer codes.

Each job scans the categorical columns to fit a mapping, then scans the input again to write the
encoded output. Rows are never shuffled.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import column
from quayside.functions.names import ENCODED_FILE, PARQUET_EXTENSION
from quayside.lab import CATEGORY_COLUMNS
from quayside.operators.cells import unpivot_columns, string_columns
from quayside.operators.labels import (
    CATEGORY_LIMIT,
    LabelMapping,
    fit,
    fit_detected_columns,
)
from quayside.operators.schemas import conform_to_schema, resolve_names, union_labelled
from quayside.session import run_jobs
from quayside.sources import folders
from quayside.sources.outputs import (
    DEFAULT_CODEC,
    publish,
    write_json_lines,
    write_parquet,
)
from quayside.sources.tables import read_parquet, read_table

MAPPING_TABLE = "mapping"
ENCODED_JSON_FILE = "encoded.json"


class EncodingResult(NamedTuple):
    """Result of an encoding job: the output read back, the mapping used, and their paths."""

    rows: DataFrame
    mapping: LabelMapping
    path: str
    mapping_path: str


def encode_export(
    spark: SparkSession,
    input_path: str,
    result_folder: str,
    *,
    template_path: str | None = None,
    columns: Sequence[str] | None = CATEGORY_COLUMNS,
    limit: int = CATEGORY_LIMIT,
    codec: str = DEFAULT_CODEC,
    single_file: bool = False,
) -> EncodingResult:
    """Fit a mapping on an export and write it encoded to ``<result_folder>/encoded.parquet``.

    ``columns`` are the categories, in output order; one that is missing or over the limit is
    refused by name before anything is written. With ``None`` the data decides instead. The other
    columns and their types are those of the template file, by default the input itself.
    """
    df = read_parquet(spark, input_path)
    if template_path not in (None, input_path):
        category_fields = [
            df.schema[name] for name in resolve_names(df.columns, columns or ())
        ]
        category_field_names = {field.name.lower() for field in category_fields}
        template_schema = read_parquet(spark, template_path).schema
        other_fields = [
            field
            for field in template_schema
            if field.name.lower() not in category_field_names
        ]
        df = conform_to_schema(df, StructType(category_fields + other_fields))
    return write_encoded(df, fit(df, columns, limit), result_folder, codec, single_file)


def encode_with_saved_mapping(
    spark: SparkSession,
    input_path: str,
    mapping_path: str,
    result_folder: str,
    codec: str = DEFAULT_CODEC,
) -> EncodingResult:
    """Encode an export with a saved mapping so that its codes match those of an earlier export."""
    df = read_parquet(spark, input_path)
    saved_mapping = LabelMapping.load(spark, mapping_path)
    resolved_names = resolve_names(df.columns, saved_mapping.columns)
    mapping = LabelMapping(
        dict(zip(resolved_names, saved_mapping.categories.values(), strict=True))
    )
    return write_encoded(df, mapping, result_folder, codec)


def encode_together(
    exports: Mapping[str, DataFrame], result_folder: str, limit: int = CATEGORY_LIMIT
) -> EncodingResult:
    """Union and encode several exports with a shared mapping, adding an ``export_name`` column."""
    combined = union_labelled(exports, "export_name")
    return write_encoded(
        combined,
        fit_detected_columns(combined.drop("export_name"), limit),
        result_folder,
    )


def count_codes_by_export(
    result: EncodingResult, export_names: Sequence[str]
) -> DataFrame:
    """Count each export's rows per category code in the result of ``encode_together``."""
    mapping_df = result.mapping.to_frame(result.rows.sparkSession)
    codes = unpivot_columns(
        result.rows, result.mapping.columns, "bigint", keep=["export_name"]
    )
    totals = [
        F.sum(F.when(F.col("export_name") == name, F.col("count")).otherwise(0))
        for name in export_names
    ]
    return (
        codes.groupBy("export_name", "column_name", F.col("cell_value").alias("code"))
        .count()
        .join(mapping_df, ["column_name", "code"])
        .groupBy("column_name", "category", "code")
        .agg(
            *(
                total.alias(f"{name}_rows")
                for total, name in zip(totals, export_names, strict=True)
            )
        )
    )


def encode_folder(
    spark: SparkSession,
    input_folder: str,
    result_folder: str,
    tables: Sequence[str] | None = None,
    limit: int = CATEGORY_LIMIT,
) -> DataFrame:
    """Encode each ``<table>.parquet`` in a folder separately and report on its string columns."""
    if tables is None:
        names = folders.child_names(spark, input_folder)
        tables = [
            name.removesuffix(PARQUET_EXTENSION)
            for name in names
            if name.endswith(PARQUET_EXTENSION)
        ]
    if not tables:
        raise FileNotFoundError(f"no Parquet table in {input_folder}")

    def encode_table(table: str) -> DataFrame:
        df = read_table(spark, input_folder, table)
        result = write_encoded(
            df, fit_detected_columns(df, limit), f"{result_folder}/{table}"
        )
        return _build_column_report(result, string_columns(df))

    reports = dict(zip(tables, run_jobs(spark, encode_table, tables), strict=True))
    report = union_labelled(reports, "table_name")
    return report.select("table_name", *report.columns[:-1])


def export_json_lines(
    spark: SparkSession,
    input_path: str,
    result_folder: str,
    *,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    limit: int = CATEGORY_LIMIT,
    single_file: bool = False,
    compress_parts: bool = True,
) -> DataFrame:
    """Write an export encoded to ``<result_folder>/encoded.json``, and return the written lines.

    That is a folder of parts, gzipped unless ``compress_parts`` is off, or one plain text file.
    """
    df = read_parquet(spark, input_path)
    mapping = fit(df, columns, limit)
    path = f"{result_folder.rstrip('/')}/{ENCODED_JSON_FILE}"
    return write_json_lines(mapping.encode(df), path, single_file, compress_parts)


def decode_export(
    spark: SparkSession, encoded_path: str, mapping_path: str
) -> DataFrame:
    """Decode category codes back to labels; ``lost_count`` counts each row's unseen codes."""
    mapping = LabelMapping.load(spark, mapping_path)
    encoded_df = read_parquet(spark, encoded_path)
    return mapping.decode(encoded_df.withColumn("lost_count", mapping.unseen_count()))


def write_encoded(
    df: DataFrame,
    mapping: LabelMapping,
    result_folder: str,
    codec: str = DEFAULT_CODEC,
    single_file: bool = False,
) -> EncodingResult:
    """Encode ``df`` and write it to ``result_folder`` along with its mapping."""
    spark = df.sparkSession
    folder = result_folder.rstrip("/")
    path = f"{folder}/{ENCODED_FILE}"
    mapping_path = f"{folder}/{MAPPING_TABLE}"
    with folders.staging(spark, folder) as staging_path:
        # Stage the mapping first so that no Spark job runs between publishing the two outputs.
        mapping.save(spark, staging_path)
        output_df = write_parquet(mapping.encode(df), path, codec, single_file)
        publish(spark, staging_path, mapping_path)
    return EncodingResult(output_df, mapping, path, mapping_path)


def _build_column_report(result: EncodingResult, columns: Sequence[str]) -> DataFrame:
    def summarize_column(name: str):
        categories = result.mapping.categories.get(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(bool(categories)).alias("is_encoded"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_count"),
            F.lit(len(categories) if categories else None).alias("category_count"),
            (F.sum(column(name)) if categories else F.lit(None)).alias("code_sum"),
        )

    summaries = F.array(*map(summarize_column, columns)).cast(
        "array<struct<column_name: string, is_encoded: boolean, row_count: bigint,"
        " null_count: bigint, category_count: bigint, code_sum: bigint>>"
    )
    return result.rows.agg(summaries.alias("summaries")).select(F.inline("summaries"))
