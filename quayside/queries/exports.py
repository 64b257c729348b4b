"""Queries that encode, reshape and rewrite the laboratory exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import CardinalityLimitError
from quayside.functions.columns import column
from quayside.functions.precedence import precedence, sortable
from quayside.lab import CATEGORY_COLUMNS, NESTED_COLUMNS
from quayside.operators.labels import LabelMapping, fit_specified_columns
from quayside.operators.routing import RESULT_OBJECT
from quayside.operators.schemas import conform_to_schema
from quayside.plans import encoding
from quayside.plans.bucket_encoding import encode_result_files
from quayside.sources.buckets import BucketStore
from quayside.sources.outputs import write_parquet
from quayside.sources.tables import read_table, stream_table, table_path
from quayside.sources.versions import OBJECT_KEYS, VersionTableStore, get_live_versions
from quayside.streaming.results import create_row_encoding_job
from quayside.workspace import make_unique_path

logger = logging.getLogger(__name__)

OTHER_STRINGS = (
    "specimen_type",
    "unit",
    "test_code",
    "result_value",
    "legacy_code",
    "note",
)
FOLDER_TABLES = (
    "orders",
    "lineitem",
    "part",
    "customer",
    "supplier",
    "events",
    "documents",
)


def encode_result_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode the 16 categorical columns of the results export.

    Return no rows if the cardinality limit is exceeded.
    """
    export_path = table_path(sf_dir, "lab_results")
    try:
        output_dir = make_unique_path(spark, "encoded")
        encoded_df = encoding.encode_export(
            spark, export_path, output_dir, template_path=export_path
        ).rows
    except CardinalityLimitError as exc:
        logger.warning("%s was not encoded: %s", export_path, exc)
        encoded_df = empty_encoded_table(spark, sf_dir)
    return encoded_df.drop(*NESTED_COLUMNS)


def encode_detected_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the next export's string columns, encoding those detected as categorical."""
    export_path = table_path(sf_dir, "lab_results_next")
    encoded_df = encoding.encode_export(
        spark, export_path, make_unique_path(spark, "encoded"), columns=None
    ).rows
    string_columns = (
        column(name).cast("string") for name in (*CATEGORY_COLUMNS, *OTHER_STRINGS)
    )
    return encoded_df.select("result_key", *string_columns)


def apply_saved_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the next export with the earlier export's mapping, using -1 for unseen values."""
    return _encode_next_export(spark, sf_dir).rows.select(
        "result_key", *CATEGORY_COLUMNS
    )


def decode_encoded_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the next export, then decode its categorical columns with the saved mapping."""
    encoding_result = _encode_next_export(spark, sf_dir)
    decoded_df = encoding.decode_export(
        spark, encoding_result.path, encoding_result.mapping_path
    )
    return decoded_df.select("result_key", *CATEGORY_COLUMNS, "lost_count")


def stream_encode_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the next export as a stream and count the unseen values in each row."""
    results = stream_table(spark, sf_dir, "lab_results_next")
    job = create_row_encoding_job(
        results, _save_first_mapping(spark, sf_dir), make_unique_path(spark, "encoded")
    )
    job.catch_up()
    return job.log.read().select(
        *CATEGORY_COLUMNS, "result_key", "resulted_at", "unseen_count"
    )


def export_encoded_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the encoded export as JSON Lines and read it back.

    Return no rows if the cardinality limit is exceeded.
    """
    export_path = table_path(sf_dir, "lab_results")
    empty_df = empty_encoded_table(spark, sf_dir).select(
        *CATEGORY_COLUMNS, "result_key", "resulted_at", "charge", "note"
    )
    try:
        lines = encoding.export_json_lines(
            spark, export_path, make_unique_path(spark, "encoded")
        )
    except CardinalityLimitError as exc:
        logger.warning("%s was not encoded: %s", export_path, exc)
        return empty_df.withColumn("field_count", F.lit(None).cast("int"))
    return lines.select(
        F.from_json("value", empty_df.schema).alias("row"),
        F.size(F.json_object_keys("value")).alias("field_count"),
    ).select("row.*", "field_count")


def encode_combined_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode both exports with a shared mapping and return each code's row count per export."""
    exports = {
        "earlier": read_table(spark, sf_dir, "lab_results"),
        "later": read_table(spark, sf_dir, "lab_results_next"),
    }
    encoded = encoding.encode_together(exports, make_unique_path(spark, "encoded"))
    return encoding.count_codes_by_export(encoded, list(exports))


def encode_table_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode ``FOLDER_TABLES`` with default settings and return a summary per string column."""
    return encoding.encode_folder(
        spark, sf_dir, make_unique_path(spark, "encoded"), FOLDER_TABLES
    )


def encode_result_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each bucket's live result file separately and return its mapping and row counts."""
    output_dir = make_unique_path(spark, "encoded")
    versions = read_table(spark, sf_dir, "bucket_objects")
    result_versions = versions.filter(F.col("object_name") == RESULT_OBJECT)
    requests = get_live_versions(result_versions).select(
        *OBJECT_KEYS,
        F.lit(None).cast("string").alias("version_id"),
        precedence(F.col("created_at"), sortable(F.col("generation"))).alias(
            "precedence"
        ),
    )
    store = BucketStore(spark, f"{output_dir}/buckets")
    encoding_results = encode_result_files(
        requests, VersionTableStore(result_versions), store
    )
    failures = encoding_results.filter(F.col("error").isNotNull())
    write_parquet(
        failures.select("bucket_name", "generation", "error"),
        f"{output_dir}/unreadable",
    )
    return encoding_results.select("bucket_name", "generation", F.inline("codes"))


def conform_to_template(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the next export to the earlier export's schema, including column order."""
    target_schema = read_table(spark, sf_dir, "lab_results").schema
    conformed_df = conform_to_schema(
        read_table(spark, sf_dir, "lab_results_next"), target_schema
    )
    written_df = write_parquet(
        conformed_df, f"{make_unique_path(spark, 'conformed')}/results.parquet"
    )
    return written_df.drop(*NESTED_COLUMNS)


def rewrite_parquet_codec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the export with gzip compression and read back columns covering each data type."""
    results = read_table(spark, sf_dir, "lab_results")
    written_df = write_parquet(
        results, f"{make_unique_path(spark, 'rewritten')}/results.parquet", "gzip"
    )
    return written_df.select(
        "result_key",
        "ordered_on",
        "resulted_at",
        "numeric_value",
        "is_verified",
        "rerun_count",
        "charge",
        "status_flag",
        "note",
        F.array_size("flags").alias("flag_count"),
        *(
            F.col("ref_range")[field].alias(f"range_{field}")
            for field in ("low", "high", "basis")
        ),
        F.lower(F.hex("signature")).alias("signature_hex"),
    )


def empty_encoded_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an empty DataFrame with the schema of the encoded export."""
    empty_mapping = LabelMapping(dict.fromkeys(CATEGORY_COLUMNS, ()))
    return empty_mapping.encode(read_table(spark, sf_dir, "lab_results")).filter(
        F.lit(False)
    )


def _save_first_mapping(spark: SparkSession, sf_dir: str) -> str:
    path = f"{make_unique_path(spark, 'labels')}/mapping"
    results = read_table(spark, sf_dir, "lab_results")
    fit_specified_columns(results, CATEGORY_COLUMNS, strict=False).save(spark, path)
    return path


def _encode_next_export(spark: SparkSession, sf_dir: str) -> encoding.EncodingResult:
    return encoding.encode_with_saved_mapping(
        spark,
        table_path(sf_dir, "lab_results_next"),
        _save_first_mapping(spark, sf_dir),
        make_unique_path(spark, "encoded"),
    )
