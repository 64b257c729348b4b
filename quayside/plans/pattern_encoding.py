"""Label-encode all Parquet files matching a glob as one dataset, regardless of column types."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import CardinalityLimitError, InputValidationError
from quayside.functions.columns import nested_literal
from quayside.functions.names import ENCODED_FILE
from quayside.lab import CATEGORY_COLUMNS
from quayside.operators.labels import CATEGORY_LIMIT, LabelMapping
from quayside.operators.parquet_labels import SplitEncoder
from quayside.plans.encoding import MAPPING_TABLE
from quayside.sources import folders
from quayside.sources.directories import glob_files
from quayside.sources.files import execute_side_effects
from quayside.sources.outputs import DEFAULT_CODEC, publish, write_parquet
from quayside.sources.pieces import StoredFiles
from quayside.workspace import materialize

logger = logging.getLogger(__name__)

SKIPPED_TABLE = "skipped"


class EncodedFiles(NamedTuple):
    """The output path, its label mapping, and the ``location`` and ``error`` of skipped files."""

    path: str
    mapping: LabelMapping
    skipped: DataFrame


def encode_pattern(
    spark: SparkSession,
    pattern: str,
    result_folder: str,
    codec: str = DEFAULT_CODEC,
    *,
    columns: Sequence[str] | None = CATEGORY_COLUMNS,
    limit: int = CATEGORY_LIMIT,
    template: pa.Schema | None = None,
) -> EncodedFiles:
    """Write the matching files' rows, under one mapping, to ``<result_folder>/encoded.parquet``.

    Other columns keep their Parquet types, nanosecond timestamps and times of day included. Files
    whose schemas differ need a ``template`` that says which columns to take. A file that is
    unreadable or lacks a column is skipped, and listed in ``<result_folder>/skipped``. If no file
    remains, or a listed column is over the limit, the run is refused and the output left alone.
    """
    output_dir = folders.qualify_path(spark, result_folder)
    file_store = StoredFiles()
    encoder = SplitEncoder(file_store.access, columns, limit, codec, template)
    matched_files = glob_files(spark, pattern, file_store.access).withColumn(
        "file_key", F.col("location")
    )
    split_stats = encoder.count(
        file_store.read_parquet(file_store.cut_parquet(matched_files))
    )
    split_stats = materialize(
        split_stats.withColumn("piece_no", F.monotonically_increasing_id())
    )

    file_errors = (
        split_stats.groupBy("location").agg(F.min("error").alias("error")).dropna()
    )
    skipped = write_parquet(file_errors, f"{output_dir}/{SKIPPED_TABLE}")
    if example := skipped.first():
        logger.warning(
            "%d files were skipped, such as %s: %s", skipped.count(), *example
        )
    valid_splits = split_stats.join(skipped, "location", "anti")
    schemas = valid_splits.select("schema").distinct().take(2)
    if not schemas:
        raise InputValidationError(f"no usable file matches {pattern}")
    if len(schemas) > 1:
        raise InputValidationError(
            f"the files that match {pattern} differ in schema; give a template"
        )

    fit_result = encoder.fit(valid_splits, []).select("codes", "over_limit")
    codes, over_limit = fit_result.first().asDict(recursive=True).values()
    if over_limit:
        raise CardinalityLimitError(over_limit, limit)
    categories = {name: [] for name in columns or ()}
    for code in codes:
        categories.setdefault(code["column_name"], []).append(code["category"])
    mapping = LabelMapping(categories)
    output_path = f"{output_dir}/{ENCODED_FILE}"

    with folders.staging(spark, output_dir) as staging_dir:
        mapping.save(spark, f"{staging_dir}/{MAPPING_TABLE}")
        target_columns = {
            "codes": nested_literal(codes, dict(fit_result.dtypes)["codes"]),
            "folders": F.array(F.lit(f"{staging_dir}/{ENCODED_FILE}")),
        }
        execute_side_effects(
            encoder.write(
                file_store.read_parquet(valid_splits).withColumns(target_columns)
            )
        )
        publish(spark, f"{staging_dir}/{ENCODED_FILE}", output_path)
        publish(
            spark, f"{staging_dir}/{MAPPING_TABLE}", f"{output_dir}/{MAPPING_TABLE}"
        )
    return EncodedFiles(output_path, mapping, skipped)
