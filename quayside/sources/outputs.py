"""Writers that publish file outputs to a fixed path.

Output is staged next to its target and renamed into place once complete, so a failed or
interrupted run leaves the previous output intact. The previous output is kept in ``_replaced/``
for rollback. Outputs are directories of part files written in parallel; ``single_file`` writes one
regular file instead, and is only suitable for outputs small enough for a single task.
"""

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quayside.session import default_settings
from quayside.sources import folders
from quayside.sources.tables import read_parquet

DEFAULT_CODEC = "snappy"
REPLACED_FOLDER = "_replaced"

# Spark defaults to the deprecated INT96 type, which other readers interpret as nanoseconds.
MICROSECOND_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Spark's default JSON timestamp formats truncate to milliseconds.
JSON_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Gzip is not splittable, so keep part files small enough to be read back in parallel.
GZIP_PARTS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "50000",
}


def write_parquet(
    df: DataFrame, path: str, codec: str = DEFAULT_CODEC, single_file: bool = False
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as compressed Parquet and read the result back."""

    def write(output_df: DataFrame, output_dir: str) -> None:
        with default_settings(df.sparkSession, MICROSECOND_TIMESTAMPS):
            output_df.write.parquet(output_dir, compression=codec)

    _replace_output(df, path, write, single_file)
    return read_parquet(df.sparkSession, path, df.schema)


def write_json_lines(
    df: DataFrame, path: str, single_file: bool = False, compress_parts: bool = True
) -> DataFrame:
    """Overwrite ``path`` with UTF-8 JSON Lines, including null fields, and return the lines.

    Keys repeat on every line, so part files are written as ``.json.gz`` unless
    ``compress_parts`` is False. Single-file output is never compressed.
    """
    compression_options = GZIP_PARTS if compress_parts and not single_file else {}

    def write(output_df: DataFrame, output_dir: str) -> None:
        output_df.write.options(
            ignoreNullFields=False, **JSON_TIME_FORMATS, **compression_options
        ).json(output_dir)

    _replace_output(df, path, write, single_file)
    return df.sparkSession.read.text(folders.literal(path))


def write_document(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one text file containing the rows of a single string column."""
    _replace_output(
        df,
        path,
        lambda output_df, output_dir: output_df.write.text(output_dir),
        single_file=True,
    )


def publish(spark: SparkSession, staged_path: str, path: str) -> None:
    """Rename a fully written file or directory to ``path``, backing up any existing output."""
    if not folders.exists(spark, path):
        folders.rename(spark, staged_path, path)
        return
    parent, _, name = folders.qualify_path(spark, path).rpartition("/")
    backup_id = f"{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    backup_path = f"{parent}/{REPLACED_FOLDER}/{backup_id}/{name}"
    try:
        folders.rename(spark, path, backup_path)
        folders.rename(spark, staged_path, path)
    finally:
        if not folders.exists(spark, path):
            folders.rename(spark, backup_path, path)


def _replace_output(
    df: DataFrame, path: str, write: Callable[[DataFrame, str], None], single_file: bool
) -> None:
    spark = df.sparkSession
    parent = folders.qualify_path(spark, path).rpartition("/")[0]
    with folders.staging(spark, parent) as staging_dir:
        if single_file:
            write(df.repartition(1), staging_dir)
            (part_file,) = (
                name
                for name in folders.child_names(spark, staging_dir)
                if name.startswith("part-")
            )
            publish(spark, f"{staging_dir}/{part_file}", path)
        else:
            write(df, staging_dir)
            publish(spark, staging_dir, path)
