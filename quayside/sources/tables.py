"""Batch and streaming Parquet readers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources import folders

# Cap micro-batches at 64 GiB so that an interruption during a backlog loses little work. Raise
# maxFileAge because by default Spark skips files moved in more than a week after they were written.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(64 * 1024**3), "maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` without glob expansion."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folders.literal(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a directory, as a stream."""
    path = path.rstrip("/")
    pattern = folders.literal(path)
    if not folders.is_folder(spark, path):
        # File streams require a directory or a glob, so wrap a single file name in a brace glob.
        parent, separator, name = pattern.rpartition("/")
        pattern = parent + separator + "{" + name.replace(",", r"\,") + "}"
    return (
        spark.readStream.schema(schema or read_parquet(spark, path).schema)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(pattern)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows without starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
