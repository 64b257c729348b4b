"""Scratch space in storage shared by all executors."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import folders

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
LOCAL_FOLDER_ENV_VAR = "QUAYSIDE_LOCAL_FOLDER"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, raising ``RuntimeError`` if a cluster has none configured.

    A local session falls back to the folder in ``LOCAL_FOLDER_ENV_VAR``, then to its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        default_folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        sc.setCheckpointDir(os.environ.get(LOCAL_FOLDER_ENV_VAR, default_folder))
        folder = sc.getCheckpointDir()
    return folders.qualify_path(spark, folder)


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def make_scratch_folder(spark: SparkSession) -> str:
    """Return a new folder for intermediate data, deleted when its scope or the application ends."""
    if scope_folder := _scratch_scope.get():
        return f"{scope_folder}/{uuid.uuid4().hex}"
    folder = make_unique_path(spark, "scratch")
    folders.create_temporary(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block on exit. Required for long-running streams."""
    with folders.staging(spark, get_shared_folder(spark)) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage once and return a DataFrame that reads it back.

    Unlike a cache, the copy survives executor loss, so steps with side effects are not recomputed.
    Spark also gets accurate size statistics, so it broadcasts the result only if it is small.
    """
    spark = df.sparkSession
    path = f"{make_scratch_folder(spark)}/rows"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(folders.literal(path))


def materialize_partitioned(
    df: DataFrame, partition_column: str
) -> tuple[DataFrame, set[str]]:
    """Like ``materialize``, but partition by ``partition_column`` and also return its values.

    The column must have low cardinality, with string values that need no escaping in paths.
    """
    spark = df.sparkSession
    path = f"{make_scratch_folder(spark)}/rows"
    df.write.partitionBy(partition_column).parquet(path)
    partition_values = {
        child.partition("=")[2] for child in folders.child_names(spark, path)
    } - {""}
    return (
        spark.read.schema(df.schema).parquet(folders.literal(path)).select(df.columns),
        partition_values,
    )
