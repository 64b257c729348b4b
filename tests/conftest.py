import os
import re
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quayside.sources import folders
from quayside.sources.buckets import BucketStore
from quayside.sources.warehouse import Warehouse
from tests.support import odd_tables

# The tests run thousands of tiny jobs, so startup overhead dominates the runtime.
FAST_STARTUP_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow two attempts per task to mimic task retries on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_STARTUP_CONFIG)
        # A large, fractional-hour UTC offset exposes results that depend on the time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def given_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd tables")
    odd_tables.write_all_tables(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", output_dir
    )
    return str(output_dir)


@pytest.fixture(params=["given", "odd"])
def data_dir(request, settings):
    """Return the sample or edge-case data directory, forcing large-data plans for the latter."""
    if request.param == "odd":
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.quayside.minBlockRows": "9",
            }
        )
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path):
    return BucketStore(spark, str(tmp_path / "buckets"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Drop all non-default databases and return a new warehouse."""
    for database in spark.catalog.listDatabases():
        if database.name != "default":
            spark.sql(f"DROP DATABASE {database.name} CASCADE")
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def despite_stops(monkeypatch):
    """Return a runner that injects a failure after each commit and retries a job to completion."""
    original_rename = folders.rename
    interrupted_steps = set()

    def rename_and_fail(spark, source, target):
        original_rename(spark, source, target)
        # Strip attempt-specific parts of the path so that retries map to the same step.
        step = re.sub(r"\d{8}-\d{6}-[0-9a-f]{8}|_staging-\w+", "", target)
        if step not in interrupted_steps:
            interrupted_steps.add(step)
            raise InterruptedError("stopped by the test")

    def run_with_retries(job):
        n_failures = 0
        with monkeypatch.context() as patch:
            patch.setattr(folders, "rename", rename_and_fail)
            while True:
                try:
                    result = job()
                    assert n_failures
                    return result
                except Exception as error:
                    n_failures += 1
                    if "stopped by the test" not in str(error) or n_failures > 50:
                        raise

    return run_with_retries
