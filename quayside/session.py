"""Spark session configuration and concurrent job execution."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from itertools import islice
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
_QUEUED_JOBS = 256

_settings_lock = threading.Lock()
_settings_users: Counter[tuple[SparkSession, str]] = Counter()


def build_session(app_name: str = "quayside") -> SparkSession:
    """Build a session for CLI runs. The deployment configures the master, memory and catalog."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the target task count: one to four per core, uncapped with dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    target_tasks = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return target_tasks if dynamic_allocation else min(target_tasks, 4 * cores)


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session.

    Contexts may overlap across threads. Each setting is reference-counted and unset when the
    last context using it exits.
    """
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _settings_users[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _settings_users[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _settings_users[spark, key] -= 1
                if not _settings_users[spark, key]:
                    del _settings_users[spark, key]
                    spark.conf.unset(key)


def run_jobs(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool so that small jobs share the cluster."""
    pending = iter(items)
    results: list[Result] = []
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        while batch := list(islice(pending, _QUEUED_JOBS)):
            # Each job needs its own copy of the caller's scratch scope, job group and tags.
            futures = [
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(job), item
                )
                for item in batch
            ]
            results.extend(future.result() for future in futures)
    return results
