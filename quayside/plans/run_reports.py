"""Reports on past job launches and their workers' transfer logs.

A transfer log lists the files one worker fetched in one launch. Duplicate logs are counted once.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.functions.times import utc_date
from quayside.operators.keyed import join_lookup
from quayside.operators.ordered import forward_as_of_join
from quayside.sources.logs import AppendLog
from quayside.sources.outputs import DEFAULT_CODEC
from quayside.sources.sftp import DEFAULT_PORT
from quayside.sources.versions import OBJECT_KEYS

TRANSFER_AUDIT_SCHEMA = (
    "launch_id bigint, worker_name string, file_name string, fetch_count bigint,"
    " uploaded_at timestamp, run_name string"
)

_LOG_KEYS = ["launch_id", "worker_name"]


def with_run_name(launches: DataFrame) -> DataFrame:
    """Add each launch's ``run_name``."""
    run_name = names.run_name(F.col("name_prefix"), F.col("launched_at"))
    return launches.withColumn("run_name", run_name)


def resolve_launches(launches: DataFrame, sources: DataFrame) -> DataFrame:
    """Validate launch requests and resolve their run name, input, output and defaults.

    An ``encode`` launch requires all three locations; an ``ingest`` launch requires a known source.
    Run names have one-second precision, so ``name_clash`` flags launches whose names collide.
    """
    named_launches = with_run_name(launches)
    collision_flags = named_launches.groupBy("run_name").agg(
        (F.count("*") > 1).alias("name_clash")
    )
    landing_uri = names.object_uri(
        F.col("bucket_name"), names.normalize_landing_prefix(F.col("landing_prefix"))
    )
    source_settings = sources.select(
        "source_id",
        names.remote_uri(F.col("remote_name"), F.col("remote_dir")).alias("remote"),
        landing_uri.alias("landing"),
        F.coalesce("port_no", F.lit(DEFAULT_PORT)).alias("port_no"),
    )
    encoded_path = names.encoded_output_path(F.col("result_location"))
    locations = F.array("schema_location", "target_location", "result_location")
    is_valid_encode = (F.col("job_kind") == "encode") & F.forall(
        locations, lambda path: path.isNotNull()
    )
    is_valid_ingest = (F.col("job_kind") == "ingest") & F.col("remote").isNotNull()

    def select_by_job_kind(encode_value: Column, ingest_value: Column) -> Column:
        return F.when(is_valid_encode, encode_value).when(is_valid_ingest, ingest_value)

    return join_lookup(
        join_lookup(named_launches, collision_flags, ["run_name"]),
        source_settings,
        ["source_id"],
    ).select(
        "launch_id",
        "run_name",
        "name_clash",
        (is_valid_encode | is_valid_ingest).alias("is_valid"),
        select_by_job_kind(F.col("target_location"), F.col("remote")).alias(
            "input_uri"
        ),
        select_by_job_kind(encoded_path, F.col("landing")).alias("output_uri"),
        F.when(is_valid_encode, F.coalesce("codec", F.lit(DEFAULT_CODEC))).alias(
            "codec"
        ),
        F.when(is_valid_ingest, F.col("port_no")).alias("port_no"),
    )


def find_missed_days(launches: DataFrame) -> DataFrame:
    """Return the date ranges in which a source's daily ingest never started.

    A source is expected to run daily from its first run to the last run of any source. Launches are
    deduplicated by source and day first, so a window partition has at most one row per day.
    """
    run_days = (
        launches.filter(
            (F.col("job_kind") == "ingest") & F.col("source_id").isNotNull()
        )
        .select("source_id", utc_date(F.col("launched_at")).alias("day"))
        .distinct()
    )
    next_run_day = F.lead("day").over(Window.partitionBy("source_id").orderBy("day"))
    last_expected_day = run_days.agg(F.max("day")).scalar()
    return (
        run_days.withColumn("next_day", next_run_day)
        .withColumn(
            "last_day", F.coalesce(F.date_sub("next_day", 1), last_expected_day)
        )
        .filter(F.col("last_day") > F.col("day"))
        .select(
            "source_id",
            F.date_add("day", 1).alias("first_day"),
            "last_day",
            F.datediff("last_day", "day").alias("missed_days"),
            F.col("next_day").isNotNull().alias("resumed"),
        )
    )


def append_to_audit(
    logs: DataFrame, launches: DataFrame, audit: AppendLog
) -> DataFrame:
    """Append fetch counts from logs not yet in the audit table, and return the full table."""
    new_logs = logs.dropDuplicates(_LOG_KEYS).join(
        audit.read().select(_LOG_KEYS).distinct(), _LOG_KEYS, "left_anti"
    )
    fetch_counts = (
        new_logs.withColumn("file_name", F.explode(_fetched_names()))
        .groupBy(*_LOG_KEYS, "uploaded_at", "file_name")
        .agg(F.count("*").alias("fetch_count"))
    )
    runs = with_run_name(launches).select("launch_id", "run_name")
    audit.append(join_lookup(fetch_counts, runs, ["launch_id"]), entry=uuid.uuid4().hex)
    return audit.read()


def compute_load_balance(logs: DataFrame) -> DataFrame:
    """Measure each launch's fetch skew across workers; an ``imbalance`` of 1 means no skew."""
    load = F.col("load")
    worker_stats = (
        logs.groupBy(_LOG_KEYS)
        .agg(F.max(F.size(_fetched_names())).cast("long").alias("load"))
        .groupBy("launch_id")
        .agg(
            F.count("*").alias("workers"),
            F.count_if(load == 0).alias("idle_workers"),
            F.sum(load).alias("fetches"),
            F.min(load).alias("min_load"),
            F.max(load).alias("max_load"),
        )
    )
    file_counts = (
        logs.select("launch_id", F.explode_outer(_fetched_names()).alias("file_name"))
        .groupBy("launch_id")
        .agg(F.count_distinct("file_name").alias("distinct_files"))
    )
    imbalance = F.try_divide(F.col("max_load") * F.col("workers"), "fetches")
    return worker_stats.join(file_counts, "launch_id").withColumn(
        "imbalance", imbalance
    )


def find_unlanded_files(
    logs: DataFrame, launches: DataFrame, sources: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return fetched files for which no object version was stored during the run.

    A run lasts from its launch until its last worker log is uploaded. ``next_landed_at`` is when
    a later run landed the missing file, if one did.
    """
    end_times = logs.groupBy("launch_id").agg(F.max("uploaded_at").alias("ended_at"))
    runs = join_lookup(
        launches.select("launch_id", "launched_at", "source_id").join(
            end_times, "launch_id"
        ),
        sources.select("source_id", "bucket_name", "landing_prefix"),
        ["source_id"],
        "inner",
    )
    fetched_files = logs.select(
        "launch_id", F.explode(_fetched_names()).alias("file_name")
    ).distinct()
    expected_objects = join_lookup(
        fetched_files, runs, ["launch_id"], "inner"
    ).withColumn(
        "object_name",
        names.landing_object_name(F.col("landing_prefix"), F.col("file_name")),
    )
    # One as-of join is enough: the first version at or after the run's start either falls within
    # the run or is the next to land after it. Clock skew may put a run's end before its start.
    search_start = F.least(
        "launched_at", F.timestamp_micros(F.unix_micros("ended_at") + 1)
    )
    created_at = F.col("created_at")
    return (
        forward_as_of_join(
            expected_objects, versions, OBJECT_KEYS, search_start, "created_at"
        )
        .filter(created_at.isNull() | (created_at > F.col("ended_at")))
        .select(
            "launch_id",
            "file_name",
            "source_id",
            *OBJECT_KEYS,
            created_at.alias("next_landed_at")
        )
    )


def _fetched_names() -> Column:
    return F.array_remove(F.split(F.coalesce("log_text", F.lit("")), "\n"), "")
