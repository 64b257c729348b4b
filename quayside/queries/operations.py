"""Operational queries over remote directories, buckets, run history and logs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.plans import bucket_history, run_reports, watcher_reports
from quayside.plans.ingest import COPIED, Ingest
from quayside.sources.buckets import BucketStore
from quayside.sources.directories import list_snapshot, snapshot_files
from quayside.sources.logs import AppendLog
from quayside.sources.tables import read_table
from quayside.sources.versions import OBJECT_KEYS, VERSION_KEYS
from quayside.workspace import make_unique_path

RESTORE_MOMENT = datetime(2026, 3, 10, tzinfo=timezone.utc)


def list_remote_directories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each remote directory's top-level entries and flag those selected for ingestion."""
    entry_name = F.col("entry_name")
    directory_uri = names.remote_uri(F.col("remote_name"), F.col("remote_dir"))
    return list_snapshot(
        *_read_tables(spark, sf_dir, "ingest_sources", "remote_files")
    ).select(
        "source_id",
        entry_name,
        F.concat(directory_uri, F.lit("/"), entry_name).alias("remote_uri"),
        "size_bytes",
        "modified_at",
        names.has_extension(entry_name).alias("is_selected"),
    )


def ingest_changed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy only new or changed remote files and return the reason for each copy."""
    work_dir = make_unique_path(spark, "ingest")
    audit = Ingest(
        spark, BucketStore(spark, f"{work_dir}/buckets"), work_dir
    ).copy_listing(
        snapshot_files(*_read_tables(spark, sf_dir, "ingest_sources", "remote_files")),
        stored=bucket_history.live_inventory(
            read_table(spark, sf_dir, "bucket_objects")
        ),
    )
    return audit.filter(F.col("status") == COPIED).select(
        *OBJECT_KEYS, "file_id", "reason", "size_bytes", "md5"
    )


def restore_buckets_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the buckets as of ``RESTORE_MOMENT`` and report subsequent changes."""
    versions = read_table(spark, sf_dir, "bucket_objects")
    target_store = BucketStore(spark, make_unique_path(spark, "restored"))
    restored_df = bucket_history.restore_as_of(versions, RESTORE_MOMENT, target_store)
    return restored_df.select(*VERSION_KEYS, "size_bytes", "md5", "since_then")


def folder_storage_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up storage usage by folder for live objects and noncurrent versions."""
    return bucket_history.folder_rollup(read_table(spark, sf_dir, "bucket_objects"))


def redundant_copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the daily volume of writes that overwrote an object with identical content."""
    return bucket_history.redundant_copies(read_table(spark, sf_dir, "bucket_objects"))


def resolve_job_launches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each launch request and resolve its run name, input, output and defaults."""
    return run_reports.resolve_launches(
        *_read_tables(spark, sf_dir, "job_launches", "ingest_sources")
    )


def missed_daily_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the date ranges in which a source had no ingest launch."""
    return run_reports.find_missed_days(read_table(spark, sf_dir, "job_launches"))


def transfer_audit_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an audit table of the files fetched by each worker in each run."""
    audit_log = AppendLog(
        spark, make_unique_path(spark, "audit"), run_reports.TRANSFER_AUDIT_SCHEMA
    )
    logs, launches = _read_tables(spark, sf_dir, "transfer_logs", "job_launches")
    return run_reports.append_to_audit(logs, launches, audit_log)


def worker_load_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how evenly each run distributed files across its workers."""
    return run_reports.compute_load_balance(read_table(spark, sf_dir, "transfer_logs"))


def unlanded_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find fetched files that have no stored copy from the same run."""
    tables = ("transfer_logs", "job_launches", "ingest_sources", "bucket_objects")
    return run_reports.find_unlanded_files(*_read_tables(spark, sf_dir, *tables))


def watcher_upload_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse upload attempts and their outcomes from the watcher logs."""
    return watcher_reports.parse_upload_attempts(
        read_table(spark, sf_dir, "watcher_log")
    )


def watcher_stuck_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files left in drop folders after a failed upload with no successful retry."""
    return watcher_reports.find_stuck_files(read_table(spark, sf_dir, "watcher_log"))


def _read_tables(spark: SparkSession, sf_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, sf_dir, table) for table in tables]
