"""Queries that load delivered files into warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.lab import NESTED_COLUMNS
from quayside.operators.routing import DEFAULT_RULES, LOAD_CSV, Rules, get_default_rules
from quayside.plans.csv_tables import rebuild_tables
from quayside.queries.exports import empty_encoded_table
from quayside.sources.directories import snapshot_files
from quayside.sources.tables import read_table, stream_table, table_path
from quayside.sources.versions import OBJECT_KEYS, VERSION_KEYS, VersionTableStore
from quayside.sources.warehouse import TABLE_KEY_COLUMNS, Warehouse
from quayside.streaming.chain import DeliveryChain
from quayside.streaming.router import Router
from quayside.workspace import make_unique_path


def route_and_load_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route every notification and return its processing status."""
    statuses = run_router(spark, sf_dir).statuses.read()
    return statuses.select("delivery_id", "status", *TABLE_KEY_COLUMNS, "row_count")


def reload_tables_on_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each table from its latest valid CSV version and return per-column statistics."""
    tables = run_router(spark, sf_dir, get_default_rules(LOAD_CSV)).tables.read()
    return tables.select("*", F.inline("columns")).select(
        *TABLE_KEY_COLUMNS,
        "column_no",
        "column_name",
        *VERSION_KEYS,
        "row_count",
        "null_count",
    )


def rebuild_tables_from_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild all tables directly from the buckets and return each table's source object."""
    versions = read_table(spark, sf_dir, "bucket_objects")
    return rebuild_tables(
        versions, Warehouse(spark, make_unique_path(spark, "warehouse"))
    )


def result_file_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the results export to trigger encoding and loading, then return the loaded table."""
    chain = DeliveryChain(spark, make_unique_path(spark, "chain"))
    chain.land_export(table_path(sf_dir, "lab_results"), "landing")
    chain.drain()
    table_key = chain.router.tables.read().select(TABLE_KEY_COLUMNS).first()
    encoded_df = (
        chain.warehouse.table(*table_key)
        if table_key
        else empty_encoded_table(spark, sf_dir)
    )
    return encoded_df.drop(*NESTED_COLUMNS)


def remote_csv_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every remote directory, load its CSV files and return one row per target table."""
    chain = DeliveryChain(
        spark, make_unique_path(spark, "chain"), rules=get_default_rules(LOAD_CSV)
    )
    audit = chain.land_listing(remote_listing(spark, sf_dir))
    chain.router.catch_up()
    return (
        chain.router.table_summary()
        .join(audit.select("version_id", "file_id"), "version_id", "left")
        .select(
            *TABLE_KEY_COLUMNS,
            "loads",
            "failures",
            "file_id",
            "row_count",
            "column_count",
        )
    )


def drop_folder_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upload drop folder files, refresh a table per CSV name and return a row per final column."""
    chain = DeliveryChain(spark, make_unique_path(spark, "chain"))
    watcher = chain.watcher(stream_table(spark, sf_dir, "drop_events"))
    watcher.catch_up()
    chain.router.catch_up()
    return (
        chain.router.table_summary()
        .join(watcher.uploads.read().select("version_id", "drop_id"), "version_id")
        .select("*", F.inline("columns"))
        .select(
            "table_name",
            "column_no",
            "column_name",
            "drop_id",
            "row_count",
            "null_count",
            F.col("loads").alias("good_deliveries"),
        )
    )


def end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every remote directory and run all downstream steps: loading, encoding and
    loading the encoded outputs. Return one row per bucket, object and status."""
    chain = DeliveryChain(spark, make_unique_path(spark, "chain"))
    chain.land_listing(remote_listing(spark, sf_dir))
    chain.drain()
    return (
        chain.router.statuses.read()
        .groupBy(*OBJECT_KEYS, "status")
        .agg(F.count("*").alias("arrivals"), F.sum("row_count").alias("rows_loaded"))
    )


def remote_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the top-level files of all configured remote directories."""
    sources = read_table(spark, sf_dir, "ingest_sources")
    settings = sources.select("source_id", "bucket_name", "landing_prefix")
    return snapshot_files(settings, read_table(spark, sf_dir, "remote_files"))


def run_router(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> Router:
    """Process all notifications against the stored object versions and return the router."""
    work_dir = make_unique_path(spark, "router")
    router = Router(
        stream_table(spark, sf_dir, "notifications"),
        VersionTableStore(read_table(spark, sf_dir, "bucket_objects")),
        Warehouse(spark, f"{work_dir}/warehouse"),
        work_dir,
        rules,
    )
    router.catch_up()
    return router
