"""Individual job steps, exposed as standalone queries so their output can be inspected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.functions.precedence import precedence, sortable
from quayside.lab import CATEGORY_COLUMNS, NESTED_COLUMNS
from quayside.operators import cells, csv_lines, labels
from quayside.operators.landing import plan_copies
from quayside.operators.notifications import (
    FEED_SCHEMA,
    build_finalize_notifications,
    parse_finalize_events,
    parse_envelopes,
)
from quayside.operators.routing import LOAD_CSV, LOAD_PARQUET, get_default_rules
from quayside.operators.schemas import conform_to_schema
from quayside.plans.csv_tables import load_live_objects
from quayside.plans.encoding import encode_export
from quayside.plans.ingest import Ingest, Run
from quayside.plans.run_reports import with_run_name
from quayside.queries.deliveries import remote_listing, run_router
from quayside.sources import outputs
from quayside.sources.buckets import BucketStore
from quayside.sources.logs import AppendLog
from quayside.sources.tables import read_table, stream_table, table_path
from quayside.sources.versions import OBJECT_KEYS, VERSION_KEYS, get_live_versions
from quayside.sources.warehouse import TABLE_KEY_COLUMNS, Warehouse
from quayside.streaming.job import AppendJob
from quayside.workspace import make_unique_path


def scan_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the non-nested columns of the results export."""
    return read_table(spark, sf_dir, "lab_results").drop(*NESTED_COLUMNS)


def scan_csv_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the order history CSV, inferring the schema from all rows."""
    lines = read_table(spark, sf_dir, "csv_lines")
    return csv_lines.read_with_inferred_schema(
        lines.filter(F.col("object_name") == "raw/order_history.csv")
    )


def write_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the next export to Parquet under a fixed name and read it back."""
    path = f"{make_unique_path(spark, 'written')}/results.parquet"
    return outputs.write_parquet(_read_next_export(spark, sf_dir), path).drop(
        *NESTED_COLUMNS
    )


def write_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the next export as JSON Lines and read it back."""
    export_df = _read_next_export(spark, sf_dir)
    lines = outputs.write_json_lines(
        export_df, f"{make_unique_path(spark, 'written')}/results.json"
    )
    flat_schema = export_df.drop(*NESTED_COLUMNS).schema
    return lines.select(F.from_json("value", flat_schema).alias("row")).select("row.*")


def template_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the next export to the previous export's schema."""
    template = read_table(spark, sf_dir, "lab_results").schema
    return conform_to_schema(_read_next_export(spark, sf_dir), template).drop(
        *NESTED_COLUMNS
    )


def conform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the next export with the previous export's mapping and schema, code columns first."""
    previous_df = read_table(spark, sf_dir, "lab_results")
    mapping = labels.fit_specified_columns(previous_df, CATEGORY_COLUMNS, strict=False)
    return mapping.encode(template_schema(spark, sf_dir))


def unpivot_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the next export's string columns to one row per non-null value."""
    return cells.unpivot_string_columns(
        _read_next_export(spark, sf_dir), keep=["result_key"]
    )


def distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct values of each string column in the next export."""
    return cells.unpivot_string_columns(_read_next_export(spark, sf_dir)).distinct()


def column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact cardinality and null count of each string column in the next export."""
    return cells.exact_cardinality(_read_next_export(spark, sf_dir))


def filter_low_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the next export's columns whose cardinality is low enough for label encoding."""
    count = F.size("categories").cast("long")
    return _detect_categories(spark, sf_dir).select(
        "column_name", count.alias("category_count")
    )


def sort_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each encodable column's categories in code point order, delimited by ``|``."""
    joined_categories = F.array_join("categories", "|")
    return _detect_categories(spark, sf_dir).select(
        "column_name", joined_categories.alias("categories")
    )


def assign_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a code to each category of each encodable column in the next export."""
    exploded_df = _detect_categories(spark, sf_dir).select(
        "column_name", F.posexplode("categories")
    )
    return exploded_df.select(
        "column_name",
        F.col("col").alias("category"),
        F.col("pos").cast("long").alias("code"),
    )


def collect_mappings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize the next export's label mappings as a single JSON document."""
    document = labels.fit_detected_columns(
        _read_next_export(spark, sf_dir)
    ).to_document(spark)
    return document.select(F.to_json("mapping").alias("mapping"))


def apply_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the previous export with the next export's mapping, as a backfill would."""
    mapping = labels.fit_specified_columns(
        _read_next_export(spark, sf_dir), CATEGORY_COLUMNS, strict=False
    )
    encoded_df = mapping.encode(read_table(spark, sf_dir, "lab_results"))
    return encoded_df.select("result_key", *CATEGORY_COLUMNS)


def label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode the ``orders`` table, detecting its categorical columns automatically."""
    output_dir = make_unique_path(spark, "encoded")
    return encode_export(
        spark, table_path(sf_dir, "orders"), output_dir, columns=None
    ).rows


def filter_extensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return remote files at any depth with a ``.csv`` or ``.parquet`` extension."""
    files = read_table(spark, sf_dir, "remote_files")
    return files.filter(names.has_extension(F.col("file_path"))).select(
        "file_id", "file_path"
    )


def spread_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an ingest and return the task that copied each file, according to the audit table."""
    task_no = F.substring_index("worker", "/", -1).cast("int").alias("task_no")
    return _run_ingest_and_read_audit(spark, sf_dir).select(
        "file_id", "source_id", task_no
    )


def land_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the selected remote files into empty buckets and return the resulting inventory."""
    store = BucketStore(spark, make_unique_path(spark, "buckets"))
    store.put(_planned_copies(spark, sf_dir))
    return store.inventory()


def transfer_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an ingest and return its audit table, excluding run and worker names."""
    audit = _run_ingest_and_read_audit(spark, sf_dir)
    return audit.select(
        "source_id", "file_name", *OBJECT_KEYS, "status", "size_bytes", "md5"
    )


def load_csv_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each live CSV object into the table named after it and return the outcomes."""
    return _load_outcomes(spark, sf_dir, LOAD_CSV)


def load_parquet_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each bucket's live encoder output into its table and return the outcomes."""
    return _load_outcomes(spark, sf_dir, LOAD_PARQUET)


def filter_finalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deliveries for finalize events (object created or overwritten)."""
    return parse_finalize_events(read_table(spark, sf_dir, "notifications")).select(
        "delivery_id", *OBJECT_KEYS
    )


def notification_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the notification feed and return the fields the router parses from each delivery."""
    envelopes = parse_envelopes(stream_table(spark, sf_dir, "notifications"))
    events = envelopes.select("delivery_id", *OBJECT_KEYS, "event_type")
    job = AppendJob(events, make_unique_path(spark, "feed"))
    job.catch_up()
    return job.log.read()


def dispatch_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the router and count deliveries and loaded rows by bucket and status."""
    statuses = run_router(spark, sf_dir).statuses.read()
    return statuses.groupBy("bucket_name", "status").agg(
        F.count("*").alias("deliveries"), F.sum("row_count").alias("rows_loaded")
    )


def reload_on_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many times each table was overwritten from CSV, and its final source version."""
    summary = run_router(spark, sf_dir, get_default_rules(LOAD_CSV)).table_summary()
    return summary.select(
        *TABLE_KEY_COLUMNS, "loads", "failures", *VERSION_KEYS, "row_count"
    )


def publish_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a notification per live object to a new feed and parse it as the router would."""
    live_versions = get_live_versions(
        read_table(spark, sf_dir, "bucket_objects")
    ).withColumn(
        "precedence", precedence(F.col("created_at"), sortable(F.col("generation")))
    )
    feed = AppendLog(spark, make_unique_path(spark, "feed"), FEED_SCHEMA)
    published_df = feed.append(build_finalize_notifications(live_versions), "live")
    return parse_finalize_events(published_df).select(
        _uri(), "generation", "event_time"
    )


def object_uri(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the object URI for each stored version."""
    return read_table(spark, sf_dir, "bucket_objects").select("generation", _uri())


def landing_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the destination object name for each top-level remote file."""
    object_name = names.landing_object_name(
        F.col("landing_prefix"), F.col("entry_name")
    )
    return remote_listing(spark, sf_dir).select(
        "file_id", object_name.alias("object_name")
    )


def dataset_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the dataset name for each stored CSV or Parquet version."""
    dataset = names.dataset_name(F.col("object_name"), _extension())
    return _read_data_file_versions(spark, sf_dir).select(
        *VERSION_KEYS, dataset.alias("dataset")
    )


def table_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the table name for each stored CSV or Parquet version."""
    table = names.table_name(F.col("object_name"), _extension())
    return _read_data_file_versions(spark, sf_dir).select(
        *VERSION_KEYS, table.alias("table_name")
    )


def output_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the expected output URI for each encoder launch."""
    launches = read_table(spark, sf_dir, "job_launches").filter(
        F.col("job_kind") == "encode"
    )
    output_uri = names.encoded_output_path(F.col("result_location"))
    return launches.select("launch_id", output_uri.alias("output_uri"))


def run_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the run name for each launch."""
    return with_run_name(read_table(spark, sf_dir, "job_launches")).select(
        "launch_id", "run_name"
    )


def _read_next_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "lab_results_next")


def _detect_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    categories = labels.sorted_categories(distinct_values(spark, sf_dir))
    return categories.filter(F.col("categories").isNotNull())


def _run_ingest_and_read_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    ingest_dir = make_unique_path(spark, "ingest")
    ingest = Ingest(spark, BucketStore(spark, f"{ingest_dir}/buckets"), ingest_dir)
    ingest.copy_listing(remote_listing(spark, sf_dir))
    return ingest.audit.read()


def _planned_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return plan_copies(remote_listing(spark, sf_dir), Run().started_at)


def _load_outcomes(spark: SparkSession, sf_dir: str, route: str) -> DataFrame:
    warehouse = Warehouse(spark, make_unique_path(spark, "warehouse"))
    versions = read_table(spark, sf_dir, "bucket_objects")
    loads = load_live_objects(versions, warehouse, get_default_rules(route))
    is_loaded = F.col("error").isNull().alias("is_loaded")
    return loads.outcomes.select(
        *OBJECT_KEYS, *TABLE_KEY_COLUMNS, is_loaded, "row_count", "column_count"
    )


def _read_data_file_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    versions = read_table(spark, sf_dir, "bucket_objects")
    return versions.filter(names.has_extension(F.col("object_name")))


def _extension() -> Column:
    return F.when(F.col("object_name").endswith(names.CSV), names.CSV).otherwise(
        names.PARQUET_EXTENSION
    )


def _uri() -> Column:
    return names.object_uri(*map(F.col, OBJECT_KEYS)).alias("uri")
