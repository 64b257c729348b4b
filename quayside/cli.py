"""Command-line entry points for scheduled and manual runs. See ``python -m quayside --help``."""

import argparse
import json
import logging
import os
import sys
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import describe_bad_input, is_unsupported_type_error
from quayside.functions.names import DEFAULT_PREFIX
from quayside.lab import CATEGORY_COLUMNS
from quayside.operators.csv_pieces import CsvFormat
from quayside.operators.labels import CATEGORY_LIMIT
from quayside.operators.notifications import FEED_SCHEMA
from quayside.operators.parquet_files import read_schema
from quayside.plans import bucket_history, csv_tables, encoding, ingest, loading
from quayside.plans.pattern_encoding import encode_pattern
from quayside.session import build_session
from quayside.sources import folders
from quayside.sources.buckets import BucketStore
from quayside.sources.outputs import DEFAULT_CODEC
from quayside.sources.sftp import SftpAccess, with_sftp_directory
from quayside.sources.tables import read_parquet, create_local_dataframe, stream_parquet
from quayside.sources.warehouse import Warehouse
from quayside.streaming.chain import DeliveryChain
from quayside.streaming.watcher import DROP_FOLDERS_SCHEMA, FolderPoller

Command = Callable[[SparkSession, argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 if its input was rejected or part of its work failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        succeeded = options.command(spark or build_session(), options)
    except Exception as error:
        print(f"refused: {describe_bad_input(error)}", file=sys.stderr)
        return 1
    return 0 if succeeded else 1


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Copy a directory's CSV and Parquet files into a bucket, and announce them."""
    source = 0, _to_absolute_path(options.directory), options.bucket, options.prefix
    sources = create_local_dataframe(spark, [source], ingest.SOURCES_SCHEMA)
    chain = DeliveryChain(spark, options.root, remote=SftpAccess(options.key_file))
    return _report_results(
        chain.land_sources(sources, changed_only=options.changed_only)
    )


def _run_daily_ingest(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Ingest every source of a table, and try failures once more."""
    sources = read_parquet(spark, options.sources)
    if "directory" not in sources.columns:
        sources = with_sftp_directory(sources)
    chain = DeliveryChain(spark, options.root, remote=SftpAccess(options.key_file))
    retry_delay = timedelta(minutes=options.retry_minutes)
    return _report_results(
        chain.land_daily(sources, ingest.Run(options.name), retry_delay)
    )


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Upload and announce the files that have settled in a drop folder.

    Each file that its owner may now remove is printed as a JSON line with its size and MD5.
    """
    chain = DeliveryChain(spark, options.root)
    settle_time = timedelta(seconds=options.settle_seconds)
    poller = FolderPoller(spark, f"{chain.folder}/poller-{options.host}", settle_time)
    watcher = chain.watcher(
        poller.events.stream(), f"watcher-{options.host}", _print_removable_files
    )
    drop_folder = options.host, options.bucket, _to_absolute_path(options.directory)
    while True:
        listing_succeeded = poller.poll(
            create_local_dataframe(spark, [drop_folder], DROP_FOLDERS_SCHEMA)
        )
        watcher.catch_up()
        if not options.every_seconds:
            return (
                _report_results(watcher.outcomes().filter("is_final OR source_left"))
                and listing_succeeded
            )
        time.sleep(options.every_seconds)


def _run_route(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load and encode whatever has been announced."""
    chain = DeliveryChain(
        spark, options.root, csv_format=CsvFormat(options.detect_dialect)
    )
    chain.router.restore_catalog()
    relays = (
        [chain.relay(stream_parquet(spark, options.feed, FEED_SCHEMA))]
        if options.feed
        else []
    )
    if options.every_seconds:
        with chain.running(*relays, interval=f"{options.every_seconds} seconds"):
            spark.streams.awaitAnyTermination()
    else:
        chain.drain(*relays)
    tables = chain.router.table_summary().orderBy("dataset", "table_name")
    tables.select("dataset", "table_name", "loads", "failures", "row_count").show(
        100, False
    )
    return True


def _run_encode(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Write an export with integer category codes to RESULT_FOLDER/encoded.parquet."""
    try:
        encoded = encoding.encode_export(
            spark,
            options.input,
            options.result_folder,
            template_path=options.template,
            columns=None if options.detect else options.columns,
            limit=options.limit,
            codec=options.codec,
            single_file=options.single_file,
        )
    except Exception as error:
        if options.single_file or not is_unsupported_type_error(error):
            raise
        is_folder = folders.is_folder(spark, options.input)
        options.pattern = f"{options.input}/*.parquet" if is_folder else options.input
        return _run_encode_files(spark, options)
    print(f"encoded {len(encoded.mapping.columns)} columns into {encoded.path}")
    return True


def _run_encode_files(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Encode all files that match PATTERN as one export, keeping other columns' Parquet types."""
    encoded = encode_pattern(
        spark,
        options.pattern,
        options.result_folder,
        options.codec,
        columns=None if options.detect else options.columns,
        limit=options.limit,
        template=options.template and read_schema(_to_absolute_path(options.template)),
    )
    n_columns = len(encoded.mapping.columns)
    n_skipped = encoded.skipped.count()
    print(f"encoded {n_columns} columns into {encoded.path}; {n_skipped} files skipped")
    return not n_skipped


def _load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Replace the table named after OBJECT_NAME with one CSV or Parquet file."""
    warehouse = Warehouse(spark, options.warehouse)
    csv_format = CsvFormat(options.detect_dialect)
    result = loading.load_file(options.path, options.object_name, warehouse, csv_format)
    print(f"{result.dataset}.{result.table_name}: {result.error or 'loaded'}")
    return result.error is None


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Fill all tables from a table of stored versions, without notifications."""
    warehouse = Warehouse(spark, options.warehouse)
    csv_tables.rebuild_tables(read_parquet(spark, options.versions), warehouse).show(
        100, False
    )
    return True


def _run_restore(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Write the objects that existed at a past moment to a separate area."""
    versions = read_parquet(spark, options.versions)
    target_store = BucketStore(spark, options.area)
    return _report_results(
        bucket_history.restore_as_of(versions, options.moment, target_store)
    )


def _print_removable_files(uploads: DataFrame) -> None:
    files = uploads.select(F.col("file_name").alias("released"), "size_bytes", "md5")
    for file in files.toLocalIterator():
        print(json.dumps(file.asDict()), flush=True)


def _report_results(results: DataFrame) -> bool:
    n_written, n_failed = results.agg(
        F.count_if(F.col("error").isNull()), F.count("error")
    ).first()
    print(f"{n_written} files written, {n_failed} failed")
    if n_failed:
        errors = results.filter(F.col("error").isNotNull())
        errors.select("bucket_name", "object_name", "error").show(20, False)
    return not n_failed


def _to_absolute_path(path: str) -> str:
    return path if "://" in path else os.path.abspath(path)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quayside", description="Turn delivered files into tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional, help_text in positionals.items():
            subparser.add_argument(positional, help=help_text)
        return subparser

    root_help = "the folder that holds the chain's buckets, tables and state"
    versions_help = "Parquet table with one row per stored version"
    warehouse_help = "the folder for the tables' files"
    key_file_help = "the private key for SFTP, as a path on the executors"
    interval_help = "keep running, and look for work this often"
    dialect_help = "detect each CSV file's encoding, delimiter and header"
    output_help = "output folder"

    subparser = add_command(
        "ingest",
        _run_ingest,
        root=root_help,
        directory="path or URI",
        bucket="bucket name",
    )
    subparser.add_argument("--prefix", default=DEFAULT_PREFIX)
    subparser.add_argument(
        "--changed-only", action="store_true", help="skip what has not changed"
    )
    subparser.add_argument("--key-file", help=key_file_help)

    subparser = add_command(
        "daily",
        _run_daily_ingest,
        root=root_help,
        sources="Parquet table with a row per source",
    )
    subparser.add_argument("--key-file", help=key_file_help)
    subparser.add_argument(
        "--name", default=ingest.DAILY_RUN, help="start of the run's name"
    )
    subparser.add_argument(
        "--retry-minutes", type=float, default=ingest.RETRY_DELAY.seconds / 60
    )

    subparser = add_command(
        "watch",
        _run_watch,
        root=root_help,
        directory="path or URI",
        bucket="bucket name",
    )
    subparser.add_argument(
        "--host", default="main", help="tells this drop folder from others"
    )
    subparser.add_argument("--settle-seconds", type=float, default=60)
    subparser.add_argument("--every-seconds", type=int, help=interval_help)

    subparser = add_command("route", _run_route, root=root_help)
    subparser.add_argument(
        "--feed", help="folder in which other writers' notifications arrive"
    )
    subparser.add_argument("--detect-dialect", action="store_true", help=dialect_help)
    subparser.add_argument("--every-seconds", type=int, help=interval_help)

    encode_parser = add_command(
        "encode", _run_encode, input="Parquet file or folder", result_folder=output_help
    )
    encode_parser.add_argument("--single-file", action="store_true")
    encode_files_parser = add_command(
        "encode-files",
        _run_encode_files,
        pattern="like in/*/r.parquet",
        result_folder=output_help,
    )
    for subparser in (encode_parser, encode_files_parser):
        subparser.add_argument(
            "--template", help="Parquet file that gives the columns and types"
        )
        columns_group = subparser.add_mutually_exclusive_group()
        columns_group.add_argument(
            "--columns", nargs="+", default=CATEGORY_COLUMNS, metavar="NAME"
        )
        columns_group.add_argument(
            "--detect", action="store_true", help="let the data choose the columns"
        )
        subparser.add_argument("--limit", type=int, default=CATEGORY_LIMIT)
        subparser.add_argument("--codec", default=DEFAULT_CODEC)

    subparser = add_command(
        "load",
        _load,
        path="the file",
        object_name="like raw/a.csv",
        warehouse=warehouse_help,
    )
    subparser.add_argument("--detect-dialect", action="store_true", help=dialect_help)
    add_command(
        "rebuild", _run_rebuild, versions=versions_help, warehouse=warehouse_help
    )

    subparser = add_command(
        "restore",
        _run_restore,
        versions=versions_help,
        area="folder for the recovered buckets",
    )
    subparser.add_argument(
        "moment", type=_parse_timestamp, help="ISO time; UTC unless it names a zone"
    )
    return parser
