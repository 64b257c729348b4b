"""Helpers for replaying the input tables sequentially through the reference loader."""

from quayside.queries import shared_sql
from quayside.sources.warehouse import catalog_name
from tests.support import brute_force
from tests.support.brute_force import OBJECT_KEY, SerialLoader
from tests.support.compare import assert_rows, run_sql, read_table_rows


def messages(data_dir):
    return run_sql(
        data_dir, f"FROM {shared_sql.MESSAGES} ORDER BY received_at, delivery_id"
    ).to_pylist()


def read_live_versions(data_dir):
    return brute_force.get_live_versions(read_table_rows(data_dir, "bucket_objects"))


def route_serially(data_dir, only_csv=False):
    loader = SerialLoader()
    live_versions = read_live_versions(data_dir)
    statuses = []
    for message in messages(data_dir):
        if not message["is_valid"]:
            outcome = "invalid", None, None, None
        elif message["event_type"] != "OBJECT_FINALIZE":
            outcome = "skipped", None, None, None
        elif only_csv and not message["object_name"].endswith(".csv"):
            continue
        else:
            outcome = loader.arrive(
                message["object_name"], live_versions.get(OBJECT_KEY(message))
            )
        statuses.append((message, outcome))
    return loader, statuses


def read_landed_files(data_dir):
    sources, files = (
        read_table_rows(data_dir, name) for name in ("ingest_sources", "remote_files")
    )
    return list(brute_force.get_landed_files(sources, files))


def assert_warehouse_matches(warehouse, loader):
    """Assert that the catalog contains exactly the loader's tables.

    Each table must hold the typed rows from its last successful load.
    """
    spark = warehouse.spark
    catalog_tables = {
        (database.name, table.tableName)
        for database in spark.catalog.listDatabases()
        for table in spark.sql(f"SHOW TABLES IN {database.name}").collect()
    }
    assert catalog_tables == {
        tuple(map(catalog_name, table)) for table in loader.tables
    }
    for table, load in loader.tables.items():
        if load.csv:
            assert_rows(warehouse.table(*table), brute_force.cast_rows(load.csv))
        else:
            source_table = brute_force.read_parquet(load.origin["file_bytes"])
            assert_rows(warehouse.table(*table), source_table.to_pylist())
