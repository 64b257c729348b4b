"""Tests for loading files into the warehouse. All corrupt files are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside.errors import describe_bad_input
from quayside.operators.routing import ENCODED_OBJECT
from quayside.plans.csv_tables import load_line_files
from quayside.plans.loading import load_file, load_objects
from quayside.sources.buckets import BucketStore
from quayside.sources.tables import read_table, create_local_dataframe
from quayside.sources.versions import VersionTableStore, get_live_version_keys
from quayside.sources.warehouse import catalog_name
from quayside.workspace import materialize
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.files import create_requests_df, write_files
from tests.support.odd_tables import to_parquet_bytes


def test_load_overwrites_rows_and_schema_only_on_success(warehouse, tmp_path):
    def load(content):
        path = f"{write_files(tmp_path, {'file': content})}/file"
        return load_file(path, "raw/old/t.csv", warehouse).error

    assert load(b'id,day,note,zip\n1,2025-05-04,"a ""q"",\nb",007\n') is None
    assert_rows(warehouse.spark.table("raw.t"), [(1, date(2025, 5, 4), 'a "q",\nb', 7)])
    for flag in (b"false", b"true"):
        assert load(b"x,y\n1.5," + flag) is None
    assert load(b"x,y\n1,2\n1,2,3\n") == "malformed CSV: width in data record 2"
    assert warehouse.spark.table("raw.t").dtypes == [("x", "double"), ("y", "boolean")]
    assert_rows(warehouse.spark.table("raw.t"), [(1.5, True)])


@pytest.mark.parametrize("damage", [b"", b"not Parquet", None])
def test_unreadable_parquet_file_reports_error(warehouse, tmp_path, damage):
    write_files(
        tmp_path, {"good": to_parquet_bytes({"tags": [["a"]], "blob": [b"\0"]})}
    )
    if damage is not None:
        write_files(tmp_path, {"bad": damage})
    assert load_file(f"{tmp_path}/good", "lab/daily/r.parquet", warehouse).error is None
    assert load_file(f"{tmp_path}/bad", "lab/daily/r.parquet", warehouse).error
    assert_rows(warehouse.table("lab", "r"), [(["a"], b"\0")])


def test_table_names_do_not_collide_after_catalog_normalization(spark, warehouse):
    table_names = [
        "a_b",
        "a-b",
        "A_B",
        "a b",
        "a`.b",
        "x" * 300,
        "x" * 301,
        catalog_name("a-b"),
    ]
    for row_count, name in enumerate(table_names):
        warehouse.replace("Raw data", name, spark.range(row_count))
    counts = [warehouse.table("Raw data", name).count() for name in table_names]
    assert counts == list(range(len(table_names)))


def test_existing_dataframe_remains_readable_after_table_replace(spark, warehouse):
    warehouse.replace("raw", "t", spark.range(3))
    snapshot_df = warehouse.table("raw", "t")
    warehouse.replace("raw", "t", spark.range(5).select(F.col("id").cast("string")))
    assert snapshot_df.count() == 3


def test_table_with_missing_data_files_can_be_reloaded(spark, warehouse, tmp_path):
    for df in (spark.range(2), spark.range(3).toDF("other")):
        warehouse.attach("raw", "t", f"{tmp_path}/pruned", spark.range(0).schema)
        warehouse.replace("raw", "t", df)
        assert warehouse.table("raw", "t").count() == df.count()


def test_load_does_not_overwrite_managed_table(spark, warehouse, tmp_path):
    spark.sql("CREATE DATABASE raw")
    spark.range(3).write.saveAsTable("raw.theirs")
    write_files(tmp_path, {"file": b"a\n1\n"})
    assert (
        "not an external table"
        in load_file(f"{tmp_path}/file", "raw/theirs.csv", warehouse).error
    )
    assert spark.table("raw.theirs").count() == 3


@pytest.mark.parametrize("layout", ["USING csv", "USING parquet PARTITIONED BY (b)"])
def test_recreates_table_with_different_format_or_partitioning(
    spark, warehouse, tmp_path, layout
):
    spark.sql("CREATE DATABASE raw")
    spark.sql(
        f"CREATE TABLE raw.t (a bigint, b bigint) {layout} LOCATION '{tmp_path}/theirs'"
    )
    warehouse.replace(
        "raw",
        "t",
        create_local_dataframe(spark, [(1, 2), (3, 4)], "a bigint, b bigint"),
    )
    assert_rows(spark.table("raw.t"), [(1, 2), (3, 4)])
    assert [table.name for table in spark.catalog.listTables("raw")] == ["t"]


def test_failed_create_preserves_existing_table(spark, warehouse, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("the catalog is gone")

    warehouse.replace("raw", "t", spark.range(3))
    monkeypatch.setattr(spark.catalog, "createTable", raise_connection_error)
    with pytest.raises(ConnectionError):
        warehouse.replace("raw", "t", spark.range(5).toDF("other"))
    assert spark.table("raw.t").count() == 3


def test_describe_bad_input_reraises_infrastructure_errors():
    with pytest.raises(ConnectionError):
        describe_bad_input(ConnectionError("the cluster is gone"))


@pytest.mark.parametrize("piece_bytes", [1, 12, 10**6], ids=["large", "mixed", "small"])
def test_loads_latest_valid_object_per_table(spark, warehouse, tmp_path, piece_bytes):
    valid_parquet = to_parquet_bytes({"id": list(range(500))})
    contents = {
        ("a", "raw/t.csv"): b"a\n1\n",
        ("b", "raw/t.csv"): b'b,c\n2,"x\ny"\n3,z\n',
        ("c", "raw/t.csv"): b"a,b\n1\n",
        ("a", ENCODED_OBJECT): to_parquet_bytes({"id": [7]}),
        ("b", ENCODED_OBJECT): valid_parquet[:4] + bytes(300) + valid_parquet[304:],
        ("c", ENCODED_OBJECT): valid_parquet[:-20],
    }
    store = BucketStore(spark, f"{tmp_path}/buckets", piece_bytes)
    write_files(
        tmp_path / "buckets", {"/".join(key): data for key, data in contents.items()}
    )
    result = load_objects(
        create_requests_df(spark, *contents, ("d", "raw/t.csv")), store, warehouse
    )
    outcomes = result.outcomes.orderBy("precedence").collect()
    assert [row.row_count for row in outcomes] == [1, 2, None, 1, None, None, None]
    assert all((row.error is None) == (row.row_count is not None) for row in outcomes)
    assert_rows(
        result.replaced.select("table_name", "bucket_name"),
        [("t", "b"), ("encoded", "a")],
    )
    assert_rows(warehouse.table("raw", "t"), [(2, "x\ny"), (3, "z")])
    assert_rows(warehouse.table("test_transformation", "encoded"), [(7,)])


def test_edge_case_names_and_contents_do_not_block_loads(
    spark, warehouse, store, tmp_path
):
    datasets = [
        "global_temp",
        "spark_catalog",
        "default",
        "csv",
        "session",
        "system",
        "1",
        "a=b",
    ]
    valid_files = {
        f"{dataset}/odd.csv": b"_metadata,slot,\0,\xc4\xb0,i\n1,2,3,4,5"
        for dataset in datasets
    }
    valid_files["raw/wide.csv"] = b"\n".join(
        [b",".join(b"%d" % i for i in range(600))] * 2
    )
    invalid_data = [{"nested": [{"a": 1, "A": 2}]}, {}]
    files = {f"b/{name}": content for name, content in valid_files.items()}
    files |= {
        f"{i}/{ENCODED_OBJECT}": to_parquet_bytes(data)
        for i, data in enumerate(invalid_data)
    }
    write_files(tmp_path / "buckets", files | {"b/raw/folder.csv/part": b"a\n1\n"})
    missing_keys = [
        ("b", "raw/folder.csv"),
        ("b", "raw/" * 2000 + "a.csv"),
        ("b" * 300, "raw/a.csv"),
    ]

    requests_df = create_requests_df(
        spark, *(name.split("/", 1) for name in files), *missing_keys
    )
    outcomes_df = load_objects(requests_df, store, warehouse).outcomes
    assert_rows(
        outcomes_df.filter(F.col("error").isNull()).select("object_name"),
        zip(valid_files),
    )
    for dataset in datasets:
        assert_rows(warehouse.table(dataset, "odd"), [(1, 2, 3, 4, 5)])
    spark.sql("DROP TABLE default.odd")


def test_version_scan_pushes_down_generation_filter(spark, given_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    store = VersionTableStore(read_table(spark, given_dir, "bucket_objects"))
    latest = get_live_version_keys(store.versions).orderBy(F.desc("generation")).first()
    located_df = materialize(store.locate(create_requests_df(spark, latest[:2])))
    assert f"GreaterThanOrEqual(generation,{latest.generation})" in get_physical_plan(
        store.read(located_df)
    )
    assert store.read(located_df).count() == 1


def test_malformed_large_file_preserves_table_and_does_not_block_other_loads(
    spark, warehouse
):
    def load(files):
        rows = [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ]
        lines_df = create_local_dataframe(
            spark, rows, "object_name string, line_no bigint, line_text string"
        )
        return load_line_files(lines_df, warehouse).files.select("object_name", "error")

    load({"raw/a.csv": ["x", "1"], "raw/b.csv": ["x", "1"]})
    report_df = load({"raw/a.csv": ["x", "2", '"3'], "raw/b.csv": ["y,z", "true,"]})
    assert_rows(report_df, [("raw/a.csv", "quoting in line 3"), ("raw/b.csv", None)])
    assert_rows(warehouse.table("raw", "a"), [(1,)])
    assert_rows(warehouse.table("raw", "b"), [(True, None)])
