"""Test that loading and encoding are independent of file splits. All corrupt data is synthetic."""

import itertools
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.cli import main
from quayside.errors import CardinalityLimitError, InputValidationError
from quayside.operators.csv_pieces import CsvFormat, validate_chunks
from quayside.operators.routing import ENCODED_OBJECT
from quayside.plans.loading import load_file, load_objects
from quayside.plans.pattern_encoding import encode_pattern
from quayside.queries.csv_files import load_csv_detected_dialect
from quayside.queries.deliveries import drop_folder_to_warehouse
from quayside.sources.buckets import BucketStore
from quayside.sources.files import FileAccess
from quayside.sources.pieces import SPLIT_BYTES, StoredFiles
from quayside.sources.tables import create_local_dataframe
from tests.support import brute_force
from tests.support.compare import assert_rows, count_jobs, read_table_rows
from tests.support.files import create_requests_df, write_files
from tests.support.odd_tables import CSV_FILES, make_close_events, to_parquet_bytes

SAMPLE_TIMESTAMP = datetime(2026, 3, 1, 2, 3, 4, 567891, tzinfo=timezone.utc)

# Columns that Spark cannot read natively, paired with their expected values after loading.
NON_SPARK_TYPE_COLUMNS = {
    "at": (pa.array([1_000_000_001], pa.timestamp("ns")), 1_000_000_001),
    "clock": (pa.array([86_399_999_999], pa.time64("us")), 86_399_999_999),
    "nested": (
        pa.array([[{"at": 7}]], pa.list_(pa.struct({"at": pa.timestamp("ns")}))),
        [(7,)],
    ),
    "unsigned": (pa.array([2**64 - 1], pa.uint64()), Decimal(2**64 - 1)),
    "nothing": (pa.nulls(1), None),
    "AT": (pa.array([SAMPLE_TIMESTAMP]), SAMPLE_TIMESTAMP),
}


@pytest.mark.parametrize("piece_bytes", [1, 2, 5, SPLIT_BYTES])
def test_csv_validation_is_independent_of_split_size(spark, tmp_path, piece_bytes):
    texts = [
        bytes(t) for n in range(6) for t in itertools.product(b'a,"\r\n', repeat=n)
    ]
    bom_cases = [b"\xef\xbb\xbf" + text for text in texts if len(text) < 4]
    utf8_cases = [
        "a\n😀é\n€".encode(),
        b"a\n\x80\x80\x80\x80\x80",
        b"a\n\xf0\x9f\x98",
        b"\x80",
    ]
    contents = [
        *texts,
        *bom_cases,
        *utf8_cases,
        *(data for data in CSV_FILES if len(data) < 500),
    ]
    input_dir = write_files(
        tmp_path, {str(i): content for i, content in enumerate(contents)}
    )
    file_rows = [
        (i, f"{input_dir}/{i}", len(content)) for i, content in enumerate(contents)
    ]
    files_df = create_local_dataframe(
        spark, file_rows, "file_key int, location string, size_bytes bigint"
    )

    reader = StoredFiles(piece_bytes=piece_bytes)
    validated_df = validate_chunks(
        reader.read_csv(reader.cut_csv(files_df, ",")), ["file_key"], CsvFormat()
    )
    error_type = F.regexp_extract("error", r"CSV: (\w+)", 1)
    expected = [
        (file_key, parsed.fault, None if parsed.fault else len(parsed.rows))
        for file_key, parsed in enumerate(map(brute_force.read_csv, contents))
    ]
    row_count = F.when(F.col("error").isNull(), F.col("row_count"))
    assert_rows(validated_df.select("file_key", error_type, row_count), expected)


def test_drop_folder_reports_all_columns_of_9_mib_file(spark, warehouse, tmp_path):
    record = b'7,,"' + b"x" * 1000 + b'\nx"\n'
    n_records = 9 * 1024**2 // len(record) + 1
    events = (1, "big.csv", b"a,b,c\n" + record * n_records), (
        2,
        "small.csv",
        b"a\n1\n",
    )
    pq.write_table(make_close_events(*events), tmp_path / "drop_events.parquet")
    report_df = drop_folder_to_warehouse(spark, str(tmp_path))
    assert_rows(
        report_df.select("table_name", "column_name", "row_count", "null_count"),
        [
            ("small", "a", 1, 0),
            *(("big", n, n_records, n_records * (n == "b")) for n in "abc"),
        ],
    )
    assert warehouse.table("sftp", "big").count() == n_records


def test_job_count_does_not_grow_with_number_of_multi_split_files(
    spark, warehouse, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    valid_parquet = to_parquet_bytes({"id": list(range(500))})

    def count_load_jobs(n_files):
        contents = {("good", ENCODED_OBJECT): valid_parquet}
        for i in range(n_files):
            contents[f"b{i}", f"raw/t{n_files}_{i}.csv"] = b"c%d\n" % i + b"123\n" * 50
            contents[f"b{i}", ENCODED_OBJECT] = (
                valid_parquet[:4] + bytes(300) + valid_parquet[304:]
            )
        root = write_files(
            tmp_path / str(n_files), {"/".join(k): v for k, v in contents.items()}
        )
        store = BucketStore(spark, root, piece_bytes=64)
        requests_df = create_requests_df(spark, *contents)
        return count_jobs(spark, lambda: load_objects(requests_df, store, warehouse))

    assert count_load_jobs(50) <= count_load_jobs(2)
    assert warehouse.table("raw", "t50_49").count() == 50
    assert warehouse.table("test_transformation", "encoded").count() == 500


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_non_spark_types_load_in_any_order(spark, warehouse, store, tmp_path, order):
    non_spark_parquet = to_parquet_bytes(
        {name: values for name, (values, _) in NON_SPARK_TYPE_COLUMNS.items()}
    )
    contents = {"a": non_spark_parquet, "b": to_parquet_bytes({"id": [1]})}
    write_files(
        tmp_path / "buckets", {f"{b}/{ENCODED_OBJECT}": c for b, c in contents.items()}
    )
    requests_df = create_requests_df(
        spark, *((bucket, ENCODED_OBJECT) for bucket in order)
    )
    result = load_objects(requests_df, store, warehouse)
    assert_rows(result.outcomes.select("row_count", "error"), [(1, None)] * 2)
    expected = (
        [value for _, value in NON_SPARK_TYPE_COLUMNS.values()]
        if order == "ba"
        else [1]
    )
    assert_rows(warehouse.table("test_transformation", "encoded"), [expected])


@pytest.mark.parametrize(
    "options",
    [
        {"use_deprecated_int96_timestamps": True},
        {"compression": "brotli"},
        {"row_group_size": 1},
    ],
)
def test_loaded_table_is_independent_of_parquet_write_options(
    warehouse, tmp_path, options
):
    kinds = pa.array(["x", "y"]).dictionary_encode()
    tags = pa.array([[("k", 1)], []], pa.map_(pa.string(), pa.int32()))
    path = f"{tmp_path}/file"
    pq.write_table(
        pa.table({"kind": kinds, "tags": tags, "at": [SAMPLE_TIMESTAMP] * 2}),
        path,
        **options,
    )
    assert load_file(path, "lab/t.parquet", warehouse, piece_bytes=1).error is None
    assert_rows(
        warehouse.table("lab", "t"),
        [("x", [("k", 1)], SAMPLE_TIMESTAMP), ("y", [], SAMPLE_TIMESTAMP)],
    )


def test_storage_failure_is_not_reported_as_corrupt_file(spark, warehouse, tmp_path):
    class FailingFileAccess(FileAccess):
        def open(self, location):
            raise OSError("the connection was reset")

    root = write_files(tmp_path, {f"b/{ENCODED_OBJECT}": to_parquet_bytes({"id": [1]})})
    store = BucketStore(spark, root, access=FailingFileAccess())
    with pytest.raises(Exception, match="failed to serve"):
        load_objects(create_requests_df(spark, ("b", ENCODED_OBJECT)), store, warehouse)


def test_load_enforces_declared_column_types(warehouse, tmp_path):
    def load(content):
        csv_format = CsvFormat(
            types={"id": "bigint", "zip": "string", "at": "timestamp"}
        )
        path = f"{write_files(tmp_path, {'file': content})}/file"
        return load_file(path, "raw/t.csv", warehouse, csv_format).error

    assert (
        load(b"id,zip,at\n9223372036854775807,007,2026-03-01 02:03:04.567891\n") is None
    )
    assert load(b"id,zip,at\n9223372036854775808,,\n").endswith("another type in id")
    assert load(b"id,zip\n1,2\n").endswith("no column at")
    assert_rows(warehouse.table("raw", "t"), [(2**63 - 1, "007", SAMPLE_TIMESTAMP)])


@pytest.mark.parametrize("piece_bytes", [4, SPLIT_BYTES])
def test_loads_headerless_semicolon_delimited_latin_1_file(
    warehouse, tmp_path, piece_bytes
):
    content = '1;"a,b;c,d"\n2;1,5\n3;gekühlt\n'.encode("latin-1")
    path = f"{write_files(tmp_path, {'file': content})}/file"
    assert (
        load_file(path, "raw/t.csv", warehouse, CsvFormat(True), piece_bytes).error
        is None
    )
    assert warehouse.table("raw", "t").columns == ["column_1", "column_2"]
    assert_rows(
        warehouse.table("raw", "t"), [(1, "a,b;c,d"), (2, "1,5"), (3, "gekühlt")]
    )


def test_load_csv_detected_dialect(spark, data_dir, warehouse):
    expected = []
    for key, version in brute_force.get_live_versions(
        read_table_rows(data_dir, "bucket_objects")
    ).items():
        has_target_table = key[1].endswith(".csv") and key[1].rpartition("/")[
            2
        ].replace(".csv", "")
        parsed = has_target_table and brute_force.read_any_dialect(
            version["file_bytes"]
        )
        for index, name in enumerate(
            parsed.header if parsed and not parsed.fault else ()
        ):
            data_type, values = brute_force.infer_and_cast_column(parsed.column(index))
            max_value = max(
                (value for value in values if value is not None), default=None
            )
            numeric_max = (
                float(max_value) if data_type in ("bigint", "double") else None
            )
            stats = (
                len(values),
                values.count(None),
                numeric_max,
                max_value if data_type == "string" else None,
            )
            expected.append((*key, index + 1, name, data_type, *stats))
    assert_rows(load_csv_detected_dialect(spark, data_dir), expected)


def test_encode_pattern_shares_mapping_and_reports_skipped_files(spark, tmp_path):
    valid_parquet = to_parquet_bytes(
        {"id": pa.array([1], pa.int32()), "kind": ["b"], "extra": [0]}
    )
    matched_files = {
        "_1/r.parquet": valid_parquet,
        "2/r.parquet": to_parquet_bytes({"kind": ["a", None], "id": [2, 3]}),
        "3/r.parquet": b"cut",
        "4/r.parquet": to_parquet_bytes({"id": [4], "kind": [0]}),
    }
    unmatched_files = dict.fromkeys(
        ["r.parquet", "5/R.parquet", "6/7/r.parquet", "8/r.parquet/a"], valid_parquet
    )
    pattern = f"{write_files(tmp_path / 'in [1]', matched_files | unmatched_files)}/*/r.parquet"
    options = {
        "columns": ["kind"],
        "template": pa.schema({"id": pa.int64(), "kind": pa.string()}),
    }
    result = encode_pattern(spark, pattern, f"{tmp_path}/out", "zstd", **options)
    assert_rows(
        result.skipped.select(F.right("location", F.lit(11))),
        zip(list(matched_files)[2:]),
    )

    with pytest.raises(CardinalityLimitError, match="kind"):
        encode_pattern(spark, pattern, f"{tmp_path}/out", limit=1, **options)
    with pytest.raises(InputValidationError, match="differ in schema"):
        encode_pattern(spark, pattern, f"{tmp_path}/out", columns=["kind"])
    assert_rows(spark.read.parquet(result.path), [(1, 1), (0, 2), (None, 3)])


@pytest.mark.parametrize("names", [["clock"], list(NON_SPARK_TYPE_COLUMNS)])
def test_encoding_preserves_non_spark_types(spark, tmp_path, names):
    passthrough_columns = {name: NON_SPARK_TYPE_COLUMNS[name][0] for name in names}
    root = write_files(
        tmp_path, {"r.parquet": to_parquet_bytes(passthrough_columns | {"kind": ["x"]})}
    )
    assert main(["encode", f"{root}/r.parquet", f"{root}/out", "--detect"], spark) == 0
    assert pq.read_table(f"{root}/out/encoded.parquet") == pa.table(
        {"kind": [0]} | passthrough_columns
    )
    assert main(["encode-files", f"{root}/*.none", f"{root}/out"], spark) == 1
