"""CSV parsing tests. All CSV content is synthetic, and much of it is deliberately malformed."""

import csv
import io
import itertools
import random

import pytest
from pyspark.sql import functions as F

from quayside.functions.csv_text import unescape
from quayside.operators import csv_files
from quayside.operators.csv_dialect import DELIMITERS, detect_dialects, standardize_csv
from quayside.operators.csv_lines import make_unique_column_names
from quayside.plans.loading import load_file, load_objects
from quayside.queries.csv_files import detect_csv_dialect
from quayside.sources.buckets import BucketStore
from quayside.sources.tables import create_local_dataframe
from tests.support import brute_force
from tests.support.compare import assert_rows, get_physical_plan, read_table_rows
from tests.support.files import create_requests_df, write_files
from tests.support.odd_tables import CSV_FILES

SHORT_TEXTS = [
    bytes(text)
    for length in range(8)
    for text in itertools.product(b'a,"\r\n', repeat=length)
]


def create_files_df(spark, contents):
    return create_local_dataframe(
        spark, enumerate(contents), "id int, file_bytes binary"
    )


def to_csv_bytes(rows, delimiter=",", encoding="utf-8"):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    return buffer.getvalue().encode(encoding)


def test_parser_matches_reference_state_machine_on_all_short_inputs(spark):
    parsed_df = csv_files.validate_files(create_files_df(spark, SHORT_TEXTS)).select(
        "id",
        "fault",
        F.coalesce("header", F.array()),
        csv_files.split_rows(F.col("records")),
    )
    expected = [(i, *brute_force.read_csv(text)) for i, text in enumerate(SHORT_TEXTS)]
    assert_rows(parsed_df, expected)


def test_split_escaped_rows_matches_split_rows_on_well_formed_input(spark):
    rows = csv_files.split_escaped_rows(F.col("records"))
    unescaped = F.transform(rows, lambda fields: F.transform(fields, unescape))
    files_df = csv_files.filter_well_formed(create_files_df(spark, SHORT_TEXTS))
    assert_rows(
        files_df.select(unescaped == csv_files.split_rows(F.col("records"))).distinct(),
        [(True,)],
    )


def test_infers_common_type_for_all_value_pairs(spark):
    numbers = [
        "0",
        "-0",
        "007",
        "9" * 18,
        "-" + "9" * 18,
        "9" * 19,
        "1.50",
        "-1.5",
        "9" * 400,
    ]
    non_numeric = [
        "+1",
        "1.",
        ".5",
        "1e3",
        " 1",
        "1 ",
        "-",
        "--1",
        "1234-",
        "\u0661",
        "NaN",
        "1\n",
    ]
    booleans = ["true", "FALSE", "tRuE", "t", "yes", "fal\u017fe", "truee", "NULL", ""]
    dates = [
        "2024-02-29",
        "2026-02-29",
        "0001-01-01",
        "0000-01-01",
        "2026-1-02",
        "1582-10-10",
    ]
    times = [
        " 00:00:00",
        " 23:59:59",
        " 24:00:00",
        " 00:00:60",
        "T00:00:00",
        " 00:00:00.5",
        " ",
    ]
    values = [
        *numbers,
        *non_numeric,
        *booleans,
        *dates,
        *(dates[0] + time for time in times),
    ]
    pairs = list(itertools.product(values, repeat=2))
    files_df = create_files_df(
        spark, (to_csv_bytes(zip(("header", *pair))) for pair in pairs)
    )
    profiles = csv_files.profile_columns(
        F.col("header"), csv_files.split_escaped_rows(F.col("records"))
    )
    actual_df = csv_files.filter_well_formed(files_df).select(
        "id", profiles[0]["data_type"]
    )
    assert_rows(
        actual_df,
        enumerate(brute_force.infer_and_cast_column(pair)[0] for pair in pairs),
    )


def test_long_fields_and_records_do_not_overflow_stack(spark):
    rows = [["a", "b"], ['"\n,' * 200_000, "x" * 500_000]]
    wide_rows = [['"'] * 50_000] * 2
    parsed_df = csv_files.filter_well_formed(
        create_files_df(spark, [to_csv_bytes(rows), to_csv_bytes(wide_rows)])
    )
    assert_rows(
        parsed_df.select(csv_files.split_rows(F.col("records"))),
        [(rows[1:],), (wide_rows[1:],)],
    )


def test_filtered_plan_splits_each_file_once(spark, given_dir):
    files_df = spark.read.parquet(f"{given_dir}/bucket_objects.parquet")
    plan = get_physical_plan(
        csv_files.filter_well_formed(files_df).select("header", F.size("records"))
    )
    assert plan.count(r"(?:\r?\n|\z)") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_renames_empty_and_duplicate_column_names():
    header = ["a", "", "A", "a_3", "column_2"]
    assert make_unique_column_names(header) == [
        "a",
        "column_2",
        "A_3",
        "a_3_4",
        "column_2_5",
    ]


@pytest.mark.parametrize("name", ["plain.csv", "_hidden [1].csv"])
def test_reassembles_records_across_chunk_boundaries(warehouse, tmp_path, name):
    rng = random.Random(1)
    tokens = ["x", '"', ",", "\n", "\r\n", "\n\n", "é", "\r"]
    notes = [
        "".join(rng.choices(tokens, k=rng.choice([0, 3, 9, 900]))) for _ in range(60)
    ]
    content = b"\xef\xbb\xbf" + to_csv_bytes([("id", "two\nlines"), *enumerate(notes)])
    path = f"{write_files(tmp_path, {name: content})}/{name}"
    assert load_file(path, "raw/t.csv", warehouse, piece_bytes=700).error is None
    table_df = warehouse.table("raw", "t")
    assert table_df.dtypes == [("id", "bigint"), ("two\nlines", "string")]
    assert_rows(table_df, [(i, note or None) for i, note in enumerate(notes)])


def test_chunked_load_matches_reference_parser(spark, warehouse, tmp_path):
    contents = dict(enumerate([*CSV_FILES, b'a\nx"y\n1\n2\nx"y\n']))
    root = write_files(
        tmp_path / "in", {f"b/raw/{i}.csv": data for i, data in contents.items()}
    )
    requests_df = create_requests_df(spark, *(("b", f"raw/{i}.csv") for i in contents))
    loads = load_objects(
        requests_df, BucketStore(spark, root, piece_bytes=9), warehouse
    )
    for outcome in loads.outcomes.collect():
        expected = brute_force.read_csv(contents.pop(int(outcome.table_name)))
        if expected.fault:
            assert expected.fault in outcome.error
        else:
            table_df = warehouse.table("raw", outcome.table_name)
            assert table_df.columns == make_unique_column_names(expected.header)
            assert_rows(table_df, brute_force.cast_rows(expected))
    assert not contents


def test_detects_and_standardizes_all_dialects(spark):
    header = ["key", "day", "remark"]
    records = [["007", "2026-03-01", "gekühlt, a;b|c"], ["8", "", 'two\n"lines"']]
    boms = {"UTF-8": "", "ISO-8859-1": "", "UTF-16LE": "\ufeff", "UTF-16BE": "\ufeff"}
    dialects = list(itertools.product(boms, DELIMITERS, [True, False]))
    contents = [
        boms[encoding].encode(encoding)
        + to_csv_bytes([header] * has_header + records, delimiter, encoding)
        for encoding, delimiter, has_header in dialects
    ]
    actual = (
        standardize_csv(detect_dialects(create_files_df(spark, contents)))
        .orderBy("id")
        .collect()
    )
    assert [(row.encoding, row.delimiter, row.has_header) for row in actual] == dialects
    for row in actual:
        column_names = (
            header if row.has_header else ["column_1", "column_2", "column_3"]
        )
        assert brute_force.read_csv(row.file_bytes) == (None, column_names, records)


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"price;weight\n1,5;2,25\n3,0;4\n", (";", True, 2)),
        (b"name\nx;y\nz\nw\n", (",", True, 1)),
        (b"a,b\n", (",", True, 2)),
        (b"1,2\n", (",", False, 2)),
        (b"a,b\nx,y\na,b\n", (",", True, 2)),
        (b"open,x\nopen,y\nshut,z\n", (",", False, 2)),
        (b"", (None, None, None)),
    ],
)
def test_ambiguous_dialects(spark, content, expected):
    actual_df = detect_dialects(create_files_df(spark, [content]))
    assert_rows(actual_df.select("delimiter", "has_header", "column_count"), [expected])


def test_detects_utf8_in_file_truncated_mid_character(spark):
    contents = ["a\ngekühlt\nseñ".encode()[:-1], "a\ncafé".encode("latin-1")]
    actual_df = detect_dialects(create_files_df(spark, contents))
    assert_rows(
        actual_df.select("encoding", F.col("rows")[1][0]),
        [("UTF-8", "gekühlt"), ("ISO-8859-1", "café")],
    )


def test_detects_whether_header_is_present(spark, given_dir):
    versions = read_table_rows(given_dir, "bucket_objects")
    files = [brute_force.read_csv(version["file_bytes"]) for version in versions]
    files_with_header = [
        f for f in files if not f.fault and f.rows and f.header[0].endswith("_key")
    ]
    contents = [
        to_csv_bytes([f.header] * has_header + f.rows)
        for f in files_with_header
        for has_header in (0, 1)
    ]
    actual_df = detect_dialects(create_files_df(spark, contents)).select(
        "id", "has_header"
    )
    assert len(files_with_header) > 100
    assert_rows(actual_df, [(i, bool(i % 2)) for i in range(len(contents))])


def test_dialect_detection_preserves_valid_files_and_recovers_nonstandard_files(
    spark, data_dir
):
    live_versions = brute_force.get_live_versions(
        read_table_rows(data_dir, "bucket_objects")
    )
    rows = detect_csv_dialect(spark, data_dir).collect()
    assert len(rows) == sum(name.endswith(".csv") for _, name in live_versions)
    recovered_count = 0
    for row in rows:
        file = brute_force.read_csv(
            live_versions[row.bucket_name, row.object_name]["file_bytes"]
        )
        assert (row.encoding == "UTF-8") == (file.fault != "encoding")
        if not file.fault and len(file.header) > 1:
            assert (row.delimiter, row.column_count, row.consistency) == (
                ",",
                len(file.header),
                1,
            )
            assert row.row_count == len(file.rows) + (not row.has_header)
        if file.fault == "quoting" and row.delimiter == ",":
            assert (row.fault, row.row_count) == ("quoting", None)
        recovered_count += bool(file.fault) and not row.fault
    assert recovered_count
