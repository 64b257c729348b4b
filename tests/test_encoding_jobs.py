import gzip
import json
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.errors import MissingColumnsError, CardinalityLimitError
from quayside.lab import CATEGORY_COLUMNS
from quayside.plans.encoding import encode_export, encode_folder, export_json_lines
from quayside.plans.label_upkeep import publish_mapping
from quayside.plans.pattern_encoding import encode_pattern
from quayside.queries import deliveries, exports
from quayside.sources.outputs import REPLACED_FOLDER, write_json_lines, write_parquet
from quayside.sources.tables import create_local_dataframe
from tests.support.compare import assert_rows
from tests.support.files import read_files, write_export

SAMPLE_TIMESTAMP = datetime(2026, 3, 1, 2, 3, 4, 567891, tzinfo=timezone.utc)


def test_encode_export_writes_all_columns(spark, given_dir, tmp_path):
    source_table = pq.read_table(f"{given_dir}/lab_results.parquet")
    encode_export(spark, f"{given_dir}/lab_results.parquet", f"{tmp_path}//")
    output_df = spark.read.parquet(f"{tmp_path}/encoded.parquet")
    other_columns = [
        name for name in source_table.column_names if name not in CATEGORY_COLUMNS
    ]
    assert output_df.columns == [*CATEGORY_COLUMNS, *other_columns]
    assert_rows(
        output_df.select(other_columns), source_table.select(other_columns).to_pylist()
    )


@pytest.mark.parametrize("codec", ["snappy", "gzip", "zstd", "uncompressed"])
def test_single_file_uses_requested_codec_and_microsecond_timestamps(
    spark, tmp_path, codec
):
    source_path = write_export(
        tmp_path / "in[1].parquet", {"at": [SAMPLE_TIMESTAMP] * 2, "kind": ["b", "a"]}
    )
    encode_export(
        spark,
        source_path,
        f"{tmp_path}/out",
        columns=None,
        codec=codec,
        single_file=True,
    )
    parquet_file = pq.ParquetFile(tmp_path / "out" / "encoded.parquet")
    assert parquet_file.metadata.row_group(0).column(0).compression == codec.upper()
    assert parquet_file.schema_arrow.types == [pa.int64(), pa.timestamp("us", "UTC")]
    assert parquet_file.read().to_pydict() == {
        "kind": [1, 0],
        "at": [SAMPLE_TIMESTAMP] * 2,
    }


def test_template_defines_schema_of_unencoded_columns(spark, tmp_path):
    columns = {
        "extra": [1],
        "count": pa.array([2], pa.int16()),
        "kind": ["a"],
        "note": ["n"],
    }
    source_path = write_export(tmp_path / "in.parquet", columns)
    template = write_export(
        tmp_path / "t.parquet", {"note": ["x"], "kind": [0], "count": [0]}
    )
    encoded = encode_export(
        spark, source_path, str(tmp_path), template_path=template, columns=["kind"]
    )
    assert encoded.rows.dtypes == [
        ("kind", "bigint"),
        ("note", "string"),
        ("count", "bigint"),
    ]
    assert_rows(encoded.rows, [(0, "n", 2)])

    mismatched_template = write_export(tmp_path / "wider.parquet", {"absent": [0]})
    with pytest.raises(MissingColumnsError, match="absent"):
        encode_export(
            spark,
            source_path,
            f"{tmp_path}/never",
            template_path=mismatched_template,
            columns=["kind"],
        )
    assert not (tmp_path / "never").exists()


def test_rerun_refits_mapping_and_rejected_run_leaves_output_unchanged(spark, tmp_path):
    def run(name, values, **options):
        source_path = write_export(tmp_path / name, {"kind": values, "text": values})
        return encode_export(
            spark, source_path, f"{tmp_path}/out", columns=["kind"], **options
        ).rows

    assert_rows(run("first", ["b", "c"], single_file=True), [(0, "b"), (1, "c")])
    assert_rows(run("second", ["a", "b"]), [(0, "a"), (1, "b")])
    (backup_path,) = (tmp_path / "out" / REPLACED_FOLDER).glob("*/encoded.parquet")
    assert pq.read_table(backup_path)["text"].to_pylist() == ["b", "c"]

    files_before = read_files(tmp_path / "out")
    with pytest.raises(CardinalityLimitError):
        run("third", list("abcdefghijklmnop"))
    assert read_files(tmp_path / "out") == files_before


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_parquet(spark.range(3), f"{tmp_path}/out")
    files_before = read_files(tmp_path)
    failing_df = spark.range(80).select(
        F.when(F.col("id") > 70, F.raise_error("broke")).otherwise(1)
    )
    with pytest.raises(Exception, match="broke"):
        write_parquet(failing_df, f"{tmp_path}/out")
    assert read_files(tmp_path / "out") == {
        name.removeprefix("out/"): data for name, data in files_before.items()
    }


def test_json_lines_preserve_nulls_and_microseconds(spark, tmp_path):
    columns = {
        "at": [SAMPLE_TIMESTAMP, None],
        "note": ['a "b"\né', None],
        "kind": ["x", None],
    }
    source_path = write_export(tmp_path / "in.parquet", columns)
    for _ in range(2):
        export_json_lines(
            spark, source_path, str(tmp_path), columns=["kind"], single_file=True
        )
    first, second = map(
        json.loads, (tmp_path / "encoded.json").read_bytes().splitlines()
    )
    assert datetime.fromisoformat(first.pop("at")) == SAMPLE_TIMESTAMP
    assert first == {"kind": 0, "note": columns["note"][0]}
    assert second == {"kind": None, "at": None, "note": None}


def test_json_part_compression_reduces_size_and_preserves_content(
    spark, given_dir, tmp_path
):
    def export(name, **options):
        source_path = f"{given_dir}/lab_results.parquet"
        rows = export_json_lines(
            spark, source_path, f"{tmp_path}/{name}", **options
        ).collect()
        part_paths = sorted((tmp_path / name / "encoded.json").glob("part-*"))
        return sorted(row.value.encode() for row in rows), [
            path.read_bytes() for path in part_paths
        ]

    lines, compressed_parts = export("packed")
    assert sum(map(len, compressed_parts)) < sum(map(len, lines)) / 5
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    assert sorted(decompressed.splitlines()) == lines
    uncompressed_lines, uncompressed_parts = export("plain", compress_parts=False)
    assert uncompressed_lines == lines and b"".join(uncompressed_parts) == decompressed


def test_json_lines_split_single_partition_into_multiple_files(spark, tmp_path):
    lines_df = write_json_lines(
        spark.range(120_000, numPartitions=1), f"{tmp_path}/out.json"
    )
    assert len(lines_df.inputFiles()) == 3 and lines_df.distinct().count() == 120_000


def test_publish_mapping_writes_nested_json(spark, tmp_path):
    df = create_local_dataframe(spark, [("y", ""), ("x", None)], "a string, b string")
    publish_mapping(df, f"{tmp_path}/mapping")
    document = json.loads((tmp_path / "mapping.json").read_text())
    assert document == {"a": {"x": 0, "y": 1}, "b": {"": 0}}


def test_encode_folder_encodes_each_table_separately(spark, tmp_path):
    write_export(tmp_path / "a.parquet", {"id": [5, 6], "kind": ["y", None]})
    write_export(tmp_path / "b.parquet", {"id": [7]})
    report_df = encode_folder(spark, str(tmp_path), f"{tmp_path}/out")
    assert_rows(report_df, [("a", "kind", True, 2, 1, 1, 0)])
    assert pq.read_table(tmp_path / "out/a/encoded.parquet").column_names == [
        "kind",
        "id",
    ]
    assert pq.read_table(tmp_path / "out/b/encoded.parquet").to_pylist() == [{"id": 7}]


@pytest.mark.parametrize("columns", [None, CATEGORY_COLUMNS])
def test_chunked_encoding_matches_dataframe_encoding(spark, odd_dir, tmp_path, columns):
    path = tmp_path / "export.parquet"
    pq.write_table(
        pq.read_table(f"{odd_dir}/lab_results.parquet"), path, row_group_size=100
    )
    encoded_df = encode_export(spark, str(path), str(tmp_path), columns=columns).rows
    encode_pattern(spark, str(path), f"{tmp_path}/pieces", columns=columns)
    chunked_output = pq.read_table(tmp_path / "pieces/encoded.parquet")
    assert chunked_output.column_names == encoded_df.columns
    assert_rows(encoded_df, chunked_output.to_pylist())


@pytest.mark.parametrize(
    "query",
    [
        exports.encode_result_file,
        exports.export_encoded_json_lines,
        deliveries.result_file_to_warehouse,
    ],
)
def test_export_over_cardinality_limit_returns_no_rows(
    spark, given_dir, tmp_path, warehouse, query
):
    source_table = pq.read_table(f"{given_dir}/lab_results.parquet")[:16]
    over_limit_values = pa.array(list("abcdefghijklmnop"))
    source_table = source_table.set_column(
        source_table.column_names.index("hln"), "hln", over_limit_values
    )
    pq.write_table(source_table, tmp_path / "lab_results.parquet")
    result_df = query(spark, str(tmp_path))
    assert result_df.isEmpty()
    assert result_df.dtypes[:16] == [(name, "bigint") for name in CATEGORY_COLUMNS]
    assert not warehouse.has("test_transformation", "encoded")
