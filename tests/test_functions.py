import base64
import itertools
import random
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.functions.checksums import crc32c_base64
from quayside.functions.json_text import read_base64_text, parse_json_object
from quayside.functions.precedence import sortable
from quayside.operators.notifications import FEED_SCHEMA
from quayside.operators.routing import (
    ENCODE,
    ENCODED_OBJECT,
    IGNORE,
    LOAD_PARQUET,
    Rule,
    with_routes,
)
from quayside.plans.feed_reports import dry_run_routes
from quayside.sources.tables import create_local_dataframe
from tests.support import brute_force
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.odd_tables import envelope


def evaluate(spark, column_fn, data_type, values):
    df = create_local_dataframe(spark, enumerate(values), f"id int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("id", column_fn(F.col("value"))).collect())
    ]


def test_routes_and_table_names(spark):
    expected = [
        ("sftp/data.csv", "load_csv", "sftp", "data"),
        ("data.csv", "load_csv", "data", "data"),
        ("a/b/c.csv", "load_csv", "a", "c"),
        ("raw/x.csv.csv", "load_csv", "raw", "x"),
        ("x.csv.csv", "load_csv", "x.csv", "x"),
        ("raw/my.csvfile.csv", "load_csv", "raw", "myfile"),
        ("raw/x.c.csvsv.csv", "load_csv", "raw", "x.csv"),
        ("raw/.csv", "load_csv", "raw", ""),
        ("raw/result.parquet", "encode", None, None),
        (ENCODED_OBJECT, "load_parquet", "test_transformation", "encoded"),
        ("raw/other.parquet", "ignore", None, None),
        ("raw/A.CSV", "ignore", None, None),
        ("raw/a.csv ", "ignore", None, None),
    ]
    objects_df = create_local_dataframe(
        spark, (row[:1] for row in expected), "object_name string"
    )
    assert_rows(with_routes(objects_df), expected)


def test_routing_rules_and_catalog_are_configurable(spark):
    rules = (
        Rule(IGNORE, "in/skip.parquet"),
        Rule(LOAD_PARQUET, ".parquet", True),
        Rule(ENCODE, "e"),
    )
    bodies = [
        envelope({"bucketId": "b", "objectId": name, "eventType": "OBJECT_FINALIZE"})
        for name in ("in/skip.parquet", "in/t.parquet", "e", "a.csv")
    ]
    feed_df = create_local_dataframe(
        spark, ((0, None, body) for body in bodies), FEED_SCHEMA
    )
    assert_rows(
        dry_run_routes(feed_df, rules, "lake").select("route", "table_id"),
        [
            ("ignore", None),
            ("load_parquet", "lake.in.t"),
            ("encode", None),
            ("ignore", None),
        ],
    )
    with pytest.raises(ValueError, match="unknown route"):
        Rule("archive", "x")


def test_envelope_is_parsed_once(spark, given_dir):
    plan = get_physical_plan(
        dry_run_routes(spark.read.parquet(f"{given_dir}/notifications.parquet"))
    )
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_parse_json_object_requires_single_complete_object(spark):
    # Synthetic inputs, many of them deliberately malformed.
    expected = {
        ' {"a": "x"}\n': "x",
        '{"a": "x", "other": 1, "other": 2}': "x",
        '{"inner": "of another shape", "a": "x"}': "x",
        '{"A": "x"}': None,
        '{"a": "x"': None,
        '{"a": "x",}': None,
        '{"a": "x"}}': None,
        '{"a": "x"},{"a": "x"}': None,
        '{"a": "x"}]': None,
        '{"a": "x"}],"x":[1': None,
        '{},{}],"values":[{"a": "x"}': None,
        '{"a": "x"}],"complete":true}': None,
        '{"a": "x]", "other": [1]}': "x]",
        '{"a": "x", "inner": {"b": "y",}}': None,
        '{"a": "x", "other": NaN}': None,
        "{'a': 'x'}": None,
    }

    def extract_field(text):
        return parse_json_object(text, "struct<a: string, inner: struct<b: string>>")[
            "a"
        ]

    assert evaluate(spark, extract_field, "string", expected) == list(expected.values())


def test_read_base64_text_requires_padded_standard_base64_and_valid_utf8(spark):
    def decode_or_none(text):
        is_padded = re.fullmatch("([Qw/]{4})*([Qw/]{2}==|[Qw/]{3}=)?", text)
        try:
            return base64.b64decode(text).decode() if is_padded else None
        except UnicodeDecodeError:
            return None

    inputs = [
        "".join(chars)
        for size in range(6)
        for chars in itertools.product("Qw/=- \n", repeat=size)
    ]
    inputs += [f"QQQQ{text}" for text in inputs] + ["QQ==QQ==", "QQ    ==", "QQ==    "]
    assert evaluate(spark, read_base64_text, "string", inputs) == list(
        map(decode_or_none, inputs)
    )


def test_landing_object_name_normalizes_prefix(spark):
    expected = {
        None: "raw/a",
        "//raw/": "raw/a",
        "x//y/": "x//y/a",
        "/": "a",
        "": "a",
        " ": " /a",
    }
    actual = evaluate(
        spark,
        lambda prefix: names.landing_object_name(prefix, F.lit("a")),
        "string",
        expected,
    )
    assert actual == list(expected.values())


def test_run_name_uses_utc_regardless_of_session_timezone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 5, 999999, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=timezone.utc),
    ]
    actual = evaluate(
        spark, lambda ts: names.run_name(F.lit("p"), ts), "timestamp", timestamps
    )
    assert actual == ["p-20260308-023005", "p-19691231-235959"]


def test_sortable_strings_preserve_numeric_order(spark):
    sort_keys = evaluate(
        spark, sortable, "bigint", [-(2**63), -10, -1, 0, 9, 10, 2**63 - 1]
    )
    assert sort_keys == sorted(set(sort_keys))


def test_crc32c_matches_reference_across_input_lengths(spark):
    rng = random.Random(3)
    contents = [rng.randbytes(size) for size in (*range(200), 4095, 4096, 70_001)] + [
        bytes(64)
    ]
    null_result, check_value, *encoded_checksums = evaluate(
        spark, crc32c_base64, "binary", [None, b"123456789", *contents]
    )
    assert null_result is None
    assert base64.b64decode(check_value).hex() == "e3069283"
    checksums = [
        int.from_bytes(base64.b64decode(text), "big") for text in encoded_checksums
    ]
    assert checksums == [brute_force.crc32c(content) for content in contents]
