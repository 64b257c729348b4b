"""Compare file-parsing and approximate queries with plain Python reference implementations."""

import base64
import hashlib
import json
import math
from collections import Counter, defaultdict
from datetime import timedelta, timezone
from operator import itemgetter

import pyarrow as pa
import pytest

from quayside.lab import CATEGORY_COLUMNS, SPECIMEN_FIELDS
from quayside.operators.routing import ENCODED_OBJECT, RESULT_OBJECT
from quayside.queries import (
    categories,
    csv_files,
    deliveries,
    exports,
    feed,
    shared_sql,
    steps,
)
from tests.support import brute_force
from tests.support.brute_force import (
    OBJECT_KEY,
    VERSION_KEY,
    SerialLoader,
    read_csv,
    infer_and_cast_column,
)
from tests.support.compare import assert_rows, collect_rows, run_sql, read_table_rows
from tests.support.serial import (
    assert_warehouse_matches,
    read_landed_files,
    read_live_versions,
    messages,
    route_serially,
)


def parse_csv_versions(versions):
    return [
        (v, read_csv(v["file_bytes"]))
        for v in versions
        if v["object_name"].endswith(".csv")
    ]


def read_line_files(data_dir):
    lines_by_file = defaultdict(list)
    for line in sorted(
        read_table_rows(data_dir, "csv_lines"), key=itemgetter("line_no")
    ):
        lines_by_file[line["object_name"]].append(line)
    return lines_by_file


def parse_csv_lines(lines):
    texts = [line["line_text"] for line in lines]
    has_unbalanced_quotes = any(text.count('"') % 2 for text in texts)
    return read_csv(None if has_unbalanced_quotes else "\n".join(texts).encode())


def test_parse_csv_rows(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "remote_files"):
        if "/" not in row["file_path"] and row["file_path"].endswith(".csv"):
            parsed = read_csv(row["file_bytes"])
            for row_no, fields in enumerate(parsed.rows, start=1):
                record = dict(zip(parsed.header, fields + [None] * len(parsed.header)))
                expected += [(row["file_id"], row_no, *cell) for cell in record.items()]
    assert_rows(csv_files.parse_csv_rows(spark, data_dir), expected)


def test_union_csv_by_header(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "remote_files"):
        parsed = read_csv(row["file_bytes"])
        header = [name.encode().lower().decode() for name in parsed.header]
        if (
            row["file_path"] == "patients.csv"
            and not parsed.fault
            and "patient_key" in header
        ):
            for row_no, fields in enumerate(parsed.rows, start=1):
                values = map(dict(zip(header, fields)).get, csv_files.PATIENT_COLUMNS)
                expected.append((row["file_id"], row["source_id"], row_no, *values))
    assert_rows(csv_files.union_csv_by_header(spark, data_dir), expected)


def test_detect_csv_schemas(spark, data_dir):
    expected = [
        (
            *OBJECT_KEY(version),
            i + 1,
            name,
            infer_and_cast_column(parsed.column(i))[0],
            parsed.column(i).count(""),
        )
        for version, parsed in parse_csv_versions(read_live_versions(data_dir).values())
        if not parsed.fault
        for i, name in enumerate(parsed.header)
    ]
    assert_rows(csv_files.detect_csv_schemas(spark, data_dir), expected)


def test_csv_load_errors(spark, data_dir):
    expected = []
    for version, parsed in parse_csv_versions(
        read_table_rows(data_dir, "bucket_objects")
    ):
        malformed_row_nos = [
            i
            for i, row in enumerate(parsed.rows, start=1)
            if len(row) != len(parsed.header)
        ]
        if parsed.fault:
            details = (
                (len(malformed_row_nos), malformed_row_nos[0])
                if parsed.fault == "width"
                else (None, None)
            )
            expected.append((*VERSION_KEY(version), parsed.fault, *details))
    assert_rows(csv_files.csv_load_errors(spark, data_dir), expected)


def test_csv_header_changes(spark, data_dir):
    expected, previous_headers = [], {}
    for version, parsed in parse_csv_versions(
        sorted(read_table_rows(data_dir, "bucket_objects"), key=VERSION_KEY)
    ):
        if parsed.fault:
            continue
        generation, old_header = previous_headers.get(
            OBJECT_KEY(version), (None, parsed.header)
        )
        if old_header != parsed.header:
            added = sorted({*parsed.header} - {*old_header})
            removed = sorted({*old_header} - {*parsed.header})
            change_type = "names" if added or removed else "layout"
            expected.append(
                (
                    *VERSION_KEY(version),
                    generation,
                    ",".join(added),
                    ",".join(removed),
                    change_type,
                )
            )
        previous_headers[OBJECT_KEY(version)] = version["generation"], parsed.header
    assert_rows(csv_files.csv_header_changes(spark, data_dir), expected)


def test_csv_type_changes(spark, data_dir):
    expected, previous_types = [], {}
    for version, parsed in parse_csv_versions(
        sorted(read_table_rows(data_dir, "bucket_objects"), key=VERSION_KEY)
    ):
        header = [] if parsed.fault else parsed.header
        types = {
            name: infer_and_cast_column(parsed.column(index))[0]
            for index, name in enumerate(header)
        }
        for name, data_type in types.items():
            previous = previous_types.get(
                (OBJECT_KEY(version), name), (None, data_type)
            )
            if previous[1] != data_type:
                expected.append((*VERSION_KEY(version), name, data_type, *previous))
            previous_types[OBJECT_KEY(version), name] = version["generation"], data_type
    assert expected
    assert_rows(csv_files.csv_type_changes(spark, data_dir), expected)


def test_csv_lost_leading_zeros(spark, data_dir):
    expected = []
    for version, parsed in parse_csv_versions(read_live_versions(data_dir).values()):
        for index, name in enumerate([] if parsed.fault else parsed.header):
            data_type, texts = infer_and_cast_column(parsed.column(index))[
                0
            ], parsed.column(index)
            integer_parts = [text.removeprefix("-").partition(".")[0] for text in texts]
            zero_padded = [
                text for text, digits in zip(texts, integer_parts) if "0" < digits < "1"
            ]
            if zero_padded and data_type in ("bigint", "double"):
                expected.append(
                    (
                        *OBJECT_KEY(version),
                        index + 1,
                        name,
                        data_type,
                        len(zero_padded),
                        min(zero_padded),
                    )
                )
    assert expected
    assert_rows(csv_files.csv_lost_leading_zeros(spark, data_dir), expected)


def test_load_large_csv_tables(spark, data_dir, warehouse):
    expected, loader = [], SerialLoader()
    for name, lines in sorted(read_line_files(data_dir).items()):
        parsed = parse_csv_lines(lines)
        if parsed.fault:
            continue
        loader.tables[brute_force.get_target_table(name)] = brute_force.LoadResult(
            {}, 0, 0, parsed
        )
        for index, column in enumerate(parsed.header):
            data_type, values = infer_and_cast_column(parsed.column(index))
            non_null_values = [value for value in values if value is not None]
            total = (
                float(sum(non_null_values))
                if data_type in ("bigint", "double")
                else None
            )
            counts = (
                len(values),
                len(values) - len(non_null_values),
                len(set(non_null_values)),
            )
            expected.append((name, index + 1, column, data_type, *counts, total))
    assert_rows(csv_files.load_large_csv_tables(spark, data_dir), expected)
    assert_warehouse_matches(warehouse, loader)


def test_scan_csv_inferred(spark, data_dir):
    parsed = parse_csv_lines(read_line_files(data_dir)["raw/order_history.csv"])
    assert_rows(steps.scan_csv_inferred(spark, data_dir), brute_force.cast_rows(parsed))


def test_load_csv_with_quarantine(spark, data_dir, warehouse):
    def parse_record(text):
        (fields,), has_valid_quoting = brute_force.split_csv(text)
        if not has_valid_quoting or len(fields) != len(SPECIMEN_FIELDS):
            return "bad_width" if has_valid_quoting else "bad_quoting", *[None] * 6
        try:
            return "loaded", *map(
                brute_force.read_value, fields, SPECIMEN_FIELDS.values()
            )
        except ValueError:
            return "bad_value", *[None] * 6

    lines = read_line_files(data_dir)["raw/specimen_history.csv"]
    texts = dict(
        [(line["line_no"], line["line_text"]) for line in lines if line["line_text"]][
            1:
        ]
    )
    expected = [(line_no, *parse_record(text)) for line_no, text in texts.items()]
    assert_rows(csv_files.load_csv_with_quarantine(spark, data_dir), expected)
    assert_rows(
        warehouse.table("raw", "specimen_history"),
        [row[2:] for row in expected if row[1] == "loaded"],
    )
    assert_rows(
        warehouse.table("raw", "specimen_history_quarantine"),
        [
            (line_no, texts[line_no], status)
            for line_no, status, *_ in expected
            if status != "loaded"
        ],
    )


def test_route_and_load_stream(spark, data_dir, warehouse):
    loader, statuses = route_serially(data_dir)
    expected = [(message["delivery_id"], *outcome) for message, outcome in statuses]
    assert_rows(deliveries.route_and_load_stream(spark, data_dir), expected)
    assert_warehouse_matches(warehouse, loader)


def test_dispatch_events(spark, data_dir):
    groups = defaultdict(list)
    for message, (status, *_, row_count) in route_serially(data_dir)[1]:
        groups[message["bucket_name"], status].append(row_count)
    expected = [
        (*key, len(counts), None if None in counts else sum(counts))
        for key, counts in groups.items()
    ]
    assert_rows(steps.dispatch_events(spark, data_dir), expected)


def test_reload_tables_on_overwrite(spark, data_dir):
    loader, _ = route_serially(data_dir, only_csv=True)
    expected = [
        (
            *table,
            i + 1,
            name,
            *VERSION_KEY(load.origin),
            load.row_count,
            load.csv.column(i).count(""),
        )
        for table, load in loader.tables.items()
        for i, name in enumerate(load.csv.header)
    ]
    assert_rows(deliveries.reload_tables_on_overwrite(spark, data_dir), expected)


def test_reload_on_overwrite(spark, data_dir):
    loader, _ = route_serially(data_dir, only_csv=True)
    expected = []
    for table, counts in loader.outcomes.items():
        load = loader.tables.get(table)
        table_state = (
            (*VERSION_KEY(load.origin), load.row_count) if load else [None] * 4
        )
        expected.append((*table, counts["loaded"], counts["failed"], *table_state))
    assert_rows(steps.reload_on_overwrite(spark, data_dir), expected)


def test_rebuild_tables_from_buckets(spark, data_dir, warehouse):
    loader = SerialLoader()
    for version in sorted(
        read_live_versions(data_dir).values(),
        key=lambda v: (v["created_at"], *OBJECT_KEY(v)),
    ):
        loader.arrive(version["object_name"], version)
    expected = [
        (
            *table,
            *VERSION_KEY(load.origin),
            load.row_count,
            load.column_count,
            loader.outcomes[table].total(),
        )
        for table, load in loader.tables.items()
    ]
    assert_rows(deliveries.rebuild_tables_from_buckets(spark, data_dir), expected)
    assert_warehouse_matches(warehouse, loader)


@pytest.mark.parametrize(
    ("query", "suffix"),
    [(steps.load_csv_table, ".csv"), (steps.load_parquet_table, ENCODED_OBJECT)],
)
def test_loads_each_live_object(spark, data_dir, query, suffix):
    expected = []
    for (bucket, name), version in read_live_versions(data_dir).items():
        loader = SerialLoader()
        _, *table, row_count = loader.arrive(name, version)
        if name.endswith(suffix) and None not in table:
            load = loader.tables.get(tuple(table))
            expected.append(
                (
                    bucket,
                    name,
                    *table,
                    bool(load),
                    row_count,
                    load and load.column_count,
                )
            )
    assert_rows(query(spark, data_dir), expected)


def test_remote_csv_to_warehouse(spark, data_dir, warehouse):
    loader = SerialLoader()
    for file in read_landed_files(data_dir):
        if file["file_path"].endswith(".csv"):
            loader.arrive(file["object_name"], file)
    expected = []
    for table, counts in loader.outcomes.items():
        load = loader.tables.get(table)
        table_state = (
            (load.origin["file_id"], load.row_count, load.column_count)
            if load
            else [None] * 3
        )
        expected.append((*table, counts["loaded"], counts["failed"], *table_state))
    assert_rows(deliveries.remote_csv_to_warehouse(spark, data_dir), expected)
    assert_warehouse_matches(warehouse, loader)


def test_drop_folder_to_warehouse(spark, data_dir, warehouse):
    loader = SerialLoader()
    for event in sorted(
        read_table_rows(data_dir, "drop_events"), key=itemgetter("event_at", "drop_id")
    ):
        if event["event_kind"] == "CLOSE_WRITE" and event["file_bytes"] is not None:
            loader.arrive(f"sftp/{event['file_name']}", event)
    expected = []
    for table, load in loader.tables.items():
        for i, name in enumerate(load.csv.header):
            counts = (
                load.row_count,
                load.csv.column(i).count(""),
                loader.outcomes[table]["loaded"],
            )
            expected.append((table[1], i + 1, name, load.origin["drop_id"], *counts))
    assert_rows(deliveries.drop_folder_to_warehouse(spark, data_dir), expected)
    assert_warehouse_matches(warehouse, loader)


def test_end_to_end(spark, data_dir):
    loader, groups = SerialLoader(), defaultdict(list)
    for file in read_landed_files(data_dir):
        status, *_, row_count = loader.arrive(file["object_name"], file)
        groups[(*OBJECT_KEY(file), status)].append(row_count)
        table = (
            brute_force.read_parquet(file["file_bytes"])
            if status == "launched"
            else None
        )
        if table and all(
            len(table[name].drop_null().unique()) <= 15 for name in CATEGORY_COLUMNS
        ):
            groups[file["bucket_name"], ENCODED_OBJECT, "loaded"] = [table.num_rows]
    expected = [
        (*key, len(counts), None if None in counts else sum(counts))
        for key, counts in groups.items()
    ]
    assert any(name == ENCODED_OBJECT for _, name, *_ in expected)
    assert_rows(deliveries.end_to_end(spark, data_dir), expected)


def test_encode_result_objects(spark, data_dir):
    expected = []
    for (bucket, name), version in read_live_versions(data_dir).items():
        table = (
            brute_force.read_parquet(version["file_bytes"])
            if name == RESULT_OBJECT
            else None
        )
        for column, values in (table or pa.table({})).to_pydict().items():
            counts = Counter(value for value in values if isinstance(value, str))
            if len(counts) <= 15:
                for code, value in enumerate(sorted(counts)):
                    expected.append(
                        (
                            bucket,
                            version["generation"],
                            column,
                            value,
                            code,
                            counts[value],
                        )
                    )
    assert_rows(exports.encode_result_objects(spark, data_dir), expected)


def test_verify_object_checksums(spark, data_dir):
    content_by_version = {
        VERSION_KEY(row): row["file_bytes"]
        for row in read_table_rows(data_dir, "bucket_objects")
    }

    def parse_bigint(text):
        return int(text) if text and text.isdigit() and int(text) < 2**63 else None

    expected = []
    for message in messages(data_dir):
        if message["event_type"] != "OBJECT_FINALIZE" or message["payload"] is None:
            continue
        get_field = json.loads(message["payload"]).get
        content = content_by_version.get(
            (
                get_field("bucket"),
                get_field("name"),
                parse_bigint(get_field("generation")),
            )
        )
        if content is None:
            expected.append((message["delivery_id"], None, None, None, "not_found"))
            continue
        digests = hashlib.md5(content).digest(), brute_force.crc32c(content).to_bytes(
            4, "big"
        )
        actual_values = len(content), *(
            base64.b64encode(digest).decode() for digest in digests
        )
        reported_values = (
            parse_bigint(get_field("size")),
            get_field("md5Hash"),
            get_field("crc32c"),
        )
        checks = [
            None if reported is None else reported == actual
            for reported, actual in zip(reported_values, actual_values)
        ]
        status = (
            "mismatch"
            if False in checks
            else "verified" if all(checks) else "incomplete"
        )
        expected.append((message["delivery_id"], *checks, status))
    assert_rows(feed.verify_object_checksums(spark, data_dir), expected)


def test_collect_mappings(spark, data_dir):
    expected = defaultdict(dict)
    for entry in run_sql(data_dir, f"FROM {shared_sql.NEXT_MAPPING}").to_pylist():
        expected[entry["column_name"]][entry["category"]] = entry["code"]
    ((mapping_json,),) = steps.collect_mappings(spark, data_dir).collect()
    assert json.loads(mapping_json) == expected


def test_spread_files_assigns_each_file_to_exactly_one_task(spark, data_dir):
    rows = steps.spread_files(spark, data_dir).collect()
    expected_file_ids = run_sql(data_dir, f"FROM {shared_sql.COPIES}")[
        "file_id"
    ].to_pylist()
    assert sorted(row.file_id for row in rows) == sorted(expected_file_ids)
    assert max(Counter(row.task_no for row in rows).values()) < len(rows) / 3


def test_approx_string_cardinality(spark, data_dir):
    lab_results = read_table_rows(data_dir, "lab_results")
    estimates = categories.approx_string_cardinality(spark, data_dir).collect()
    assert sorted(row[0] for row in estimates) == sorted(
        shared_sql.STRING_COLUMNS["lab_results"]
    )
    for name, non_null_count, approx_distinct, is_encodable in estimates:
        values = [row[name] for row in lab_results if row[name] is not None]
        exact_distinct = len(set(values))
        assert (non_null_count, is_encodable) == (
            len(values),
            1 <= exact_distinct <= 15,
        )
        assert abs(approx_distinct - exact_distinct) <= 0.05 * exact_distinct


def test_approx_delivery_lag(spark, data_dir):
    groups = defaultdict(list)
    for message in messages(data_dir):
        if message["is_valid"] and (event_time := message["event_time"]):
            lag_ms = (message["received_at"] - event_time) // timedelta(milliseconds=1)
            groups[
                event_time.astimezone(timezone.utc).date(), message["event_type"]
            ].append(lag_ms)
    rows = collect_rows(feed.approx_delivery_lag(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for day, event_type, count, *quantiles, max_lag in rows:
        lags = sorted(groups[day, event_type])
        assert (count, max_lag) == (len(lags), lags[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            assert (
                estimate
                in lags[min_rank - 1 : math.ceil((probability + 0.005) * count)]
            )


def test_approx_frequent_overwrites(spark, data_dir):
    counts = Counter(
        map(OBJECT_KEY, run_sql(data_dir, f"FROM {shared_sql.ARRIVALS}").to_pylist())
    )
    total = counts.total()
    rows = collect_rows(feed.approx_frequent_overwrites(spark, data_dir))
    assert {key for key, count in counts.items() if count >= 0.003 * total} <= {
        r[:2] for r in rows
    }
    for bucket, name, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[bucket, name] >= 0.002 * total
        assert abs(estimate - counts[bucket, name]) <= 0.001 * total
