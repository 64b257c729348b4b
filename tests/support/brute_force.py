"""Naive, sequential reference implementations of the jobs, used as test oracles."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.operators.routing import ENCODED_OBJECT, RESULT_OBJECT

OBJECT_KEY = itemgetter("bucket_name", "object_name")
VERSION_KEY = itemgetter("bucket_name", "object_name", "generation")


class ParsedCsv(NamedTuple):
    fault: str | None
    header: list[str]
    rows: list[list[str]]

    def column(self, index):
        return [row[index] for row in self.rows]


def crc32c(content):
    remainder = 0xFFFFFFFF
    for byte in content:
        remainder ^= byte
        for _ in range(8):
            remainder = (remainder >> 1) ^ (0x82F63B78 * (remainder & 1))
    return remainder ^ 0xFFFFFFFF


def split_csv(text, delimiter=","):
    """Parse CSV text leniently and return its records and whether the quoting is valid."""
    records, fields, field = [], [], ""
    state, quoting_valid = "start", True
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), None]:
        if state == "quoted" and token is not None:
            state, field = ("closed", field) if token == '"' else (state, field + token)
        elif token == '"' and state in ("start", "closed"):
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif token == delimiter:
            state = "start"
            fields = [*fields, field]
            field = ""
        elif token in ("\n", "\r\n", None):
            quoting_valid &= state != "quoted"
            if fields or state != "start":
                records.append([*fields, field])
            state, fields, field = "start", [], ""
        else:
            quoting_valid &= state != "closed" and token != '"'
            state, field = "plain", field + token
    return records, quoting_valid


def read_csv(content, encoding="utf-8-sig", delimiter=","):
    if content is None:
        return ParsedCsv("unreadable", [], [])
    try:
        records, quoting_valid = split_csv(content.decode(encoding), delimiter)
    except UnicodeDecodeError:
        return ParsedCsv("encoding", [], [])
    if not records:
        return ParsedCsv("no_header", [], [])
    header, *rows = records
    width_mismatch = any(len(row) != len(header) for row in rows)
    return ParsedCsv(
        "quoting" if not quoting_valid else "width" if width_mismatch else None,
        header,
        rows,
    )


def read_any_dialect(content):
    encoding = "latin-1" if read_csv(content).fault == "encoding" else "utf-8-sig"
    outside_quotes = "q".join(content.decode(encoding).split('"')[::2])
    first_line = next(filter(None, re.split(r"\r?\n", outside_quotes)), "")
    parsed = read_csv(content, encoding, max(",;\t|", key=first_line.count))
    if any(infer_and_cast_column([field])[0] != "string" for field in parsed.header):
        return ParsedCsv(
            parsed.fault, [None] * len(parsed.header), [parsed.header, *parsed.rows]
        )
    return parsed


def read_parquet(content):
    try:
        return pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
    except (pa.ArrowException, OSError):
        return None


def _parse_utc_timestamp(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


_TYPE_PARSERS = {
    "bigint": ("-?[0-9]{1,18}", int),
    "double": (r"-?[0-9]+(\.[0-9]+)?", float),
    "boolean": ("(?ai)true|false", lambda text: text.lower() == "true"),
    "date": (
        r"(?a)\d{4}-\d\d-\d\d",
        lambda text: _parse_utc_timestamp(f"{text} 00:00:00").date(),
    ),
    "timestamp": (r"(?a)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", _parse_utc_timestamp),
    "string": ("(?s).*", str),
}


def read_value(text, data_type):
    """Parse a field as ``data_type``, raising ``ValueError`` if it is invalid for that type."""
    pattern, convert = _TYPE_PARSERS[data_type]
    if text and not re.fullmatch(pattern, text):
        raise ValueError(text)
    return convert(text) if text else None


def infer_and_cast_column(raw_values):
    """Return a column's inferred type and its values cast to that type."""
    for data_type in _TYPE_PARSERS if any(raw_values) else ["string"]:
        try:
            return data_type, [read_value(text, data_type) for text in raw_values]
        except ValueError:
            continue


def cast_rows(parsed):
    return list(
        zip(
            *(
                infer_and_cast_column(parsed.column(index))[1]
                for index in range(len(parsed.header))
            )
        )
    )


def get_live_versions(versions):
    latest = {}
    for version in sorted(versions, key=lambda version: version["generation"]):
        latest[version["bucket_name"], version["object_name"]] = version
    return {
        key: version for key, version in latest.items() if version["deleted_at"] is None
    }


def get_target_table(object_name):
    """Return an object's target dataset and table, or ``None`` if it is not loaded."""
    if not object_name.endswith(".csv") and object_name != ENCODED_OBJECT:
        return None
    extension = object_name[object_name.rindex(".") :]
    dataset = object_name.removesuffix(extension).split("/")[0]
    return dataset, object_name.split("/")[-1].replace(extension, "")


def get_landed_files(sources, files):
    """Yield readable files eligible for ingestion, with bucket and object name, in landing order."""
    sources_by_id = {source["source_id"]: source for source in sources}
    for file in sorted(files, key=lambda file: (file["source_id"], file["file_path"])):
        source, path = sources_by_id.get(file["source_id"]), file["file_path"]
        is_eligible = "/" not in path and path.endswith((".csv", ".parquet"))
        if source and is_eligible and file["file_bytes"] is not None:
            prefix = (
                "raw" if source["landing_prefix"] is None else source["landing_prefix"]
            )
            object_name = f"{prefix.strip('/')}/{path}".removeprefix("/")
            yield {
                **file,
                "bucket_name": source["bucket_name"],
                "object_name": object_name,
            }


class LoadResult(NamedTuple):
    origin: dict
    row_count: int
    column_count: int
    csv: ParsedCsv | None


class SerialLoader:
    """Processes objects sequentially, overwriting the target table on each successful load."""

    def __init__(self):
        self.tables = {}
        self.outcomes = defaultdict(Counter)

    def arrive(self, object_name, source_row):
        """Return the status, dataset, table and row count. ``source_row`` holds ``file_bytes``."""
        table = get_target_table(object_name)
        if table is None:
            return (
                "launched" if object_name == RESULT_OBJECT else "ignored",
                None,
                None,
                None,
            )
        result = (
            self._load(object_name, source_row) if source_row and all(table) else None
        )
        status = "loaded" if result else "failed"
        self.outcomes[table][status] += 1
        if result:
            self.tables[table] = result
        return status, *table, result.row_count if result else None

    @staticmethod
    def _load(object_name, source_row):
        if object_name.endswith(".csv"):
            parsed = read_csv(source_row["file_bytes"])
            return (
                None
                if parsed.fault
                else LoadResult(
                    source_row, len(parsed.rows), len(parsed.header), parsed
                )
            )
        table = read_parquet(source_row["file_bytes"])
        return (
            None
            if table is None
            else LoadResult(source_row, table.num_rows, table.num_columns, None)
        )
