"""Generators for small input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted files and messages. Names, timestamps
and numbers are sampled from small pools, so ties, collisions and boundary values are common.
"""

import base64
import hashlib
import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.lab import CATEGORY_COLUMNS
from quayside.operators.routing import ENCODED_OBJECT, RESULT_OBJECT
from tests.support.brute_force import crc32c

START_TIME = datetime(2026, 3, 9, 22, tzinfo=timezone.utc)

CATEGORIES = [
    "",
    " a",
    "a ",
    "10",
    "9",
    "B",
    "a",
    "NULL",
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001f9ea",
]

CSV_FILES = [
    b"",
    b"\xef\xbb\xbf",
    b"\n\r\n",
    b"a,b",
    b'\xef\xbb\xbf"a",b\r\n1,2\r\n\r\n007,\r\n',
    b"\xef\xbb\xbf\xef\xbb\xbfa,b\n1,2\n",
    b"b,a\n1.5,true\n-2,FALSE\n",
    b'a,a,A,,b\n1,2,3,4,""\n',
    b'a,b\n"x\r\ny","say ""hi"", ok"\n"\n\n",2026-02-30\n',
    b'a\n""\n \n',
    b"a,b\n1,2\r",
    b'a,b\n1,"2"\r',
    b"a,b\n1\r2,3\r\r\n",
    b'a,b\n1,"open\n2,3\n',
    b'a,b\n1,x"y\n2,"z"w"\n',
    b"a,b\n1\n1,2\n1,2,3\n1\n",
    b"a,b\n1,gek\xfchlt\n",
    b"a,b\n1,\xed\xa0\x80\n",
    b"a;b\n1;2\n",
    b"a.b,`c`,d e\n2026-02-28,2026-03-08 02:30:00,1234567890123456789\n",
    b"a,b,c,d\n+1,1e3, 1,2026-01-01 24:00:00\n",
    b'a,b\n"1\n",\xd9\xa1\n',
    b"a,\xf0\x9f\xa7\xaa,\xef\xbc\xa1\nx\x00y,\xe2\x80\xa8,\xc2\x85\n",
    b'SEX,Patient_Key,sex,remark\nF,007,M,"a,b"\nF,007,M,\n',
    b"patient_key,site_code\n1,x\n",
    b"patient_\xe2\x84\xaaey,sex\n1,F\n",
]

FILE_NAMES = [
    "patients.csv",
    "Patients.csv",
    "a-b.csv",
    "a_b.csv",
    ".csv",
    "_x.csv",
    ".hidden.csv",
    "x.c.csvsv.csv",
    "r[1] {a,b}*%41#?:.csv",
    "\U0001f9ea\u00e9.csv",
    "new\nline.csv",
    "n" * 251 + ".csv",
    "A.CSV",
    "a.csv ",
    "a.csv.gz",
    "result.parquet",
    "Result.parquet",
]

OBJECT_NAMES = [
    *(f"raw/{name}" for name in FILE_NAMES),
    *["raw/patients.csv", RESULT_OBJECT, ENCODED_OBJECT] * 6,
    "patients.csv",
    "/a.csv",
    "Raw/old/patients.csv",
    "raw",
    "raw/",
    "raw//x",
    "../../escape.csv",
    "raw/patients.csv/part",
    "long/" + "\u00e9" * 300,
]

BUCKETS = ["central", "central", "central-2", "Site 1", ".dot/slash"]


def to_parquet_bytes(columns, **options):
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, **options)
    return sink.getvalue().to_pybytes()


def envelope(attributes, payload=None, **message):
    """Build the JSON body of a notification."""
    if payload is not None:
        message["data"] = base64.b64encode(json.dumps(payload).encode()).decode()
    return json.dumps(
        {"message": {"attributes": attributes, **message}, "subscription": "s"}
    )


def make_close_events(*events):
    """Build a table of CLOSE_WRITE events from (offset in seconds, file name, content) tuples.

    The offset is also used as the event ID.
    """
    offsets, file_names, contents = zip(*events)
    columns = {
        "drop_id": offsets,
        "host_name": ["host"] * len(events),
        "bucket_name": ["central"] * len(events),
        "event_at": [START_TIME + timedelta(seconds=offset) for offset in offsets],
        "event_kind": ["CLOSE_WRITE"] * len(events),
        "file_name": file_names,
        "file_bytes": pa.array(contents, pa.binary()),
    }
    return pa.table(columns)


def write_all_tables(template_dir, output_dir, seed=7):
    """Write all tables to ``output_dir``, using the schemas of the tables in ``template_dir``."""
    builder = _EdgeCaseTableBuilder(random.Random(seed))
    for path in sorted(template_dir.glob("*.parquet")):
        table = pq.read_table(path)
        if build_rows := getattr(builder, path.stem, None):
            rows = build_rows(table)
            builder.random.shuffle(rows)
            table = pa.Table.from_pylist(rows, table.schema)
        table_dir = output_dir / path.name
        table_dir.mkdir()
        midpoint = len(table) // 2
        pq.write_table(table[:midpoint], table_dir / "part-0.parquet")
        pq.write_table(table[midpoint:], table_dir / "part-1.parquet")


class _EdgeCaseTableBuilder:
    """Generates edge-case rows. Each table method receives the template table of the same name."""

    def __init__(self, rng):
        self.random = rng
        self.pick = rng.choice
        self.versions = []

    def time(self):
        jitter = timedelta(microseconds=self.pick([0, 0, 0, 1, -1, 1500]))
        return START_TIME + timedelta(minutes=10 * self.random.randrange(40)) + jitter

    def rarely(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.12 else default

    def content(self, file_name):
        if not file_name.endswith(".parquet"):
            return self.pick(CSV_FILES)
        columns = {
            name: self.random.choices([*CATEGORIES, None], k=20)
            for name in CATEGORY_COLUMNS
        }
        columns["hln"] = self.rarely(
            pa.nulls(20, pa.string()), list(map(str, range(20)))
        )
        columns["coded"] = pa.array(["b", "a"] * 10).dictionary_encode()
        columns["sixteen"] = [str(i % 16) for i in range(20)]
        columns["nested"] = [["x"]] * 20
        data = to_parquet_bytes(columns)
        return self.rarely(data, data[:-9], b"", data[:4] + bytes(200) + data[204:])

    def lab_results(self, template):
        rows = template.to_pylist()[:150]
        for i, row in enumerate(rows):
            row["status_flag"] = self.pick([*CATEGORIES, None])
            row["result_type"] = str(i % 15)
            row["unit"] = "rare" if i == 149 else str(i % 15)
            row["status_common_key"] = None
            row["note"] = self.pick([None, "", 'a "q"\r\n\\n\u2028\x00', str(i)])
            row["resulted_at"] = self.rarely(self.time(), None)
            row["patient_key"] = self.pick([1, 2, None])
            row["numeric_value"] = self.rarely(1.5, float("nan"), float("inf"))
        return rows + rows[:10]

    def lab_results_next(self, template):
        rows = self.lab_results(template)
        for row in rows:
            row["status_flag"] = self.pick(
                [*CATEGORIES[3:], "A", " b ", "\u00c9", None]
            )
            row["result_type"] = self.rarely(row["result_type"], "15", "16")
            row["status_common_key"] = self.pick(["x", None])
        return rows

    def csv_lines(self, _):
        valid_line = '1,-2,2026-03-08 02:30:00,3.5,TRUE,"a ""q"", b"'
        files = {
            "raw/order_history.csv": [
                '\ufeff"whole",real,flag,day,at,text,empty,big,Text',
                '007,1,true,2026-02-28,2026-03-08 02:30:00,a,"",999999999999999999,1',
                "7,1.0,TRUE,2026-02-28,,A,,999999999999999999,2026-02-30",
                *['-0,-0.0,False,,2026-03-08 02:30:00," ",,999999999999999999,'] * 10,
                "",
                "0,0,,2024-02-29,,,,,",
            ],
            "raw/specimen_history.csv": [
                "",
                "specimen_key,order_key",
                valid_line,
                valid_line,
                '"","",,,,""',
                "1,2,2026-02-30 00:00:00,3,true,x",
                "1234567890123456789,2,,3,true,x",
                "1,2,,3.,true,x",
                "1, 2,,3,true,x",
                '1,2,,3,true,"open',
                '1,2,x"y',
                "1,2,,3,true,x,",
                " ",
            ],
            "raw/old/order_history.csv": ["a", "1"],
            "only/header.csv": ["\ufeff", "a,b"],
            "only/blanks.csv": ["", ""],
            "bad/header.csv": ['a,"b', "1,2"],
            "bad/width.csv": ["a,b", "1,2", "3"],
        }
        return [
            {"object_name": name, "line_no": 7 * i - 9, "line_text": text}
            for name, lines in files.items()
            for i, text in enumerate(lines)
        ]

    def ingest_sources(self, _):
        prefixes = [
            None,
            "raw",
            "//raw/",
            "/",
            "",
            "raw/daily/",
            "a//b",
            "../up",
            "raw",
            "raw",
        ]
        return [
            {
                "source_id": i - 2,
                "remote_name": "r",
                "host_name": "h",
                "user_name": "u",
                "port_no": self.pick([None, 2222]),
                "remote_dir": self.pick(["out/", "/srv/a b", ""]),
                "bucket_name": self.pick(BUCKETS),
                "landing_prefix": prefix,
            }
            for i, prefix in enumerate(prefixes)
        ]

    def remote_files(self, _):
        nested_paths = [
            "sub/a.csv",
            "sub/deep/b.csv",
            "day=3/c.csv",
            "bulk.parquet/p.parquet",
        ]
        paths = [
            (source_id, path)
            for source_id in (*range(-2, 7), 99)
            for path in [
                "patients.csv",
                *self.random.sample(FILE_NAMES[1:] + nested_paths, 12),
            ]
        ]
        files = [
            {
                "source_id": source_id,
                "file_path": path,
                "modified_at": self.rarely(self.time(), None),
                "file_bytes": self.rarely(self.content(path), None),
            }
            for source_id, path in paths
        ]
        files += [
            {"source_id": 100 + i, "file_path": "patients.csv", "file_bytes": content}
            for i, content in enumerate(CSV_FILES)
        ]
        return [{"file_id": file_id, **file} for file_id, file in enumerate(files)]

    def job_launches(self, _):
        return [
            {
                "launch_id": launch_id,
                "job_kind": self.pick(
                    ["ingest", "ingest", "ingest", "encode", "Ingest"]
                ),
                "name_prefix": self.pick(["pull", ""]),
                "launched_at": self.time()
                + timedelta(days=self.pick([0, 0, 0, -9, -4, -3, 5])),
                "source_id": self.rarely(self.random.randrange(-2, 8), None, 99),
                "attempt": 1,
                "schema_location": self.rarely("s", None),
                "target_location": self.rarely("t", None, ""),
                "result_location": self.pick(["gs://b/out//", "/", "", "out", None]),
                "codec": self.pick([None, "gzip"]),
            }
            for launch_id in range(90)
        ]

    def transfer_logs(self, _):
        names = [*FILE_NAMES[:5], "", "a.csv\r", "old/patients.csv"]
        rows = [
            {
                "launch_id": launch_id,
                "worker_name": worker,
                "uploaded_at": self.time(),
                "log_text": self.rarely(
                    "\n".join(self.random.choices(names, k=4)), None, "", "\n"
                ),
            }
            for launch_id in range(0, 100, 2)
            for worker in self.random.sample(["w", "W", "w "], self.pick([1, 2, 3]))
        ]
        return rows + rows[:15]

    def bucket_objects(self, _):
        for generation in self.random.sample(range(1, 500), 320):
            name = self.pick(OBJECT_NAMES)
            self.versions.append(
                {
                    "generation": generation,
                    "bucket_name": self.pick(BUCKETS),
                    "object_name": name,
                    "created_at": self.time(),
                    "deleted_at": self.rarely(None, self.time()),
                    "storage_class": "STANDARD",
                    "file_bytes": self.rarely(self.content(name), b""),
                }
            )
        return list(self.versions)

    def notifications(self, _):
        bodies = [self.body(self.pick(self.versions)) for _ in range(700)]
        return [
            {"delivery_id": i - 300, "received_at": self.time(), "body": body}
            for i, body in enumerate(bodies + bodies[:60])
        ]

    def body(self, version):
        def drop_random_fields(fields):
            return {
                name: value
                for name, value in fields.items()
                if self.random.random() > 0.03
            }

        def fuzz_number(value):
            return self.rarely(
                str(value), f"00{value}", f" {value}", f"{value}\n", "1e3", "9" * 20, ""
            )

        def fuzz_timestamp():
            timestamp = self.time().isoformat().replace("+00:00", "Z")
            edge_cases = [
                "2026-02-30T00:00:00Z",
                timestamp[:-1],
                f"{timestamp[:19]}.1234567Z",
                f"{timestamp[:19]}.5Z",
            ]
            return self.rarely(
                timestamp, *edge_cases, timestamp.lower(), "2026-03-09T24:00:00Z"
            )

        def fuzz_checksum(digest):
            return self.rarely(base64.b64encode(digest).decode(), "AAAAAA==")

        bucket, name, content = (
            version[key] for key in ("bucket_name", "object_name", "file_bytes")
        )
        generations = sorted(
            other["generation"]
            for other in self.versions
            if (other["bucket_name"], other["object_name"]) == (bucket, name)
        )
        overwritten_generation = generations[
            max(0, generations.index(version["generation"]) - self.pick([1, 1, 2]))
        ]
        other_event_types = [
            "OBJECT_ARCHIVE",
            "OBJECT_DELETE",
            "OBJECT_METADATA_UPDATE",
            "object_finalize",
        ]
        attributes = {
            "bucketId": bucket,
            "objectId": name,
            "eventType": self.pick(["OBJECT_FINALIZE"] * 12 + other_event_types),
            "eventTime": fuzz_timestamp(),
            "objectGeneration": fuzz_number(self.rarely(version["generation"], 900)),
            "overwroteGeneration": fuzz_number(overwritten_generation),
        }
        payload = {
            "bucket": bucket,
            "name": name,
            "generation": fuzz_number(version["generation"]),
            "size": fuzz_number(self.rarely(len(content), 5)),
            "updated": fuzz_timestamp(),
            "md5Hash": fuzz_checksum(hashlib.md5(content).digest()),
            "crc32c": fuzz_checksum(crc32c(content).to_bytes(4, "big")),
        }
        message = {
            "messageId": str(self.random.randrange(600)),
            "publishTime": fuzz_timestamp(),
        }
        body_json = envelope(
            drop_random_fields(attributes),
            drop_random_fields(payload),
            **drop_random_fields(message),
        )
        return self.rarely(
            body_json,
            None,
            "",
            "null",
            body_json[:-1],
            body_json + " x",
            body_json + body_json,
            f" {body_json}\n",
            f"[{body_json}]",
            body_json.replace('"', "'"),
            body_json.replace("bucketId", "BucketId"),
            body_json.replace('"objectId":', '"objectId" x:'),
            '{"message": "text", "subscription": "s"}',
            envelope(["no", {"bucketId": "map"}], payload, **message),
            envelope(attributes, [payload]),
            envelope(attributes, {}),
            *(
                envelope(attributes, data=data)
                for data in ("e30", "e3 0=", "*", "", "eyJhIjoi/yJ9")
            ),
        )

    def drop_events(self, _):
        bucket_by_host = {"main": "central", "Main": "central", "side": "Site 1"}
        host_files = [
            (self.pick(list(bucket_by_host)), self.pick(FILE_NAMES)) for _ in range(260)
        ]
        return [
            {
                "drop_id": i - 100,
                "host_name": host,
                "bucket_name": bucket_by_host[host],
                "event_at": START_TIME + timedelta(seconds=self.random.randrange(4)),
                "event_kind": self.rarely(
                    "CLOSE_WRITE", "MODIFY", "close_write", "MOVED_TO"
                ),
                "file_name": name,
                "file_bytes": self.rarely(self.content(name), None),
            }
            for i, (host, name) in enumerate(host_files)
        ]

    def watcher_log(self, _):
        paths = ["/in/a", "/in/a ", "/in/memo to lab", "x to", ""]
        line_templates = [
            "Uploading {} to gs://b/sftp",
            "Uploading {} to ",
            "Uploading {}",
            "Uploaded. Deleting {}",
            "Upload failed for {}",
            "Upload failed for {}",
            " Upload failed for {}",
            "Uploading to {}",
            "",
        ]
        rows = [
            {
                "host_name": host,
                "line_no": line_no,
                "line_text": self.pick(line_templates).format(self.pick(paths)),
            }
            for host, count in {"main": 300, "Main": 40, "side": 12}.items()
            for line_no in self.random.sample(range(-50, 900), count)
        ]
        return rows + rows[::9]
