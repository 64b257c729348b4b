import os
from datetime import datetime, timedelta, timezone

import pytest

from quayside.plans.bucket_history import restore_as_of
from quayside.plans.ingest import SOURCES_SCHEMA, Ingest, Run
from quayside.plans.run_reports import TRANSFER_AUDIT_SCHEMA, append_to_audit
from quayside.queries import operations, operations_sql
from quayside.sources.buckets import BucketStore
from quayside.sources.files import CHUNK_BYTES, FileAccess
from quayside.sources.large_copy import copy_large
from quayside.sources.logs import AppendLog
from quayside.sources.object_files import ObjectFiles
from quayside.sources.tables import read_table, create_local_dataframe
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.faults import (
    ReadFailureFileSystem,
    ListingDeniedFileSystem,
    FailAfterMoveFileSystem,
    NoOverwriteFileSystem,
    SingleWriterFileSystem,
)
from tests.support.files import read_files, create_sources, write_files

NO_DELAY = timedelta(0)


@pytest.fixture
def ingest(spark, store, tmp_path):
    return Ingest(spark, store, f"{tmp_path}/state")


def test_copies_only_top_level_data_files_and_preserves_source(ingest, store, tmp_path):
    included = [
        "a.csv",
        "b.parquet",
        "sp ace.csv",
        "x[1]%41.csv",
        "_u.csv",
        ".h.csv",
        "é.csv",
    ]
    excluded = [
        "C.CSV",
        "d.csv.gz",
        "notes.txt",
        "sub/n.csv",
        "k=1/b.csv",
        "dir.parquet/p.parquet",
    ]
    expected = {name: name.encode() for name in included}
    expected |= {"empty.csv": b"", "large.csv": os.urandom(CHUNK_BYTES + 1)}
    remote_files = expected | dict.fromkeys(excluded, b"left")
    audit_rows = ingest.copy_directory(
        write_files(tmp_path / "remote", remote_files), "central"
    ).collect()
    assert read_files(store.root) == {
        f"central/raw/{name}": data for name, data in expected.items()
    }
    assert read_files(tmp_path / "remote") == remote_files
    assert sorted(row.file_name for row in audit_rows) == sorted(expected)
    assert len({row.worker for row in audit_rows}) > 1


def test_runs_upsert_objects_and_append_to_audit(ingest, store, tmp_path):
    monday_run = Run(
        "pull", datetime(2026, 3, 2, 1, 2, 3, tzinfo=timezone(timedelta(hours=2)))
    )
    monday_dir = write_files(
        tmp_path / "monday", {"a.csv": b"old", "gone.csv": b"stays"}
    )
    ingest.copy_directory(monday_dir, "central", "/", monday_run)
    ingest.copy_directory(
        write_files(tmp_path / "tuesday", {"a.csv": b"new"}), "central", ""
    )
    ingest.copy_directory(monday_dir, "central", "/", monday_run)
    assert read_files(store.root) == {
        "central/a.csv": b"new",
        "central/gone.csv": b"stays",
    }
    run_ids = [row.run_id for row in ingest.audit.read().collect()]
    assert (len(run_ids), run_ids.count("pull-20260301-230203")) == (3, 2)


def test_replaces_objects_when_rename_cannot_overwrite(spark, tmp_path):
    root = write_files(tmp_path / "buckets", {"central/raw/a.csv": b"old"})
    ingest = Ingest(
        spark,
        BucketStore(spark, root, access=NoOverwriteFileSystem()),
        f"{tmp_path}/state",
    )
    ingest.copy_sources(create_sources(spark, tmp_path, {"a.csv": b"new"}))
    assert read_files(f"{root}/central") == {"raw/a.csv": b"new"}


def test_file_access_supports_unmounted_filesystem():
    access, folder = FileAccess(), "mock:///in box"
    access.write(f"{folder}/a%41.csv.gz", [b"plain ", b"bytes"])
    access.copy(f"{folder}/a%41.csv.gz", f"{folder}/copy")
    access.move(f"{folder}/copy", f"{folder}/sub/b")
    assert not access.is_mounted(folder)
    assert [entry[:2] for entry in access.entries(folder)] == [
        ("a%41.csv.gz", 11),
        ("sub/", None),
    ]
    assert b"".join(access.chunks(f"{folder}/sub/b")) == b"plain bytes"
    assert access.describe(f"{folder}/copy") is None


def test_failed_copy_leaves_no_partial_file_and_marks_launch_failed(
    spark, store, tmp_path
):
    sources_df = create_sources(
        spark, tmp_path, {"a.csv": b"low"}, {"a.csv": b"bad", "b.csv": b"b"}, {}
    )
    missing_source_df = create_local_dataframe(
        spark, [(3, f"{tmp_path}/absent", "central", None)], SOURCES_SCHEMA
    )
    ingest = Ingest(spark, store, f"{tmp_path}/state", ReadFailureFileSystem(b"bad"))
    ingest.copy_sources(sources_df.union(missing_source_df))
    assert read_files(store.root) == {
        "central/raw/a.csv": b"low",
        "central/raw/b.csv": b"b",
    }
    assert_rows(
        ingest.launches.read().drop("run_id"),
        [
            (0, "succeeded", 1, 0),
            (1, "failed", 1, 1),
            (2, "succeeded", 0, 0),
            (3, "failed", 0, 1),
        ],
    )


def test_daily_retry_copies_only_failed_files_and_preserves_precedence(
    spark, store, tmp_path
):
    low_priority = {"a.csv": b"bad a", "b.csv": b"low"}
    high_priority = {"a.csv": b"high", "b.csv": b"bad b"}
    remote_fs = ReadFailureFileSystem(b"bad", once_marker=f"{tmp_path}/broke")
    ingest = Ingest(spark, store, f"{tmp_path}/state", remote_fs)
    audit_df = ingest.run_daily(
        create_sources(spark, tmp_path, low_priority, high_priority),
        retry_delay=NO_DELAY,
    )
    assert read_files(store.root) == {
        "central/raw/a.csv": b"high",
        "central/raw/b.csv": b"bad b",
    }
    assert_rows(
        audit_df.select("source_id", "file_name", "attempt", "is_final"),
        [
            (0, "a.csv", 2, False),
            (1, "a.csv", 1, True),
            (0, "b.csv", 1, False),
            (1, "b.csv", 2, True),
        ],
    )
    assert ingest.audit.read().count() == 6
    assert {row.status for row in ingest.launches.read().collect()} == {"succeeded"}


def test_interrupted_daily_run_is_retried_once(
    spark, ingest, store, tmp_path, monkeypatch
):
    sources_df = create_sources(spark, tmp_path, {"a.csv": b"a"})
    original_put = store.put
    errors = [RuntimeError("stopped")] * 3

    def put_then_fail(*args, **kwargs):
        result = original_put(*args, **kwargs)
        if errors:
            raise errors.pop()
        return result

    monkeypatch.setattr(store, "put", put_then_fail)
    with pytest.raises(RuntimeError):
        ingest.run_daily(sources_df, retry_delay=NO_DELAY)
    assert_rows(
        ingest.run_daily(sources_df, retry_delay=NO_DELAY).select("attempt"), [(2,)]
    )
    assert read_files(store.root) == {"central/raw/a.csv": b"a"}


@pytest.mark.parametrize("keep_versions", [False, True])
def test_task_retry_after_partial_failure_is_idempotent(spark, tmp_path, keep_versions):
    files = {f"{i}.csv": str(i).encode() for i in range(40)}
    sources_df = create_sources(
        spark, tmp_path, dict.fromkeys(files, b"overwritten"), files
    )
    store = BucketStore(
        spark, f"{tmp_path}/buckets", access=FailAfterMoveFileSystem(f"{tmp_path}/died")
    )
    ingest = Ingest(spark, store, f"{tmp_path}/state", keep_versions=keep_versions)
    audit_df = ingest.copy_sources(sources_df)
    assert (tmp_path / "died").exists()
    assert read_files(store.path("central", "raw")) == files
    assert_rows(
        audit_df.groupBy("source_id", "status", "is_final").count(),
        [(0, "copied", False, 40), (1, "copied", True, 40)],
    )


def test_incremental_run_copies_only_changed_files(spark, ingest, store, tmp_path):
    sources_df = create_sources(
        spark, tmp_path, {"same.csv": b"1", "grown.csv": b"1", "newer.csv": b"1"}
    )
    for path in (tmp_path / "remote-0").iterdir():
        os.utime(path, (0, 0))
    ingest.copy_sources(sources_df)
    write_files(
        tmp_path / "remote-0", {"grown.csv": b"12", "newer.csv": b"2", "new.csv": b"3"}
    )
    audit_df = ingest.copy_sources(sources_df, changed_only=True)
    assert_rows(
        audit_df.select("file_name", "reason"),
        [("grown.csv", "size"), ("newer.csv", "time"), ("new.csv", "new")],
    )
    assert read_files(store.path("central", "raw")) == read_files(tmp_path / "remote-0")


def test_multipart_export_fully_replaces_previous_export(ingest, store, tmp_path):
    for name, parts in {
        "first": {"p0": b"0", "p1": b"1"},
        "next": {"day=1/p2": b"2"},
    }.items():
        ingest.copy_export(
            write_files(tmp_path / name, parts), "central", "raw/result.parquet"
        )
        assert read_files(store.path("central", "raw/result.parquet")) == parts


@pytest.mark.parametrize(
    "access", [FileAccess(), SingleWriterFileSystem()], ids=["mounted", "object store"]
)
@pytest.mark.parametrize("size", [0, 1000, 20_001])
def test_copies_large_file_in_chunks_when_supported(spark, tmp_path, access, size):
    content = os.urandom(size)
    source = f"{write_files(tmp_path / 'remote', {'export': content})}/export"
    assert (
        copy_large(spark, source, f"{tmp_path}/out/copy", access, piece_bytes=1000)
        == size
    )
    assert read_files(tmp_path / "out") == {"copy": content}


def test_inventory_raises_when_folder_listing_is_denied(spark, tmp_path):
    root = write_files(
        tmp_path / "buckets", {"central/raw/a": b"", "central/locked/b": b""}
    )
    with pytest.raises(Exception, match="locked"):
        BucketStore(
            spark, root, access=ListingDeniedFileSystem("locked")
        ).inventory().collect()


@pytest.mark.parametrize(
    "name", ["../../x", "/etc/x", "a/", "", "a//b", "a/./b", "n" * 256]
)
@pytest.mark.parametrize("bucket", ["b", "..", "", "/"])
def test_prevents_path_traversal_outside_bucket(bucket, name):
    files = ObjectFiles("/root-folder", FileAccess())
    path = files.path(bucket, name)
    assert os.path.normpath(path) == path
    assert path.startswith(files.path(bucket, "x").removesuffix("x"))
    assert files.find(bucket, name, version_id="../../../etc") is None


def test_point_in_time_restore_recovers_object_contents(spark, odd_dir, store):
    restore_as_of(
        read_table(spark, odd_dir, "bucket_objects"), operations.RESTORE_MOMENT, store
    )
    snapshot_sql = operations_sql.RESTORE_BUCKETS_AS_OF
    sql = f"SELECT bucket_name, object_name, size_bytes, md5 FROM ({snapshot_sql})"
    assert_matches_sql(store.inventory(), odd_dir, sql)


def test_reprocessing_transfer_logs_is_idempotent(spark, odd_dir, tmp_path):
    logs_df, launches_df = (
        read_table(spark, odd_dir, name) for name in ("transfer_logs", "job_launches")
    )
    audit_log = AppendLog(spark, str(tmp_path), TRANSFER_AUDIT_SCHEMA)
    for batch_df in (logs_df.filter("worker_name = 'w'"), logs_df, logs_df):
        audit_df = append_to_audit(batch_df, launches_df, audit_log)
    assert_matches_sql(audit_df, odd_dir, operations_sql.TRANSFER_AUDIT_TABLE)
