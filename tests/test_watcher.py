from datetime import timedelta

from quayside.sources.tables import create_local_dataframe, stream_parquet
from quayside.streaming.watcher import (
    DROP_FOLDERS_SCHEMA,
    DropFolderWatcher,
    FolderPoller,
)
from tests.support.compare import assert_rows
from tests.support.faults import ReadFailureFileSystem, ListingDeniedFileSystem
from tests.support.files import append_stream_input, read_files, write_files
from tests.support.odd_tables import make_close_events


def test_late_events_do_not_overwrite_newer_uploads_or_trigger_release(
    spark, store, tmp_path, despite_stops
):
    released_ids = set()

    def release(uploads_df):
        released_ids.update(row.drop_id for row in uploads_df.collect())

    def resume():
        events_df = stream_parquet(spark, f"{tmp_path}/events")
        watcher = DropFolderWatcher(
            events_df, store, f"{tmp_path}/watcher", release=release
        )
        watcher.catch_up()
        return watcher

    append_stream_input(
        tmp_path / "events",
        make_close_events((5, "a", b"new"), (6, "b", None), (1, "c", b"old")),
    )
    despite_stops(resume)
    append_stream_input(
        tmp_path / "events",
        make_close_events((2, "a", b"old"), (3, "b", b"old"), (7, "c", b"")),
    )
    watcher = despite_stops(resume)

    assert read_files(store.path("central", "sftp")) == {
        "a": b"new",
        "b": b"old",
        "c": b"",
    }
    assert released_ids == {5, 1, 7}
    assert_rows(
        watcher.outcomes().select("drop_id", "status", "is_final", "source_left"),
        [
            (1, "moved", False, False),
            (2, "moved", False, False),
            (3, "moved", True, False),
            (5, "moved", True, False),
            (6, "failed", False, True),
            (7, "moved", True, False),
        ],
    )


def test_poller_emits_each_write_once_after_settle_time(spark, store, tmp_path):
    inbox = write_files(
        tmp_path / "inbox", {"a.txt": b"1", ".lock": b"", "x.gz": b"bad", "d/n": b""}
    )
    drop_folders_df = create_local_dataframe(
        spark, [("host", "central", inbox)], DROP_FOLDERS_SCHEMA
    )
    released_files = []

    def poll_and_count_uploads(settle_time):
        poller = FolderPoller(spark, f"{tmp_path}/poller", settle_time)
        poller.poll(drop_folders_df)
        watcher = DropFolderWatcher(
            poller.events.stream(),
            store,
            f"{tmp_path}/watcher",
            remote=ReadFailureFileSystem(b"bad"),
            release=lambda uploads_df: released_files.extend(
                row.file_name for row in uploads_df.collect()
            ),
        )
        watcher.catch_up()
        return watcher.uploads.read().count()

    assert poll_and_count_uploads(timedelta(hours=1)) == 0
    assert (
        poll_and_count_uploads(timedelta(0))
        == poll_and_count_uploads(timedelta(0))
        == 3
    )
    write_files(inbox, {"a.txt": b"2"})
    assert poll_and_count_uploads(timedelta(0)) == 4
    assert read_files(store.root) == {
        "central/sftp/a.txt": b"2",
        "central/sftp/.lock": b"",
    }
    assert sorted(released_files) == [".lock", "a.txt", "a.txt"]
    assert len(read_files(inbox)) == 4


def test_poller_evicts_state_only_for_removed_files(spark, tmp_path):
    inbox = write_files(tmp_path / "inbox", {"stays": b"1", "leaves": b"2"})
    drop_folders_df = create_local_dataframe(
        spark, [("host", "central", inbox)], DROP_FOLDERS_SCHEMA
    )

    def poll_file_names(filesystem=None):
        poller = FolderPoller(
            spark, f"{tmp_path}/poller", timedelta(0), filesystem, snapshot_every=1
        )
        poller.poll(drop_folders_df)
        return sorted(row.file_name for row in poller.events.read().collect())

    assert (
        poll_file_names()
        == poll_file_names(ListingDeniedFileSystem("inbox"))
        == ["leaves", "stays"]
    )
    write_files(inbox, {"new": b"3"})
    assert poll_file_names() == ["leaves", "new", "stays"]
    moved_file = (tmp_path / "inbox/leaves").rename(tmp_path / "leaves")
    assert poll_file_names() == ["leaves", "new", "stays"]
    moved_file.rename(tmp_path / "inbox/leaves")
    assert poll_file_names() == ["leaves", "leaves", "new", "stays"]
