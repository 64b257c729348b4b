from pathlib import Path
from types import SimpleNamespace

import pytest

from quayside.session import default_settings, run_jobs
from quayside.sources import folders
from quayside.sources.logs import AppendLog, UpsertTable
from quayside.sources.tables import create_local_dataframe
from quayside.workspace import (
    SHARED_FOLDER_CONFIG_KEY,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.support.compare import assert_rows
from tests.support.files import write_files


def get_input_files(df):
    return [Path(file.removeprefix("file://")) for file in df.inputFiles()]


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_files,) = run_jobs(
            spark, lambda n: get_input_files(materialize(spark.range(n))), [3]
        )
        assert all(file.exists() for file in scoped_files)
    shared_folder = spark.conf.get(
        SHARED_FOLDER_CONFIG_KEY, get_shared_folder(spark)
    ).removeprefix("file:")
    assert all(
        file.is_relative_to(shared_folder) for file in unscoped_files + scoped_files
    )
    assert all(file.exists() for file in unscoped_files) and not any(
        file.exists() for file in scoped_files
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_preserve_existing_config_and_are_unset_on_exit(
    spark, settings
):
    settings({"test.owned": "theirs"})
    defaults = {"test.owned": "ours", "test.free": "ours"}
    with default_settings(spark, defaults):
        with default_settings(spark, defaults):
            pass
        assert [spark.conf.get(key) for key in defaults] == ["theirs", "ours"]
    assert [spark.conf.get(key, None) for key in defaults] == ["theirs", None]


def test_child_names_handles_special_characters_and_empty_or_missing_folders(
    spark, tmp_path
):
    names = sorted(["a,b", "{c}", "d e%20", "é\n", "_hidden"])
    folder = write_files(tmp_path / "odd, {folder}", dict.fromkeys(names, b""))
    assert folders.child_names(spark, folder) == names
    assert folders.child_names(spark, write_files(tmp_path / "empty", {})) == []
    assert folders.child_names(spark, f"{tmp_path}/absent") == []


def test_append_log_is_idempotent_per_entry(spark, tmp_path):
    log = AppendLog(spark, f"{tmp_path}/log [1]", "id bigint")
    assert log.read().isEmpty()
    for entry, count in [("run/1", 1), ("run 2", 2), ("run/1", 9)]:
        log.append(spark.range(count), entry)
    assert sorted(log.entries()) == ["run 2", "run/1"]
    assert_rows(log.read(), [(0,), (0,), (1,)])


def test_upserts_and_deletes_across_snapshots(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    expected = {}
    for batch_id in range(8):
        updates_df = create_local_dataframe(
            spark, [(batch_id % 4, batch_id), (None, batch_id)], schema
        )
        table.upsert(
            updates_df,
            batch_id,
            removed=create_local_dataframe(spark, [((batch_id + 2) % 4,)], "key int"),
        )
        table.upsert(create_local_dataframe(spark, [(0, -1)], schema), batch_id)
        expected |= {batch_id % 4: batch_id, None: batch_id}
        expected.pop((batch_id + 2) % 4, None)
        assert_rows(table.read(), expected.items())
    assert len({file.parent for file in get_input_files(table.read())}) <= 3
