"""Test the SFTP connector with a fake paramiko client backed by a local directory.

Hosts, users and key names are placeholders; no real connection is opened.
"""

import io
import os
import sys
from types import SimpleNamespace

import pytest

from quayside.sources.files import CHUNK_BYTES, Entry
from quayside.sources.sftp import SftpAccess, with_sftp_directory
from quayside.sources.tables import create_local_dataframe
from tests.support.compare import assert_rows
from tests.support.files import write_files


class FakeSftpError(Exception):
    pass


class FakeSftpFile(io.FileIO):
    def stat(self):
        return os.fstat(self.fileno())

    def readv(self, ranges):
        return (os.pread(self.fileno(), size, offset) for offset, size in ranges)


def attributes(path):
    stats = os.stat(path)
    name = os.path.basename(path)
    return SimpleNamespace(
        filename=name, st_mode=stats.st_mode, st_size=stats.st_size, st_mtime=7
    )


@pytest.fixture
def calls(monkeypatch, tmp_path):
    """Mock paramiko and record connect and close calls. `tmp_path` is the remote home directory."""
    recorded_calls = []

    def connect(host, port, user, key_filename):
        recorded_calls.append((host, port, user, key_filename))
        if host == "down.invalid":
            raise FakeSftpError("refused")

    sftp = SimpleNamespace(
        listdir_iter=lambda path: (
            attributes(f"{path}/{name}") for name in os.listdir(path)
        ),
        stat=attributes,
        open=FakeSftpFile,
    )
    client = SimpleNamespace(
        load_system_host_keys=lambda: None,
        connect=connect,
        open_sftp=lambda: sftp,
        close=lambda: recorded_calls.append("close"),
    )
    fake_paramiko = SimpleNamespace(
        SSHClient=lambda: client, SSHException=FakeSftpError
    )
    monkeypatch.setitem(sys.modules, "paramiko", fake_paramiko)
    monkeypatch.chdir(tmp_path)
    return recorded_calls


def test_builds_sftp_directory_uri_from_connection_settings(spark):
    rows = [("u", "a.invalid", None, "out/"), ("u", "a.invalid", 2222, "/srv/lab out")]
    schema = "user_name string, host_name string, port_no int, remote_dir string"
    assert_rows(
        with_sftp_directory(create_local_dataframe(spark, rows, schema)).select(
            "directory"
        ),
        [("sftp://u@a.invalid:22/./out/",), ("sftp://u@a.invalid:2222/srv/lab out",)],
    )


def test_reuses_connection_for_listing_and_reading(calls, tmp_path):
    content = os.urandom(CHUNK_BYTES + 1)
    write_files(tmp_path / "out", {"a b.csv": content, "sub/n.csv": b""})
    access = SftpAccess("key")
    home_uri = "sftp://u@a.invalid/./"
    entries = sorted(access.entries(f"{home_uri}out/"))
    assert entries == [Entry("a b.csv", len(content), 7_000_000), Entry("sub/")]
    assert access.describe(f"sftp://u@a.invalid{tmp_path}/out/a b.csv") == entries[0]
    assert access.describe(f"{home_uri}absent") is None
    assert list(access.chunks(f"{home_uri}out/a b.csv")) == [content[:-1], content[-1:]]
    assert b"".join(access.chunks(f"{tmp_path}/out/a b.csv")) == content
    assert calls == [("a.invalid", 22, "u", "key")]


def test_connection_failure_does_not_affect_other_hosts(calls):
    access = SftpAccess()
    with pytest.raises(OSError, match="down.invalid: refused"):
        list(access.entries("sftp://u@down.invalid:2222/./"))
    assert list(access.entries("sftp://u@a.invalid/./")) == []
    assert calls == [
        ("down.invalid", 2222, "u", None),
        "close",
        ("a.invalid", 22, "u", None),
    ]
