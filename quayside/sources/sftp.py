"""Read remote directories over SFTP. Requires ``paramiko`` on the executors.

Directory URIs have the form ``sftp://user@host:port/path``. Paths starting with ``/./`` are
relative to the user's home directory.
"""

import re
import stat
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources.files import CHUNK_BYTES, Entry, FileAccess

DEFAULT_PORT = 22

_SCHEME = "sftp://"
_URI_PATTERN = re.compile(
    rf"{_SCHEME}([^/]+)@([^/@]+?)(?::(\d+))?(?:/\./|(?=/))(.*)", re.DOTALL
)


def with_sftp_directory(settings_df: DataFrame) -> DataFrame:
    """Add a ``directory`` URI built from ``user_name``, ``host_name``, ``port_no`` and ``remote_dir``."""
    port = F.coalesce("port_no", F.lit(DEFAULT_PORT))
    path_prefix = F.when(F.col("remote_dir").startswith("/"), "").otherwise("/./")
    uri_parts = "user_name", "host_name", port, path_prefix, "remote_dir"
    return settings_df.withColumn(
        "directory", F.format_string(f"{_SCHEME}%s@%s:%d%s%s", *uri_parts)
    )


class SftpAccess(FileAccess):
    """Extends ``FileAccess`` with read-only support for ``sftp://`` locations.

    ``key_file`` is a private key that must be deployed to each executor. Hosts must be listed in
    the executor's ``known_hosts``. Each task holds one connection at a time.
    """

    def __init__(self, key_file: str | None = None):
        super().__init__()
        self.key_file = key_file
        self._account = self._ssh = self._sftp = None

    def entries(self, directory: str) -> Iterator[Entry]:
        if not directory.startswith(_SCHEME):
            yield from super().entries(directory)
            return
        with self._session(directory) as (sftp, path):
            for attributes in sftp.listdir_iter(path):
                yield _to_entry(attributes.filename, attributes)

    def describe(self, location: str) -> Entry | None:
        if not location.startswith(_SCHEME):
            return super().describe(location)
        try:
            with self._session(location) as (sftp, path):
                return _to_entry(path.rpartition("/")[2], sftp.stat(path))
        except FileNotFoundError:
            return None

    def chunks(self, location: str) -> Iterator[bytes]:
        if not location.startswith(_SCHEME):
            yield from super().chunks(location)
            return
        with self._session(location) as (sftp, path), sftp.open(path, "rb") as file:
            size = file.stat().st_size
            for offset in range(0, size, CHUNK_BYTES):
                # Unlike read(), readv() pipelines the many small requests that make up a chunk.
                yield from file.readv([(offset, min(CHUNK_BYTES, size - offset))])

    def close(self) -> None:
        if self._ssh is not None:
            self._ssh.close()
        self._account = self._ssh = self._sftp = None

    def __del__(self) -> None:
        self.close()

    @contextmanager
    def _session(self, location: str) -> Iterator[tuple]:
        """Yield the SFTP client and remote path for ``location``. Raises ``OSError`` on failure."""
        try:
            import paramiko
        except ImportError as error:
            raise OSError(
                "SFTP needs the package paramiko on every executor"
            ) from error
        if not (uri_match := _URI_PATTERN.fullmatch(location)):
            raise OSError(f"not of the form {_SCHEME}user@host:port/path: {location}")
        user, host, port, path = uri_match.groups(DEFAULT_PORT)
        try:
            if self._account != (user, host, port):
                self.close()
                self._ssh = paramiko.SSHClient()
                self._ssh.load_system_host_keys()
                self._ssh.connect(host, int(port), user, key_filename=self.key_file)
                self._sftp, self._account = self._ssh.open_sftp(), (user, host, port)
            yield self._sftp, path or "."
        except (FileNotFoundError, PermissionError):
            raise
        except (paramiko.SSHException, EOFError, OSError) as error:
            self.close()
            raise OSError(f"{host}: {error}") from error


def _to_entry(name: str, attributes) -> Entry:
    if stat.S_ISDIR(attributes.st_mode):
        return Entry(f"{name}/")
    if stat.S_ISLNK(attributes.st_mode):
        return Entry(name)
    return Entry(name, attributes.st_size, attributes.st_mtime * 1_000_000)
