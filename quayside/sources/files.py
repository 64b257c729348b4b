"""Byte-level file access on executors.

Spark's built-in file sources skip empty and hidden files and load a whole file into one value, so
listing and chunked copying use Arrow's file systems instead. Paths follow Spark's format: an
optional scheme and authority, then the path without percent-encoding.
"""

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 8 * 1024**2
_BATCH_BYTES = 32 * 1024**2
_LOCATION_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?(?=/|$))?(.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Entry(NamedTuple):
    """A directory entry. Subdirectory names end in ``/``; unavailable metadata is ``None``."""

    name: str
    size_bytes: int | None = None
    modified_micros: int | None = None


class FileAccess:
    """Lists, reads and writes files on mounted disks, HDFS and object stores.

    To ingest over another protocol, pass a subclass that overrides ``entries``,
    ``describe`` and ``chunks``. Instances are serialized to executors and should connect lazily.
    """

    def __init__(self) -> None:
        self._connections: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups("")
        if scheme in ("", "file"):
            return fs.LocalFileSystem(), path
        if (scheme, authority) not in self._connections:
            root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            self._connections[scheme, authority] = fs.FileSystem.from_uri(root)
        file_system, base = self._connections[scheme, authority]
        return file_system, base.rstrip("/") + path

    def entries(self, directory: str) -> Iterator[Entry]:
        """Yield a directory's immediate children with any metadata the listing already provides.

        Mounted directories are scanned lazily and yield names only, regardless of their size.
        """
        file_system, path = self.resolve(directory)
        if self.is_mounted(directory):
            with os.scandir(path) as dir_entries:
                for entry in dir_entries:
                    yield Entry(f"{entry.name}/" if entry.is_dir() else entry.name)
        else:
            yield from map(_to_entry, file_system.get_file_info(fs.FileSelector(path)))

    def describe(self, location: str) -> Entry | None:
        file_system, path = self.resolve(location)
        info = file_system.get_file_info(path)
        return None if info.type == fs.FileType.NotFound else _to_entry(info)

    def chunks(self, location: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks, without decompressing ``.gz`` files."""
        file_system, path = self.resolve(location)
        with file_system.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk

    def open(self, location: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, path = self.resolve(location)
        return file_system.open_input_file(path)

    @contextmanager
    def creating(self, location: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a hidden temporary file, then rename it into place.

        If another attempt of the same task has already created the target, that file is kept.
        """
        file_system, path = self._writable(location)
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        if self.describe(location):
            file_system.delete_file(temp_path)
        else:
            file_system.move(temp_path, path)

    def copy_range(self, source: str, target: str, start: int, length: int) -> None:
        """Copy a byte range to the same offset in ``target``, which must be on a mounted disk."""
        file_system, path = self.resolve(source)
        descriptor = os.open(self._writable(target)[1], os.O_WRONLY | os.O_CREAT, 0o666)
        with open(descriptor, "wb") as target_file, file_system.open_input_file(
            path
        ) as source_file:
            target_file.seek(start)
            for offset in range(0, length, CHUNK_BYTES):
                chunk_size = min(CHUNK_BYTES, length - offset)
                if (
                    target_file.write(source_file.read_at(chunk_size, start + offset))
                    != chunk_size
                ):
                    raise OSError(f"{source} was cut short while it was copied")

    def is_mounted(self, location: str) -> bool:
        """Return whether ``location`` is on a locally mounted file system.

        Unlike HDFS and object stores, these allow multiple tasks to write to the same file.
        """
        return isinstance(self.resolve(location)[0], fs.LocalFileSystem)

    def write(self, location: str, chunks: Iterable[bytes]) -> tuple[int, str]:
        """Write a file and return its size and MD5."""
        file_system, path = self._writable(location)
        with file_system.open_output_stream(path, compression=None) as stream:
            return compute_size_and_md5(chunks, stream.write)

    def copy(self, source: str, target: str) -> None:
        """Copy a file within one file system, using a server-side copy where supported."""
        file_system, path = self._writable(target)
        file_system.copy_file(self.resolve(source)[1], path)

    def move(self, source: str, target: str) -> None:
        """Rename within one file system. Most file systems overwrite an existing target file."""
        file_system, path = self._writable(target)
        file_system.move(self.resolve(source)[1], path)

    def _writable(self, location: str) -> tuple[fs.FileSystem, str]:
        file_system, path = self.resolve(location)
        file_system.create_dir(path.rpartition("/")[0])
        return file_system, path


def compute_size_and_md5(
    chunks: Iterable[bytes], on_chunk: Callable[[bytes], object] | None = None
) -> tuple[int, str]:
    """Return the total size and MD5 of ``chunks``, passing each chunk to ``on_chunk`` if given."""
    size = 0
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
        if on_chunk:
            on_chunk(chunk)
    return size, digest.hexdigest()


def for_each_file(
    files: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    result_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and append the ``result_ddl`` columns it returns.

    Runs on the executors. Input columns in ``drop`` are omitted from the output. Output batches
    are split by byte size, so results can include file content.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    passthrough_fields = [field for field in files.schema if field.name not in drop]
    passthrough_cols = [field.name for field in passthrough_fields]
    output_cols = passthrough_cols + result_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, buffered_bytes, buffer = 0, 0, []
            inputs = zip(*(batch[name].to_pylist() for name in input_cols))
            for end, values in enumerate(inputs, start=1):
                buffer.append(func(*values))
                buffered_bytes += sum(
                    len(value) for value in buffer[-1] if isinstance(value, bytes)
                )
                if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                    arrays = [batch[name][start:end] for name in passthrough_cols]
                    arrays += map(pa.array, zip(*buffer), result_types)
                    yield pa.RecordBatch.from_arrays(arrays, output_cols)
                    start, buffered_bytes, buffer = end, 0, []

    return files.mapInArrow(
        process_partition,
        StructType(passthrough_fields + result_schema.fields).toNullable(),
    )


def execute_side_effects(df: DataFrame) -> None:
    """Force evaluation of ``df`` for its file system side effects, discarding the rows."""
    df.write.format("noop").mode("append").save()


def _to_entry(info: fs.FileInfo) -> Entry:
    modified_micros = None if info.mtime_ns is None else info.mtime_ns // 1000
    if info.type == fs.FileType.Directory:
        return Entry(f"{info.base_name}/", None, modified_micros)
    return Entry(info.base_name, info.size, modified_micros)
