"""File system layout for bucket objects, and the per-file operations that tasks run on them.

An object is stored at ``<root>/<bucket>/<object name>``. Names that are not valid paths, such as
those with ``..``, a trailing slash or an overlong segment, are hex-encoded under the bucket's
``.escaped/`` directory to prevent path traversal. New versions are written to ``<root>/.versions``.
"""

import errno
import re
import uuid
from collections.abc import Iterable
from contextlib import suppress
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.names import PARQUET_EXTENSION
from quayside.sources.files import Entry, FileAccess

_VERSIONS_FOLDER = ".versions"
_ESCAPED_PREFIX = ".escaped/"
_ESCAPED_SUFFIX = ".object"
_MAX_SEGMENT_BYTES = 255
_VERSION_ID_PATTERN = re.compile(r"[0-9a-f]{32}")


class ObjectFiles:
    """Manages the files backing the buckets under ``root``."""

    def __init__(self, root: str, access: FileAccess):
        self.root = root
        self.access = access

    def path(self, bucket: str, name: str) -> str:
        if _is_legal_path(name):
            return f"{self.root}/{_bucket_folder(bucket)}/{name}"
        return self._escaped_path(bucket, name)

    def find(
        self, bucket: str, name: str, version_id: str | None = None
    ) -> tuple[str, Entry] | None:
        """Return the location and entry of a retained version, falling back to the current object."""
        # The ID comes from a message, so validate it before using it in a path.
        if version_id and _VERSION_ID_PATTERN.fullmatch(version_id):
            location = self.version_path(version_id)
            if entry := self.access.describe(location):
                return location, entry
        candidate_paths = {self.path(bucket, name), self._escaped_path(bucket, name)}
        matches = [
            (path, entry)
            for path in candidate_paths
            if (entry := self._describe_object(path))
        ]
        return max(matches, key=lambda item: item[1].modified_micros or 0, default=None)

    def version_path(self, version_id: str) -> str:
        return f"{self.root}/{_VERSIONS_FOLDER}/{version_id[:2]}/{version_id}"

    def version_path_of(self, version_id: Column) -> Column:
        versions_dir = F.lit(f"{self.root}/{_VERSIONS_FOLDER}")
        return F.concat_ws("/", versions_dir, F.left(version_id, F.lit(2)), version_id)

    def write_version(self, chunks: Iterable[bytes]) -> tuple[str, int, str]:
        """Write a new version outside any bucket and return its ID, size and MD5."""
        version_id = uuid.uuid4().hex
        try:
            return version_id, *self.access.write(self.version_path(version_id), chunks)
        except BaseException:
            self.discard(version_id)
            raise

    def discard(self, version_id: str) -> None:
        """Delete an unpromoted version that ``write_version`` created in this run."""
        file_system, path = self.access.resolve(self.version_path(version_id))
        with suppress(FileNotFoundError):
            file_system.delete_file(path)

    def promote(
        self, version_id: str, bucket: str, name: str, keep_version: bool
    ) -> None:
        """Publish a fully written file or part-file directory as the object's content. Idempotent."""
        source = self.version_path(version_id)
        if keep_version:
            original = source
            source = self.version_path(uuid.uuid4().hex)
            self.access.copy(original, source)
        target = self.path(bucket, name)
        parquet_entry = name.endswith(PARQUET_EXTENSION) and self.access.describe(
            source
        )
        if (
            parquet_entry
            and parquet_entry.name.endswith("/")
            and self.access.describe(target)
        ):
            # A directory rename cannot overwrite its target, so archive the old content as a version.
            self.access.move(target, self.version_path(uuid.uuid4().hex))
        try:
            self.access.move(source, target)
        except OSError as error:
            if self.access.describe(source) is None and self.find(bucket, name):
                # A previous task attempt already completed the move.
                return
            target_entry = self.access.describe(target)
            if target_entry and not target_entry.name.endswith("/"):
                # An HDFS rename cannot overwrite a file, so archive the old content as a version.
                self.access.move(target, self.version_path(uuid.uuid4().hex))
            elif isinstance(
                error, (IsADirectoryError, NotADirectoryError, FileExistsError)
            ):
                # Objects ``a`` and ``a/b`` can coexist, but a file and a directory cannot share a name.
                target = self._escaped_path(bucket, name)
            else:
                raise
            self.access.move(source, target)

    def _describe_object(self, location: str) -> Entry | None:
        """Return the entry for a file or a multi-part Parquet directory, otherwise None."""
        try:
            entry = self.access.describe(location)
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            return None
        is_plain_dir = (
            entry
            and entry.name.endswith("/")
            and not location.endswith(PARQUET_EXTENSION)
        )
        return None if is_plain_dir else entry

    def _escaped_path(self, bucket: str, name: str) -> str:
        hex_name = name.encode().hex()
        hex_path = "/".join(
            hex_name[start : start + 200] for start in range(0, len(hex_name), 200)
        )
        return f"{self.root}/{_bucket_folder(bucket)}/{_ESCAPED_PREFIX}{hex_path}{_ESCAPED_SUFFIX}"


def parse_object_path(bucket_dir: Column, path: Column) -> tuple[Column, Column]:
    """Decode the bucket and object name from a bucket directory and a path relative to it."""
    encoded_bucket = F.regexp_replace(bucket_dir, r"%?/\z", "")
    bucket = F.coalesce(
        F.try_url_decode(F.replace(encoded_bucket, F.lit("+"), F.lit("%2B"))),
        encoded_bucket,
    )
    strip_pattern = rf"\A{re.escape(_ESCAPED_PREFIX)}|{re.escape(_ESCAPED_SUFFIX)}\z|/"
    decoded_name = F.unhex(F.regexp_replace(path, strip_pattern, "")).cast("string")
    return bucket, F.when(path.startswith(_ESCAPED_PREFIX), decoded_name).otherwise(
        path
    )


def _is_legal_path(name: str) -> bool:
    return (
        "\0" not in name
        and not f"{name}/".startswith(_ESCAPED_PREFIX)
        and all(
            segment not in ("", ".", "..")
            and len(segment.encode()) <= _MAX_SEGMENT_BYTES
            for segment in name.split("/")
        )
    )


def _bucket_folder(bucket: str) -> str:
    """Encode a bucket name as a single, non-hidden directory name."""
    return re.sub(r"^\.", "%2E", quote(bucket, safe="")) or "%"
