"""File system test doubles for fault injection."""

import os
import sys

from pyspark import cloudpickle

from quayside.sources.files import FileAccess

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _is_first_attempt(marker):
    try:
        os.makedirs(marker)
    except FileExistsError:
        return False
    return True


class ReadFailureFileSystem(FileAccess):
    """Simulates a connection reset while reading files that start with ``content``.

    Fails on every read, or only once per file if ``once_marker`` is set.
    """

    def __init__(self, content, once_marker=None):
        super().__init__()
        self.content = content
        self.once_marker = once_marker

    def chunks(self, location):
        for chunk in super().chunks(location):
            yield chunk[:1]
            if chunk.startswith(self.content):
                if not self.once_marker or _is_first_attempt(
                    f"{self.once_marker}/{location}"
                ):
                    raise ConnectionResetError("connection lost")
            yield chunk[1:]


class FailAfterMoveFileSystem(FileAccess):
    """Simulates executor loss by failing one task immediately after it moves a file."""

    def __init__(self, marker):
        super().__init__()
        self.marker = marker

    def move(self, source, target):
        super().move(source, target)
        if _is_first_attempt(self.marker):
            raise RuntimeError("executor lost")


class ListingDeniedFileSystem(FileAccess):
    """Raises ``PermissionError`` when listing directories with the given name."""

    def __init__(self, name):
        super().__init__()
        self.name = name

    def entries(self, directory):
        if directory.rstrip("/").endswith(f"/{self.name}"):
            raise PermissionError(directory)
        return super().entries(directory)


class SingleWriterFileSystem(FileAccess):
    """Simulates an object store, where only one task can write each file."""

    def is_mounted(self, location):
        return False


class NoOverwriteFileSystem(FileAccess):
    """Simulates HDFS rename semantics by failing if the target file already exists."""

    def move(self, source, target):
        if self.describe(target):
            raise OSError("rename failed")
        super().move(source, target)
