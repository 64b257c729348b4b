"""Cutting CSV and Parquet files into pieces that tasks can read on their own.

Any number of files, of any size, take the same few jobs: a piece is a row, and a small file is
simply a file of one piece. Where the cuts fall never changes a result.

A Parquet piece is a run of row groups. A CSV piece is a run of whole records behind a copy of the
file's first record. A line break ends a record exactly if an even number of quotes precede it, so
each stretch is scanned for both cases, and a running count of quotes picks the right one.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.csv_text import BYTE_ORDER_MARK
from quayside.operators.keyed import repartition_across_workers
from quayside.sources.files import FileAccess, for_each_file

SPLIT_BYTES = 8 * 1024**2

# What reading a damaged, missing or forbidden Parquet file through ``open_guarded`` can raise.
CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, ValueError)

_BOM_BYTES = BYTE_ORDER_MARK.encode()
_QUOTE, _CR, _LF = b'"\r\n'
_OVERLAP_BYTES = 8
_RANGE_SCAN_SCHEMA = "is_utf8 boolean, quotes bigint, cases array<struct<is_sound: boolean, cut: bigint>>"


class StoredFiles:
    """Serves the pieces of files that have a ``location`` and ``size_bytes``.

    Rows with the same ``file_key`` belong to one file.
    """

    def __init__(
        self, access: FileAccess | None = None, piece_bytes: int = SPLIT_BYTES
    ):
        self.access = access or FileAccess()
        self.piece_bytes = piece_bytes

    def cut_csv(self, files: DataFrame, delimiters: str) -> DataFrame:
        """One row per piece. A file whose quotes suit none of the delimiters is not cut."""
        last_byte = F.greatest(F.col("size_bytes") - 1, F.lit(0))
        start = F.explode(F.sequence(F.lit(0), last_byte, F.lit(self.piece_bytes)))
        stretches = files.dropna(subset="size_bytes").withColumn("start", start)
        scanned = for_each_file(
            repartition_across_workers(stretches, "file_key", "start"),
            partial(
                _scan_byte_range, self.access, self.piece_bytes, delimiters.encode()
            ),
            ["location", "size_bytes", "start"],
            _RANGE_SCAN_SCHEMA,
        )
        in_order = Window.partitionBy("file_key").orderBy("start")
        whole = in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        quotes_before = F.sum("quotes").over(in_order) - F.col("quotes")
        is_sound = F.bool_and("case.is_sound").over(whole) & (
            F.sum("quotes").over(whole) % 2 == 0
        )
        facts = {
            "is_utf8": F.bool_and("is_utf8").over(whole),
            "is_sound": is_sound,
            "head_end": F.min("case.cut").over(whole),
        }
        return (
            scanned.withColumn("case", F.get("cases", (quotes_before % 2).cast("int")))
            .withColumns(facts)
            .filter("case.cut = head_end OR is_sound AND case.cut IS NOT NULL")
            .select(
                *files.columns,
                *facts,
                (F.row_number().over(in_order) - 1).alias("piece_no"),
                F.col("case.cut").alias("cut"),
                F.coalesce(F.lead("case.cut").over(in_order), "size_bytes").alias(
                    "next_cut"
                ),
            )
        )

    def read_csv(self, pieces: DataFrame) -> DataFrame:
        """Add each piece's ``file_bytes``; null if its file's quoting is not sound."""
        access = self.access

        def read(
            location: str, is_sound: bool, head_end: int, cut: int, next_cut: int
        ) -> tuple:
            if not is_sound:
                return (None,)
            with access.open(location) as file:
                return (file.read_at(head_end, 0) + file.read_at(next_cut - cut, cut),)

        arguments = ["location", "is_sound", "head_end", "cut", "next_cut"]
        return for_each_file(
            _repartition_splits(pieces), read, arguments, "file_bytes binary"
        )

    def cut_parquet(self, files: DataFrame) -> DataFrame:
        """One row per piece of each file, or folder of parts: its ``part`` and ``row_groups``."""
        plan = partial(_plan_parquet_splits, self.access, self.piece_bytes)
        found = "pieces array<struct<part: string, row_groups: array<int>>>"
        planned = for_each_file(files, plan, ["location", "size_bytes"], found)
        pieces = planned.select("*", F.posexplode("pieces").alias("piece_no", "piece"))
        return pieces.select(*files.columns, "piece_no", "piece.*")

    def read_parquet(self, pieces: DataFrame) -> DataFrame:
        """Deal the pieces out. ``file_bytes`` stays null, since tasks stream from ``part``."""
        return _repartition_splits(pieces).withColumn(
            "file_bytes", F.lit(None).cast("binary")
        )


@contextmanager
def open_guarded(access: FileAccess, location: str) -> Iterator[pa.NativeFile]:
    """A file whose store's failures cannot pass for damage; Arrow raises ``OSError`` for both."""

    class Guarded(io.RawIOBase):
        def readable(self) -> bool:
            return True

        def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
            return file.seek(offset, whence)

        def read(self, size: int | None = None) -> bytes:
            with _wrap_storage_errors(location):
                return file.read(size)

    with _wrap_storage_errors(location):
        file = access.open(location)
    with file:
        yield pa.PythonFile(Guarded(), "r")


@contextmanager
def _wrap_storage_errors(location: str) -> Iterator[None]:
    try:
        yield
    except (FileNotFoundError, PermissionError):
        raise
    except OSError as error:
        raise RuntimeError(f"the store failed to serve {location}") from error


def _repartition_splits(pieces: DataFrame) -> DataFrame:
    return repartition_across_workers(pieces, "file_key", "piece_no")


def _scan_byte_range(
    access: FileAccess,
    length: int,
    delimiters: bytes,
    location: str,
    size: int,
    start: int,
) -> tuple:
    """A stretch's facts, and for an even and an odd number of quotes before it: whether its quotes
    stand where they may, and where its first non-empty record ends."""
    low = max(start - _OVERLAP_BYTES, 0)
    end = min(start + length, size)
    with access.open(location) as file:
        raw = file.read_at(min(end + _OVERLAP_BYTES, size) - low, low)
    # A byte-order mark, and whatever lies outside the file, act as line breaks.
    unmarked = (
        b"\n" * len(_BOM_BYTES) + raw[len(_BOM_BYTES) :]
        if not low and raw.startswith(_BOM_BYTES)
        else raw
    )
    data = np.frombuffer(b"\n" * _OVERLAP_BYTES + unmarked + b"\n\0", np.uint8)
    origin = _OVERLAP_BYTES - low
    stretch = data[origin + start : origin + end]
    quotes, breaks = (
        np.flatnonzero(stretch == byte) + origin + start for byte in (_QUOTE, _LF)
    )

    borders = [*delimiters, _QUOTE, _LF]
    before_crlf = (data[quotes + 1] == _CR) & (data[quotes + 2] == _LF)
    before_crlf &= quotes + 2 < origin + size
    may_open = np.isin(data[quotes - 1], borders)
    may_close = np.isin(data[quotes + 1], borders) | before_crlf
    breaks = breaks[data[breaks - 1 - (data[breaks - 1] == _CR)] != _LF]
    parity = np.searchsorted(quotes, breaks) % 2

    cases = []
    for odd in (0, 1):
        cuts = (breaks[parity == odd][:1] + 1 - origin).tolist() or [
            size if end == size else None
        ]
        cases.append(
            (bool(may_open[odd::2].all() and may_close[1 - odd :: 2].all()), cuts[0])
        )
    return _is_utf8(raw, start - low, end - low), len(quotes), cases


def _is_utf8(raw: bytes, start: int, end: int) -> bool:
    """Whether a stretch is UTF-8, once both of its ends have moved on to a character's start."""

    def character_start(at: int) -> int:
        limit = min(at + 3, len(raw))
        while 0 < at < limit and raw[at] & 0xC0 == 0x80:
            at += 1
        return at

    try:
        raw[character_start(start) : character_start(end)].decode()
    except UnicodeDecodeError:
        return False
    return True


def _plan_parquet_splits(
    access: FileAccess, piece_bytes: int, location: str, size: int | None
) -> tuple:
    def pieces_of(part: str) -> Iterator[tuple]:
        try:
            with open_guarded(access, part) as file:
                footer = pq.read_metadata(file)
            sizes = [
                footer.row_group(no).total_byte_size
                for no in range(footer.num_row_groups)
            ]
        except CORRUPT_FILE_ERRORS:
            # Left whole: the task that reads it meets the same trouble, and reports it.
            sizes = []
        offsets = list(accumulate(sizes, initial=0))
        runs = groupby(range(len(sizes)), lambda number: offsets[number] // piece_bytes)
        yield from [(part, list(run)) for _, run in runs] or [(part, None)]

    parts = [location]
    if size is None:
        names = sorted(entry.name for entry in access.entries(location))
        parts = [
            f"{location}/{name}" for name in names if not name.startswith(("_", "."))
        ]
    if not parts or any(part.endswith("/") for part in parts):
        return ([(None, None)],)
    return ([piece for part in parts for piece in pieces_of(part)],)
