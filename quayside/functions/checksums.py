"""Base64-encoded checksums, as reported by object stores.

Spark has MD5 but no CRC-32C, so the latter is computed with NumPy on Arrow batches. A CRC is
linear over GF(2), so files are split into short lanes and vectorized across the batch. Each lane's
remainder is then shifted past the bytes that follow it and XOR-ed into the file's remainder.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.json_text import to_base64

# The Castagnoli polynomial, bit-reversed (RFC 3720).
_POLYNOMIAL = 0x82F63B78
_UINT32_MASK = 0xFFFFFFFF
_LANE_BYTES = 64


def md5_base64(content: Column) -> Column:
    return to_base64(F.unhex(F.md5(content)))


def crc32c_base64(content: Column) -> Column:
    """Return the base64-encoded, big-endian CRC-32C of binary content."""
    checksum = F.arrow_udf(_crc32c, "long")(content)
    return to_base64(F.unhex(F.lpad(F.hex(checksum), 8, "0")))


def _crc32c(contents: pa.Array) -> pa.Array:
    files = [content or b"" for content in contents.to_pylist()]
    lengths = np.array([len(content) for content in files], dtype=np.int64)
    lane_counts = lengths // _LANE_BYTES + 1
    # Left-padding with zeros does not change a remainder initialized to zero.
    padded = b"".join(
        map(bytes.rjust, files, lane_counts * _LANE_BYTES, [b"\0"] * len(files))
    )
    lanes = np.frombuffer(padded, dtype="<u4").reshape(-1, _LANE_BYTES // 4)

    shift_tables = _build_shift_tables(max(3, int(lengths.max(initial=0)).bit_length()))
    remainders = np.zeros(len(lanes), dtype=np.uint32)
    for words in lanes.T:
        remainders = _apply_shift_table(shift_tables[2], remainders ^ words)

    end_offsets = np.cumsum(lane_counts)
    trailing_lanes = np.repeat(end_offsets, lane_counts) - np.arange(len(lanes)) - 1
    shifted = _shift_remainders(shift_tables, remainders, trailing_lanes * _LANE_BYTES)
    shifted_init = _shift_remainders(
        shift_tables, np.full(len(files), _UINT32_MASK, dtype=np.uint32), lengths
    )
    checksums = ~(
        np.bitwise_xor.reduceat(shifted, end_offsets - lane_counts) ^ shifted_init
    )
    return pa.array(checksums.astype(np.int64), mask=np.asarray(contents.is_null()))


def _build_shift_tables(count: int) -> list[np.ndarray]:
    """Table ``k`` advances a remainder past ``2**k`` zero bytes, one row per remainder byte."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(_POLYNOMIAL))
    tables = [table]
    while len(tables) < count:
        tables.append(_apply_shift_table(tables[-1], tables[-1]))
    return tables


def _apply_shift_table(table: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    return (
        table[0][remainders & 0xFF]
        ^ table[1][(remainders >> 8) & 0xFF]
        ^ table[2][(remainders >> 16) & 0xFF]
        ^ table[3][remainders >> 24]
    )


def _shift_remainders(
    tables: list[np.ndarray], remainders: np.ndarray, byte_counts: np.ndarray
) -> np.ndarray:
    shifted = remainders.copy()
    for power, table in enumerate(tables):
        indices = np.flatnonzero((byte_counts >> power) & 1)
        shifted[indices] = _apply_shift_table(table, shifted[indices])
    return shifted
