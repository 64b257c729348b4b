"""Logical ordering of writes to the same object or loads of the same table.

Work runs in parallel and can arrive late, so last-write-wins conflicts are resolved by an ordering
key stored on each row: a timestamp, then a string tiebreaker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRECEDENCE_TYPE = "struct<at: timestamp, tie: string>"


def precedence(timestamp: Column, tiebreaker: Column) -> Column:
    """Build a ``PRECEDENCE_TYPE`` ordering key; the greater key takes precedence."""
    return F.struct(timestamp.alias("at"), tiebreaker.alias("tie"))


def sortable(number: Column) -> Column:
    """Encode a signed 64-bit integer as a fixed-width string that sorts in numeric order."""
    return F.lpad(F.hex(number.cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
