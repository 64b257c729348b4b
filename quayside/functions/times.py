"""UTC date and time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.columns import floor_divide

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(timestamp), DAY_MICROS).cast("int")
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYYMMDD-HHMMSS`` in UTC, dropping fractional seconds."""
    seconds = F.pmod(F.unix_seconds(timestamp), F.lit(86_400))
    hhmmss = (
        F.floor(seconds / 3600) * 10_000
        + F.floor(seconds % 3600 / 60) * 100
        + seconds % 60
    )
    yyyymmdd = F.replace(utc_date(timestamp).cast("string"), F.lit("-"))
    return F.concat(yyyymmdd, F.lit("-"), F.lpad(hhmmss.cast("string"), 6, "0"))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), 1000)
