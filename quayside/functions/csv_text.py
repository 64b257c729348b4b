"""Column expressions for parsing RFC 4180 records and fields.

Spark's CSV reader takes one schema per read and silently repairs bad quoting. Input files each
have their own header and must be rejected when malformed, so they are split with regular
expressions, which also keeps the work inside the JVM. All quantifiers are possessive: matching
takes linear time and constant stack space, regardless of field length.

Splitting is lenient. An unclosed quote extends to the end of the text, and a quote inside an
unquoted field, or text after a closing quote, is literal text. ``has_valid_quoting`` detects these.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.values import matches

BYTE_ORDER_MARK = "\ufeff"
QUOTE = '"'

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def without_mark(text: Column) -> Column:
    """Strip a leading byte-order mark (BOM)."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_records(text: Column, delimiter: str = ",") -> Column:
    """Split CSV text into non-empty records on LF or CRLF outside quotes."""
    field_pattern = _field_pattern(delimiter)
    record_pattern = (
        rf"({field_pattern}(?:{re.escape(delimiter)}{field_pattern})*+)(?:\r?\n|\z)"
    )
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern), 1), "")


def split_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a record into fields and unquote them, preserving whitespace."""
    unquoted = F.transform(_split_raw_fields(record, delimiter), _unquote)
    return F.when(record.contains(QUOTE), unquoted).otherwise(
        F.split(record, re.escape(delimiter))
    )


def split_escaped(record: Column) -> Column:
    """Split a validly quoted record into fields, leaving inner quotes escaped; see ``unescape``.

    This is enough for counting and type inference, and unlike ``split_fields`` it supports codegen.
    """
    pattern = rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)"?+'
    escaped_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(pattern), 1
    )
    return F.when(record.contains(QUOTE), escaped_fields).otherwise(
        F.split(record, ",")
    )


def unescape(field: Column) -> Column:
    """Replace each doubled quote in a field with one quote character."""
    return F.replace(field, F.lit(QUOTE * 2), F.lit(QUOTE))


def count_fields(record: Column, delimiter: str = ",") -> Column:
    """Count the fields in a record without fully parsing them."""
    quoted_count = F.size(_split_raw_fields(record, delimiter))
    return F.when(record.contains(QUOTE), quoted_count).otherwise(
        count_char(record, delimiter) + 1
    )


def count_char(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in ``text``."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def has_valid_quoting(record: Column, delimiter: str = ",") -> Column:
    """Check that each field is either fully quoted with inner quotes doubled, or has no quotes."""
    separator = re.escape(delimiter)
    field_pattern = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|[^"{separator}]*+)'
    return ~record.contains(QUOTE) | matches(
        record, rf"{field_pattern}(?:{separator}{field_pattern})*+"
    )


def _field_pattern(delimiter: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^{re.escape(delimiter)}\r\n]++|\r(?!\n))*+'


def _split_raw_fields(record: Column, delimiter: str) -> Column:
    pattern = f"{re.escape(delimiter)}({_field_pattern(delimiter)})"
    return F.regexp_extract_all(F.concat(F.lit(delimiter), record), F.lit(pattern), 1)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'
    content = unescape(F.regexp_extract(field, pattern, 1))
    suffix = F.regexp_extract(field, pattern, 2)
    return F.when(field.startswith(QUOTE), F.concat(content, suffix)).otherwise(field)
