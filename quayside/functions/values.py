"""Strict parsing of strings into typed values, and column type inference.

Spark's casts accept spaces, signs, exponents and partial dates. These parsers accept one
format per type and return null for anything else, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"

# Supported CSV column types, in order of preference, and the pattern their values must match.
CSV_TYPE_PATTERNS = {
    "bigint": r"-?\d{1,18}",
    "double": r"-?\d++(?:\.\d++)?",
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN} {_TIME_PATTERN}",
}
TEXT_TYPE = "string"

# A column with a declared type accepts that type's full range and precision.
_DECLARED_TYPE_PATTERNS = CSV_TYPE_PATTERNS | {
    "bigint": r"-?\d{1,19}",
    "timestamp": rf"{_DATE_PATTERN} {_TIME_PATTERN}(?:\.\d{{1,6}})?",
}

_TYPE_BITS = {
    data_type: 1 << position for position, data_type in enumerate(CSV_TYPE_PATTERNS)
}
ALL_TYPES_MASK = sum(_TYPE_BITS.values())


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire text matches; unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def read_digits(text: Column) -> Column:
    """Parse decimal digits as a 64-bit integer."""
    return F.when(matches(text, r"\d++"), text.try_cast("long"))


def read_instant(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with a ``Z`` suffix and up to six fractional digits."""
    return F.when(
        matches(text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{1,6}})?Z"),
        text.try_cast("timestamp"),
    )


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a validated CSV field to ``data_type``. Empty fields become null; timestamps are UTC."""
    value = F.nullif(text, F.lit(""))
    if data_type == "timestamp":
        value = F.concat(value, F.lit("Z"))
    return value.try_cast(data_type)


def try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a CSV field to ``data_type``, returning null if it is empty or invalid."""
    if data_type == TEXT_TYPE:
        return cast_field(text, data_type)
    return F.when(
        matches(text, CSV_TYPE_PATTERNS[data_type]), cast_field(text, data_type)
    )


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of a CSV field's compatible types, to ``AND`` over a column in any order."""

    def bit_if_valid(data_type: str) -> Column:
        return F.when(
            try_cast_field(text, data_type).isNotNull(), _TYPE_BITS[data_type]
        ).otherwise(0)

    # This runs on every cell, so cheap comparisons first narrow down which regex to try.
    is_date_like = F.substring(text, 5, 1) == "-"
    is_integer = ~text.contains(".") & matches(text, CSV_TYPE_PATTERNS["bigint"])
    return (
        F.when(text == "", ALL_TYPES_MASK)
        .when(
            text >= "A",
            F.when(F.octet_length(text) <= 5, bit_if_valid("boolean")).otherwise(0),
        )
        .when(is_date_like & (F.octet_length(text) == 10), bit_if_valid("date"))
        .when(is_date_like, bit_if_valid("timestamp"))
        .when(is_integer, _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .when(matches(text, CSV_TYPE_PATTERNS["double"]), _TYPE_BITS["double"])
        .otherwise(0)
    )


def common_type_mask(fields: Column) -> Column:
    """Return the bitwise AND of ``compatible_type_mask`` over an array of fields."""

    def intersect_types(fits: Column, text: Column) -> Column:
        return F.when(fits == 0, 0).otherwise(
            fits.bitwiseAND(compatible_type_mask(text))
        )

    return F.aggregate(fields, F.lit(ALL_TYPES_MASK), intersect_types)


def is_typed(text: Column) -> Column:
    """Check whether a CSV field is a number, boolean, date or timestamp."""
    return ~compatible_type_mask(text).isin(0, ALL_TYPES_MASK)


def matches_declared_type(text: Column, data_type: Column) -> Column:
    """Check whether a CSV field is empty or valid for its column's declared type."""
    case_expr = F.when((text == "") | (data_type == TEXT_TYPE), True)
    for name, pattern in _DECLARED_TYPE_PATTERNS.items():
        is_valid = matches(text, pattern) & cast_field(text, name).isNotNull()
        case_expr = case_expr.when(data_type == name, is_valid)
    return case_expr.otherwise(False)


def preferred_type(fits: Column) -> Column:
    """Return the first type in a column's mask, or string if none fits or all values are empty."""
    case_expr = F.when(fits == ALL_TYPES_MASK, TEXT_TYPE)
    for data_type, bit in _TYPE_BITS.items():
        case_expr = case_expr.when(fits.bitwiseAND(bit) != 0, data_type)
    return case_expr.otherwise(TEXT_TYPE)
