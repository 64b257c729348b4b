"""Strict parsers for JSON and base64 text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def parse_json_object(text: Column, struct_type: str) -> Column:
    """Parse text into a struct, returning null unless it is exactly one complete JSON object.

    ``from_json`` alone ignores anything after the first value and returns partial results for
    malformed input. Wrapping the text forces it to read to the end. For corrupt records, a second
    parse distinguishes syntax errors from schema mismatches, which only null the affected field.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"complete":true}'))
    schema = f"values array<{struct_type}>, complete boolean, rejected string"

    def extract_single_value(parsed: Column) -> Column:
        corrupt_record = parsed["rejected"]
        is_valid_json = (
            corrupt_record.isNull() | F.try_parse_json(corrupt_record).isNotNull()
        )
        is_single_value = parsed["complete"] & (F.size(parsed["values"]) == 1)
        return F.when(
            is_single_value & is_valid_json & _stays_inside_array(text),
            F.get(parsed["values"], 0),
        )

    return evaluate_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_single_value
    )


def _stays_inside_array(text: Column) -> Column:
    """Check that text does not close its enclosing array, so an appended element is counted."""
    base_length, extended_length = (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return ~text.contains("]") | (extended_length == base_length + 1)


def read_base64_text(encoded: Column) -> Column:
    """Decode padded standard base64 to UTF-8 text, returning null for invalid input."""
    length = F.octet_length(encoded)
    padding = (
        F.when(encoded.endswith("=="), 2).when(encoded.endswith("="), 1).otherwise(0)
    )

    # Spark's decoder accepts whitespace and missing padding; the length check catches both.
    def validate_decoded(content: Column) -> Column:
        has_valid_length = (length % 4 == 0) & (
            F.octet_length(content) == length / 4 * 3 - padding
        )
        return F.when(has_valid_length, F.try_validate_utf8(content.cast("string")))

    return evaluate_once(F.try_to_binary(encoded, F.lit("base64")), validate_decoded)


def to_base64(content: Column) -> Column:
    """Encode as padded standard base64 on one line; Spark's encoder wraps at 76 characters."""
    return F.replace(F.base64(content), F.lit("\r\n"))
