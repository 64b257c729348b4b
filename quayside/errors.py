"""Errors caused by invalid input data, as opposed to cluster failures.

A bad file is recorded and processing continues. A cluster failure must not be mistaken for a bad
file: it has to fail the run so that the run can be retried.
"""

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Spark error conditions raised for unreadable Parquet content.
_UNSUPPORTED_TYPE_PATTERN = "PARQUET_TYPE|UNSUPPORTED_(DATA|TIME)_?TYPE"
_UNREADABLE_INPUT_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA"
    rf"|PATH_NOT_FOUND|COLUMN_ALREADY_EXISTS|EMPTY_SCHEMA|{_UNSUPPORTED_TYPE_PATTERN}).*"
)


class InputValidationError(ValueError):
    """A job rejected its input before making any changes."""


class MissingColumnsError(InputValidationError):
    """The input is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"the input lacks the columns: {', '.join(columns)}")
        self.columns = list(columns)


class CardinalityLimitError(InputValidationError):
    """Columns that must be encoded exceed the limit on distinct values."""

    def __init__(self, columns: Sequence[str], limit: int):
        super().__init__(f"more than {limit} distinct values in: {', '.join(columns)}")
        self.columns = list(columns)


class MalformedCsvError(InputValidationError):
    """A CSV file has invalid UTF-8, no header, invalid quoting or inconsistent field counts."""

    def __init__(self, reason: str):
        super().__init__(f"malformed CSV: {reason}")


def is_unsupported_type_error(error: Exception) -> bool:
    """Return whether Spark failed because a file contains an unsupported data type."""
    return bool(re.search(rf"\[({_UNSUPPORTED_TYPE_PATTERN})", str(error)))


def describe_bad_input(error: Exception) -> str:
    """Return a one-line description of an input error. Re-raise any other error."""
    if isinstance(error, InputValidationError):
        return str(error)
    is_spark_error = isinstance(error, (Py4JJavaError, PySparkException))
    if is_spark_error and (condition := _UNREADABLE_INPUT_PATTERN.search(str(error))):
        return condition.group()
    raise error
