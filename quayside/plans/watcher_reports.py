"""Reports on the free-text logs of drop-folder uploads.

A log has ``host_name``, ``line_no`` (the line order within a host) and ``line_text``. Duplicate
rows are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.keyed import join_lookup
from quayside.operators.ordered import with_preceding_max

# Log line prefixes for the start of an upload and its two possible outcomes.
STARTED_PREFIX = "Uploading "
OUTCOME_PREFIXES = {"uploaded": "Uploaded. Deleting ", "failed": "Upload failed for "}

_ATTEMPT_PATTERN = rf"(?s)\A{STARTED_PREFIX}(.*) to (.*)\z"


def parse_upload_attempts(log: DataFrame) -> DataFrame:
    """Return each upload attempt with the first outcome logged for its path before the next attempt.

    The ``outcome`` is ``uploaded``, ``failed``, or ``unknown`` if no outcome was logged.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    attempt = F.struct(
        line_no,
        F.regexp_extract(text, _ATTEMPT_PATTERN, 1).alias("file_path"),
        F.regexp_extract(text, _ATTEMPT_PATTERN, 2).alias("target_uri"),
    )
    events = (
        log.select(
            "host_name",
            line_no,
            F.when(text.rlike(_ATTEMPT_PATTERN), attempt).alias("started"),
            _parse_outcome().alias("ended"),
        )
        .filter(F.col("started").isNotNull() | F.col("ended").isNotNull())
        .distinct()
    )
    matches_attempt = F.col("ended.file_path") == F.col("attempt.file_path")
    first_outcome = F.min(F.when(matches_attempt, F.struct(line_no, "ended.outcome")))
    return (
        with_preceding_max(
            events, ["host_name"], ["line_no"], "started", "started_earlier"
        )
        .withColumn("attempt", F.coalesce("started", "started_earlier"))
        .filter(F.col("attempt").isNotNull())
        .groupBy("host_name", "attempt")
        .agg(first_outcome.alias("closing"))
        .select(
            "host_name",
            "attempt.*",
            F.coalesce("closing.outcome", F.lit("unknown")).alias("outcome"),
            F.col("closing.line_no").alias("closing_line_no"),
        )
    )


def find_stuck_files(log: DataFrame) -> DataFrame:
    """Return files left in the drop folder because an upload failed and none has succeeded since."""
    file_keys = ["host_name", "file_path"]
    line_no = F.col("line_no")
    outcomes = log.select("host_name", line_no, _parse_outcome().alias("ended")).select(
        "host_name", line_no, "ended.*"
    )
    successes = (
        outcomes.filter(F.col("outcome") == "uploaded")
        .groupBy(file_keys)
        .agg(
            F.max(line_no).alias("last_success"),
            F.count_distinct(line_no).alias("uploads"),
        )
    )
    return (
        join_lookup(
            outcomes.filter(F.col("outcome") == "failed").distinct(),
            successes,
            file_keys,
        )
        .filter(F.col("last_success").isNull() | (line_no > F.col("last_success")))
        .groupBy(file_keys)
        .agg(
            F.count("*").alias("open_failures"),
            F.min(line_no).alias("first_line_no"),
            F.max(line_no).alias("last_line_no"),
            F.zeroifnull(F.max("uploads")).alias("earlier_uploads"),
        )
    )


def _parse_outcome() -> Column:
    """Parse ``outcome`` and ``file_path`` from an outcome line; return null for any other line."""
    text = F.col("line_text")

    def match_prefix(outcome: str, prefix: str) -> Column:
        path = F.substr(text, F.lit(len(prefix) + 1)).alias("file_path")
        return F.when(
            text.startswith(prefix), F.struct(F.lit(outcome).alias("outcome"), path)
        )

    return F.coalesce(*(match_prefix(*item) for item in OUTCOME_PREFIXES.items()))
