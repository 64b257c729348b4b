"""Arrival bursts and encoder turnaround times, maintained incrementally from notifications.

Spark's session windows and stream-stream joins need a watermark, which drops late rows, and they
process a whole bucket in one task. Instead, these jobs deduplicate redeliveries in streaming state,
log the new arrivals, and recompute only the time range affected by each batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import floor_divide
from quayside.functions.times import millis_between
from quayside.operators.keyed import join_lookup
from quayside.operators.notifications import parse_finalize_events
from quayside.operators.ordered import forward_as_of_join
from quayside.operators.routing import ENCODED_OBJECT, RESULT_OBJECT
from quayside.sources.logs import UpsertTable
from quayside.sources.versions import OBJECT_KEYS
from quayside.streaming.job import AppendJob
from quayside.workspace import materialize

BURST_GAP = timedelta(minutes=10)
MAX_TURNAROUND = timedelta(hours=1)

BURST_SCHEMA = (
    "bucket_name string, first_at timestamp, last_at timestamp, arrivals bigint,"
    " object_count bigint"
)
TURNAROUND_SCHEMA = (
    "bucket_name string, landed_at timestamp, encoded_at timestamp, wait_ms bigint"
)

_MICROSECOND = timedelta(microseconds=1)


def find_bursts(arrivals: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize each bucket's distinct arrivals into bursts, splitting on gaps over ``gap``.

    Arrivals in the same time slot of length ``gap`` always share a burst, so only the slots are
    sorted. A bucket's slot count is bounded by its time range, regardless of its row count.
    """
    slot = floor_divide(F.unix_micros("event_time"), gap // _MICROSECOND)
    arrivals_with_slot = arrivals.withColumn("slot", slot)
    slot_window = Window.partitionBy("bucket_name").orderBy("slot")
    continues_burst = F.col("first_at") <= _shift_timestamp(
        F.lag("last_at").over(slot_window), gap
    )
    slots = (
        arrivals_with_slot.groupBy("bucket_name", "slot")
        .agg(
            F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
        )
        .withColumn(
            "opens_at", F.when(continues_burst, None).otherwise(F.col("first_at"))
        )
        .select(
            "bucket_name", "slot", F.max("opens_at").over(slot_window).alias("first_at")
        )
    )
    return (
        join_lookup(arrivals_with_slot, slots, ["bucket_name", "slot"])
        .groupBy("bucket_name", "first_at")
        .agg(
            F.max("event_time").alias("last_at"),
            F.count("*").alias("arrivals"),
            F.count_distinct("object_name").alias("object_count"),
        )
    )


def match_outputs(
    triggers: DataFrame, outputs: DataFrame, within: timedelta = MAX_TURNAROUND
) -> DataFrame:
    """Join each trigger to its bucket's first strictly later output, at most ``within`` later."""
    landed_at = F.col("landed_at")
    encoded_at = F.col("encoded_at")
    joined = forward_as_of_join(
        triggers.select("bucket_name", F.col("event_time").alias("landed_at")),
        outputs.select("bucket_name", F.col("event_time").alias("encoded_at")),
        ["bucket_name"],
        _shift_timestamp(landed_at, _MICROSECOND),
        "encoded_at",
    )
    return joined.withColumn(
        "encoded_at",
        F.when(encoded_at <= _shift_timestamp(landed_at, within), encoded_at),
    ).withColumn("wait_ms", millis_between(landed_at, encoded_at))


class ArrivalBurstJob(AppendJob):
    """Maintains the ``bursts`` table. A late arrival may extend a burst or merge two bursts."""

    def __init__(self, feed: DataFrame, folder: str, gap: timedelta = BURST_GAP):
        super().__init__(_read_timestamped_arrivals(feed).dropDuplicates(), folder)
        self.gap = gap
        self.bursts = UpsertTable(
            self.spark, f"{folder}/bursts", BURST_SCHEMA, ["bucket_name", "first_at"]
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        super().handle(batch, batch_id)
        new_arrivals = self.log.read(batch_id)
        if self.bursts.is_new():
            self.bursts.upsert(find_bursts(new_arrivals, self.gap), batch_id)
            return
        since, until = F.col("since"), F.col("until")
        time_ranges = _compute_time_ranges(new_arrivals)
        affected_bursts = materialize(
            join_lookup(
                self.bursts.read(time_ranges.select("bucket_name")),
                time_ranges,
                ["bucket_name"],
            ).filter(
                (F.col("last_at") >= _shift_timestamp(since, -self.gap))
                & (F.col("first_at") <= _shift_timestamp(until, self.gap))
            )
        )
        expanded_ranges = materialize(
            time_ranges.union(
                affected_bursts.select("bucket_name", "first_at", "last_at")
            )
            .groupBy("bucket_name")
            .agg(F.min(since).alias("since"), F.max(until).alias("until"))
        )
        recomputed_bursts = materialize(
            find_bursts(
                _read_arrivals_in_ranges(self.log.read(), expanded_ranges), self.gap
            )
        )
        obsolete_bursts = affected_bursts.join(
            recomputed_bursts, self.bursts.keys, "left_anti"
        )
        self.bursts.upsert(recomputed_bursts, batch_id, removed=obsolete_bursts)


class EncodingTurnaroundJob(AppendJob):
    """Maintains the ``turnarounds`` table, matching landed result files to encoded outputs."""

    def __init__(
        self, feed: DataFrame, folder: str, within: timedelta = MAX_TURNAROUND
    ):
        is_trigger_or_output = F.col("object_name").isin(RESULT_OBJECT, ENCODED_OBJECT)
        super().__init__(
            _read_timestamped_arrivals(feed)
            .filter(is_trigger_or_output)
            .dropDuplicates(),
            folder,
        )
        self.within = within
        self.turnarounds = UpsertTable(
            self.spark,
            f"{folder}/turnarounds",
            TURNAROUND_SCHEMA,
            ["bucket_name", "landed_at"],
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        super().handle(batch, batch_id)
        triggers = outputs = self.log.read(batch_id)
        if not self.turnarounds.is_new():
            # A new output can match earlier triggers, and a new trigger can match later outputs.
            time_ranges = _compute_time_ranges(triggers)
            trigger_ranges = time_ranges.withColumn(
                "since", _shift_timestamp(F.col("since"), -self.within)
            )
            output_ranges = trigger_ranges.withColumn(
                "until", _shift_timestamp(F.col("until"), self.within)
            )
            triggers = _read_arrivals_in_ranges(self.log.read(), trigger_ranges)
            outputs = _read_arrivals_in_ranges(self.log.read(), output_ranges)
        matched = match_outputs(
            triggers.filter(F.col("object_name") == RESULT_OBJECT),
            outputs.filter(F.col("object_name") == ENCODED_OBJECT),
            self.within,
        )
        self.turnarounds.upsert(matched, batch_id)


def _read_timestamped_arrivals(feed: DataFrame) -> DataFrame:
    return (
        parse_finalize_events(feed)
        .filter(F.col("event_time").isNotNull())
        .select(*OBJECT_KEYS, "event_time")
    )


def _shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + offset // _MICROSECOND)


def _compute_time_ranges(arrivals: DataFrame) -> DataFrame:
    time_ranges = arrivals.groupBy("bucket_name").agg(
        F.min("event_time").alias("since"), F.max("event_time").alias("until")
    )
    return materialize(time_ranges)


def _read_arrivals_in_ranges(history: DataFrame, time_ranges: DataFrame) -> DataFrame:
    """Return arrivals within their bucket's time range, skipping out-of-range log files."""
    event_time = F.col("event_time")
    bounds = time_ranges.agg(
        F.unix_micros(F.min("since")), F.unix_micros(F.max("until"))
    ).first()
    earliest, latest = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
    )
    return (
        join_lookup(
            history.filter(event_time.between(earliest, latest)),
            time_ranges,
            ["bucket_name"],
            "inner",
        )
        .filter(event_time.between(F.col("since"), F.col("until")))
        .select(history.columns)
    )
