"""Verify that streaming jobs produce the same results when input arrives in out-of-order batches
and the job is restarted after every commit."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.lab import CATEGORY_COLUMNS
from quayside.operators.labels import LabelMapping, fit_specified_columns
from quayside.operators.notifications import FEED_SCHEMA, parse_finalize_events
from quayside.plans.feed_reports import replay_missed_notifications
from quayside.queries import categories_sql, exports_sql, feed_sql
from quayside.sources.logs import AppendLog
from quayside.sources.tables import read_table, stream_parquet
from quayside.sources.versions import VersionTableStore
from quayside.streaming import feed, results, timing
from quayside.streaming.job import AppendJob, StreamJob
from quayside.streaming.router import Router
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)
from tests.support.files import append_stream_input
from tests.support.odd_tables import START_TIME, envelope
from tests.support.serial import assert_warehouse_matches, route_serially


@pytest.fixture
def in_pieces(spark, odd_dir, tmp_path, despite_stops):
    """Return a runner that streams a table to ``job_factory(stream, folder)`` in three shuffled
    batches and returns the last job."""

    def run(table_name, job_factory):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))

        def resume():
            job = job_factory(
                stream_parquet(spark, f"{tmp_path}/input"), f"{tmp_path}/job"
            )
            job.catch_up()
            return job

        for batch_index in range(3):
            append_stream_input(
                tmp_path / "input", table.take(shuffled_indices[batch_index::3])
            )
            job = despite_stops(resume)
        assert not job.catch_up()
        return job

    return run


def test_message_parser(in_pieces, odd_dir):
    parser = in_pieces("notifications", feed.MessageParser)
    assert_matches_sql(parser.deliveries(), odd_dir, feed_sql.PARSE_NOTIFICATIONS)
    invalid_ids_sql = (
        f"SELECT delivery_id FROM ({feed_sql.PARSE_NOTIFICATIONS}) WHERE NOT is_valid"
    )
    quarantine_sql = (
        f"SELECT * FROM notifications WHERE delivery_id IN ({invalid_ids_sql})"
    )
    assert_matches_sql(parser.quarantine.read(), odd_dir, quarantine_sql)


def test_published_uris_can_be_consumed_as_a_stream(in_pieces, odd_dir, tmp_path):
    messages_df = in_pieces("notifications", feed.csv_uri_publisher).log.stream()
    uris_df = messages_df.select(
        "delivery_id", F.col("message").cast("string").alias("uri")
    )
    consumer = AppendJob(uris_df, f"{tmp_path}/consumer")
    consumer.catch_up()
    expected_sql = f"SELECT delivery_id, uri FROM ({feed_sql.PUBLISH_CSV_URIS})"
    assert_matches_sql(consumer.log.read(), odd_dir, expected_sql)


def test_first_deliveries(in_pieces, odd_dir):
    deliveries_df = in_pieces("notifications", feed.first_deliveries).table.read()
    expected_sql = (
        f"SELECT delivery_id, message_id FROM ({feed_sql.STREAM_FIRST_DELIVERIES})"
    )
    assert_matches_sql(
        deliveries_df.select("delivery_id", "message_id"), odd_dir, expected_sql
    )


@pytest.mark.parametrize(
    ("make", "table", "sql"),
    [
        (feed.object_inventory, "table", feed_sql.STREAM_OBJECT_INVENTORY),
        (feed.hourly_arrivals, "table", feed_sql.STREAM_HOURLY_ARRIVALS),
        (timing.ArrivalBurstJob, "bursts", feed_sql.STREAM_ARRIVAL_BURSTS),
        (
            timing.EncodingTurnaroundJob,
            "turnarounds",
            feed_sql.STREAM_ENCODE_TURNAROUND,
        ),
    ],
    ids=["inventory", "hourly", "bursts", "turnaround"],
)
def test_incremental_feed_tables_match_reference_sql(
    in_pieces, odd_dir, make, table, sql
):
    assert_matches_sql(
        getattr(in_pieces("notifications", make), table).read(), odd_dir, sql
    )


def test_late_arrival_merges_two_bursts(spark, tmp_path):
    def process_arrivals(*minutes):
        attributes = {"bucketId": "b", "objectId": "o", "eventType": "OBJECT_FINALIZE"}
        event_times = (
            f"{START_TIME + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
            for minute in minutes
        )
        bodies = [
            envelope({**attributes, "eventTime": event_time})
            for event_time in event_times
        ]
        rows = [
            {"delivery_id": 0, "received_at": START_TIME, "body": body}
            for body in bodies
        ]
        append_stream_input(tmp_path / "feed", pa.Table.from_pylist(rows))
        job = timing.ArrivalBurstJob(
            stream_parquet(spark, f"{tmp_path}/feed"), f"{tmp_path}/job"
        )
        job.catch_up()
        return [row.arrivals for row in job.bursts.read().orderBy("first_at").collect()]

    assert process_arrivals(0, 10, 30, 35, 90) == [2, 2, 1]
    assert process_arrivals(10, 30) == [2, 2, 1]
    assert process_arrivals(20) == [5, 1]
    assert process_arrivals(-10) == [6, 1]


def test_row_encoding_is_stable_after_mapping_is_refitted(
    spark, in_pieces, odd_dir, tmp_path
):
    mapping_path = f"{tmp_path}/mapping"
    fit_specified_columns(
        read_table(spark, odd_dir, "lab_results"), CATEGORY_COLUMNS
    ).save(spark, mapping_path)
    results.create_row_encoding_job(
        read_table(spark, odd_dir, "lab_results_next"), mapping_path, f"{tmp_path}/job"
    )
    LabelMapping(dict.fromkeys(CATEGORY_COLUMNS, ["other"])).save(spark, mapping_path)

    job = in_pieces(
        "lab_results_next",
        lambda df, folder: results.create_row_encoding_job(df, mapping_path, folder),
    )
    encoded_df = job.log.read().select(
        *CATEGORY_COLUMNS, "result_key", "resulted_at", "unseen_count"
    )
    assert_matches_sql(encoded_df, odd_dir, exports_sql.STREAM_ENCODE_ROWS)


def test_category_limit_monitor(spark, in_pieces, odd_dir):
    baseline_df = read_table(spark, odd_dir, "lab_results")
    monitor = in_pieces(
        "lab_results_next",
        lambda df, folder: results.CategoryLimitMonitor(df, baseline_df, folder),
    )
    assert_matches_sql(
        monitor.status.read(), odd_dir, categories_sql.STREAM_CATEGORY_LIMIT_WATCH
    )


def test_router(spark, in_pieces, odd_dir, warehouse):
    object_store = VersionTableStore(read_table(spark, odd_dir, "bucket_objects"))
    router = in_pieces(
        "notifications", lambda df, folder: Router(df, object_store, warehouse, folder)
    )
    loader, statuses = route_serially(odd_dir)
    expected = [(message["delivery_id"], *outcome) for message, outcome in statuses]
    statuses_df = router.statuses.read()
    assert_rows(
        statuses_df.select(
            "delivery_id", "status", "dataset", "table_name", "row_count"
        ),
        expected,
    )
    assert statuses_df.filter(
        F.col("error").isNotNull() != (F.col("status") == "failed")
    ).isEmpty()
    expected_launches = [row[:1] for row in expected if row[1] == "launched"]
    assert_rows(router.launches.read().select("delivery_id"), expected_launches)

    spark.sql("DROP DATABASE raw CASCADE")
    router.restore_catalog()
    assert_warehouse_matches(warehouse, loader)


def test_adaptive_query_execution_is_enabled_in_micro_batches(spark, odd_dir, tmp_path):
    plans = []

    class PlanCaptureJob(StreamJob):
        def handle(self, batch_df, batch_id):
            plans.append(get_physical_plan(batch_df.groupBy("body").count()))

    PlanCaptureJob(
        stream_parquet(spark, f"{odd_dir}/notifications.parquet"), str(tmp_path)
    ).catch_up()
    assert "AdaptiveSparkPlan" in plans[0]


def test_replays_are_readable_by_the_router(spark, odd_dir, tmp_path):
    history_df, versions_df = (
        read_table(spark, odd_dir, name) for name in ("notifications", "bucket_objects")
    )
    replay_log = AppendLog(spark, str(tmp_path), FEED_SCHEMA)
    missed_df = replay_missed_notifications(
        history_df, versions_df, replay_log, "first"
    ).filter("needs_replay")
    key_columns = ["bucket_name", "object_name", "generation"]
    assert not missed_df.isEmpty()
    assert_rows(
        parse_finalize_events(replay_log.read()).select(key_columns),
        collect_rows(missed_df.select(key_columns)),
    )
    after_replay_df = replay_missed_notifications(
        history_df.union(replay_log.read()), versions_df, replay_log, "second"
    )
    assert after_replay_df.filter("needs_replay").isEmpty()
