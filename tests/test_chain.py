from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.cli import main
from quayside.operators.notifications import FINALIZE
from quayside.operators.routing import ENCODE, ENCODED_OBJECT, RESULT_OBJECT, Rule
from quayside.plans.ingest import Run
from quayside.sources.tables import stream_parquet
from quayside.streaming.chain import DeliveryChain
from tests.support.compare import assert_rows
from tests.support.files import (
    append_stream_input,
    read_files,
    create_sources,
    write_export,
    write_files,
)
from tests.support.odd_tables import (
    START_TIME,
    make_close_events,
    envelope,
    to_parquet_bytes,
)

PARAMETRIZE_PIECE_BYTES = pytest.mark.parametrize(
    "piece_bytes", [1, 10**6], ids=["large", "small"]
)

pytestmark = pytest.mark.usefixtures("warehouse")


def create_chain(spark, tmp_path, piece_bytes=10**6):
    root = f"{tmp_path}/chain"
    return DeliveryChain(
        spark, root, category_columns=["kind"], piece_bytes=piece_bytes
    )


def make_result_file(*kinds):
    return to_parquet_bytes({"text": kinds, "kind": kinds}, row_group_size=1)


def assert_encoded(spark, *kinds):
    assert_rows(spark.table("test_transformation.encoded"), enumerate(kinds))


@PARAMETRIZE_PIECE_BYTES
def test_chain_recovers_from_interruption_after_each_step(
    spark, tmp_path, despite_stops, piece_bytes
):
    files = {"result.parquet": make_result_file("b", "a"), "t.csv": b"x\n1\n"}
    sources_df = create_sources(spark, tmp_path, files)
    run = Run()

    def resume():
        chain = create_chain(spark, tmp_path, piece_bytes)
        chain.land_sources(sources_df, run)
        chain.drain()
        return chain

    chain = despite_stops(resume)
    assert_encoded(spark, "a", "b")
    assert_rows(spark.table("raw.t"), [(1,)])
    assert read_files(chain.store.path("central", "raw")) == files
    assert chain.ingest.audit.read().count() == 2
    assert_rows(chain.encoder.runs.read().select("status"), [("encoded",)])
    assert_rows(
        chain.router.statuses.read().select("object_name", "status"),
        [
            (RESULT_OBJECT, "launched"),
            ("raw/t.csv", "loaded"),
            (ENCODED_OBJECT, "loaded"),
        ],
    )


@PARAMETRIZE_PIECE_BYTES
def test_encodes_latest_valid_result_file(spark, tmp_path, piece_bytes):
    # The last two files are deliberately invalid: one has too many categories, one is corrupt.
    contents = [
        make_result_file("old"),
        make_result_file("good"),
        make_result_file(*"abcdefghijklmnop"),
        b"cut",
    ]
    chain = create_chain(spark, tmp_path, piece_bytes)
    landed_df = chain.land_sources(
        create_sources(spark, tmp_path, *({"result.parquet": c} for c in contents))
    )
    chain.drain()
    runs = chain.encoder.runs.read().orderBy("precedence").collect()
    assert [run.status for run in runs] == ["superseded", "encoded", "failed", "failed"]
    assert runs[1].mapping == [("kind", "good", 0)]
    assert "kind" in runs[2].error
    assert_encoded(spark, "good")

    late_df = create_sources(
        spark, tmp_path / "late", {"result.parquet": make_result_file("late")}
    )
    chain.land_sources(late_df, Run(started_at=START_TIME))
    chain.drain()
    assert_encoded(spark, "good")
    assert_rows(
        spark.read.parquet(chain.store.path("central", ENCODED_OBJECT)), [(0, "good")]
    )

    chain.publish(landed_df.union(landed_df), "announced again")
    chain.drain()
    assert_encoded(spark, "good")
    assert chain.encoder.runs.read().filter("status = 'encoded'").count() == 2
    assert chain.router.statuses.read().filter("status = 'loaded'").count() == 2


def test_output_is_fully_overwritten_regardless_of_previous_size(spark, tmp_path):
    chain = create_chain(spark, tmp_path, piece_bytes=1)
    write_files(
        tmp_path / "chain/buckets",
        {f"central/{ENCODED_OBJECT}": make_result_file("old")},
    )
    for kinds in ("abc", "d", "ef"):
        files = {"result.parquet": make_result_file(*kinds)}
        chain.land_sources(create_sources(spark, tmp_path / kinds, files))
        chain.drain()
        assert_encoded(spark, *kinds)
        output_df = spark.read.parquet(chain.store.path("central", ENCODED_OBJECT))
        assert_rows(output_df, enumerate(kinds))
    parts = [f"{ENCODED_OBJECT}/part-0000{i}.parquet" for i in (0, 1)]
    assert_rows(
        chain.store.inventory().select("object_name"), zip([RESULT_OBJECT, *parts])
    )


def test_concurrent_stages_process_files_end_to_end(spark, tmp_path):
    chain = create_chain(spark, tmp_path)
    append_stream_input(tmp_path / "events", make_close_events((2, "d.csv", b"x\n2\n")))
    watcher = chain.watcher(stream_parquet(spark, f"{tmp_path}/events"))
    with chain.running(watcher, interval="100 milliseconds") as queries:
        sources_df = create_sources(
            spark, tmp_path, {"result.parquet": make_result_file("a")}
        )
        chain.land_daily(sources_df, retry_delay=timedelta(0))
        append_stream_input(
            tmp_path / "events",
            make_close_events((1, "d.csv", b"x\n1\n"), (3, "d.csv", b'"')),
        )
    assert not any(query.isActive for query in queries)
    assert_encoded(spark, "a")
    assert_rows(spark.table("sftp.d"), [(2,)])
    summary_df = chain.router.table_summary().select("table_name", "loads", "failures")
    assert_rows(summary_df, [("d", 2, 1), ("encoded", 1, 0)])


def test_rejects_cyclic_routing_rules(spark, tmp_path):
    with pytest.raises(ValueError, match="back to it"):
        DeliveryChain(
            spark, str(tmp_path), rules=(Rule(ENCODE, ".parquet", is_suffix=True),)
        )


def test_cli_ingests_and_routes_files_to_tables(spark, tmp_path, capsys):
    root = f"{tmp_path}/root"
    remote = write_files(tmp_path / "remote", {"a.csv": b"x\n1\n"})
    inbox = write_files(tmp_path / "inbox", {"b.csv": b"x\n2\n"})
    create_sources(spark, tmp_path, {"c.csv": b"x\n3\n"}).write.parquet(
        f"{tmp_path}/sources"
    )
    assert main(["ingest", root, remote, "central", "--prefix", "/in/"], spark) == 0
    assert main(["ingest", root, f"{tmp_path}/absent", "central"], spark) == 1
    assert (
        main(
            ["ingest", root, remote, "central", "--prefix", "in", "--changed-only"],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out.endswith("0 files written, 0 failed\n")
    assert main(["daily", root, f"{tmp_path}/sources"], spark) == 0
    assert main(["watch", root, inbox, "central", "--settle-seconds", "0"], spark) == 0
    assert '{"released": "b.csv", "size_bytes": 4, "md5": "' in capsys.readouterr().out
    assert (
        main(["watch", root, f"{tmp_path}/absent", "central", "--host", "gone"], spark)
        == 1
    )
    assert main(["route", root], spark) == 0
    assert [spark.table(name).first().x for name in ("`in`.a", "sftp.b", "raw.c")] == [
        1,
        2,
        3,
    ]


def test_cli_route_consumes_external_notifications(spark, tmp_path):
    root = write_files(tmp_path / "root", {"buckets/central/raw/theirs.csv": b"x\n4\n"})
    attributes = {
        "bucketId": "central",
        "objectId": "raw/theirs.csv",
        "eventType": FINALIZE,
    }
    delivery = {
        "delivery_id": 1,
        "received_at": START_TIME,
        "body": envelope(attributes),
    }
    append_stream_input(tmp_path / "feed", pa.Table.from_pylist([delivery]))
    for options in ([], ["--feed", f"{tmp_path}/feed"], ["--feed", f"{tmp_path}/feed"]):
        assert main(["route", root, *options], spark) == 0
    assert_rows(spark.table("raw.theirs"), [(4,)])
    assert_rows(
        DeliveryChain(spark, root).router.statuses.read().select("status"),
        [("loaded",)],
    )


def test_cli_encodes_and_loads_file(spark, tmp_path, capsys):
    export_path = write_export(tmp_path / "export", {"id": [1, 2], "kind": ["b", "a"]})
    assert main(["encode", export_path, f"{tmp_path}/out"], spark) == 1
    assert "po_priority_common_key" in capsys.readouterr().err
    assert (
        main(
            ["encode", export_path, f"{tmp_path}/out", "--detect", "--single-file"],
            spark,
        )
        == 0
    )
    output_path = f"{tmp_path}/out/encoded.parquet"
    assert pq.ParquetFile(output_path).read().to_pydict() == {
        "kind": [1, 0],
        "id": [1, 2],
    }
    assert (
        main(["load", output_path, "lab/codes.parquet", f"{tmp_path}/tables"], spark)
        == 0
    )
    assert (
        main(["load", output_path, "lab/codes.csv", f"{tmp_path}/tables"], spark) == 1
    )
    assert_rows(spark.table("lab.codes"), [(1, 1), (0, 2)])


def test_cli_restores_and_rebuilds_from_object_versions(spark, tmp_path, given_dir):
    versions_path = f"{given_dir}/bucket_objects.parquet"
    assert (
        main(["restore", versions_path, f"{tmp_path}/area", "2026-03-10"], spark) == 0
    )
    assert main(["rebuild", versions_path, f"{tmp_path}/tables"], spark) == 0
    assert read_files(tmp_path / "area") and spark.catalog.tableExists("raw.patients")
