"""Test that streaming results match batch results across micro-batch boundaries and after mid-batch failures."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from liftwatch import Warehouse, files
from liftwatch.plans import ingestion, streams, streams_sql
from liftwatch.sinks import incremental, logs, monitored
from liftwatch.sinks.outbox import Outbox
from liftwatch.sources.tables import TABLES
from liftwatch.streaming import intraday
from liftwatch.streaming.runner import StreamRun
from tests import samples
from tests.support import (
    assert_same_rows,
    message,
    run_sql,
    settings,
    stopping,
    collect_tuples,
    write_tables,
)

STREAMED_TABLES = ("feed_actions", "message_actions", "action_lines")
PARTS = 3


def append_next_part(data_dir, part):
    """Append the given third of each streamed table, in arrival order."""
    tables = samples.make_edge_case_tables(seed=3)
    chunks = {"experiments": tables["experiments"]} if part == 0 else {}
    for name in STREAMED_TABLES:
        received_at_index = list(TABLES[name]).index("received_at")
        rows = sorted(tables[name], key=lambda row: row[received_at_index])
        chunks[name] = rows[len(rows) * part // PARTS : len(rows) * (part + 1) // PARTS]
    chunks["action_lines"] += tables["action_lines"][:20]
    return write_tables(data_dir, **chunks)


def expected(job, data):
    return run_sql(data, getattr(streams_sql, job.__name__.upper()))


@pytest.mark.parametrize(
    ("job", "owner", "step"),
    [
        (streams.stream_feed_intraday, files, "create_marker"),
        (streams.stream_alerts, files, "create_marker"),
        (streams.stream_alerts, Outbox, "publish"),
        (streams.stream_daily_kpis, incremental, "upsert_summaries"),
        (streams.stream_line_ingest, logs, "write_partition"),
        (streams.stream_experiment_monitor, monitored, "upsert_summaries"),
        (streams.stream_service_adoption, files, "create_marker"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_recovers_from_failure_between_writes_within_batch(
    spark, tmp_path, job, owner, step
):
    options = {"output": str(tmp_path / "output"), "max_files": 1}
    for part in range(PARTS):
        data = append_next_part(tmp_path / "data", part)
    with stopping(owner, step, at_call=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, data, **options)
    result_df = job(spark, data, **options)
    assert_same_rows(result_df, expected(job, data))
    if job is streams.stream_alerts:
        published_df = Outbox(spark, options["output"]).read(
            "alerts", result_df.schema.toDDL()
        )
        assert_same_rows(
            published_df.drop("run_id"), result_df.filter("reason != 'ok'")
        )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_feed_intraday,
        streams.stream_message_intraday,
        streams.stream_alerts,
        streams.stream_daily_kpis,
        streams.stream_line_ingest,
        streams.stream_experiment_monitor,
        streams.stream_service_adoption,
    ],
)
def test_recovers_from_failure_after_writes_before_checkpoint_commit(
    spark, tmp_path, job
):
    output = tmp_path / "output"
    data = append_next_part(tmp_path / "data", 0)
    assert_same_rows(job(spark, data, output=str(output)), expected(job, data))
    for commits_dir in output.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
    for part in range(1, PARTS):
        append_next_part(tmp_path / "data", part)
    assert_same_rows(
        job(spark, data, output=str(output), max_files=1), expected(job, data)
    )


def test_running_stream_emits_bin_when_valid_event_reaches_bin_deadline(
    spark, tmp_path
):
    data = write_tables(tmp_path / "data")
    run = StreamRun(spark, str(tmp_path / "output"), every="50 milliseconds")
    bins_df = intraday.stream_intraday(
        Warehouse(spark, data).stream("message_actions"), "message"
    )
    query = intraday.append_bins(bins_df, run, "bins")

    def process_rows(*rows):
        messages = [
            message(user, 9, f"2023-01-15 {time}", f"2023-01-15 {received}")
            for user, time, received in rows
        ]
        write_tables(tmp_path / "data", message_actions=messages)
        query.processAllAvailable()
        return collect_tuples(run.read("bins", bins_df.schema.toDDL()))

    try:
        assert process_rows((1, "10:00", "10:00"), (2, "23:00", "10:01")) == []
        assert (
            process_rows(
                (1, "10:14", "10:19:59"),
                (3, "10:19:59.999999", "10:20"),
                (4, "10:14", "10:20"),
            )
            == []
        )
        assert process_rows((3, "10:20", "10:20")) == [
            (datetime(2023, 1, 15, 10), 1, 2)
        ]
    finally:
        query.stop()


BINNING_JOBS = [
    streams.stream_feed_intraday,
    streams.stream_message_intraday,
    streams.stream_alerts,
]


@pytest.mark.parametrize("job", BINNING_JOBS)
def test_emits_closed_bins_without_extra_micro_batch(spark, awkward_data, job):
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        assert_same_rows(job(spark, awkward_data), expected(job, awkward_data))


def test_streaming_ingested_log_matches_source(spark, awkward_data, tmp_path):
    job = streams.stream_feed_intraday
    ingestion.load_feed(spark, awkward_data, output=str(tmp_path))
    assert_same_rows(job(spark, str(tmp_path)), expected(job, awkward_data))


@pytest.mark.parametrize("job", BINNING_JOBS)
def test_max_files_rejects_out_of_order_files(spark, tmp_path, job):
    for part in (2, 1):
        data = append_next_part(tmp_path / "data", part)
    with pytest.raises(ValueError, match="written in order of arrival"):
        job(spark, data, output=str(tmp_path / "output"), max_files=1)
    assert not (tmp_path / "output").exists()


def test_late_rows_for_closed_bin_are_dropped_only_when_enabled(spark, tmp_path):
    def run_stream(times, **options):
        data = write_tables(
            tmp_path / "data",
            message_actions=[message(1, 2, f"2023-01-15 {time}") for time in times],
        )
        bins_df = streams.stream_message_intraday(
            spark, data, output=str(tmp_path), **options
        )
        return [(f"{ts:%H:%M}", sent) for ts, _, sent in collect_tuples(bins_df)]

    assert run_stream(["10:00", "10:20"]) == [("10:00", 1)]
    with pytest.raises(StreamingQueryException, match="after their bins had closed"):
        run_stream(["10:01", "10:21", "10:35"])
    assert run_stream([], skip_stragglers=True) == [("10:00", 1), ("10:15", 2)]


def test_local_stream_defaults_to_one_state_partition_per_core(
    spark, awkward_data, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    streams.stream_service_adoption(session, awkward_data, output=str(tmp_path))
    assert (
        len(list(tmp_path.glob("checkpoints/*/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None
