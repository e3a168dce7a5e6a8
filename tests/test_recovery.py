"""Interrupted or repeated jobs produce the same tables as a single successful run."""

import itertools
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from liftwatch import Warehouse, files, scratch
from liftwatch.operators.frames import parameter_grid
from liftwatch.periods import as_utc
from liftwatch.plans import ingestion, ingestion_sql, reports
from liftwatch.sinks import deliveries, incremental
from liftwatch.sinks.deliveries import find_pending_batches
from liftwatch.sinks.incremental import DailyKpiTable, FirstEntries
from liftwatch.sinks.merged import MergedTable
from liftwatch.sinks.outbox import Outbox, scheduled_run_id, scheduled_run_id_sql
from liftwatch.sinks.partitions import read_stored, write_partition
from liftwatch.sinks.runs import RunOutput
from tests.support import (
    Stopped,
    action,
    arrow_table,
    assert_same_rows,
    feed_log,
    run_sql,
    stopping,
    collect_tuples,
    write_tables,
)


class Totals(MergedTable):
    schema = "key string, amount bigint"
    combine = {"amount": "sum"}


def test_failed_publish_preserves_previous_report(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    outbox.publish("monday", chart=spark.range(2))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "IF(id = 99, raise_error('stopped'), id) AS id"
    )
    for run_id in ("monday", "tuesday"):
        with pytest.raises(PySparkException, match="stopped"):
            outbox.publish(run_id, summary=spark.range(1), chart=failing_df)
    assert collect_tuples(outbox.read("chart", "id bigint")) == [
        ("monday", 0),
        ("monday", 1),
    ]
    assert outbox.read("summary", "id bigint").isEmpty()


def test_rerun_overwrites_only_its_own_report(spark, tmp_path):
    monday = as_utc("2023-01-09 11:00")
    tuesday = as_utc("2023-01-10 11:00")
    feed = [
        action(1, "2023-01-08 20:00"),
        action(2, "2023-01-08 21:00", received="2023-01-09 12:00"),
    ]
    attempts = [
        (1, "feed_report", monday, monday, "success"),
        (2, "feed_report", tuesday, tuesday, "success"),
    ]
    reruns = [
        (3, "feed_report", monday, tuesday, "success"),
        (4, "feed_report", tuesday, tuesday, "failed"),
    ]

    def replay(name, job_runs):
        data = write_tables(tmp_path / name, feed_actions=feed, job_runs=job_runs)
        return collect_tuples(
            reports.outbox_publish_retries(spark, data, output=str(tmp_path)).select(
                "attempt_id", "views"
            )
        )

    assert replay("first", attempts) == [(1, 1), (2, 0)]
    assert replay("second", reruns) == [(2, 0), (3, 2)]


@pytest.mark.parametrize(
    "time", ["2023-01-15 11:00", "2023-03-12 02:30:05.000010", "1969-12-31 23:59:59"]
)
def test_run_ids_agree_between_python_and_sql(spark, time):
    times_df = parameter_grid(spark, "due timestamp", [as_utc(time)])
    assert collect_tuples(
        times_df.selectExpr(scheduled_run_id_sql("alert", "due"))
    ) == [(scheduled_run_id("alert", time),)]


@pytest.mark.parametrize("run_id", ["", "..", "a/../..", "*"])
def test_rejects_path_unsafe_run_ids(spark, tmp_path, run_id):
    with pytest.raises(ValueError, match="cannot be used as an id"):
        RunOutput(spark, str(tmp_path), run_id)


@pytest.mark.parametrize(
    ("job", "module", "last_step"),
    [
        (ingestion.daily_kpi_upsert, incremental, "upsert_summaries"),
        (ingestion.first_entry_upsert, files, "create_marker"),
        (ingestion.experiment_units_upsert, files, "create_marker"),
    ],
    ids=["daily_kpis", "first_entries", "experiment_units"],
)
def test_upsert_resumes_after_mid_batch_crash(
    spark, awkward_data, tmp_path, job, module, last_step
):
    with stopping(module, last_step, at_call=2), pytest.raises(Stopped):
        job(spark, awkward_data, output=str(tmp_path))
    expected = run_sql(awkward_data, getattr(ingestion_sql, job.__name__.upper()))
    for _ in range(2):
        assert_same_rows(job(spark, awkward_data, output=str(tmp_path)), expected)


@pytest.mark.parametrize(
    "job",
    [
        ingestion.daily_kpi_upsert,
        ingestion.first_entry_upsert,
        ingestion.experiment_units_upsert,
    ],
)
def test_upsert_processes_appended_rows(spark, tmp_path, job):
    write_tables(tmp_path / "data", experiments=[(1, date(2023, 1, 1), None, 1, 2)])
    batches = [
        [action(1, "2023-01-02"), action(1, "2023-01-09 10:00")],
        [
            action(1, "2023-01-09 11:00", "like"),
            action(2, "2023-01-01", received="2023-01-09 11:00"),
        ],
        # One row's arrival time equals the high-water mark, and the other's is earlier.
        [action(3, "2023-01-09 11:00"), action(2, "2023-01-08")],
    ]
    for rows in batches:
        data = write_tables(tmp_path / "data", feed_actions=rows)
        expected = run_sql(data, getattr(ingestion_sql, job.__name__.upper()))
        assert_same_rows(job(spark, data, output=str(tmp_path)), expected)


def test_new_cutoff_splits_merged_batch_unless_rows_expired(spark, tmp_path):
    def run_upsert(name, days, cutoffs):
        data = write_tables(
            tmp_path / name, feed_actions=[action(1, f"2023-01-0{day}") for day in days]
        )
        kpis_df = ingestion.daily_kpi_upsert(
            spark, data, cuts=cutoffs, output=str(tmp_path)
        )
        return collect_tuples(
            kpis_df.selectExpr("day(date) AS day", "views", "last_delivery")
        )

    assert run_upsert("first", [1, 2, 3], []) == [(1, 1, 1), (2, 1, 1), (3, 1, 1)]
    assert run_upsert("cut", [1, 2, 3], ["2023-01-02"]) == [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 2),
    ]
    assert run_upsert("expired", [4], ["2023-01-02"]) == [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 2),
        (4, 1, 2),
    ]
    with pytest.raises(ValueError, match="earlier rows are gone"):
        run_upsert("too late", [4], ["2023-01-02", "2023-01-03"])


def test_expiring_log_repeats_full_scan_only_for_out_of_order_files(spark, tmp_path):
    log_dir = tmp_path / "data" / "feed_actions"
    log_dir.mkdir(parents=True)

    def ingest_file(filename, *times):
        """Return (total views, full scans) after an upsert. Reusing a filename expires that file's old rows."""
        pq.write_table(
            arrow_table(
                "feed_actions", [action(1, f"2023-01-{time}") for time in times]
            ),
            log_dir / filename,
        )
        with mock.patch.object(
            deliveries, "_growth", wraps=deliveries._growth
        ) as full_scan_spy:
            kpis_df = ingestion.daily_kpi_upsert(
                spark, str(log_dir.parent), cuts=[], output=str(tmp_path)
            )
        return kpis_df.selectExpr("sum(views)").first()[0], full_scan_spy.call_count

    assert ingest_file("even", "02") == (1, 0)
    assert ingest_file("even", "04") == (2, 1)
    assert ingest_file("odd", "05 10:00", "05 12:00") == (4, 0)
    assert ingest_file("even", "06") == (5, 0)
    assert ingest_file("late", "05 11:00") == (6, 1)


def test_future_dated_rows_are_deferred_until_after_their_event_time(spark, tmp_path):
    future_rows = [
        action(user, "2023-01-04 12:00", received="2023-01-02") for user in (1, 5)
    ]
    initial_data = write_tables(
        tmp_path / "first", feed_actions=[action(1, "2023-01-02"), *future_rows]
    )
    expired_data = write_tables(tmp_path / "expired")

    def upsert_last_active(data, as_of):
        entries_df = ingestion.first_entry_upsert(
            spark, data, as_of=as_utc(as_of), output=str(tmp_path)
        )
        return collect_tuples(
            entries_df.selectExpr("user_id", "day(last_active) AS day")
        )

    assert (
        upsert_last_active(initial_data, "2023-01-03")
        == upsert_last_active(expired_data, "2023-01-04 12:00")
        == [(1, 2)]
    )
    assert upsert_last_active(expired_data, "2023-01-04 12:01") == [(1, 4), (5, 4)]


def test_incomplete_batch_is_deferred_until_its_cutoff(spark, tmp_path):
    def run_upsert(new_rows, cutoffs):
        data = write_tables(tmp_path / "data", feed_actions=new_rows)
        kpis_df = ingestion.daily_kpi_upsert(
            spark, data, cuts=cutoffs, open_end=False, output=str(tmp_path)
        )
        return [row[1] for row in collect_tuples(kpis_df)]

    assert run_upsert(
        [action(1, "2023-01-02 09:00"), action(1, "2023-01-03 09:00")], ["2023-01-03"]
    ) == [1]
    assert run_upsert(
        [action(2, "2023-01-03 18:00")], ["2023-01-03", "2023-01-04"]
    ) == [1, 2]


def test_late_row_rewrites_only_its_date_partition(spark, tmp_path):
    table = DailyKpiTable(spark, str(tmp_path))
    table.apply(feed_log(spark, [action(1, "2023-01-02"), action(1, "2023-01-03")]), 1)
    original_files = set((tmp_path / "daily_kpis").rglob("*.parquet"))
    table.apply(feed_log(spark, [action(1, "2023-01-02"), action(2, "2023-01-02")]), 2)
    assert {file.parent.name for file in original_files if file.exists()} == {
        "date=2023-01-03"
    }
    assert collect_tuples(table.read().select("views", "dau", "last_delivery")) == [
        (1, 1, 1),
        (3, 2, 2),
    ]


def collect_crash_outcomes(tmp_path, write, read):
    """Crash an overwrite at each file move and marker write; yield the rows after the crash and after a retry."""
    for step in ("move", "create_marker"):
        for call_number in itertools.count(1):
            output_dir = str(tmp_path / f"{step}-{call_number}")
            write(output_dir, "old")
            try:
                with stopping(files, step, at_call=call_number):
                    write(output_dir, "new")
                break
            except Stopped:
                after_crash = read(output_dir)
            write(output_dir, "new")
            yield after_crash, read(output_dir)


def assert_atomic_and_recoverable(outcomes, old_rows, new_rows):
    after_crash, after_retry = zip(*outcomes)
    assert (
        old_rows in after_crash
        and new_rows in after_crash
        and all(rows in (old_rows, new_rows) for rows in after_crash)
    )
    assert all(rows == new_rows for rows in after_retry)


def test_report_publish_is_atomic_and_recoverable(spark, tmp_path):
    def publish(output_dir, version):
        Outbox(spark, output_dir).publish(
            "monday", chart=spark.range({"old": 2, "new": 3}[version])
        )

    def read(output_dir):
        return collect_tuples(
            Outbox(spark, output_dir).read("chart", "id bigint").select("id")
        )

    assert_atomic_and_recoverable(
        collect_crash_outcomes(tmp_path, publish, read),
        [(0,), (1,)],
        [(0,), (1,), (2,)],
    )


def test_log_reload_is_atomic_and_recoverable(spark, tmp_path):
    late_row = action(3, "2023-01-02", received="2023-01-04")
    invalid_row = action(None, "2023-01-02")
    logs = {
        "old": [action(1, "2023-01-02")],
        "new": [action(2, "2023-01-03"), late_row, invalid_row],
    }
    sources = {
        version: write_tables(tmp_path / version, feed_actions=rows)
        for version, rows in logs.items()
    }

    def load(output_dir, version):
        ingestion.load_feed(spark, sources[version], output=output_dir)

    def read(output_dir):
        return collect_tuples(
            Warehouse(spark, output_dir)
            .feed()
            .selectExpr("user_id", "day(date) AS day")
        )

    assert_atomic_and_recoverable(
        collect_crash_outcomes(tmp_path, load, read), [(1, 2)], [(2, 3), (3, 2)]
    )


def test_failed_overwrite_preserves_partition(spark, tmp_path):
    run_output = RunOutput(spark, str(tmp_path))
    run_output.save("figures", spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        run_output.save(
            "figures",
            spark.range(9).selectExpr("IF(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert spark.read.parquet(str(tmp_path / "figures")).count() == 2


def test_recovers_from_crash_during_non_atomic_directory_rename(spark, tmp_path):
    table_dir = tmp_path / "table"
    write_partition(spark.range(100, 101), str(table_dir), "run", "other")
    with stopping(files, "move", at_call=1), pytest.raises(Stopped):
        write_partition(spark.range(3, numPartitions=3), str(table_dir), "run", 7)
    moved_file, copied_file, _ = table_dir.glob("_pending/*/run=7/*.parquet")
    (table_dir / "run=7").mkdir()
    shutil.move(moved_file, table_dir / "run=7")
    shutil.copy(copied_file, table_dir / "run=7")
    assert collect_tuples(Warehouse(spark, str(tmp_path)).unchecked("table")) == [
        (0, "7"),
        (1, "7"),
        (2, "7"),
        (100, "other"),
    ]
    write_partition(spark.range(5, 6), str(table_dir), "run", 7)
    assert collect_tuples(read_stored(spark, str(table_dir), "id bigint")) == [
        (5,),
        (100,),
    ]


def test_date_partition_is_readable_after_crash_and_retry_is_idempotent(
    spark, tmp_path
):
    table = DailyKpiTable(spark, str(tmp_path))
    late_df = feed_log(spark, [action(2, "2023-01-02")])
    table.apply(feed_log(spark, [action(1, "2023-01-02")]), 1)
    with stopping(files, "move", at_call=2), pytest.raises(Stopped):
        table.apply(late_df, 2)
    assert collect_tuples(table.read().select("views", "dau")) == [(2, 2)]
    table.apply(late_df, 2)
    assert collect_tuples(table.read().select("views", "dau")) == [(2, 2)]


def test_batches_can_be_merged_in_any_order(spark, awkward_data, tmp_path):
    logs = Warehouse(spark, awkward_data).logs("received_at")
    forward_table, reverse_table = (
        FirstEntries(spark, str(tmp_path / name)) for name in ("forward", "backward")
    )
    batches = list(
        find_pending_batches(forward_table, logs, ["2022-12-25", "2023-01-05"])
    )
    for table, ordered_batches in (
        (forward_table, batches),
        (reverse_table, batches[::-1]),
    ):
        for batch in ordered_batches:
            table.apply(
                *(log_df.filter(batch.arrived) for log_df in logs), batch.delivery
            )
    assert_same_rows(forward_table.read(), reverse_table.read())


@pytest.mark.parametrize(
    ("fan_in", "days_left"), [(1, "067"), (2, "03567"), (3, "02567"), (8, "01234567")]
)
def test_merge_removes_only_stale_directories_from_its_own_run(
    spark, tmp_path, fan_in, days_left
):
    increment_df = parameter_grid(spark, Totals.schema, [(None, 1)])
    Totals(spark, str(tmp_path)).merge(increment_df, "day-0")
    table = Totals(spark, str(tmp_path), fan_in)
    for day in range(8):
        snapshot_df = table.read()
        table.merge(increment_df, f"day-{day}")
        assert collect_tuples(snapshot_df) == [(None, max(day, 1))]
    assert collect_tuples(Totals(spark, str(tmp_path)).read()) == [(None, 8)]
    assert (
        "".join(
            commit_dir.name.split("-")[4] for commit_dir in sorted(tmp_path.glob("0*"))
        )
        == days_left
    )


def test_user_day_compaction_preserves_daily_kpis(spark, tmp_path):
    table = DailyKpiTable(spark, str(tmp_path))
    table.fan_in = 2
    for batch_id, users in enumerate([[1, 2], [2, 3], [1], [4, 3]]):
        table.apply(
            feed_log(spark, [action(user, "2023-01-02") for user in users]), batch_id
        )
    assert collect_tuples(
        table.read().select("views", "dau", "first_delivery", "last_delivery")
    ) == [(7, 4, 0, 3)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.scratch_tables(spark) as materialize:
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            scratch.scratch_root(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_scratch_scope_deletes_its_own_tables_even_on_failure(spark):
    def write_scratch_file():
        return Path(
            scratch.stored(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )

    existing_file = write_scratch_file()
    with pytest.raises(Stopped), scratch.scratch_scope():
        with scratch.scratch_scope():
            inner_file = write_scratch_file()
        outer_file = write_scratch_file()
        assert outer_file.exists() and not inner_file.exists()
        raise Stopped
    assert (
        existing_file.exists()
        and write_scratch_file().exists()
        and not outer_file.exists()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(cluster_session)
