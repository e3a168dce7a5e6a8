"""After any experiment registry edit, the stored units and arms match a full recompute."""

import random
from datetime import date, timedelta
from itertools import chain

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from liftwatch import Warehouse
from liftwatch.operators.events import with_ctr
from liftwatch.operators.registry import ExperimentRegistry
from liftwatch.periods import as_utc
from liftwatch.plans import ingestion, streams
from liftwatch.plans.ingestion_sql import EXPERIMENT_UNITS_UPSERT
from liftwatch.plans.streams_sql import STREAM_EXPERIMENT_MONITOR
from liftwatch.sinks import monitored, registered
from liftwatch.sinks.commits import CommitLog
from liftwatch.sinks.monitored import MonitoredArmsTable
from liftwatch.sinks.registered import RegisteredUnits
from liftwatch.streaming.runner import StreamRun
from liftwatch.streaming.upkeep import monitor_experiments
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


def experiment(experiment_id, start_day, end_day=None, arms=(1, 2)):
    return (
        experiment_id,
        start_day and date(2023, 1, start_day),
        end_day and date(2023, 1, end_day),
        *arms,
    )


def make_daily_arrivals(day):
    """Generate the rows received on a January day. Some arrive two days late, and each day has a new user ID."""
    rng = random.Random(day)
    noon = as_utc(f"2023-01-{day:02d} 12:00")
    users = [*range(8), 100 + day, None]
    event_times = (
        noon - timedelta(days=rng.choice([0, 0, 0, 2]), minutes=rng.randrange(721))
        for _ in range(40)
    )
    action_types = ["view", "view", "like", None]
    return [
        action(
            rng.choice(users),
            ts,
            rng.choice(action_types),
            arm=rng.randrange(4),
            received=noon,
        )
        for ts in event_times
    ]


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given days' feed events and the given experiments to a new directory."""

    def write(days, *experiments):
        feed = [row for day in days for row in make_daily_arrivals(day)]
        return write_tables(
            tmp_path_factory.mktemp("tables"),
            feed_actions=feed,
            experiments=experiments,
        )

    return write


@pytest.fixture
def upsert(spark, tmp_path):
    return lambda data, **options: ingestion.experiment_units_upsert(
        spark, data, output=str(tmp_path), **options
    )


UNCHANGED_EXPERIMENT = experiment(1, 2)
EDITS = {
    "added and withdrawn": [[], [experiment(2, 3, 9)], [], [experiment(2, 3, 9)]],
    "ended and reopened": [
        [experiment(2, 3)],
        [experiment(2, 3, 4)],
        [experiment(2, 3, 5)],
        [experiment(2, 3)],
    ],
    "run backwards": [
        [experiment(2, 4, 6)],
        [experiment(2, 4, 1)],
        [experiment(2, 4, 2)],
        [experiment(2, 4, 4)],
    ],
    "redefined": [
        [experiment(2, 3)],
        [experiment(2, 1)],
        [experiment(2, 1, 5, (0, 2))],
        [experiment(2, None)],
    ],
}


@pytest.mark.parametrize("versions", EDITS.values(), ids=EDITS)
def test_rerun_matches_full_recompute_as_log_grows(tables, upsert, versions):
    for last_day, edited_experiments in enumerate(versions, 6):
        data = tables(range(1, last_day + 1), UNCHANGED_EXPERIMENT, *edited_experiments)
        assert_same_rows(upsert(data), run_sql(data, EXPERIMENT_UNITS_UPSERT))


def test_interrupted_correction_is_applied_exactly_once(tables, upsert, tmp_path):
    upsert(tables(range(1, 7), UNCHANGED_EXPERIMENT))
    data = tables(range(1, 8), experiment(1, 2, 4), experiment(2, 5))
    with stopping(RegisteredUnits, "apply", at_call=1), pytest.raises(Stopped):
        upsert(data)
    with stopping(CommitLog, "commit", at_call=1), pytest.raises(Stopped):
        upsert(tables(range(1, 8)))
    assert_same_rows(upsert(data), run_sql(data, EXPERIMENT_UNITS_UPSERT))
    commit_dirs = set(tmp_path.glob("experiment_units/0*"))
    assert_same_rows(upsert(data), run_sql(data, EXPERIMENT_UNITS_UPSERT))
    assert set(tmp_path.glob("experiment_units/0*")) == commit_dirs


def totals(data):
    """Return each experiment's unit, view and like totals from a full recompute."""
    aggregates = "count(*), sum(views)::BIGINT, sum(likes)::BIGINT"
    rows = collect_tuples(
        run_sql(
            data,
            f"SELECT experiment_id, {aggregates} FROM ({EXPERIMENT_UNITS_UPSERT}) GROUP BY ALL",
        )
    )
    return {exp_id: metrics for exp_id, *metrics in rows}


def expected_restatements(changes, data_before, data_after):
    snapshots = totals(data_before), totals(data_after)
    metric_pairs = {
        exp_id: zip(*(snapshot.get(exp_id, [0, 0, 0]) for snapshot in snapshots))
        for exp_id in changes
    }
    return [
        (exp_id, change, *chain.from_iterable(metric_pairs[exp_id]))
        for exp_id, change in changes.items()
    ]


def test_restatements_record_each_edit_type_and_its_impact(
    spark, tables, upsert, tmp_path
):
    old = (
        experiment(3, 1),
        experiment(4, 3),
        experiment(5, 2, 3),
        experiment(6, 2),
        experiment(8, 1),
    )
    new = (
        experiment(2, 3),
        experiment(4, 3, 4, (0, 2)),
        experiment(5, 2),
        experiment(6, 2, 4),
        experiment(7, 20),
    )
    data_before = tables(range(1, 7), UNCHANGED_EXPERIMENT, *old)
    data_after = tables(range(1, 7), UNCHANGED_EXPERIMENT, *new)
    upsert(data_before)
    assert not (tmp_path / "restatements").exists()
    upsert(tables(range(1, 9), UNCHANGED_EXPERIMENT, *new, experiment(8, None)))
    edit_types = [
        "added",
        "withdrawn",
        "redefined",
        "extended",
        "shortened",
        "added",
        "withdrawn",
    ]
    restatements_df = spark.read.parquet(str(tmp_path / "restatements"))
    assert collect_tuples(restatements_df.drop("revision")) == expected_restatements(
        dict(enumerate(edit_types, 2)), data_before, data_after
    )


def test_restatement_missed_by_crashed_run_is_recorded_exactly_once(
    spark, tables, upsert, tmp_path
):
    running, ended, withdrawn = (
        tables(range(1, 7), *registry)
        for registry in ([UNCHANGED_EXPERIMENT], [experiment(1, 2, 4)], [])
    )
    upsert(running)
    with stopping(registered, "write_partition", at_call=1), pytest.raises(Stopped):
        upsert(ended)
    upsert(withdrawn)
    written_files = set(tmp_path.glob("restatements/*/*.parquet"))
    upsert(withdrawn)
    assert set(tmp_path.glob("restatements/*/*.parquet")) == written_files
    restatements_df = (
        spark.read.parquet(str(tmp_path / "restatements"))
        .orderBy("revision")
        .drop("revision")
    )
    expected = expected_restatements(
        {1: "shortened"}, running, ended
    ) + expected_restatements({1: "withdrawn"}, ended, withdrawn)
    assert list(map(tuple, restatements_df.collect())) == expected


def test_backfilling_late_rows_preserves_registry_edits(tables, upsert):
    upsert(tables([1, 3, 5], UNCHANGED_EXPERIMENT, experiment(2, 1)), cuts=[])
    upsert(tables([1, 3, 5, 7], experiment(1, 2, 4), experiment(3, 1)), cuts=[])
    for days in ([1, 3, 5, 6, 7], [1, 2, 3, 5, 6, 7]):
        data = tables(days, experiment(1, 2, 4), experiment(3, 1))
        assert_same_rows(upsert(data, cuts=[]), run_sql(data, EXPERIMENT_UNITS_UPSERT))


def test_edits_require_only_rows_from_affected_days(tables, upsert):
    upsert(tables(range(1, 7), UNCHANGED_EXPERIMENT))
    edited_experiments = experiment(1, 2, 4), experiment(2, 4)
    full_log_result = run_sql(
        tables(range(1, 7), *edited_experiments), EXPERIMENT_UNITS_UPSERT
    )
    assert_same_rows(upsert(tables(range(4, 7), *edited_experiments)), full_log_result)


def test_edit_requiring_expired_rows_fails_unless_partial_backfill_is_allowed(
    tables, upsert
):
    upsert(tables(range(1, 7), UNCHANGED_EXPERIMENT))
    edited_data = tables(range(4, 7), UNCHANGED_EXPERIMENT, experiment(2, 3))
    with pytest.raises(
        ValueError,
        match="experiment 2 has changed, but its rows of 2023-01-03 are gone",
    ):
        upsert(edited_data)
    retained_log_result = run_sql(
        tables(range(4, 7), experiment(2, 3)), EXPERIMENT_UNITS_UPSERT
    )
    assert_same_rows(
        upsert(edited_data, allow_expired=True).filter("experiment_id = 2"),
        retained_log_result,
    )
    with pytest.raises(ValueError, match="experiment 1 has changed"):
        upsert(tables(range(4, 7), experiment(1, 2, 2)), allow_expired=True)


def test_compaction_keeps_corrections_and_drops_withdrawn_experiments(
    spark, tables, tmp_path
):
    def make_registry(*experiments):
        return ExperimentRegistry.of(
            Warehouse(spark, tables([], *experiments)).table("experiments")
        )

    table = RegisteredUnits(spark, str(tmp_path), fan_in=2)
    first_batch_df = feed_log(spark, make_daily_arrivals(3) + make_daily_arrivals(4))
    table.follow(
        make_registry(UNCHANGED_EXPERIMENT, experiment(2, 1)), feed_log(spark, [])
    )
    table.apply(first_batch_df, "first")
    table.follow(make_registry(experiment(1, 2, 3)), first_batch_df)
    table.apply(feed_log(spark, make_daily_arrivals(5)), "second")
    assert_same_rows(
        with_ctr(table.read()),
        run_sql(tables([3, 4, 5], experiment(1, 2, 3)), EXPERIMENT_UNITS_UPSERT),
    )
    assert collect_tuples(
        spark.read.parquet(str(max(tmp_path.glob("0*/rows"))))
        .select("experiment_id")
        .distinct()
    ) == [(1,)]


class MonitorHarness:
    """Runs the streaming experiment monitor against a growing log and a registry that is edited in place."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "data"
        self.output = str(base_dir / "output")
        self.data = write_tables(self.folder)

    def receive(self, *days):
        write_tables(
            self.folder,
            feed_actions=[row for day in days for row in make_daily_arrivals(day)],
        )

    def register(self, *experiments):
        pq.write_table(
            arrow_table("experiments", experiments),
            self.folder / "experiments" / "0001.parquet",
        )

    def run(self):
        return streams.stream_experiment_monitor(
            self.spark, self.data, output=self.output
        )

    def expected(self):
        return run_sql(self.data, STREAM_EXPERIMENT_MONITOR)


@pytest.fixture
def monitor(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path)
    harness.receive(1, 2, 3, 4, 5)
    return harness


def test_resumed_monitor_matches_full_recompute_after_each_edit_type(monitor):
    for day, versions in enumerate(zip(*EDITS.values()), 6):
        edited_experiments = [
            (exp_id, *entry[1:])
            for exp_id, version in enumerate(versions, -4)
            for entry in version
        ]
        monitor.register(UNCHANGED_EXPERIMENT, *edited_experiments)
        monitor.receive(day)
        assert_same_rows(monitor.run(), monitor.expected())


def test_monitor_applies_edit_without_source_log_and_skips_unaffected_arms(
    monitor, tmp_path
):
    monitor.register(experiment(1, 4), experiment(2, 4))
    monitor.run()
    unaffected_files = set(
        tmp_path.glob("output/experiment_arms/experiment_id=1/*/*.parquet")
    )
    monitor.register(experiment(1, 4), experiment(3, 1, 3, (0, 3)))
    full_log_result = monitor.expected()
    (monitor.folder / "feed_actions" / "0002.parquet").unlink()
    assert_same_rows(monitor.run(), full_log_result)
    assert len(unaffected_files) == 2 and all(
        file.exists() for file in unaffected_files
    )
    assert not list(tmp_path.glob("output/experiment_arms/experiment_id=2/*/*.parquet"))
    monitor.register()
    assert monitor.run().isEmpty()


def test_crash_before_or_after_edit_commit_leaves_no_stale_arms(monitor):
    original_registry = (UNCHANGED_EXPERIMENT, experiment(2, 3))
    edited_registry = (experiment(1, 2, 3), experiment(3, 1))
    monitor.register(*original_registry)
    monitor.run()
    for patch_target, step, at_call, retry_registry in [
        (CommitLog, "commit", 1, original_registry),
        (monitored, "upsert_summaries", 2, edited_registry),
    ]:
        monitor.register(*edited_registry)
        with stopping(patch_target, step, at_call), pytest.raises(Stopped):
            monitor.run()
        monitor.register(*retry_registry)
        assert_same_rows(monitor.run(), monitor.expected())


def test_retried_batch_is_counted_once_using_current_registry(monitor):
    monitor.register(UNCHANGED_EXPERIMENT, experiment(2, 3))
    with stopping(CommitLog, "commit", at_call=1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        monitor.run()
    monitor.register(experiment(1, 2, 3))
    assert_same_rows(monitor.run(), monitor.expected())


def test_running_monitor_applies_edit_in_next_batch(spark, monitor):
    warehouse = Warehouse(spark, monitor.data)
    run = StreamRun(spark, monitor.output, every="50 milliseconds")
    query = monitor_experiments(
        warehouse.stream("feed_actions"),
        lambda: ExperimentRegistry.of(warehouse.table("experiments")),
        run,
    )
    try:
        query.processAllAvailable()
        monitor.register(UNCHANGED_EXPERIMENT)
        monitor.receive(6)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        MonitoredArmsTable(spark, monitor.output).read(), monitor.expected()
    )


def test_monitor_compaction_drops_withdrawn_units_but_keeps_daily_history(
    spark, tables, tmp_path
):
    def make_registry(*experiments):
        return ExperimentRegistry.of(
            Warehouse(spark, tables([], *experiments)).table("experiments")
        )

    arms = MonitoredArmsTable(spark, str(tmp_path), fan_in=2)
    arms.follow(make_registry(UNCHANGED_EXPERIMENT))
    for batch_id, day in enumerate([3, 4, 5]):
        arms.apply(feed_log(spark, make_daily_arrivals(day)), batch_id)
    arms.follow(make_registry(experiment(2, 1, arms=(3, 1))))
    assert_same_rows(
        arms.read(),
        run_sql(
            tables([3, 4, 5], experiment(2, 1, arms=(3, 1))), STREAM_EXPERIMENT_MONITOR
        ),
    )
    for table_name in ("rows", "totals"):
        latest_df = spark.read.parquet(
            str(max(tmp_path.glob(f"monitored_units/0*/{table_name}")))
        )
        assert collect_tuples(latest_df.select("experiment_id").distinct()) == [(2,)]
