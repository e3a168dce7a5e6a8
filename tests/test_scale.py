"""Scalability checks for large, skewed logs: column pruning, predicate pushdown and hot key distribution."""

import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest

from liftwatch.plans import audience, experiments, monitoring, reports, validation
from tests import lopsided
from tests.support import AS_IF_LARGE, settings

SKEW_PRONE_JOBS = [
    "activation_funnel",
    "app_report_by_os",
    "arm_crossover_users",
    "ctr_change_attribution",
    "experiment_scorecard",
    "ingest_action_lines",
    "load_feed",
    "log_quality_audit",
    "message_reply_times",
    "messenger_components",
    "next_experiment_split",
    "report_restatements",
    "stream_line_ingest",
    "treatment_spillover_hops",
    "user_sessions",
]
INCREMENTAL_JOBS = [
    "daily_kpi_upsert",
    "experiment_units_upsert",
    "first_entry_upsert",
    "stream_daily_kpis",
    "stream_experiment_monitor",
]


@pytest.fixture(scope="module")
def shuffles(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("lopsided")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(
            lopsided.shuffles, work_dir, SKEW_PRONE_JOBS, INCREMENTAL_JOBS
        ).result()


@pytest.mark.parametrize("name", SKEW_PRONE_JOBS)
def test_shuffle_rows_per_task_are_bounded_on_skewed_input(shuffles, name):
    max_task_rows, _ = shuffles
    assert 0 < max_task_rows[name] < lopsided.ROWS / 15


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_small_batch_does_not_shuffle_large_target_table(shuffles, name):
    _, total_shuffle_rows = shuffles
    assert 100 <= total_shuffle_rows[name] < 3000


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (experiments.welch_ttest, [["user_id", "time", "action", "exp_group"]]),
        (reports.feed_kpis, [["user_id", "time", "action"]]),
        (audience.rolling_active_users, [["user_id", "time"], ["user_id", "time"]]),
        (
            monitoring.scan_anomalies,
            [["user_id", "time", "action", "os"], ["user_id", "time"]],
        ),
    ],
)
def test_each_log_is_scanned_once_with_column_pruning_and_predicate_pushdown(
    spark, sample_data, capsys, job, scans
):
    plan = get_query_plan(job(spark, sample_data), capsys)
    assert [
        re.findall(r"(\w+):", columns)
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == scans
    assert len(
        re.findall(r"PushedFilters: .*GreaterThanOrEqual\(time.*LessThan\(time", plan)
    ) == len(scans)
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_top_feed_users_applies_window_group_limit_before_shuffle(
    spark, sample_data, capsys
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(reports.top_feed_users(spark, sample_data), capsys),
    )


@pytest.mark.parametrize(
    "job",
    [
        experiments.smoothed_ctr,
        experiments.linearized_likes,
        experiments.cumulative_experiment_test,
        experiments.preperiod_adjusted_test,
        validation.experiment_detectable_effect,
    ],
)
def test_users_are_never_shuffled_by_arm(spark, awkward_data, capsys, job):
    with settings(spark, AS_IF_LARGE):
        plan = get_query_plan(job(spark, awkward_data), capsys)
    assert "BroadcastHashJoin" in plan and not re.search(
        r"SortMergeJoin|hashpartitioning\(_group", plan
    )


def test_dau_by_service_scans_each_log_once(spark, awkward_data, capsys):
    assert (
        get_query_plan(audience.dau_by_service(spark, awkward_data), capsys).count(
            "ReadSchema"
        )
        == 2
    )
