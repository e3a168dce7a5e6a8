"""Tests for log scan counts and OS attribution in the per-OS report, with and without broadcast joins."""

import pytest
from pyspark.sql.functions import udf

from liftwatch import Warehouse
from liftwatch.operators import frames
from liftwatch.plans import reports, reports_sql
from tests.support import (
    AS_IF_LARGE,
    action,
    assert_rows,
    assert_same_rows,
    message,
    run_sql,
    settings,
    write_tables,
)

# The misspelt action and OS values are synthetic test cases.
FEED = [
    # Last valid OS was recorded long before the report week; also active just before the week starts.
    action(1, "2022-11-01", os="Android"),
    action(1, "2023-01-07 23:59:59.999999", os=None),
    *[action(1, "2023-01-08", os="ios")] * 2,
    # Switched OS after the report week, then again too late for the as-of cutoff.
    action(2, "2023-01-14 23:59:59.999999", "like"),
    action(2, "2023-01-15", os="Android"),
    action(2, "2023-01-15 11:00"),
    # Both OS values at the same timestamp.
    action(3, "2023-01-09"),
    action(3, "2023-01-09", None, "Android"),
    # Switched OS during the report week.
    action(4, "2023-01-08", os="Android"),
    action(4, "2023-01-10", "View"),
    # Null OS, user ID or event time.
    action(5, "2023-01-08", os=None),
    action(None, "2023-01-08"),
    action(4, None, os="Android", received="2023-01-12"),
    # Only sends messages during the report week.
    action(6, "2023-01-07"),
]
MESSAGES = [
    *[message(6, 1, "2023-01-11")] * 2,
    message(6, None, "2023-01-11"),
    message(7, 6, "2023-01-08"),
    message(None, 6, "2023-01-08"),
    message(6, 1, None, "2023-01-08"),
]


@pytest.fixture(params=[frames.BROADCAST_ROWS, 0], ids=["few users", "many users"])
def data(request, spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", request.param)
    with settings(spark, AS_IF_LARGE):
        yield write_tables(tmp_path, feed_actions=FEED, message_actions=MESSAGES)


def test_resolves_os_from_full_history_but_counts_only_report_week(spark, data):
    report_df = reports.app_report_by_os(spark, data)
    assert_rows(
        report_df.selectExpr("os", "day(date)", "views", "likes", "messages_sent"),
        *[("Android", 8, 2, 0, 0), ("Android", 9, 1, 0, 0), ("Android", 14, 0, 1, 0)],
        *[("iOS", 8, 1, 0, 0), ("iOS", 10, 0, 0, 0), ("iOS", 11, 0, 0, 3)],
        ("unknown", 8, 1, 0, 1),
    )
    assert_same_rows(report_df, run_sql(data, reports_sql.APP_REPORT_BY_OS))


def test_each_log_is_scanned_once(spark, data, monkeypatch):
    def with_row_counter(log_df, counter):
        return log_df.filter(
            udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()()
        )

    row_counters = [spark.sparkContext.accumulator(0) for _ in range(2)]
    log_dfs = list(
        map(
            with_row_counter,
            Warehouse(spark, data).logs("action", "os", "receiver_id"),
            row_counters,
        )
    )
    monkeypatch.setattr(Warehouse, "logs", lambda *_: log_dfs)
    reports.app_report_by_os(spark, data).collect()
    assert [counter.value for counter in row_counters] == [len(FEED), len(MESSAGES)]
