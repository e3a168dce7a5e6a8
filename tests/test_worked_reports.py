"""Test audience, report and alert jobs against hand-computed results, with rows on both sides of each boundary."""

from datetime import date, datetime

import pytest

from liftwatch.periods import DAY, MICROSECOND, QUARTER_HOUR, as_utc
from liftwatch.plans import audience, ingestion, monitoring, reports
from liftwatch.sinks.outbox import Outbox
from tests.support import action, assert_rows, assert_same_rows, message, write_tables

DAY_OF_MONTH = "day(date) AS day"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, feed=(), messages=(), options=None, **tables):
        data = write_tables(
            tmp_path / "data", feed_actions=feed, message_actions=messages, **tables
        )
        return job(spark, data, **options or {})

    return run_job


def make_message_series(start, counts, step=QUARTER_HOUR):
    """Build message rows for one user, with `counts[i]` messages at `start + i * step`."""
    return [
        message(1, 2, as_utc(start) + index * step)
        for index, count in enumerate(counts)
        for _ in range(count)
    ]


def test_gap_of_exactly_thirty_minutes_does_not_end_session(run):
    next_session_start = datetime(2023, 1, 3, 0, 40, 0, 1)
    feed = [
        action(1, "2023-01-02 23:40"),
        action(1, "2023-01-02 23:40"),
        action(1, next_session_start, "like"),
    ]
    assert_rows(
        run(audience.user_sessions, feed, [message(1, 2, "2023-01-03 00:10")]),
        (1, datetime(2023, 1, 2, 23, 40), datetime(2023, 1, 3, 0, 10), 3, 2, 0, 1),
        (1, next_session_start, next_session_start, 1, 0, 1, 0),
    )


def test_reply_must_be_strictly_later_and_within_one_day(run):
    noon = as_utc("2023-01-02 12:00")
    delays = {2: 0 * DAY, 3: DAY, 4: DAY + MICROSECOND, 5: QUARTER_HOUR}
    messages = [
        row
        for user, delay in delays.items()
        for row in (message(1, user, noon), message(user, 1, noon + delay))
    ]
    assert_rows(
        run(
            reports.message_reply_times,
            messages=[*messages, message(1, 1, noon), message(1, None, noon)],
        ),
        (date(2023, 1, 2), 6, 2, 1 / 3, (900 + 86_400) / 2, 86_400),
        (date(2023, 1, 3), 2, 0, 0, None, None),
    )


def test_churn_on_empty_day_is_reported_on_next_active_day(run):
    users_by_day = {7: [1, 2], 8: [1, 3, 4], 10: [1]}
    feed = [
        action(user, f"2023-01-{day:02}")
        for day, users in users_by_day.items()
        for user in users
    ]
    assert_rows(
        run(audience.flow_series, feed).selectExpr(
            DAY_OF_MONTH, "component", "base", "value"
        ),
        *[(8, "gone", 0, -1), (8, "new", 1, 2), (8, "retain", 0, 1)],
        *[(10, "gone", 0, -3), (10, "new", 0, 1), (10, "retain", 0, 0)],
    )


def test_cohort_retention_counts_either_service_through_yesterday(run):
    feed = [action(1, "2023-01-10"), action(2, "2023-01-10"), action(2, "2023-01-15")]
    cohorts_df = run(
        audience.cohort_retention, feed, [message(1, 2, "2023-01-14 23:59:59")]
    )
    assert_rows(
        cohorts_df, (date(2023, 1, 10), 0, 2, 2, 1), (date(2023, 1, 10), 4, 2, 1, 0.5)
    )


def test_growth_accounting_starts_weeks_on_sunday_and_uses_full_history(run):
    feed = [
        action(1, "2001-01-01"),
        action(1, "2022-12-18"),
        action(2, "2022-12-24 23:59:59"),
        action(3, "2022-12-11"),
    ]
    weekly_df = run(
        audience.weekly_growth_accounting, feed, [message(2, 1, "2022-12-25")]
    )
    assert weekly_df.count() == 12
    assert_rows(
        weekly_df.filter("service != 'message' AND month(week_start) = 12").drop(
            "week_start"
        ),
        *[
            ("app", 1, 0, 1, 0, -1),
            ("app", 2, 1, 0, 1, -1),
            ("feed", 0, 0, 0, 0, -2),
            ("feed", 2, 1, 0, 1, -1),
        ],
    )


def test_rolling_active_users_uses_1_7_and_28_day_windows(run):
    feed = [action(1, "2022-12-17"), action(2, "2023-01-07"), action(3, "2023-01-13")]
    daily_df = run(audience.rolling_active_users, feed)
    recent_df = daily_df.filter("service = 'app' AND date >= '2023-01-13'").drop(
        "service"
    )
    assert_rows(
        recent_df, (date(2023, 1, 13), 1, 2, 3, 1 / 3), (date(2023, 1, 14), 0, 1, 2, 0)
    )


def test_funnel_counts_ordered_or_simultaneous_steps_within_one_week(run):
    view_time = as_utc("2023-01-07 12:30")
    like_delays = {
        1: [-MICROSECOND, QUARTER_HOUR],
        2: [7 * DAY],
        3: [7 * DAY + MICROSECOND],
        4: [-DAY],
    }
    feed = [action(user, view_time) for user in like_delays] + [
        action(5, "2023-01-08"),
        action(5, "2023-01-08", "like"),
    ]
    feed += [
        action(user, view_time + delay, "like")
        for user, delays in like_delays.items()
        for delay in delays
    ]
    funnel_df = run(
        audience.activation_funnel,
        feed,
        [message(1, 9, view_time), message(2, None, view_time + 7 * DAY)],
    )
    assert_rows(
        funnel_df.selectExpr("day(cohort_date) AS day", "* EXCEPT (cohort_date)"),
        *[
            (7, 1, 4, 1, 0, True),
            (7, 2, 2, 0.5, 604_800, True),
            (7, 3, 1, 0.25, 604_800, True),
        ],
        *[(8, 1, 1, 1, 0, False), (8, 2, 1, 1, 0, False), (8, 3, 0, 0, None, False)],
    )


def test_null_os_is_distinct_from_subtotal(run):
    slices_df = run(
        reports.feed_kpi_slices,
        [action(1, "2023-01-08", os=None), action(1, "2023-01-08", "like", "ios ")],
    )
    assert slices_df.count() == 12
    assert_rows(
        slices_df.filter("all_dates AND all_arms").select(
            "all_os", "os", "views", "likes", "ctr", "users"
        ),
        *[
            (False, "ios ", 0, 1, None, 1),
            (False, None, 1, 0, 0, 1),
            (True, None, 1, 1, 1, 1),
        ],
    )


def test_period_change_lags_by_calendar_days(run):
    feed = [
        action(1, f"2023-01-{day:02}")
        for day, views in {1: 2, 7: 4, 8: 3, 15: 9}.items()
        for _ in range(views)
    ]
    assert_rows(
        run(reports.kpi_period_change, feed).filter("metric = 'views'").drop("metric"),
        (date(2023, 1, 1), 2, None, None, None, None),
        (date(2023, 1, 7), 4, None, None, None, None),
        (date(2023, 1, 8), 3, 4, 2, -0.25, 0.5),
    )


def test_top_feed_users_breaks_ties_by_user_id(run):
    feed = [action(user, "2023-01-08") for user in [*range(1, 12), 11]] + [
        action(0, "2023-01-08", "like")
    ]
    top_users_df = (
        run(reports.top_feed_users, feed)
        .drop("date")
        .filter("position NOT BETWEEN 2 AND 9")
    )
    assert_rows(
        top_users_df, (1, 11, 2, 0, 2 / 12, 0, 1 / 10), (10, 9, 1, 0, 1 / 12, 0, 1 / 11)
    )


def test_row_received_at_report_start_counts_as_restatement(run):
    start = as_utc("2023-01-09 11:00")
    feed = [
        action(1, "2023-01-08", received=start - MICROSECOND),
        action(2, "2023-01-08", received=start),
    ]
    restatements_df = run(
        reports.report_restatements,
        feed,
        job_runs=[(1, "feed_report", start, start, "success")],
    )
    assert_rows(
        restatements_df.filter("metric = 'dau'").select(
            "reported", "current", "missed_share"
        ),
        (1, 2, 0.5),
    )


def test_backfill_rounds_rates_half_to_even_and_preserves_template_literals(
    run, spark, tmp_path
):
    counts = {1: (32, 1), 2: (32, 3), 3: (0, 1), 4: (3, 5), 15: (1, 1)}
    action_types = {
        day: ["view"] * views + ["like"] * likes
        for day, (views, likes) in counts.items()
    }
    feed = [
        action(1, f"2023-01-{day:02}", action_type)
        for day in action_types
        for action_type in action_types[day]
    ]
    options = {
        "feed_template": "{ctr}",
        "app_template": "é {{dau}} {other} %s {",
        "output": str(tmp_path),
    }
    run(
        reports.report_backfill,
        feed,
        [message(1, 2, "2023-01-03"), message(1, 2, "2023-01-09")],
        options,
    )
    reports_df = run(reports.report_backfill, options=options)
    assert_rows(
        reports_df.selectExpr("report", DAY_OF_MONTH, "message"),
        ("app", 3, "é {1} {other} %s {"),
        *[
            ("feed", 1, "3.12%"),
            ("feed", 2, "9.38%"),
            ("feed", 3, "n/a"),
            ("feed", 4, "166.67%"),
        ],
    )
    assert_same_rows(
        Outbox(spark, str(tmp_path))
        .read("summary", reports_df.schema.toDDL())
        .drop("run_id"),
        reports_df,
    )


def test_seasonal_band_requires_five_of_previous_fourteen_days(run):
    messages = make_message_series(
        "2022-12-30 10:45", [50, 1, 2, 3, 4], DAY
    ) + make_message_series("2023-01-13 10:45", [5, 10, 12], DAY)
    result_df = run(
        monitoring.seasonal_anomalies,
        messages=messages + make_message_series("2023-01-10 11:00", [1] * 6, DAY),
    )
    # January 14 has baseline values 1 to 5 and equals its upper bound. January 15 has baseline values 2 to 5 and 10.
    assert_rows(
        result_df.filter("metric = 'msg_sent'").drop("slice", "metric"),
        (datetime(2023, 1, 14, 10, 45), 10, 5, -4, 10, "ok"),
        (datetime(2023, 1, 14, 11), 1, 4, None, None, "no_band"),
        (datetime(2023, 1, 15, 10, 45), 12, 5, -3, 11, "above"),
    )


def test_breaches_exactly_one_hour_apart_merge_into_one_episode(run):
    counts = [2] * 5 + [9, 0, 0, 0, 1] + [2] * 6 + [9, 0, 0, 0, 0, 1]
    times = [
        datetime(2023, 1, 2) + index * QUARTER_HOUR for index in range(len(counts))
    ]
    episodes_df = run(
        monitoring.alert_episodes, messages=make_message_series("2023-01-02", counts)
    ).drop("slice")
    assert_rows(
        episodes_df,
        (times[5], times[9], 2, 1),
        (times[16], times[16], 1, 1),
        (times[21], times[21], 1, 1),
    )


def test_alert_replay_excludes_rows_received_at_run_start(run):
    scheduled_at = as_utc("2023-01-14 10:15")
    started_at = as_utc("2023-01-14 10:17")
    rows = [
        message(1, 2, "2023-01-14 10:14", received_at)
        for received_at in (started_at - MICROSECOND, started_at)
    ]
    rows.append(message(1, 2, scheduled_at))
    attempts = [
        (1, "alert", scheduled_at, started_at, "success"),
        (2, "alert", scheduled_at, started_at + MICROSECOND, "success"),
    ]
    result_df = run(
        monitoring.alert_run_replay,
        messages=make_message_series("2023-01-13", [1] * 5) + rows,
        job_runs=attempts,
    )
    assert_rows(
        result_df.filter("metric = 'msg_sent'").drop("slice", "metric"),
        *[
            (1, datetime(2023, 1, 14, 10), 1, 1, 1, "ok"),
            (2, datetime(2023, 1, 14, 10), 2, 1, 1, "above"),
        ],
    )


def test_drilldown_compares_bin_with_previous_five(run):
    baseline_rows = [
        action(1, f"2023-01-15 {time}", os=None)
        for time in ("09:29:59", "09:30", "10:44:59")
    ]
    current_rows = [
        action(1, f"2023-01-15 {time}") for time in ("10:45", "10:59:59", "11:00")
    ]
    changes_df = run(monitoring.alert_drilldown, baseline_rows + current_rows)
    assert_rows(
        changes_df,
        ("views", "iOS", 1, 2, 0, 2, 2 / 2.4),
        ("views", None, 1, 0, 0.4, -0.4, -0.4 / 2.4),
    )


def test_activity_anomaly_must_exceed_per_user_upper_bound(run):
    daily_counts = {
        1: [1, 2, 3, 4, 5, 0, 11],
        2: [1, 2, 3, 4, 5, 10],
        3: [1, 1, 1, 1, 99],
    }
    counts = [
        (user, day, count)
        for user in daily_counts
        for day, count in enumerate(daily_counts[user], 1)
    ]
    feed = [
        action(user, f"2023-01-0{day}", None)
        for user, day, count in counts
        for _ in range(count)
    ]
    assert_rows(
        run(monitoring.user_activity_anomalies, feed),
        (1, "feed", date(2023, 1, 7), 11, 10),
    )


def test_fault_injection_scales_history_and_current_value(run):
    rules = [
        (1, "messenger", "msg_sent", 1, 0.0),
        (2, "ios", "views", 1, 0.0),
        (3, "messenger", "ctr", 1, 0.0),
    ]
    options = {"levels": [50, 100], "length": 2}
    result_df = run(
        monitoring.alert_fault_drill,
        [],
        make_message_series("2023-01-02", [2, 2, 4, 4]),
        options,
        monitor_rules=rules,
    )
    # Rule 1 fires on any change. Of the halved windows [1 1] 4 4, 2 [1 2] 4 and 2 2 [2 2], only the second triggers it.
    assert_rows(result_df, (1, 50, 1, 2), (1, 100, 2, 1), (2, 50, 0, 0), (2, 100, 0, 0))


def test_quality_audit_counts_each_issue_independently(run):
    feed = [
        action(1, "2023-01-02 10:00", received="2023-01-02 10:19:59.999999"),
        action(1, "2023-01-02 10:00", received="2023-01-02 10:20"),
        action(
            None, "2023-01-02 10:00:01", "View", "iOS ", 5, received="2023-01-02 10:00"
        ),
        action(2, "2023-01-02 10:00", arm=4),
    ]
    assert_rows(
        run(
            ingestion.log_quality_audit,
            feed,
            [message(1, None, None, "2023-01-02")] * 2,
        ),
        ("feed", date(2023, 1, 2), 4, 1, 1, 1, 1, 0, 1, 1, 1),
        ("message", None, 2, 0, 0, 0, 0, 2, 1, 0, 0),
    )
