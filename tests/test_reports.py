"""Test reports and alerts against hand-computed examples and verify their published output."""

from datetime import date, datetime

import pytest

from liftwatch import Warehouse
from liftwatch.operators import anomalies, audience, kpis
from liftwatch.operators.events import with_ctr
from liftwatch.operators.frames import parameter_grid
from liftwatch.periods import QUARTER_HOUR, Period, as_utc
from liftwatch.plans import experiments, ingestion, monitoring, portfolio, reports
from liftwatch.sinks.outbox import Outbox
from tests.support import (
    action,
    assert_same_rows,
    feed_log,
    message,
    message_log,
    collect_records,
    collect_tuples,
    write_tables,
)

CHART_SCHEMA = "date date, metric string, value double"
VALUES = [10, 12, 11, 13, 12, 11, 14, 12, 13, 40]


def january(day):
    return date(2023, 1, day)


def test_single_day_engagement_metrics(spark):
    noon = "2023-01-14 12:00"
    period = Period.days("2023-01-14", "2023-01-14")
    feed_df = feed_log(
        spark,
        [
            *[action(1, noon)] * 3,
            action(1, noon, "like"),
            action(2, noon),
            action(3, noon, "like"),
        ],
    )
    messages_df = message_log(
        spark, [message(*pair, noon) for pair in [(1, 2), (1, 2), (1, 3), (2, 4)]]
    )
    assert collect_tuples(kpis.feed_kpis_yesterday(feed_df, "2023-01-15 11:00")) == [
        (january(14), 4, 2, 0.5, 3)
    ]
    metrics_df = kpis.app_metrics(
        audience.user_days(feed_df, messages_df, period),
        kpis.aggregate_daily_conversations(messages_df, period),
    )
    assert collect_tuples(metrics_df) == [
        (january(14), 2, 4, 0.5, 1.0, 2.0, 4, 2.0, 4 / 3)
    ]


class TestAudience:
    AS_OF = "2023-01-10 11:00"
    WEEK = Period.days_before(AS_OF)

    @pytest.fixture
    def logs(self, spark):
        feed_days_by_user = {0: [2, 3], 1: [2, 3, 4], 3: [4], 4: [9], 5: [10]}
        message_day_by_user = {1: 3, 2: 4, 3: 1, 4: 2, 5: 9}
        feed = [
            action(user, f"{january(day)} 08:00")
            for user, days in feed_days_by_user.items()
            for day in days
        ]
        messages = [
            message(user, 99, f"{january(day)} 08:00")
            for user, day in message_day_by_user.items()
        ]
        return feed_log(spark, feed), message_log(spark, messages)

    def test_service_labels_use_full_history_including_current_day(self, logs):
        labels_df = audience.label_user_services(
            audience.first_entry(*logs, Period.until(self.AS_OF))
        )
        dau_df = audience.dau_by_service(
            audience.user_days(*logs, self.WEEK), labels_df
        )
        assert collect_tuples(dau_df) == [
            (january(3), 1, 1, 0),
            (january(4), 2, 0, 1),
            (january(9), 2, 0, 0),
        ]

    @pytest.mark.parametrize(("fill_gaps", "day_of_loss"), [(False, 9), (True, 5)])
    def test_churn_date_depends_on_gap_filling(self, logs, fill_gaps, day_of_loss):
        flow_df = audience.audience_flow(
            audience.user_days(*logs), self.WEEK, fill_gaps
        )
        assert {
            row["date"].day: row["gone"]
            for row in collect_records(flow_df)
            if row["gone"]
        } == {3: -1, 4: -1, day_of_loss: -3}

    @pytest.mark.parametrize(
        ("symmetric", "days"), [(False, [3, 9, 10]), (True, [3, 4, 9])]
    )
    def test_symmetric_and_asymmetric_adoption(self, logs, symmetric, days):
        adoption_df = audience.cross_service_adoption(
            audience.first_entry(*logs), self.WEEK, symmetric
        )
        assert collect_tuples(adoption_df.select("date", "user_cnt")) == [
            (january(day), 1) for day in days
        ]


def compute_smoothed_bands(spark, values, periods, width):
    rows = [
        ("ios", "views", as_utc("2023-01-15") + index * QUARTER_HOUR, value)
        for index, value in enumerate(values)
    ]
    series_df = parameter_grid(
        spark, "slice string, metric string, ts timestamp, value double", rows
    )
    return anomalies.smooth_bands(
        anomalies.iqr_bands(series_df, periods, width), periods
    )


@pytest.mark.parametrize(
    ("periods", "width", "first_raw", "eighth", "last"),
    [
        (5, 3, (8, 15), (7.8, 16.2), (23 / 3, 17)),
        (4, 1.5, (8.5, 14.5), (10.0625, 14.0625), (9.875, 14.875)),
    ],
)
def test_bands_for_odd_and_even_window_sizes(
    spark, periods, width, first_raw, eighth, last
):
    rows = collect_tuples(
        compute_smoothed_bands(spark, VALUES, periods, width).select(
            "ts", "raw_low", "raw_high", "low", "high"
        )
    )
    assert (rows[periods - 1][1:3], rows[periods][1:3]) == ((None, None), first_raw)
    assert (*rows[7][3:], *rows[9][3:]) == pytest.approx((*eighth, *last))


@pytest.mark.parametrize(
    ("values", "reason"),
    [
        (VALUES, "above"),
        ([*VALUES[:9], 17], "ok"),
        ([*VALUES[:9], 7], "below"),
        ([*VALUES[:9], None], "no_value"),
        (VALUES[:5], "no_band"),
    ],
)
def test_alert_status_for_latest_bin(spark, values, reason):
    alert_df = anomalies.latest_alert(compute_smoothed_bands(spark, values, 5, 3))
    assert collect_tuples(alert_df.select("reason", "is_alert")) == [
        (reason, reason != "ok")
    ]


@pytest.mark.parametrize(
    ("fill_gaps", "judged", "reason"),
    [(False, "02:00", "ok"), (True, "02:15", "below")],
)
def test_outage_is_detected_only_with_gap_filling(spark, fill_gaps, judged, reason):
    baseline_messages = [
        message(user, 9, as_utc("2023-01-15") + index * QUARTER_HOUR)
        for index in range(9)
        for user in range(3)
    ]
    logs = feed_log(spark, []), message_log(spark, baseline_messages)
    alerts_df = anomalies.scan_anomalies(*logs, "2023-01-15 02:31", fill_gaps=fill_gaps)
    actual = collect_tuples(
        alerts_df.filter("metric = 'msg_sent'").select("ts", "reason")
    )
    assert actual == [(datetime.fromisoformat(f"2023-01-15 {judged}"), reason)]


def test_alert_run_publishes_messages_and_current_day_context_once(spark, tmp_path):
    times = [as_utc("2023-01-14 22:00") + index * QUARTER_HOUR for index in range(10)]
    messages_with_spike = [
        message(1, 2, time) for time, count in zip(times, VALUES) for _ in range(count)
    ]
    data = write_tables(tmp_path, message_actions=messages_with_spike)
    outbox = Outbox(spark, str(tmp_path))

    def run_alerts(width):
        monitoring.anomaly_alert_run(
            spark,
            data,
            as_of=as_utc("2023-01-15 00:30"),
            width=width,
            output=outbox.folder,
        )

    run_alerts(width=3)
    run_alerts(width=3)
    expected_text = "Alert for msg_sent in messenger (above): the value is 40.00, the usual range 7.67 to 17.00"
    assert collect_tuples(outbox.read("alerts", "message string")) == [
        ("alert-2023-01-15T003000", expected_text)
    ]
    assert [
        row[-1]
        for row in collect_tuples(outbox.read("context", "ts timestamp, value double"))
    ] == [13, 40]
    run_alerts(width=100)
    assert collect_tuples(outbox.rows().select("item")) == [("contents",)]


def test_feed_report_publishes_summary_and_chart_once_per_run(spark, tmp_path):
    feed = [
        *[action(1, "2023-01-14")] * 3,
        action(2, "2023-01-14", "like"),
        action(3, "2023-01-13", "like"),
    ]
    data = write_tables(tmp_path, feed_actions=feed)
    outbox = Outbox(spark, str(tmp_path))
    for day in (14, 15, 15):
        reports.daily_feed_report(
            spark, data, as_of=as_utc(f"2023-01-{day} 11:00"), output=outbox.folder
        )
    assert collect_tuples(outbox.read("summary", "summary string")) == [
        (
            "feed_report-2023-01-14T110000",
            "<b>Feed on 2023-01-13</b>\ndau: 1\nviews: 0\nlikes: 1\nctr: unknown",
        ),
        (
            "feed_report-2023-01-15T110000",
            "<b>Feed on 2023-01-14</b>\ndau: 2\nviews: 3\nlikes: 1\nctr: 33.33%",
        ),
    ]
    assert [
        count
        for _, count in collect_tuples(
            outbox.read("chart", CHART_SCHEMA).groupBy("run_id").count()
        )
    ] == [4, 8]


def test_app_report_publishes_summary_and_five_charts(spark, sample_data, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    for _ in range(2):
        report_df = reports.daily_app_report(spark, sample_data, output=outbox.folder)
    published_df = outbox.read(
        "audience_flow", CHART_SCHEMA.replace("metric", "component")
    ).toDF("run_id", *report_df.columns)
    for chart in ("main_metrics", "active_users", "per_user_metrics", "adoption"):
        published_df = published_df.union(outbox.read(chart, CHART_SCHEMA))
    assert_same_rows(published_df.drop("run_id"), report_df)
    ((_, summary),) = collect_tuples(outbox.read("summary", "summary string"))
    assert summary.startswith("<b>App on 2023-01-14</b>\nlikes: ")


def test_app_report_with_stored_first_entries_needs_only_recent_logs(
    spark, awkward_data, tmp_path
):
    as_of = as_utc("2023-01-12 11:00")
    lookback_start = as_utc("2023-01-04")
    ingestion.first_entry_upsert(spark, awkward_data, output=str(tmp_path))
    for name in ("feed_actions", "message_actions"):
        Warehouse(spark, awkward_data).table(name).filter(
            Period(lookback_start).holds("time")
        ).write.parquet(str(tmp_path / name))
    report_df = reports.daily_app_report(
        spark, str(tmp_path), as_of=as_of, first_entries=str(tmp_path / "first_entries")
    )
    assert_same_rows(
        report_df, reports.daily_app_report(spark, awkward_data, as_of=as_of)
    )
    with pytest.raises(FileNotFoundError):
        reports.daily_app_report(
            spark, str(tmp_path), first_entries=str(tmp_path / "mistyped")
        )


def test_each_platform_gets_one_summary(spark, sample_data, tmp_path):
    for _ in range(2):
        reports.app_report_by_os(spark, sample_data, output=str(tmp_path))
    summaries_df = Outbox(spark, str(tmp_path)).read("summary", "os string")
    assert [os for _, os in collect_tuples(summaries_df)] == [
        "Android",
        "iOS",
        "unknown",
    ]


def read_output_tables(spark, output_dir):
    return {
        table_dir.name: spark.read.parquet(str(table_dir)).drop("run_id")
        for table_dir in output_dir.iterdir()
    }


def test_experiment_analysis_stores_results_and_intermediate_tables(
    spark, sample_data, tmp_path
):
    results_df = experiments.ab_experiment_analysis(
        spark, sample_data, seed=5, output=str(tmp_path)
    )
    outputs = read_output_tables(spark, tmp_path)
    assert_same_rows(outputs["verdicts"], results_df)
    assert_same_rows(
        outputs["users"].drop("ctr"), experiments.smoothed_ctr(spark, sample_data)
    )
    assert_same_rows(outputs["buckets"], experiments.bucket_metrics(spark, sample_data))
    assert_same_rows(
        outputs["replicates"], experiments.poisson_bootstrap(spark, sample_data, seed=5)
    )
    sample_sizes = {
        row["metric"]: row["n_control"] + row["n_treatment"]
        for row in collect_records(results_df)
    }
    histogram_totals = collect_tuples(
        outputs["user_histograms"].groupBy("metric").sum("count")
    )
    assert histogram_totals == [
        (metric, sample_sizes[metric]) for metric in ("ctr", "smoothed_ctr")
    ]
    replicate_counts = collect_tuples(
        outputs["replicate_histograms"].groupBy("metric").sum("count")
    )
    assert replicate_counts == [
        ("ctr_control", 2000),
        ("ctr_treatment", 2000),
        ("difference", 2000),
    ]


def test_linearized_analysis_stores_users_histograms_and_test_results(
    spark, sample_data, tmp_path
):
    results_df = experiments.linearized_likes_analysis(
        spark, sample_data, pairs=[(0, 3), (0, 2)], output=str(tmp_path)
    )
    outputs = read_output_tables(spark, tmp_path)
    assert_same_rows(outputs["linearized_tests"], results_df)
    users_df = experiments.linearized_likes(spark, sample_data, pairs=[(0, 3), (0, 2)])
    assert_same_rows(outputs["linearized_users"], with_ctr(users_df))
    histogram_totals_df = (
        outputs["linearized_histograms"]
        .groupBy("treatment_group", "metric")
        .sum("count")
    )
    assert collect_tuples(histogram_totals_df) == collect_tuples(
        results_df.selectExpr("treatment_group", "metric", "n_control + n_treatment")
    )


def test_invalid_experiments_and_rules_are_reported_with_reason(spark, tmp_path):
    start = january(1)
    registry_rows = [
        (1, start, None, 0, 1),
        (2, None, None, 0, 1),
        (3, start, None, None, 1),
        (4, start, None, 2, 2),
    ]
    rules = [
        (1, "ios", "ctr", 5, 0.0),
        (2, "iOS", "ctr", 5, 3.0),
        (3, "ios", "ctr", 0, 3.0),
        (4, "ios", "ctr", 5, float("nan")),
    ]
    data = write_tables(
        tmp_path / "data", experiments=registry_rows, monitor_rules=rules
    )
    for job in (portfolio.experiment_scorecard, monitoring.alert_rule_backtest):
        job(spark, data, output=str(tmp_path / "output"))
    outputs = read_output_tables(spark, tmp_path / "output")
    assert [row[-1] for row in collect_tuples(outputs["unusable_experiments"])] == [
        "no_start_date",
        "missing_arm",
        "same_arm",
    ]
    assert [row[-1] for row in collect_tuples(outputs["unusable_rules"])] == [
        "unknown_series",
        "bad_periods",
        "bad_width",
    ]
