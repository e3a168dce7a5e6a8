"""Daily report and dashboard jobs. The reporting week covers the ``days`` days before the date of ``as_of``.

A ``template`` formats a message using ``{name}`` placeholders for metrics. A ``source`` overrides where a log is read
from: a folder, a table, or a ``SELECT`` query against the database configured in the environment. ``split`` controls
how the JDBC read is partitioned.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from liftwatch.functions import named
from liftwatch.operators import attribution, audience, kpis, replay, texts, timelines
from liftwatch.operators.events import events
from liftwatch.operators.frames import unpivot_metrics
from liftwatch.periods import DAY, Period, as_utc
from liftwatch.plans.defaults import AS_OF
from liftwatch.scratch import materialize
from liftwatch.session import run_concurrently
from liftwatch.sinks.incremental import FirstEntries
from liftwatch.sinks.outbox import Outbox, scheduled_run_id, scheduled_run_id_sql
from liftwatch.sinks.runs import resolve_output_folder
from liftwatch.sources.database import Split
from liftwatch.sources.tables import Warehouse


def daily_feed_report(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    template: str = texts.FEED_SUMMARY_TEMPLATE,
    feed_source: str | None = None,
    split: Split | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the feed report: a text summary of yesterday's KPIs and chart data for the week.

    Returns the daily KPIs, with the summary on yesterday's row.
    """
    week = Period.days_before(as_of, days)
    daily_kpis = kpis.feed_kpis(
        Warehouse(spark, data, feed_source, split=split).feed("action"), week
    )
    report = materialize(
        texts.with_feed_summary(daily_kpis, f"date = DATE '{week.last_date}'", template)
    )
    _create_outbox(spark, output).publish(
        scheduled_run_id("feed_report", as_of),
        summary=report.filter("summary IS NOT NULL"),
        chart=unpivot_metrics(report, ["date"], kpis.FEED_METRICS),
    )
    return report


def daily_app_report(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    template: str = texts.APP_SUMMARY_TEMPLATE,
    first_entries: str | None = None,
    feed_source: str | None = None,
    message_source: str | None = None,
    split: Split | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the app-wide report: a summary and five charts covering engagement, audience and adoption.

    Determining which services a user has ever used requires a full history scan. If ``first_entries`` points to the
    table maintained by ``first_entry_upsert``, only the reporting week and the day before it are read. Returns all
    charted metrics as ``date, metric, value`` rows.
    """
    week = Period.days_before(as_of, days)
    week_with_lookback = week.reaching_back(1)
    feed, messages = Warehouse(spark, data, feed_source, message_source, split).logs(
        "action", "receiver_id"
    )
    stored_entries = (
        FirstEntries.existing(spark, first_entries).read() if first_entries else None
    )
    history = Period(week_with_lookback.start if first_entries else None, as_utc(as_of))
    user_days, entries = audience.user_days_and_first_entries(
        feed, messages, week_with_lookback, history, stored_entries
    )
    week_user_days = user_days.filter(week.holds_date("date"))
    metrics, dau, flow, adoption = _materialize_all(
        spark,
        kpis.app_metrics(
            week_user_days.filter("used_feed"),
            kpis.aggregate_daily_conversations(messages, week),
        ),
        audience.dau_by_service(week_user_days, audience.label_user_services(entries)),
        audience.audience_flow(user_days, week),
        audience.cross_service_adoption(entries, week),
    )
    charts = {
        "main_metrics": unpivot_metrics(metrics, ["date"], kpis.MAIN_METRICS),
        "active_users": unpivot_metrics(dau, ["date"], audience.DAU_METRICS),
        "per_user_metrics": unpivot_metrics(metrics, ["date"], kpis.PER_USER_METRICS),
        "adoption": unpivot_metrics(adoption, ["date"], ["user_cnt"]),
    }
    _create_outbox(spark, output).publish(
        scheduled_run_id("app_report", as_of),
        summary=texts.with_app_summary(metrics, template=template).filter(
            "summary IS NOT NULL"
        ),
        audience_flow=audience.flow_series(flow),
        **charts,
    )
    all_metrics = unpivot_metrics(flow, ["date"], audience.FLOW_METRICS)
    for chart in charts.values():
        all_metrics = all_metrics.union(chart)
    return all_metrics


def app_report_by_os(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    template: str = texts.OS_SUMMARY_TEMPLATE,
    output: str | None = None,
) -> DataFrame:
    """Report engagement to each platform team, attributing all of a user's activity to their current OS.

    Publishes one summary per OS and returns the daily metrics, with the summary on the latest row for each OS.
    """
    week = Period.days_before(as_of, days)
    feed, messages = Warehouse(spark, data).logs("action", "os", "receiver_id")
    daily_feed_users, user_os = kpis.get_daily_feed_users_and_os(feed, week, as_of)
    user_count = user_os.count()
    metrics = kpis.app_metrics(
        kpis.with_os(daily_feed_users, user_os, user_count, skewed=False),
        kpis.with_os(
            materialize(kpis.aggregate_daily_conversations(messages, week)),
            user_os,
            user_count,
        ),
        by=["os"],
        require_both=False,
    )
    report = materialize(texts.with_app_summary(metrics, ["os"], template))
    _create_outbox(spark, output).publish(
        scheduled_run_id("os_report", as_of),
        summary=report.filter("summary IS NOT NULL"),
    )
    return report


def report_backfill(
    spark: SparkSession,
    data: str,
    *,
    last_date: date = AS_OF.date() - DAY,
    feed_template: str = texts.FEED_LINE_TEMPLATE,
    app_template: str = texts.APP_LINE_TEMPLATE,
    feed_source: str | None = None,
    message_source: str | None = None,
    split: Split | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill and return all daily summaries through ``last_date``, publishing each as a separate run.

    A day has a ``feed`` report if the feed has events, and an ``app`` report if both logs do. Templates may reference
    ``date``, ``dau``, ``views``, ``likes``, ``ctr`` and ``messages_sent``.
    """
    history = Period.until(as_utc(last_date) + DAY)
    feed, messages = Warehouse(spark, data, feed_source, message_source, split).logs(
        "action"
    )
    message_counts = (
        events(messages, history).groupBy("date").agg(*named(messages_sent="count(*)"))
    )
    daily_kpis = materialize(
        kpis.feed_kpis(feed, history)
        .join(message_counts, "date", "left")
        .fillna(0, "messages_sent")
    )
    feed_reports = texts.with_daily_message(daily_kpis, feed_template).selectExpr(
        "'feed' AS report", "date", "message"
    )
    app_reports = texts.with_daily_message(
        daily_kpis.filter("messages_sent > 0"), app_template
    ).selectExpr("'app'", "date", "message")
    reports = feed_reports.union(app_reports)
    _create_outbox(spark, output).publish_runs(
        "summary", reports.selectExpr("*", "report || '_backfill-' || date AS run_id")
    )
    return reports


def outbox_publish_retries(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild feed reports from the scheduler log, using the data available to each run's last successful attempt.

    Failed attempts publish nothing and successful ones overwrite earlier output, so only the last successful attempt
    of each run is written. Returns the reports in the outbox after publishing.
    """
    warehouse = Warehouse(spark, data)
    outbox = _create_outbox(spark, output)
    reports = replay.replay_kpis(
        warehouse.feed("action", "received_at"),
        _get_latest_feed_report_attempts(warehouse),
    )
    run_id_expr = scheduled_run_id_sql("feed_replay", "scheduled_at")
    outbox.publish_runs(
        "replayed_report",
        texts.with_feed_summary(reports).selectExpr("*", f"{run_id_expr} AS run_id"),
    )
    return outbox.read("replayed_report", reports.schema.toDDL()).drop("run_id")


def report_restatements(spark: SparkSession, data: str) -> DataFrame:
    """Compare each published feed metric with its current value to measure the impact of late-arriving data."""
    warehouse = Warehouse(spark, data)
    return replay.restatements(
        warehouse.feed("action", "received_at"),
        _get_latest_feed_report_attempts(warehouse),
    )


def feed_kpis_yesterday(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute yesterday's feed views, likes, CTR and active users."""
    return kpis.feed_kpis_yesterday(Warehouse(spark, data).feed("action"), as_of)


def feed_kpis(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Compute daily feed views, likes, CTR and active users."""
    return kpis.feed_kpis(
        Warehouse(spark, data).feed("action"), Period.days_before(as_of, days)
    )


def feed_engagement(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Compute daily likes and views, in total and per user who liked or viewed."""
    week = Period.days_before(as_of, days)
    return kpis.feed_engagement(
        kpis.aggregate_daily_feed_users(Warehouse(spark, data).feed("action"), week)
    )


def message_engagement(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Compute daily message counts, in total, per sender and per recipient."""
    week = Period.days_before(as_of, days)
    return kpis.message_engagement(
        kpis.aggregate_daily_conversations(
            Warehouse(spark, data).messages("receiver_id"), week
        )
    )


def app_metrics(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Combine feed and messenger engagement metrics for the days on which both services have data."""
    week = Period.days_before(as_of, days)
    feed, messages = Warehouse(spark, data).logs("action", "receiver_id")
    return kpis.app_metrics(
        kpis.aggregate_daily_feed_users(feed, week),
        kpis.aggregate_daily_conversations(messages, week),
    )


def feed_kpi_slices(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Build a cube of the week's feed KPIs by date, OS and arm, with all subtotals, for dashboard filtering."""
    return kpis.build_kpi_cube(
        Warehouse(spark, data).feed("action", "os", "exp_group"),
        Period.days_before(as_of, days),
    )


def kpi_period_change(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute day-over-day and week-over-week changes in feed KPIs for every complete day."""
    daily_kpis = kpis.feed_kpis(
        Warehouse(spark, data).feed("action"),
        Period.until(Period.days_before(as_of).stop),
    )
    return kpis.compute_period_changes(daily_kpis, kpis.FEED_METRICS)


def ctr_change_attribution(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Decompose each day's CTR change into new-user, churned-user, rate and mix effects."""
    complete_days = Period.until(Period.days_before(as_of).stop)
    return attribution.decompose_ctr_change(
        Warehouse(spark, data).feed("action"), complete_days
    )


def top_feed_users(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    top: int = 10,
) -> DataFrame:
    """Return each day's top viewers and their impact on CTR, to distinguish real changes from a single bot's traffic."""
    return kpis.get_top_viewers(
        Warehouse(spark, data).feed("action"), Period.days_before(as_of, days), top
    )


def message_reply_times(spark: SparkSession, data: str) -> DataFrame:
    """Compute the 24-hour reply rate and reply times for each day."""
    return timelines.aggregate_daily_reply_times(
        timelines.compute_reply_times(Warehouse(spark, data).messages("receiver_id"))
    )


def _get_latest_feed_report_attempts(warehouse: Warehouse) -> DataFrame:
    return materialize(
        replay.get_latest_attempts(
            replay.get_successful_attempts(warehouse.table("job_runs"), "feed_report")
        )
    )


def _create_outbox(spark: SparkSession, output: str | None) -> Outbox:
    return Outbox(spark, resolve_output_folder(spark, output))


def _materialize_all(spark: SparkSession, *frames: DataFrame) -> list[DataFrame]:
    return run_concurrently(spark, *(partial(materialize, df) for df in frames))
