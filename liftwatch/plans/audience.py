"""Audience size, retention and growth jobs. The reporting period is the ``days`` complete days before ``as_of``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from liftwatch.operators import audience, funnels, timelines
from liftwatch.operators.events import events
from liftwatch.periods import Period, as_utc
from liftwatch.plans.defaults import AS_OF
from liftwatch.sources.tables import Warehouse


def first_entry(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the dates of each user's first feed event and first sent message."""
    return audience.first_entry(*Warehouse(spark, data).logs(), Period.until(as_of))


def user_service(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Label each user by the services used to date: feed, messenger or both."""
    return audience.label_user_services(first_entry(spark, data, as_of=as_of))


def dau_by_service(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Count daily active users, segmented by the services they have ever used."""
    period = Period.days_before(as_of, days)
    return audience.dau_by_service_from_history(
        *Warehouse(spark, data).logs(), period, Period.until(as_of)
    )


def user_days(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 8
) -> DataFrame:
    """Return one row per active user and date, with flags for service usage and previous-day activity."""
    period = Period.days_before(as_of, days)
    daily_activity = audience.with_retained(
        _get_user_days_with_lookback(spark, data, period)
    )
    return daily_activity.filter(period.holds_date("date")).select(
        "user_id", "date", "used_feed", "used_messenger", "retained"
    )


def daily_retention(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Count daily active users and those retained from the previous day."""
    period = Period.days_before(as_of, days)
    return audience.daily_retention(
        _get_user_days_with_lookback(spark, data, period)
    ).filter(period.holds_date("date"))


def audience_flow(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Count active, retained, new and churned users for each day that has data."""
    period = Period.days_before(as_of, days)
    return audience.audience_flow(
        _get_user_days_with_lookback(spark, data, period), period
    )


def audience_flow_calendar(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 28
) -> DataFrame:
    """Count active, retained, new and churned users for every calendar day, including days with no data."""
    period = Period.days_before(as_of, days)
    return audience.audience_flow(
        _get_user_days_with_lookback(spark, data, period), period, fill_gaps=True
    )


def flow_series(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Build the stacked bar series for the weekly audience chart."""
    return audience.flow_series(audience_flow(spark, data, as_of=as_of, days=days))


def cross_service_adoption(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Count users who adopted their second service each day, broken down by the service they used first."""
    period = Period.days_before(as_of, days)
    first_entries = audience.first_entry(
        *Warehouse(spark, data).logs(), Period.until(period.stop)
    )
    return audience.cross_service_adoption(first_entries, period, symmetric=True)


def cohort_retention(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the retention curve for each daily cohort of new users, over all complete days."""
    history_period = Period.until(Period.days_before(as_of).stop)
    return audience.cohort_retention(
        audience.user_days(*Warehouse(spark, data).logs(), history_period)
    )


def weekly_growth_accounting(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, weeks: int = 4
) -> DataFrame:
    """Count weekly first-time, retained, returning and churned users, per service and for the whole app."""
    return audience.growth_accounting(
        *Warehouse(spark, data).logs(), Period.days_before(as_of, 7 * weeks)
    )


def rolling_active_users(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, days: int = 28
) -> DataFrame:
    """Compute exact DAU, WAU, 28-day MAU and stickiness (DAU/MAU), per service and for the whole app."""
    return audience.rolling_active_users(
        *Warehouse(spark, data).logs(), Period.days_before(as_of, days)
    )


def user_sessions(
    spark: SparkSession, data: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Return each session's start, end and activity counts. Inactivity longer than the gap ends a session."""
    return timelines.sessionize(
        *Warehouse(spark, data).logs("action"), gap=timedelta(minutes=gap_minutes)
    )


def activation_funnel(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, hours: int = 168
) -> DataFrame:
    """Compute the view, like and message funnel for each daily cohort of first-time viewers to measure drop-off.

    Steps 1 to 3 are the first view, the next like and the next message, all within ``hours`` of that view. A cohort is
    ``complete`` once this conversion window has closed for all its users.
    """
    history_period = Period.until(as_of)
    conversion_window = timedelta(hours=hours)
    feed, messages = (
        events(log, history_period) for log in Warehouse(spark, data).logs("action")
    )
    steps = [feed.filter("action = 'view'"), feed.filter("action = 'like'"), messages]
    funnel = funnels.aggregate_cohort_funnel(
        funnels.compute_funnel_steps(steps, conversion_window), len(steps)
    )
    return funnel.selectExpr(
        "*",
        f"cohort_date < DATE '{(as_utc(as_of) - conversion_window).date()}' AS complete",
    )


def _get_user_days_with_lookback(
    spark: SparkSession, data: str, period: Period
) -> DataFrame:
    """Return user-days for the period plus a one-day lookback, which is the baseline for its first day."""
    return audience.user_days(*Warehouse(spark, data).logs(), period.reaching_back(1))
