"""Audience metrics: active users, retention, growth and adoption of the two services.

All metrics derive from two aggregations of the logs, :func:`user_days` and :func:`first_entry`. The raw logs are never
joined, and per-user window partitions contain at most one row per date.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.operators.events import LIKES, VIEWS, app_events
from liftwatch.operators.frames import parameter_grid, pad_missing_keys
from liftwatch.periods import ALL_TIME, Period
from liftwatch.scratch import materialize

SERVICES = ("feed", "message", "app")
AUDIENCE_DAYS: Mapping[str, int] = {"dau": 1, "wau": 7, "mau": 28}
DAU_METRICS = ("dau_both", "dau_feed", "dau_message")
FLOW_METRICS = ("retain", "new", "gone")

_SERVICES_USED = {
    "used_feed": "bool_or(service = 'feed')",
    "used_messenger": "bool_or(service = 'message')",
}
_FIRST_DATES = {
    f"first_{service}": f"min(IF(service = '{service}', date, NULL))"
    for service in ("feed", "message")
}


def user_days(
    feed: DataFrame, messages: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate by user and date: services used, ``messages`` and, if the feed has ``action``, ``views`` and ``likes``."""
    action_exprs = {"views": VIEWS, "likes": LIKES} if "action" in feed.columns else {}
    agg_exprs = named(
        **_SERVICES_USED, **action_exprs, messages="count_if(service = 'message')"
    )
    return app_events(feed, messages, period).groupBy("user_id", "date").agg(*agg_exprs)


def first_entry(
    feed: DataFrame, messages: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Return each user's first-seen dates, ``first_feed`` and ``first_message``; null for a service they never used."""
    return (
        app_events(feed, messages, period)
        .groupBy("user_id")
        .agg(*named(**_FIRST_DATES))
    )


def user_days_and_first_entries(
    feed: DataFrame,
    messages: DataFrame,
    period: Period,
    history: Period,
    known_entries: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`user_days` for ``period`` and :func:`first_entry` for the enclosing ``history``, in one scan per log.

    ``known_entries`` (``user_id, service, first_entry``) supplies first-seen dates from before ``history``.
    """
    days = app_events(feed, messages, history).groupBy(
        "user_id", *named(date=_date_if_in(period))
    )
    days = materialize(
        days.agg(*named(**_SERVICES_USED, views=VIEWS, likes=LIKES, **_FIRST_DATES))
    )
    first_dates = days.select("user_id", *_FIRST_DATES)
    if known_entries is not None:
        prior_entries = known_entries.withColumnRenamed("first_entry", "date").filter(
            Period.until(history.start).holds_date("date")
        )
        first_dates = first_dates.union(
            prior_entries.groupBy("user_id").agg(*named(**_FIRST_DATES))
        )
    first_entries = first_dates.groupBy("user_id").agg(
        *named(**{name: f"min({name})" for name in _FIRST_DATES})
    )
    return days.filter("date IS NOT NULL").drop(*_FIRST_DATES), materialize(
        first_entries
    )


def label_user_services(first_entries: DataFrame) -> DataFrame:
    """Label each user from :func:`first_entry` as ``feed``, ``message`` or ``both``."""
    label_expr = "CASE WHEN first_message IS NULL THEN 'feed' WHEN first_feed IS NULL THEN 'message' ELSE 'both' END"
    return first_entries.selectExpr("user_id", f"{label_expr} AS service")


def dau_by_service(days: DataFrame, service_labels: DataFrame) -> DataFrame:
    """Count DAU by :func:`label_user_services` label; a ``both`` user counts as ``both`` even on a feed-only day."""
    count_exprs = {
        metric: f"count_if(service = '{metric.removeprefix('dau_')}')"
        for metric in DAU_METRICS
    }
    return (
        days.join(service_labels, "user_id").groupBy("date").agg(*named(**count_exprs))
    )


def dau_by_service_from_history(
    feed: DataFrame, messages: DataFrame, period: Period, history: Period
) -> DataFrame:
    """Compute :func:`dau_by_service` with labels from the enclosing ``history``, in one scan per log."""
    ever_used_exprs = {
        name: f"bool_or({name}) OVER (PARTITION BY user_id)" for name in _SERVICES_USED
    }
    count_exprs = (
        "count_if(used_feed AND used_messenger)",
        "count_if(NOT used_messenger)",
        "count_if(NOT used_feed)",
    )
    return (
        app_events(feed, messages, history)
        .groupBy("user_id", *named(date=_date_if_in(period)))
        .agg(*named(**_SERVICES_USED))
        .select("date", *named(**ever_used_exprs))
        .filter("date IS NOT NULL")
        .groupBy("date")
        .agg(*named(**dict(zip(DAU_METRICS, count_exprs))))
    )


def with_retained(days: DataFrame) -> DataFrame:
    """Add ``retained``: whether the user was also active on the previous calendar day."""
    return days.selectExpr(
        "*",
        "lag(date) OVER (PARTITION BY user_id ORDER BY date) <=> date_sub(date, 1) AS retained",
    )


def daily_retention(days: DataFrame) -> DataFrame:
    """Count each date's active users (``dau``) and those who were also active the day before (``retain``)."""
    return (
        with_retained(days)
        .groupBy("date")
        .agg(*named(dau="count(*)", retain="count_if(retained)"))
    )


def audience_flow(
    days: DataFrame, period: Period, fill_gaps: bool = False
) -> DataFrame:
    """Split each date's ``dau`` into ``retain`` and ``new`` (including reactivated users); ``gone`` is negated churn.

    ``days`` must include the day before the period. By default, dates without activity are omitted and their churn is
    reported on the next active date. With ``fill_gaps`` every date has a row and churn is reported when it occurred.
    """
    scan_period = period.reaching_back(1)
    daily_counts = daily_retention(days.filter(scan_period.holds_date("date")))
    if fill_gaps:
        daily_counts = (
            pad_missing_keys(
                daily_counts,
                parameter_grid(days.sparkSession, "date date", scan_period.dates()),
            )
            .groupBy("date")
            .agg(*named(dau="coalesce(sum(dau), 0)", retain="coalesce(sum(retain), 0)"))
        )
    # An unpartitioned window is safe here: there is only one row per date.
    flow = daily_counts.selectExpr(
        "*",
        "dau - retain AS new",
        "retain - lag(dau, 1, 0) OVER (ORDER BY date) AS gone",
    )
    return flow.filter(period.holds_date("date"))


def flow_series(flow: DataFrame) -> DataFrame:
    """Unpivot :func:`audience_flow` for a stacked bar chart, with ``new`` on top of ``retain`` and ``gone`` below zero."""
    return flow.selectExpr(
        "date",
        "stack(3, 'retain', 0L, retain, 'new', retain, new, 'gone', 0L, gone) AS (component, base, value)",
    )


def cross_service_adoption(
    first_entries: DataFrame, period: Period, symmetric: bool = False
) -> DataFrame:
    """Count users by the date they adopted their second service, broken down by which service they used first.

    ``symmetric`` includes all users whose adoption date is in the period. The default is the morning report's narrower
    filter: users whose first message is in the period, or whose first feed event is on its last day.
    """
    if symmetric:
        predicate = period.holds_date("date")
    else:
        predicate = f"first_feed = DATE '{period.last_date}' OR {period.holds_date('first_message')}"
    agg_exprs = named(
        user_cnt="count(*)",
        feed_first="count_if(first_feed < first_message)",
        message_first="count_if(first_feed > first_message)",
        same_day="count_if(first_feed = first_message)",
        mean_lag_days="avg(abs(datediff(first_feed, first_message)))",
    )
    adopters = first_entries.filter(
        "first_feed IS NOT NULL AND first_message IS NOT NULL"
    )
    adoptions = adopters.selectExpr("*", "greatest(first_feed, first_message) AS date")
    return adoptions.filter(predicate).groupBy("date").agg(*agg_exprs)


def cohort_retention(days: DataFrame) -> DataFrame:
    """Compute the share of each daily cohort of first-time users that is active ``day_number`` days later."""
    return (
        days.selectExpr("date", "min(date) OVER (PARTITION BY user_id) AS cohort_date")
        .groupBy("cohort_date", *named(day_number="datediff(date, cohort_date)"))
        .agg(*named(active_users="count(*)"))
        # The whole cohort is active on day 0, so the maximum count is the cohort size.
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_date) AS cohort_size"
        )
        .selectExpr(
            "cohort_date",
            "day_number",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
        )
    )


def rolling_active_users(
    feed: DataFrame, messages: DataFrame, period: Period
) -> DataFrame:
    """Compute exact ``dau``, ``wau``, ``mau`` and ``stickiness`` for every service and date in the period.

    A user is counted once per rolling window, on their first active day in it, identified by the gap since their
    previous active day. User-days can therefore be pre-aggregated by gap before being exploded to the reporting dates.
    """
    max_window_days = max(AUDIENCE_DAYS.values())
    days = user_days(
        feed, messages, period.reaching_back(max_window_days - 1)
    ).selectExpr("*", "unix_date(date) AS day")
    exploded_counts = (
        _visits_by_service(days, "day")
        .groupBy(
            "service", "day", *named(gap=f"least(day - previous, {max_window_days})")
        )
        .agg(*named(users="count(*)"))
        .selectExpr("*", f"explode(sequence(0, {max_window_days - 1})) AS age")
        .selectExpr("*", "date_from_unix_date(day + age) AS date")
        .filter(period.holds_date("date"))
    )
    active_user_exprs = {
        name: f"sum(IF(age < {window_days} AND age + gap >= {window_days}, users, 0))"
        for name, window_days in AUDIENCE_DAYS.items()
    }
    return (
        pad_missing_keys(
            exploded_counts,
            parameter_grid(
                feed.sparkSession, "service string, date date", SERVICES, period.dates()
            ),
        )
        .groupBy("service", "date")
        .agg(*named(**active_user_exprs))
        .selectExpr("*", "try_divide(dau, mau) AS stickiness")
    )


def growth_accounting(
    feed: DataFrame, messages: DataFrame, period: Period
) -> DataFrame:
    """Split each service's weekly users into ``first_time``, ``retained`` and ``returned``, and report churn as ``gone``.

    Weeks are counted from the period's first date. The lookback covers all earlier history.
    """
    start_date_expr = f"DATE '{period.first_date}'"
    # Collapse everything before week -1 into week -2: it only matters whether the user was active at all.
    week_expr = f"int(greatest(floor(datediff(date, {start_date_expr}) / 7), -2))"
    user_weeks = (
        app_events(feed, messages, Period.until(period.stop))
        .groupBy("user_id", *named(week=week_expr))
        .agg(*named(**_SERVICES_USED))
    )
    week_grid = parameter_grid(
        feed.sparkSession,
        "service string, week int",
        SERVICES,
        range(-1, len(period.dates()[::7])),
    )
    count_exprs = {
        "active_users": "count(user_id)",
        "first_time": "count(user_id) - count(previous)",
        "retained": "count_if(previous = week - 1)",
        "returned": "count_if(previous < week - 1)",
    }
    return (
        pad_missing_keys(_visits_by_service(user_weeks, "week"), week_grid)
        .groupBy("service", "week")
        .agg(*named(**count_exprs))
        .selectExpr(
            "*",
            "retained - lag(active_users) OVER (PARTITION BY service ORDER BY week) AS gone",
        )
        .filter("week >= 0")
        .selectExpr(
            "service",
            f"date_add({start_date_expr}, 7 * week) AS week_start",
            *count_exprs,
            "gone",
        )
    )


def _date_if_in(period: Period) -> str:
    """Build a SQL expression that returns ``date`` if it is in the period and null otherwise."""
    return f"IF({period.holds_date('date')}, date, NULL)"


def _visits_by_service(activity: DataFrame, time_col: str) -> DataFrame:
    """Return a row per user, ``service`` and active ``time_col`` value, with the ``previous`` one, using a single sort."""
    preceding_window = f"OVER (PARTITION BY user_id ORDER BY {time_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        activity.selectExpr(
            "*",
            f"max(IF(used_feed, {time_col}, NULL)) {preceding_window} AS previous_feed",
            f"max(IF(used_messenger, {time_col}, NULL)) {preceding_window} AS previous_message",
            f"max({time_col}) {preceding_window} AS previous_app",
        )
        .selectExpr(
            "user_id",
            time_col,
            """stack(3, 'feed', used_feed, previous_feed,
                        'message', used_messenger, previous_message,
                        'app', true, previous_app) AS (service, used, previous)""",
        )
        .filter("used")
    )
