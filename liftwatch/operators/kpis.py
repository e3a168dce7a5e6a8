"""Daily engagement metrics for the feed and the messenger.

Distinct user counts always pre-aggregate events to one row per user and group, so neither a high-traffic day nor a
bot account is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.operators.events import (
    CTR,
    LIKES,
    OPERATING_SYSTEMS,
    USERS,
    VIEWS,
    events,
    with_ctr,
)
from liftwatch.operators.frames import (
    join_group_stats,
    broadcast_if_small,
    join_lookup,
    unpivot_metrics,
)
from liftwatch.operators.units import GLOBAL_CTR
from liftwatch.periods import TimestampLike, Period
from liftwatch.scratch import materialize

FEED_METRICS = ("views", "likes", "ctr", "dau")
MAIN_METRICS = ("likes", "views", "ctr", "messages_sent")
PER_USER_METRICS = (
    "likes_per_user",
    "views_per_user",
    "messages_sent_per_user",
    "messages_received_per_user",
)


def feed_kpis(feed: DataFrame, period: Period, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``views``, ``likes``, ``ctr`` and ``dau`` for each date that has events."""
    return with_ctr(
        events(feed, period)
        .groupBy(*by, "date")
        .agg(*named(views=VIEWS, likes=LIKES, dau=USERS))
    )


def feed_kpis_yesterday(feed: DataFrame, as_of: TimestampLike) -> DataFrame:
    return feed_kpis(feed, Period.days_before(as_of, 1))


def aggregate_daily_feed_users(
    feed: DataFrame, period: Period, **extra_aggs: str
) -> DataFrame:
    """Aggregate feed events to ``views``, ``likes`` and any ``extra_aggs`` per date and user."""
    return (
        events(feed, period)
        .groupBy("date", "user_id")
        .agg(*named(views=VIEWS, likes=LIKES, **extra_aggs))
    )


def feed_engagement(daily_users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily totals, likes per liker and views per viewer from :func:`aggregate_daily_feed_users`."""
    agg_exprs = named(
        likes="sum(likes)",
        views="sum(views)",
        ctr=GLOBAL_CTR,
        likes_per_user="try_divide(sum(likes), count_if(likes > 0))",
        views_per_user="try_divide(sum(views), count_if(views > 0))",
    )
    return daily_users.groupBy(*by, "date").agg(*agg_exprs)


def aggregate_daily_conversations(messages: DataFrame, period: Period) -> DataFrame:
    """Count ``messages`` per date, sender and recipient."""
    return (
        events(messages, period)
        .groupBy("date", "user_id", "receiver_id")
        .agg(*named(messages="count(*)"))
    )


def message_engagement(conversations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up :func:`aggregate_daily_conversations` to daily messages: total, per sender and per non-null recipient."""
    messages_received = "sum(IF(receiver_id IS NULL, 0, messages))"
    agg_exprs = named(
        messages_sent="sum(messages)",
        messages_sent_per_user=f"sum(messages) / {USERS}",
        messages_received_per_user=f"try_divide({messages_received}, count(DISTINCT receiver_id))",
    )
    return conversations.groupBy(*by, "date").agg(*agg_exprs)


def app_metrics(
    daily_users: DataFrame,
    conversations: DataFrame,
    by: Sequence[str] = (),
    require_both: bool = True,
) -> DataFrame:
    """Join feed and messenger metrics. Dates missing from one are dropped if ``require_both``, else get zero counts."""
    feed_metrics = feed_engagement(daily_users, by)
    message_metrics = message_engagement(conversations, by)
    joined = feed_metrics.join(
        message_metrics, [*by, "date"], "inner" if require_both else "full"
    )
    return joined.fillna(0, ["likes", "views", "messages_sent"])


def get_latest_os(feed: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return the ``os`` of each user's latest event with a known OS, breaking ties in favor of Android."""
    return (
        events(feed, Period.until(as_of))
        .filter(f"os IN {OPERATING_SYSTEMS}")
        .groupBy("user_id")
        .agg(
            *named(
                os="IF(max(IF(os = 'Android', time, NULL)) = max(time), 'Android', 'iOS')"
            )
        )
    )


def get_daily_feed_users_and_os(
    feed: DataFrame, period: Period, as_of: TimestampLike
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`aggregate_daily_feed_users` and :func:`get_latest_os` in one scan of the feed before ``as_of``.

    Events outside the period are only used to determine the OS. They are all assigned to the day before the period, so
    they aggregate to one row per user regardless of history length.
    """
    history = Period.until(as_of)
    in_period = period.holds("time")
    day_before = period.reaching_back(1).first_date
    masked_cols = named(
        date=f"IF({in_period}, date, DATE '{day_before}')",
        action=f"IF({in_period}, action, NULL)",
    )
    feed_events = events(feed, history).select("user_id", "time", "os", *masked_cols)
    last_seen = {
        os_name: f"max(IF(os = '{os_name}', time, NULL))"
        for os_name in OPERATING_SYSTEMS
    }
    daily_users = materialize(
        aggregate_daily_feed_users(feed_events, history, **last_seen)
    )
    latest_os = get_latest_os(
        daily_users.unpivot("user_id", list(OPERATING_SYSTEMS), "os", "time"), as_of
    )
    return daily_users.filter(period.holds_date("date")).drop(
        *OPERATING_SYSTEMS
    ), materialize(latest_os)


def with_os(
    df: DataFrame, latest_os: DataFrame, size: int | None = None, skewed: bool = True
) -> DataFrame:
    """Add each user's ``os`` from :func:`get_latest_os`, defaulting to ``unknown``.

    ``latest_os`` should be materialized, since it is counted first unless its ``size`` is given. The skew-aware join
    keeps a spammer's conversations spread across tasks but takes several passes over ``df``. Set ``skewed=False`` to
    skip those when skew is impossible, e.g. with one row per user and date.
    """
    size = latest_os.count() if size is None else size
    if skewed:
        joined = join_lookup(df, latest_os, "user_id", size)
    else:
        joined = df.join(broadcast_if_small(latest_os, size), "user_id", "left")
    return joined.fillna("unknown", "os")


def build_kpi_cube(feed: DataFrame, period: Period) -> DataFrame:
    """Compute feed metrics for every combination of date, OS and arm, including all subtotals.

    The ``all_`` flags distinguish subtotals from nulls in the data. The cube expands per-user aggregates, not events.
    """
    dimensions = ("date", "os", "exp_group")
    flags = {
        "all_dates": "grouping(date) = 1",
        "all_os": "grouping(os) = 1",
        "all_arms": "grouping(exp_group) = 1",
    }
    measures = {
        "views": "sum(views)",
        "likes": "sum(likes)",
        "ctr": GLOBAL_CTR,
        "users": USERS,
    }
    per_user = (
        events(feed, period)
        .groupBy(*dimensions, "user_id")
        .agg(*named(views=VIEWS, likes=LIKES))
    )
    return (
        per_user.cube(*dimensions)
        .agg(*named(**flags, **measures))
        .select(*flags, *dimensions, *measures)
    )


def compute_period_changes(
    daily_metrics: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return each daily metric with its values exactly one and seven calendar days earlier and the relative changes."""

    def lag_sql(days: int) -> str:
        frame = f"RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING"
        return f"max(value) OVER (PARTITION BY metric ORDER BY unix_date(date) {frame})"

    return (
        unpivot_metrics(daily_metrics, ["date"], metrics)
        .selectExpr("*", f"{lag_sql(1)} AS day_before", f"{lag_sql(7)} AS week_before")
        .selectExpr(
            "*",
            "try_divide(value - day_before, day_before) AS day_change",
            "try_divide(value - week_before, week_before) AS week_change",
        )
    )


def get_top_viewers(feed: DataFrame, period: Period, top_n: int = 10) -> DataFrame:
    """Return each date's top users by views, breaking ties by smallest id, and the daily CTR excluding each user."""
    daily_users = aggregate_daily_feed_users(feed, period)
    daily_totals = daily_users.groupBy("date").agg(
        *named(day_views="sum(views)", day_likes="sum(likes)")
    )
    # Spark pushes the row_number limit down to each input partition before shuffling by date.
    top_viewers = (
        daily_users.filter("views > 0")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY date ORDER BY views DESC, user_id) AS position",
        )
        .filter(f"position <= {top_n:d}")
    )
    return join_group_stats(
        top_viewers, daily_totals, ["date"], len(period.dates())
    ).selectExpr(
        "date",
        "position",
        "user_id",
        "views",
        "likes",
        "views / day_views AS view_share",
        f"{CTR} AS ctr",
        "try_divide(day_likes - likes, day_views - views) AS ctr_without",
    )
