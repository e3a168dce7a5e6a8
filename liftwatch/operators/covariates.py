"""Additional attributes of experiment units: pre-period covariates, segments and guardrail metrics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.operators.events import LIKES, VIEWS, app_events, events, with_ctr
from liftwatch.operators.units import filter_arm_events
from liftwatch.periods import Period


def counts_with_history(
    feed: DataFrame, period: Period, arms: Iterable[int]
) -> DataFrame:
    """Return counts per unit and ``metric`` (views, likes) for the period (``during``) and the pre-period (``before``)."""
    in_period = period.holds("time")
    return (
        filter_arm_events(feed, Period(period.previous().start, period.stop), arms)
        .groupBy("exp_group", "user_id")
        .agg(
            *named(
                took_part=f"bool_or({in_period})",
                views=f"count_if(action = 'view' AND {in_period})",
                likes=f"count_if(action = 'like' AND {in_period})",
                all_views=VIEWS,
                all_likes=LIKES,
            )
        )
        .filter("took_part")
        .selectExpr(
            "exp_group",
            "user_id",
            """stack(2, 'views', views, all_views - views,
                        'likes', likes, all_likes - likes) AS (metric, during, before)""",
        )
    )


def with_exposure_day(daily_units: DataFrame) -> DataFrame:
    """Add ``exposure_day``: the number of days since the unit's first date in the table."""
    first_exposure_expr = "min(date) OVER (PARTITION BY exp_group, user_id)"
    return daily_units.selectExpr(
        "*", f"datediff(date, {first_exposure_expr}) AS exposure_day"
    )


def guardrail_outcomes(
    feed: DataFrame, messages: DataFrame, period: Period, arms: Iterable[int]
) -> DataFrame:
    """Compute each unit's ``messages_sent`` in the period and whether the user ``returned`` to the app in the next one."""
    post_period = period.following()
    outcome_events = app_events(
        feed.filter(post_period.holds("time")),
        messages,
        Period(period.start, post_period.stop),
    )
    outcomes = outcome_events.groupBy("user_id").agg(
        *named(
            messages_sent=f"count_if({period.holds('time')})",
            returned=f"max(int({post_period.holds('time')}))",
        )
    )
    units = (
        filter_arm_events(feed, period, arms).select("exp_group", "user_id").distinct()
    )
    return units.join(outcomes, "user_id", "left").fillna(0)


def unit_segments(
    feed: DataFrame,
    messages: DataFrame,
    period: Period,
    arms: Iterable[int],
    heavy_views_threshold: int = 20,
) -> DataFrame:
    """Return the ``ctr`` and the ``segment`` in each ``dimension`` for every unit with views.

    ``os`` is the unit's most frequent OS, ``messenger`` is whether the user sent any message before the period, and
    ``prior_views`` buckets their view count, across all arms, in the preceding period of equal length.
    """
    units = with_ctr(
        filter_arm_events(feed, period, arms)
        .groupBy("exp_group", "user_id")
        .agg(
            *named(
                views=VIEWS,
                likes=LIKES,
                ios_lead="count_if(os = 'iOS') - count_if(os = 'Android')",
            )
        )
    )
    prior_activity = (
        app_events(
            events(feed, period.previous()), messages, Period.until(period.start)
        )
        .groupBy("user_id")
        .agg(*named(prior_views=VIEWS, wrote="bool_or(service = 'message')"))
    )
    return (
        units.filter("views > 0")
        .join(prior_activity, "user_id", "left")
        .selectExpr(
            "exp_group",
            "user_id",
            "ctr",
            f"""stack(3, 'os', CASE WHEN ios_lead > 0 THEN 'iOS' WHEN ios_lead < 0 THEN 'Android' ELSE 'tie' END,
                         'messenger', IF(wrote, 'yes', 'no'),
                         'prior_views', CASE WHEN prior_views >= {heavy_views_threshold:d} THEN 'heavy'
                                             WHEN prior_views > 0 THEN 'light'
                                             ELSE 'none' END) AS (dimension, segment)""",
        )
    )
