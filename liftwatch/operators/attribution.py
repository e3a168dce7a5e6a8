"""Attribution of day-over-day changes in overall CTR."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.operators.events import LIKES, VIEWS, events
from liftwatch.periods import Period

_COUNT_COLUMNS = ("views", "likes", "old_views", "old_likes")


def decompose_ctr_change(feed: DataFrame, period: Period) -> DataFrame:
    """Decompose ``ctr - previous_ctr`` into four effects for each pair of consecutive dates that both have views.

    A user's daily contribution is their likes in excess of those expected at the previous day's CTR, divided by the
    day's total views. ``new_effect`` is the contribution of newly active users and ``gone_effect`` is the contribution
    lost from churned users. For users active on both days, ``rate_effect`` is the change in their own CTR, weighted by
    their mean share of views. ``mix_effect`` is the residual, caused by shifts in the distribution of views across users.

    All effects are computed from sums over users, which avoids joining user rows to daily totals.
    """
    daily_counts = (
        events(feed, period)
        .groupBy("user_id", "date")
        .agg(*named(views=VIEWS, likes=LIKES))
    )
    stack_args = "date, views, likes, NULL, NULL, date + 1, NULL, NULL, views, likes"
    day_over_day = (
        daily_counts.selectExpr(
            "user_id", f"stack(2, {stack_args}) AS (date, {', '.join(_COUNT_COLUMNS)})"
        )
        .groupBy("user_id", "date")
        .agg(*named(**{column: f"sum({column})" for column in _COUNT_COLUMNS}))
        .selectExpr(
            "*", "try_divide(likes, views) - try_divide(old_likes, old_views) AS rise"
        )
    )
    sum_terms = {
        **{column: column for column in _COUNT_COLUMNS},
        **{
            f"new_{column}": f"IF(old_views IS NULL, {column}, 0)"
            for column in ("views", "likes")
        },
        **{
            f"gone_{column}": f"IF(views IS NULL, old_{column}, 0)"
            for column in ("views", "likes")
        },
        **{
            f"rise_by_{column}": f"nvl(rise * {column}, 0)"
            for column in ("views", "old_views")
        },
    }
    totals = day_over_day.groupBy("date").agg(
        *named(**{name: f"sum({term})" for name, term in sum_terms.items()})
    )
    return totals.filter("views > 0 AND old_views > 0").selectExpr(
        "date",
        "likes / views AS ctr",
        "old_likes / old_views AS previous_ctr",
        "(new_likes - previous_ctr * new_views) / views AS new_effect",
        "(previous_ctr * gone_views - gone_likes) / old_views AS gone_effect",
        "(rise_by_views / views + rise_by_old_views / old_views) / 2 AS rate_effect",
        "ctr - previous_ctr - new_effect - gone_effect - rate_effect AS mix_effect",
    )
