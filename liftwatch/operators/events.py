"""Event filters and metric definitions for the feed and message logs.

A valid event has a non-null user and timestamp. The logs have no event key, so rows are not deduplicated. Values such
as ``view`` or ``iOS`` must match exactly. Receiving a message does not count as activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftwatch.functions.clock import utc_date
from liftwatch.periods import ALL_TIME, Period

ACTIONS = ("view", "like")
OPERATING_SYSTEMS = ("iOS", "Android")
ARMS = (0, 1, 2, 3, 4)

VIEWS = "count_if(action = 'view')"
LIKES = "count_if(action = 'like')"
USERS = "count(DISTINCT user_id)"
CTR = "try_divide(likes, views)"


def events(event_log: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return the rows with a non-null user and a timestamp in the period, with their UTC ``date``.

    An existing ``date`` column is assumed to be the partition column and is also filtered, for partition pruning.
    """
    valid_events = event_log.filter(f"user_id IS NOT NULL AND {period.holds('time')}")
    if "date" in event_log.columns:
        return valid_events.filter(period.holds_date("date"))
    return valid_events.selectExpr("*", f"{utc_date('time')} AS date")


def app_events(
    feed: DataFrame, messages: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Union feed and message events, tagged by ``service``, keeping the feed's ``action`` column if present."""
    common_cols = ["user_id", "time", "date"]
    feed_only_cols = {"action"} & set(feed.columns)
    message_events = events(messages, period).selectExpr(
        "'message' AS service", *common_cols
    )
    feed_events = events(feed, period).selectExpr(
        "'feed' AS service", *common_cols, *feed_only_cols
    )
    return feed_events.unionByName(message_events, allowMissingColumns=True)


def with_ctr(counts: DataFrame) -> DataFrame:
    """Insert ``ctr`` after the ``views`` and ``likes`` columns. It is null when there are no views and may exceed 1."""
    columns = counts.columns
    insert_index = max(columns.index("views"), columns.index("likes")) + 1
    return counts.selectExpr(
        *columns[:insert_index], f"{CTR} AS ctr", *columns[insert_index:]
    )
