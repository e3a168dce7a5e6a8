"""Monitored time series, each tracking one metric for one app slice per time bin."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.functions.clock import bin_start, add_interval
from liftwatch.operators.events import (
    LIKES,
    OPERATING_SYSTEMS,
    USERS,
    VIEWS,
    events,
    with_ctr,
)
from liftwatch.operators.frames import parameter_grid, pad_missing_keys, unpivot_metrics
from liftwatch.periods import ALL_TIME, QUARTER_HOUR, Period

_FEED_METRICS = ("active_users", "likes", "views", "ctr")
SLICES: Mapping[str, Sequence[str]] = {
    "ios": _FEED_METRICS,
    "android": _FEED_METRICS,
    "messenger": ("active_users", "msg_sent"),
}
MONITORED_SERIES = tuple(
    (slice_name, metric) for slice_name, metrics in SLICES.items() for metric in metrics
)

SERIES_KEYS = ("slice", "metric")
IS_MONITORED = " OR ".join(
    f"(slice = '{slice_name}' AND metric IN {metrics})"
    for slice_name, metrics in SLICES.items()
)
IS_KNOWN_OS = f"os IN {OPERATING_SYSTEMS}"

# Grace period after a bin ends during which late-arriving rows are still accepted.
ALLOWED_LATENESS = timedelta(minutes=5)


def bin_deadline_sql(
    bin_size: timedelta = QUARTER_HOUR, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> str:
    """Return SQL for the cutoff timestamp of a row's bin. Rows arriving at or after it are too late."""
    return add_interval(bin_start("time", bin_size), bin_size + allowed_lateness)


def feed_intraday(
    feed: DataFrame,
    period: Period = ALL_TIME,
    bin_size: timedelta = QUARTER_HOUR,
    by: Sequence[str] = ("os",),
) -> DataFrame:
    """Aggregate ``active_users``, ``likes``, ``views`` and ``ctr`` per non-empty bin starting at ``ts``.

    Events from unknown operating systems are excluded.
    """
    grouped_events = (
        events(feed, period)
        .filter(IS_KNOWN_OS)
        .groupBy(*by, *named(ts=bin_start("time", bin_size)))
    )
    return with_ctr(
        grouped_events.agg(*named(active_users=USERS, likes=LIKES, views=VIEWS))
    )


def message_intraday(
    messages: DataFrame, period: Period = ALL_TIME, bin_size: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Count senders (``active_users``) and messages (``msg_sent``) per non-empty bin starting at ``ts``."""
    grouped_events = events(messages, period).groupBy(
        *named(ts=bin_start("time", bin_size))
    )
    return grouped_events.agg(*named(active_users=USERS, msg_sent="count(*)"))


def with_slice(df: DataFrame) -> DataFrame:
    """Add ``slice`` and drop ``os``. The slice is the lowercase OS, or ``messenger`` if there is no ``os`` column."""
    slice_sql = "lower(os)" if "os" in df.columns else "'messenger'"
    return df.selectExpr("*", f"{slice_sql} AS slice").drop("os")


def unpivot_bins(bins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot each slice's monitored metric columns into ``(by..., slice, metric, ts, value)`` rows."""
    metric_cols = [
        name
        for name in bins.columns
        if any(name in slice_metrics for slice_metrics in SLICES.values())
    ]
    unpivoted_df = unpivot_metrics(bins, [*by, "slice", "ts"], metric_cols).filter(
        IS_MONITORED
    )
    return unpivoted_df.select(*by, *SERIES_KEYS, "ts", "value")


def build_monitored_series(
    feed: DataFrame,
    messages: DataFrame,
    period: Period = ALL_TIME,
    bin_size: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Build all ten monitored series with one scan of each log. Empty bins are omitted."""
    feed_bins = with_slice(feed_intraday(feed, period, bin_size))
    message_bins = with_slice(message_intraday(messages, period, bin_size))
    return unpivot_bins(feed_bins.unionByName(message_bins, allowMissingColumns=True))


def fill_gaps(
    series: DataFrame, period: Period, bin_size: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Fill the period's missing bins in each monitored series with zero counts and null CTR, flagged ``is_empty``."""
    expected_bins = parameter_grid(
        series.sparkSession,
        "slice string, metric string, ts timestamp",
        MONITORED_SERIES,
        period.steps(bin_size),
    )
    return (
        pad_missing_keys(series.selectExpr("*", "true AS observed"), expected_bins)
        .groupBy(*SERIES_KEYS, "ts")
        .agg(
            *named(
                is_empty="count(observed) = 0",
                value="coalesce(max(value), IF(metric = 'ctr', NULL, 0))",
            )
        )
    )
