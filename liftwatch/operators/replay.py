"""Point-in-time replay of scheduled job runs, using only the rows received before each run started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from liftwatch.functions import named
from liftwatch.functions.clock import bin_start, add_interval, utc_date
from liftwatch.operators.events import LIKES, USERS, VIEWS, events, with_ctr
from liftwatch.operators.frames import (
    join_group_stats,
    broadcast_if_small,
    pad_missing_keys,
)
from liftwatch.operators.series import IS_KNOWN_OS, unpivot_bins, with_slice
from liftwatch.periods import ALL_TIME, QUARTER_HOUR, Period

_REPORT_KEYS = ("scheduled_at", "attempt_id", "date")
_RECEIVED_BEFORE_START = "received_at < started_at"


def get_successful_attempts(job_runs: DataFrame, job_name: str) -> DataFrame:
    """Return a job's successful attempts, with the scheduled UTC date as ``run_date``."""
    attempts = job_runs.filter(col("job") == job_name).filter("status = 'success'")
    return attempts.selectExpr(
        "scheduled_at",
        "attempt_id",
        "started_at",
        f"{utc_date('scheduled_at')} AS run_date",
    )


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the most recently started attempt of each run, whose output supersedes that of earlier attempts."""
    row_number_sql = "row_number() OVER (PARTITION BY scheduled_at ORDER BY started_at DESC, attempt_id DESC)"
    return (
        attempts.selectExpr("*", f"{row_number_sql} AS place")
        .filter("place = 1")
        .drop("place")
    )


def replay_kpis(feed: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute feed KPIs for the day before each attempt's run date, as of the attempt's start time."""
    visible_events = pad_missing_keys(
        _get_report_events(feed, attempts).filter(_RECEIVED_BEFORE_START),
        _with_report_date(attempts),
    )
    return with_ctr(
        visible_events.groupBy(*_REPORT_KEYS).agg(
            *named(views=VIEWS, likes=LIKES, dau=USERS)
        )
    )


def restatements(feed: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare each attempt's ``reported`` and ``current`` counts; ``missed_share`` is the late-arriving fraction."""
    user_aggs = named(
        views=VIEWS,
        likes=LIKES,
        views_seen=f"count_if(action = 'view' AND {_RECEIVED_BEFORE_START})",
        likes_seen=f"count_if(action = 'like' AND {_RECEIVED_BEFORE_START})",
        user_seen=f"max(bigint({_RECEIVED_BEFORE_START}))",
    )
    unpivot_sql = "stack(3, 'views', views_seen, views, 'likes', likes_seen, likes, 'dau', user_seen, 1L)"
    return (
        _get_report_events(feed, attempts)
        .groupBy(*_REPORT_KEYS, "user_id")
        .agg(*user_aggs)
        .selectExpr(*_REPORT_KEYS, f"{unpivot_sql} AS (metric, seen, total)")
        .groupBy(*_REPORT_KEYS, "metric")
        .agg(
            *named(
                reported="sum(seen)",
                current="sum(total)",
                missed_share="1 - try_divide(sum(seen), sum(total))",
            )
        )
    )


def replay_series(
    feed: DataFrame, messages: DataFrame, attempts: DataFrame, num_bins: int
) -> DataFrame:
    """Return the latest ``num_bins`` closed bins of every series, as of the start of each alert job attempt.

    Each event is relevant to about 200 attempts. To avoid that fan-out, the logs are aggregated once into successive
    snapshots of each bin, and each attempt is joined to the snapshot that was current at its start time.
    """
    attempt_count, period = _get_attempt_count_and_period(attempts)
    feed_events = with_slice(events(feed, period).filter(IS_KNOWN_OS))
    all_events = feed_events.unionByName(
        with_slice(events(messages, period)), allowMissingColumns=True
    )
    snapshots = _build_bin_snapshots(
        _with_arrival_bucket(all_events, attempts, attempt_count)
    )
    attempt_dates = attempts.selectExpr(
        "*", "stack(2, date_sub(run_date, 1), run_date) AS date"
    )
    bins = (
        join_group_stats(snapshots, attempt_dates, ["date"], 2 * attempt_count)
        .filter(
            "arrival < started_at AND (next_arrival IS NULL OR next_arrival >= started_at)"
        )
        .filter(f"{add_interval('ts', QUARTER_HOUR)} <= scheduled_at")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY attempt_id, slice ORDER BY ts DESC) AS age",
        )
        .filter(f"age <= {num_bins:d}")
    )
    return unpivot_bins(with_ctr(bins), by=["attempt_id"])


def _with_report_date(attempts: DataFrame) -> DataFrame:
    return attempts.selectExpr("*", "date_sub(run_date, 1) AS date")


def _get_report_events(feed: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the events for each attempt's report date, regardless of arrival time."""
    attempt_count, period = _get_attempt_count_and_period(attempts)
    return join_group_stats(
        events(feed, period), _with_report_date(attempts), ["date"], attempt_count
    )


def _get_attempt_count_and_period(attempts: DataFrame) -> tuple[int, Period]:
    """Return the number of attempts and the date range they read, so scans can skip the rest of the logs."""
    attempt_count, first_date, last_date = attempts.selectExpr(
        "count(*)", "min(run_date)", "max(run_date)"
    ).first()
    return attempt_count, (
        Period.days(first_date, last_date).reaching_back(1)
        if attempt_count
        else ALL_TIME
    )


def _with_arrival_bucket(
    df: DataFrame, attempts: DataFrame, attempt_count: int
) -> DataFrame:
    """Add ``arrival``: ``received_at`` rounded down to the nearest attempt start or 15-minute boundary.

    No attempt starts between the two timestamps, so this reduces cardinality without changing which attempts see a row.
    """
    attempt_starts = (
        attempts.selectExpr(
            "started_at", f"{bin_start('started_at', QUARTER_HOUR)} AS quarter"
        )
        .distinct()
        .selectExpr(
            "*",
            "lead(started_at) OVER (PARTITION BY quarter ORDER BY started_at) AS next_start",
        )
    )
    range_condition = (
        "received_at >= started_at AND (next_start IS NULL OR received_at < next_start)"
    )
    return (
        df.selectExpr(
            "*", f"{bin_start('received_at', QUARTER_HOUR)} AS received_quarter"
        )
        .join(
            broadcast_if_small(attempt_starts, attempt_count),
            expr(f"received_quarter = quarter AND {range_condition}"),
            "left",
        )
        .selectExpr(*df.columns, "coalesce(started_at, received_quarter) AS arrival")
    )


def _build_bin_snapshots(df: DataFrame) -> DataFrame:
    """Build cumulative metric snapshots per bin, each valid for ``arrival < started_at <= next_arrival``."""
    count_exprs = {"likes": LIKES, "views": VIEWS, "msg_sent": "count(*)"}
    arrival_window = "OVER (PARTITION BY slice, ts ORDER BY arrival)"
    return (
        df.groupBy(
            "slice", *named(ts=bin_start("time", QUARTER_HOUR)), "user_id", "arrival"
        )
        .agg(*named(**count_exprs))
        .selectExpr(
            "*",
            "arrival = min(arrival) OVER (PARTITION BY slice, ts, user_id) AS is_first",
        )
        .groupBy("slice", "ts", "arrival")
        .agg(
            *named(
                active_users="count_if(is_first)",
                **{name: f"sum({name})" for name in count_exprs},
            )
        )
        .selectExpr(
            "slice",
            "ts",
            f"{utc_date('ts')} AS date",
            "arrival",
            f"lead(arrival) {arrival_window} AS next_arrival",
            *(
                f"sum({name}) {arrival_window} AS {name}"
                for name in ("active_users", *count_exprs)
            ),
        )
    )
