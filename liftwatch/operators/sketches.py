"""Approximate aggregations using mergeable sketches whose size is independent of the number of users."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from liftwatch.functions import double, named
from liftwatch.functions.clock import bin_start, seconds_between
from liftwatch.operators.audience import AUDIENCE_DAYS
from liftwatch.operators.events import OPERATING_SYSTEMS, app_events, events
from liftwatch.operators.frames import parameter_grid, pad_missing_keys
from liftwatch.periods import HOUR, Period

AUDIENCE_SLICES = ("ios", "android", "all")

# The HyperLogLog and theta sketches both keep 2 ** 14 entries, for a standard error of 0.8%.
_SKETCH_BITS = 14


def audience_sketches(feed: DataFrame, period: Period) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of feed users per ``slice`` and date; ``all`` includes unknown OS values."""
    os_cases_sql = " ".join(
        f"WHEN '{os_name}' THEN '{os_name.lower()}'" for os_name in OPERATING_SYSTEMS
    )
    return (
        events(feed, period)
        .groupBy(*named(system=f"CASE os {os_cases_sql} END"), "date")
        .agg(*named(sketch=f"hll_sketch_agg(user_id, {_SKETCH_BITS})"))
        .selectExpr("stack(2, system, 'all') AS slice", "date", "sketch")
        .filter("slice IS NOT NULL")
        .groupBy("slice", "date")
        .agg(*named(sketch="hll_union_agg(sketch)"))
    )


def estimate_audiences(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate ``dau``, ``wau`` and ``mau`` for every slice and date in the period from :func:`audience_sketches`."""
    exploded_sketches = (
        sketches.selectExpr(
            "*", f"explode(sequence(0, {max(AUDIENCE_DAYS.values()) - 1})) AS age"
        )
        .selectExpr("slice", "date_add(date, age) AS date", "age", "sketch")
        .filter(period.holds_date("date"))
    )
    estimate_exprs = {
        metric: f"coalesce(hll_sketch_estimate(hll_union_agg(IF(age < {window_days}, sketch, NULL), true)), 0)"
        for metric, window_days in AUDIENCE_DAYS.items()
    }
    expected_keys = parameter_grid(
        sketches.sparkSession,
        "slice string, date date",
        AUDIENCE_SLICES,
        period.dates(),
    )
    return (
        pad_missing_keys(exploded_sketches, expected_keys)
        .groupBy("slice", "date")
        .agg(*named(**estimate_exprs))
    )


def retention_sketches(
    feed: DataFrame, messages: DataFrame, period: Period
) -> DataFrame:
    """Build a theta ``sketch`` of app users per date. Unlike HyperLogLog, theta sketches support intersection."""
    events_by_date = app_events(feed, messages, period).groupBy("date")
    return events_by_date.agg(
        *named(sketch=f"theta_sketch_agg(user_id, {_SKETCH_BITS})")
    )


def estimate_retention(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate user retention between each active date and every later one from :func:`retention_sketches`."""
    daily_sketches = sketches.filter(period.holds_date("date"))
    return (
        daily_sketches.selectExpr(
            "date AS from_date",
            "sketch AS from_sketch",
            "theta_sketch_estimate(sketch) AS from_users",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, datediff(DATE '{period.last_date}', from_date))) AS later",
        )
        .filter("later > 0")
        .selectExpr("*", "date_add(from_date, later) AS to_date")
        .join(
            daily_sketches.selectExpr("date AS to_date", "sketch AS to_sketch"),
            "to_date",
        )
        .selectExpr(
            "from_date",
            "to_date",
            "from_users",
            "least(from_users, theta_sketch_estimate(theta_intersection(from_sketch, to_sketch))) AS shared_users",
            "shared_users / from_users AS retention",
        )
    )


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float,
    **exact_aggs: str,
) -> DataFrame:
    """Compute ``exact_aggs`` and named approximate quantiles per group, with rank error at most ``rank_error * n``."""
    probabilities_sql = ", ".join(
        double(probability) for probability in probabilities.values()
    )
    quantiles_sql = f"percentile_approx({value_col}, array({probabilities_sql}), {math.ceil(1 / rank_error)})"
    summary = df.groupBy(*by).agg(*named(**exact_aggs, quantiles=quantiles_sql))
    return summary.selectExpr(
        *by,
        *exact_aggs,
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(probabilities)),
    )


def compute_arrival_delays(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``service``, arrival hour ``ts`` and ingestion ``delay`` in seconds for each row with an event time."""
    delay_exprs = (
        f"{bin_start('received_at', HOUR)} AS ts",
        f"{seconds_between('time', 'received_at')} AS delay",
    )
    feed_delays = feed.filter("time IS NOT NULL").selectExpr(
        "'feed' AS service", *delay_exprs
    )
    return feed_delays.union(
        messages.filter("time IS NOT NULL").selectExpr(
            "'message' AS service", *delay_exprs
        )
    )


def find_heavy_hitters(
    feed: DataFrame, messages: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find all users with at least ``share`` of a service's daily rows. Users below ``share / 2`` are never returned.

    A frequent-items sketch finds them in one pass without shuffling a row per user. Tracking m items bounds the error
    at 3.5 / m of all rows, so the sketch is sized for an error of ``share / 4`` and the threshold is set midway between
    ``share / 2`` and ``share``.
    """
    if not 0 < share <= 1:
        raise ValueError("share lies above 0 and up to 1")
    threshold = 0.75 * share
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(3.5 / (share / 4))
    return (
        app_events(feed, messages)
        .groupBy("service", "date")
        .agg(
            *named(
                total_rows="count(*)",
                frequent=f"approx_top_k(user_id, {top_k}, {max_items_tracked})",
            )
        )
        .selectExpr(
            "service",
            "date",
            "total_rows",
            "inline(frequent) AS (user_id, estimated_rows)",
        )
        .filter(f"estimated_rows >= {double(threshold)} * total_rows")
        .select("service", "date", "user_id", "total_rows", "estimated_rows")
    )
