"""Funnel analysis: conversion through ordered steps within a time window, and the time taken to reach each step."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.functions.clock import bin_start, add_interval, seconds_between, utc_date
from liftwatch.operators.frames import pad_missing_keys
from liftwatch.operators.ranking import exact_quantile, value_counts, with_ranks
from liftwatch.periods import HOUR
from liftwatch.scratch import materialize


def compute_funnel_steps(
    steps: Sequence[DataFrame], conversion_window: timedelta
) -> DataFrame:
    """Return one row per user and completed ``step`` (1-based), with entry time ``began`` and step time ``reached``.

    Each DataFrame holds one step's events as ``user_id`` and ``time``. Users enter the funnel at their earliest event
    of the first step. Each later step matches their earliest event at or after the previous step, provided it falls
    within ``conversion_window`` of entry.
    """
    step_users = [
        materialize(
            steps[0]
            .groupBy("user_id")
            .agg(*named(began="min(time)", reached="min(time)"))
        )
    ]
    for events in steps[1:]:
        step_users.append(
            materialize(_match_next_step(step_users[-1], events, conversion_window))
        )
    return reduce(
        DataFrame.union,
        (
            df.selectExpr("*", f"{step} AS step")
            for step, df in enumerate(step_users, 1)
        ),
    )


def aggregate_cohort_funnel(user_steps: DataFrame, num_steps: int) -> DataFrame:
    """Compute ``users``, ``conversion`` and ``median_wait`` (in seconds) per ``cohort_date`` and ``step``."""
    keys = ["cohort_date", "step"]
    waits = user_steps.select(
        "step",
        *named(cohort_date=utc_date("began"), wait=seconds_between("began", "reached")),
    )
    ranked = with_ranks(value_counts(waits, "wait", keys), keys)
    expected_keys = ranked.filter("step = 1").selectExpr(
        "cohort_date", f"explode(sequence(1, {num_steps:d})) AS step"
    )
    agg_exprs = named(users="nvl(sum(weight), 0)", median_wait=exact_quantile(0.5))
    conversion = "users / max(users) OVER (PARTITION BY cohort_date) AS conversion"
    funnel = pad_missing_keys(ranked, expected_keys).groupBy(*keys).agg(*agg_exprs)
    return funnel.selectExpr(*keys, "users", conversion, "median_wait")


def _match_next_step(
    previous_step: DataFrame, events: DataFrame, conversion_window: timedelta
) -> DataFrame:
    """Find each user's earliest event at or after their previous step and within the conversion window.

    Only the hour of the previous step can hold events both before and after that step. Events are therefore joined on
    user and hour, which spreads bot traffic across tasks, and then pre-aggregated to one row per user and hour.
    """
    previous_hours = previous_step.selectExpr(
        "user_id", f"{bin_start('reached', HOUR)} AS hour", "reached"
    )
    return (
        events.selectExpr("user_id", f"{bin_start('time', HOUR)} AS hour", "time")
        .distinct()
        .join(previous_hours, ["user_id", "hour"], "left")
        .filter("reached IS NULL OR time >= reached")
        .groupBy("user_id", "hour")
        .agg(*named(time="min(time)"))
        .join(previous_step, "user_id")
        .filter(f"time BETWEEN reached AND {add_interval('began', conversion_window)}")
        .groupBy("user_id", "began")
        .agg(*named(reached="min(time)"))
    )
