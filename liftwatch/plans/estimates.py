"""Low-cost approximate metrics with known error bounds, for dashboards that do not need exact values.

Two of the jobs persist one sketch per date in ``output``. If ``refresh_days`` is set, they read only that many of the
most recent days from the logs and reuse the stored sketches for earlier dates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftwatch import files
from liftwatch.operators import sketches
from liftwatch.operators.audience import AUDIENCE_DAYS
from liftwatch.operators.units import user_ctr
from liftwatch.periods import ALL_TIME, Period
from liftwatch.plans.defaults import AS_OF
from liftwatch.sinks.partitions import read_stored, upsert_summaries
from liftwatch.sinks.runs import resolve_output_folder
from liftwatch.sources.tables import Warehouse


def approx_active_users(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 28,
    refresh_days: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store daily sketches of feed users per OS and use them to estimate 1-, 7- and 28-day active users."""
    refresh_period = Period.days_before(
        as_of, refresh_days or days + max(AUDIENCE_DAYS.values()) - 1
    )
    new_sketches = sketches.audience_sketches(
        Warehouse(spark, data).feed("os"), refresh_period
    )
    return sketches.estimate_audiences(
        _upsert_sketches(new_sketches, output, "audience_sketches"),
        Period.days_before(as_of, days),
    )


def approx_retention(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 28,
    refresh_days: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store daily sketches of active users and use them to estimate the day-to-day retention matrix."""
    new_sketches = sketches.retention_sketches(
        *Warehouse(spark, data).logs(), Period.days_before(as_of, refresh_days or days)
    )
    return sketches.estimate_retention(
        _upsert_sketches(new_sketches, output, "retention_sketches"),
        Period.days_before(as_of, days),
    )


def approx_ctr_quantiles(
    spark: SparkSession, data: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p10, p50 and p90 of user CTR per arm and day."""
    units = user_ctr(
        Warehouse(spark, data).feed("action", "exp_group"), ALL_TIME, by=["date"]
    ).filter("views > 0")
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return sketches.approximate_quantiles(
        units, "ctr", ["date", "exp_group"], quantiles, rank_error, users="count(*)"
    )


def approx_arrival_delay(
    spark: SparkSession, data: str, *, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate hourly arrival delay quantiles in seconds, to detect stalls and decide how long alerts should wait."""
    delays = sketches.compute_arrival_delays(
        *Warehouse(spark, data).logs("received_at")
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return sketches.approximate_quantiles(
        delays,
        "delay",
        ["service", "ts"],
        quantiles,
        rank_error,
        row_count="count(*)",
        max_delay="max(delay)",
    )


def approx_heavy_users(
    spark: SparkSession, data: str, *, share: float = 0.01
) -> DataFrame:
    """Find accounts that generate at least ``share`` of a day's feed actions or messages, usually bots or spammers."""
    return sketches.find_heavy_hitters(*Warehouse(spark, data).logs(), share)


def _upsert_sketches(
    new_sketches: DataFrame, output: str | None, table: str
) -> DataFrame:
    """Upsert the new sketches by date and return all stored sketches."""
    path = files.join_path(
        resolve_output_folder(new_sketches.sparkSession, output), table
    )
    upsert_summaries(new_sketches, path, "date")
    return read_stored(new_sketches.sparkSession, path, new_sketches.schema.toDDL())
