"""The anomaly alert job and supporting jobs for diagnosing and tuning alerts.

In all jobs, ``periods`` is the number of preceding bins used to compute a band, and ``width`` is the interquartile
range (IQR) multiplier that sets how far the band extends beyond the quartiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftwatch.operators import anomalies, replay, series
from liftwatch.operators.series import SERIES_KEYS
from liftwatch.operators.texts import ALERT_MESSAGE_TEMPLATE, with_alert_messages
from liftwatch.periods import ALL_TIME, Period
from liftwatch.plans.defaults import AS_OF
from liftwatch.scratch import materialize
from liftwatch.sinks.outbox import Outbox, scheduled_run_id
from liftwatch.sinks.runs import LATEST, RunOutput, resolve_output_folder
from liftwatch.sources.database import Split
from liftwatch.sources.tables import Warehouse


def anomaly_alert_run(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    periods: int = 5,
    width: float = 3,
    fill_gaps: bool = False,
    feed_template: str = ALERT_MESSAGE_TEMPLATE,
    message_template: str = ALERT_MESSAGE_TEMPLATE,
    feed_source: str | None = None,
    message_source: str | None = None,
    split: Split | None = None,
    output: str | None = None,
) -> DataFrame:
    """Check the latest closed 15-minute bin of all ten series for anomalies. Intended to run every 15 minutes.

    Publishes a message for each alert with today's chart data for its series, and returns all evaluation results.
    With ``fill_gaps``, empty bins are treated as zero instead of skipped. Each service has its own message template
    and an optional ``source`` override for its log: a folder, a table, or a ``SELECT`` query against the database
    configured in the environment.
    """
    logs = Warehouse(spark, data, feed_source, message_source, split).logs(
        "action", "os"
    )
    bands = materialize(anomalies.recent_bands(*logs, as_of, periods, width, fill_gaps))
    results = materialize(
        with_alert_messages(
            anomalies.latest_alert(bands), feed_template, message_template
        )
    )
    Outbox(spark, resolve_output_folder(spark, output)).publish(
        scheduled_run_id("alert", as_of),
        alerts=results.filter("is_alert"),
        context=anomalies.alert_context(bands, results, as_of),
    )
    return results


def scan_anomalies(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    periods: int = 5,
    width: float = 3,
    fill_gaps: bool = False,
) -> DataFrame:
    """Return the evaluation results of an alert run without publishing anything."""
    return anomalies.scan_anomalies(
        *Warehouse(spark, data).logs("action", "os"), as_of, periods, width, fill_gaps
    )


def feed_intraday(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate feed metrics by OS and closed 15-minute bin since the start of yesterday."""
    return series.feed_intraday(
        Warehouse(spark, data).feed("action", "os"), Period.closed_bins(as_of)
    )


def message_intraday(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate messenger metrics by closed 15-minute bin since the start of yesterday."""
    return series.message_intraday(
        Warehouse(spark, data).messages(), Period.closed_bins(as_of)
    )


def iqr_bands(
    spark: SparkSession, data: str, *, periods: int = 4, width: float = 1.5
) -> DataFrame:
    """Compute the quartiles and the raw and smoothed IQR bands for every bin of every series."""
    return anomalies.smooth_bands(
        anomalies.iqr_bands(_load_series(spark, data), periods, width), periods
    )


def alert_context(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    periods: int = 5,
    width: float = 3,
) -> DataFrame:
    """Return today's values and bands for charting the series with an active alert."""
    bands = materialize(
        anomalies.recent_bands(
            *Warehouse(spark, data).logs("action", "os"), as_of, periods, width
        )
    )
    return anomalies.alert_context(bands, anomalies.latest_alert(bands), as_of)


def outage_scan(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    periods: int = 5,
    width: float = 3,
) -> DataFrame:
    """Evaluate every 15-minute bin since the start of yesterday, treating empty bins as zero to detect outages."""
    period = Period.closed_bins(as_of)
    return anomalies.evaluate_series(
        series.fill_gaps(_load_series(spark, data, period), period), periods, width
    )


def seasonal_anomalies(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 14,
    width: float = 3,
) -> DataFrame:
    """Evaluate every 15-minute bin since the start of yesterday against the same time of day on previous days."""
    period = Period.closed_bins(as_of)
    results = anomalies.seasonal_verdicts(
        _load_series(spark, data, period.reaching_back(days)), days, width
    )
    return results.filter(period.holds("ts"))


def alert_episodes(
    spark: SparkSession, data: str, *, periods: int = 5, width: float = 3
) -> DataFrame:
    """Group all historical breaches into incidents, so an anomaly spanning multiple bins is counted once."""
    return anomalies.merge_breaches(
        anomalies.evaluate_series(_load_series(spark, data), periods, width)
    )


def alert_rule_backtest(
    spark: SparkSession, data: str, *, output: str | None = None, run_id: str = LATEST
) -> DataFrame:
    """Count how often each candidate rule in ``monitor_rules`` would have fired, and write out invalid rules."""
    rules = Warehouse(spark, data).table("monitor_rules")
    RunOutput(spark, output, run_id).save(
        "unusable_rules", anomalies.unusable_rules(rules)
    )
    return anomalies.backtest(_load_series(spark, data), rules)


def alert_fault_drill(
    spark: SparkSession,
    data: str,
    *,
    levels: Sequence[int] = (10, 50, 100, 200),
    length: int = 4,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Count the simulated drops and spikes that each candidate rule in ``monitor_rules`` would detect or miss.

    A fault scales ``length`` consecutive bins by a percentage from ``levels`` and is simulated at every historical bin.
    Level 100 leaves the data unchanged, so its detections are false positives. Also writes out invalid rules.
    """
    rules = Warehouse(spark, data).table("monitor_rules")
    RunOutput(spark, output, run_id).save(
        "unusable_rules", anomalies.unusable_rules(rules)
    )
    return anomalies.simulate_faults(_load_series(spark, data), rules, levels, length)


def alert_run_replay(
    spark: SparkSession, data: str, *, periods: int = 5, width: float = 3
) -> DataFrame:
    """Replay each past alert run on the rows available at the time, to identify alerts caused by late data."""
    warehouse = Warehouse(spark, data)
    attempts = replay.get_successful_attempts(warehouse.table("job_runs"), "alert")
    replayed_series = replay.replay_series(
        *warehouse.logs("action", "os", "received_at"),
        attempts,
        anomalies.required_bins(periods),
    )
    group_keys = ["attempt_id", *SERIES_KEYS]
    return anomalies.latest_alert(
        anomalies.evaluate_series(replayed_series, periods, width, group_keys),
        group_keys,
    ).drop("is_alert")


def alert_drilldown(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF, periods: int = 5
) -> DataFrame:
    """Break down the change in views and likes in the latest closed 15-minute bin by OS and experiment arm."""
    return anomalies.change_breakdown(
        Warehouse(spark, data).feed("action", "os", "exp_group"), as_of, periods
    )


def user_activity_anomalies(
    spark: SparkSession, data: str, *, periods: int = 5, width: float = 3
) -> DataFrame:
    """Find days when a user's activity far exceeds their baseline, which may indicate spam or a compromised account."""
    return anomalies.activity_bursts(*Warehouse(spark, data).logs(), periods, width)


def _load_series(
    spark: SparkSession, data: str, period: Period = ALL_TIME
) -> DataFrame:
    return series.build_monitored_series(
        *Warehouse(spark, data).logs("action", "os"), period
    )
