"""Streaming jobs. Each job resumes from its checkpoint when rerun with the same ``output``.

By default, a job processes all available files and returns its output table. With ``every``, such as ``"1 minute"``,
it keeps running at that trigger interval. ``max_files`` limits the files per micro-batch, to catch up incrementally.

Jobs that close time bins require files in arrival order. They reject ``max_files`` for logs written in another order,
such as by date, and fail if a later file contains rows for closed bins unless ``skip_stragglers`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftwatch.operators.quality import summarize_lines
from liftwatch.operators.registry import ExperimentRegistry
from liftwatch.operators.texts import ALERT_MESSAGE_TEMPLATE
from liftwatch.sinks.incremental import DailyKpiTable
from liftwatch.sinks.logs import LogStore
from liftwatch.sinks.monitored import MonitoredArmsTable
from liftwatch.sinks.runs import resolve_output_folder
from liftwatch.sources.tables import Warehouse
from liftwatch.streaming import intraday, upkeep
from liftwatch.streaming.runner import StreamRun, await_all

_BINNED_COLUMNS = {"feed": ("action", "os", "received_at"), "message": ("received_at",)}


def stream_feed_intraday(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    every: str | None = None,
    max_files: int | None = None,
    skip_stragglers: bool = False,
) -> DataFrame:
    """Append feed metrics per OS and 15-minute bin to a table as each bin closes."""
    bins = _stream_bins(Warehouse(spark, data), "feed", max_files, skip_stragglers)
    return _append_and_read_bins(
        bins, _create_stream_run(spark, output, every), "feed_intraday"
    )


def stream_message_intraday(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    every: str | None = None,
    max_files: int | None = None,
    skip_stragglers: bool = False,
) -> DataFrame:
    """Append messenger metrics per 15-minute bin to a table as each bin closes."""
    bins = _stream_bins(Warehouse(spark, data), "message", max_files, skip_stragglers)
    return _append_and_read_bins(
        bins, _create_stream_run(spark, output, every), "message_intraday"
    )


def stream_alerts(
    spark: SparkSession,
    data: str,
    *,
    periods: int = 5,
    width: float = 3,
    feed_template: str = ALERT_MESSAGE_TEMPLATE,
    message_template: str = ALERT_MESSAGE_TEMPLATE,
    output: str | None = None,
    every: str | None = None,
    max_files: int | None = None,
    skip_stragglers: bool = False,
) -> DataFrame:
    """Evaluate each 15-minute bin of the ten series as it closes, and publish any alerts to the outbox."""
    templates = {"feed": feed_template, "message": message_template}
    run = _create_stream_run(spark, output, every)
    bins = {
        service: _stream_bins(
            Warehouse(spark, data), service, max_files, skip_stragglers
        )
        for service in templates
    }
    await_all(
        *(
            intraday.stream_alerts(
                bins[service], service, run, periods, width, templates[service]
            )
            for service in bins
        )
    )
    return intraday.read_verdicts(run)


def stream_daily_kpis(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally update the daily feed KPI table, revising earlier days when late data arrives."""
    feed = Warehouse(spark, data).stream(
        "feed_actions", max_files, needs=["action", "received_at"]
    )
    run = _create_stream_run(spark, output, every)
    await_all(upkeep.maintain_daily_kpis(feed, run))
    return (
        DailyKpiTable(spark, run.folder).read().drop("first_delivery", "last_delivery")
    )


def stream_line_ingest(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    every: str | None = None,
    max_files: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Route each exported line exactly once to its log or to quarantine, and return hourly counts of stored lines.

    Each day's lines form one load. With ``compact``, a completed day's files are compacted into a few large files.
    This speeds up batch reads but makes the logs unsuitable as a streaming source.
    """
    run = _create_stream_run(spark, output, every)
    await_all(
        upkeep.ingest_lines(
            Warehouse(spark, data).stream("action_lines", max_files), run, compact
        )
    )
    return summarize_lines(LogStore(spark, run.folder).stored_lines())


def stream_experiment_monitor(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally update the sample size and CTR of both arms of each registered experiment while it runs.

    When an experiment is added, edited or removed, its results are updated from stored daily counts without rereading
    the log. This happens on the next start or, with ``every``, before the next micro-batch.
    """
    warehouse = Warehouse(spark, data)
    run = _create_stream_run(spark, output, every)
    feed = warehouse.stream("feed_actions", max_files, needs=["action", "exp_group"])
    await_all(
        upkeep.monitor_experiments(
            feed, lambda: ExperimentRegistry.of(warehouse.table("experiments")), run
        )
    )
    return MonitoredArmsTable(spark, run.folder).read()


def stream_service_adoption(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain a table of when each user adopted both services, updating it if late data shows an earlier time."""
    warehouse = Warehouse(spark, data)
    run = _create_stream_run(spark, output, every)
    feed, messages = (
        warehouse.stream(log_name, max_files, needs=[])
        for log_name in ("feed_actions", "message_actions")
    )
    await_all(upkeep.track_adoption(feed, messages, run))
    return upkeep.read_adopters(run)


def _create_stream_run(
    spark: SparkSession, output: str | None, every: str | None
) -> StreamRun:
    return StreamRun(spark, resolve_output_folder(spark, output), every)


def _stream_bins(
    warehouse: Warehouse, service: str, max_files: int | None, skip_stragglers: bool
) -> intraday.Bins:
    log_name = f"{service}_actions"
    required_columns = _BINNED_COLUMNS[service]
    if max_files is not None:
        intraday.require_files_in_order(
            warehouse.table(log_name, required_columns), service
        )
    return intraday.stream_intraday(
        warehouse.stream(log_name, max_files, required_columns),
        service,
        skip_stragglers=skip_stragglers,
    )


def _append_and_read_bins(bins: intraday.Bins, run: StreamRun, table: str) -> DataFrame:
    await_all(intraday.append_bins(bins, run, table))
    return run.read(table, bins.schema.toDDL())
