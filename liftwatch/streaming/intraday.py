"""15-minute metrics and anomaly verdicts, emitted once, in the micro-batch that closes each bin.

A Spark watermark would only emit a bin in the following batch, which never runs if the job stops and no more data
arrives. It would also silently drop rows from out-of-order files. Per-user state for open bins is therefore stored in
a table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from liftwatch.functions import named
from liftwatch.functions.clock import bin_start, utc_date
from liftwatch.operators.anomalies import required_bins, evaluate_series
from liftwatch.operators.events import with_ctr
from liftwatch.operators.series import (
    ALLOWED_LATENESS,
    IS_KNOWN_OS,
    unpivot_bins,
    bin_deadline_sql,
    with_slice,
)
from liftwatch.operators.texts import ALERT_MESSAGE_TEMPLATE, with_alert_messages
from liftwatch.periods import QUARTER_HOUR
from liftwatch.scratch import materialize
from liftwatch.session import run_concurrently
from liftwatch.sinks.daily import append_summaries, compact_daily_partitions
from liftwatch.sinks.merged import MergedTable
from liftwatch.sinks.outbox import Outbox
from liftwatch.streaming.runner import StreamRun

_log = logging.getLogger(__name__)

_SERIES_SCHEMA = "slice string, metric string, ts timestamp, value double"
_MIN_TIMESTAMP = -(2**62)


@dataclass(frozen=True)
class Bins:
    """A streaming aggregation of log events into time bins.

    ``rows`` holds the counted events with their bin start ``ts``; ``deadline`` and ``latest`` are epoch microseconds.
    """

    rows: DataFrame
    by: Sequence[str]
    counts: Sequence[str]
    skip_stragglers: bool = False

    @property
    def schema(self) -> StructType:
        return self._figures(self.rows).schema

    def start(
        self, run: StreamRun, name: str, emit: Callable[[DataFrame, int, date], object]
    ) -> StreamingQuery:
        """Start a query that calls ``emit`` with the metrics of newly closed bins, the batch ID and the earliest date.

        A retried batch repeats the same call. Bins close in order, so later calls never include an earlier date.
        """
        open_bins = _OpenBins(
            run.spark,
            run.path("open_bins", name),
            self.rows.schema.toNullable().toDDL(),
        ).resumed()
        agg_exprs = named(
            **{measure: f"sum({measure})" for measure in self.counts},
            latest="max(latest)",
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if open_bins.has(batch_id):
                return
            state_df = open_bins.read()
            (prev_max_time,) = state_df.selectExpr(
                f"nvl(max(latest), {_MIN_TIMESTAMP})"
            ).first()
            users_df = materialize(
                batch_df.union(state_df)
                .groupBy(*self.by, "ts", "deadline", "user_id")
                .agg(*agg_exprs)
            )
            max_time, first_deadline, first_date, late_user_count = users_df.selectExpr(
                f"nvl(max(latest), {prev_max_time})",
                f"min(deadline) FILTER (WHERE deadline > {prev_max_time})",
                f"min({utc_date('ts')}) FILTER (WHERE deadline > {prev_max_time})",
                f"count_if(deadline <= {prev_max_time})",
            ).first()
            if late_user_count:
                self._report_stragglers(late_user_count)
            if first_deadline is not None and first_deadline <= max_time:
                emit(
                    self._figures(
                        users_df.filter(
                            f"deadline > {prev_max_time} AND deadline <= {max_time}"
                        )
                    ),
                    batch_id,
                    first_date,
                )
            open_bins.replace(users_df.filter(f"deadline > {max_time}"), batch_id)

        return run.start(self.rows.writeStream.foreachBatch(process_batch), name)

    def _figures(self, users_df: DataFrame) -> DataFrame:
        sum_exprs = {measure: f"sum({measure})" for measure in self.counts}
        metrics_df = users_df.groupBy(*self.by, "ts").agg(
            *named(active_users="count(*)", **sum_exprs)
        )
        return with_ctr(metrics_df) if "views" in self.counts else metrics_df

    def _report_stragglers(self, user_count: int) -> None:
        message = f"rows of {user_count} users were received in time, but reached the stream after their bins had closed"
        if not self.skip_stragglers:
            raise ValueError(
                f"{message}; add files in order of arrival, or go on without them by skip_stragglers"
            )
        _log.warning(message)


def stream_intraday(
    events_df: DataFrame,
    service: str,
    interval: timedelta = QUARTER_HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
    skip_stragglers: bool = False,
) -> Bins:
    """Assign ``feed`` or ``message`` events to time bins.

    A bin closes once a counted event's time is at least ``lateness`` past the bin's end. An event is counted if it
    arrived before its bin's deadline and its event time is not after its arrival time. This depends only on the row, so
    for rows in arrival order, batch boundaries do not affect the result and clock skew cannot close bins early. A
    counted event for a closed bin indicates out-of-order input and fails the stream unless ``skip_stragglers`` is set.
    """
    group_keys, measures = _get_keys_and_measures(service)
    binned_df = _filter_countable_events(events_df, service, interval, lateness).select(
        *group_keys,
        *named(
            ts=bin_start("time", interval),
            deadline=f"unix_micros({bin_deadline_sql(interval, lateness)})",
        ),
        "user_id",
        *named(**measures, latest="unix_micros(time)"),
    )
    return Bins(binned_df, group_keys, list(measures), skip_stragglers)


def require_files_in_order(events_df: DataFrame, service: str) -> None:
    """Raise ``ValueError`` if streaming the stored log a few files at a time, oldest first, would drop rows."""
    file_stats_df = (
        _filter_countable_events(events_df, service, QUARTER_HOUR, ALLOWED_LATENESS)
        .groupBy(
            *named(
                file="_metadata.file_path", written="_metadata.file_modification_time"
            )
        )
        .agg(*named(latest="max(time)", deadline=f"min({bin_deadline_sql()})"))
    )
    # The unpartitioned window holds only one row per file. Files with the same modification time may be read in any
    # order, so assume the worst case.
    prev_max_time_expr = "max(latest) OVER (ORDER BY written, latest DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    if (
        late_row := file_stats_df.selectExpr(
            "file", f"deadline <= {prev_max_time_expr} AS is_late"
        )
        .filter("is_late")
        .first()
    ):
        raise ValueError(
            f"max_files needs files that were written in order of arrival, and {late_row.file} was not"
        )


def append_bins(bins: Bins, run: StreamRun, table: str) -> StreamingQuery:
    """Append closed bins exactly once to a date-partitioned Parquet table, compacting each finished day to one file."""
    return bins.start(run, table, partial(_append_by_date, run.path(table)))


def stream_alerts(
    bins: Bins,
    service: str,
    run: StreamRun,
    periods: int = 5,
    width: float = 3,
    template: str = ALERT_MESSAGE_TEMPLATE,
) -> StreamingQuery:
    """Evaluate each bin of a log as it closes, store the verdicts, and publish alerts for those that are not ``ok``.

    Each log has its own query, so an idle message log cannot delay the feed. Verdict and alert files are named by batch
    ID and the history is committed last, so a retried batch writes only what is missing. Both are stored by date:
    verdicts in ``<service>_verdicts``, and alerts under the run ID ``alert-<service>-<date>``.
    """
    history = _BinHistory(
        run.spark, run.path("history", service), required_bins(periods) - 1
    ).resumed()
    outbox = Outbox(run.spark, run.folder)
    run_id = f"alert-{service}"

    def evaluate_bins(
        closed_bins_df: DataFrame, batch_id: int, first_date: date
    ) -> None:
        if history.has(batch_id):
            return
        new_df = unpivot_bins(with_slice(closed_bins_df)).selectExpr(
            "*", "true AS is_new"
        )
        series_df = new_df.union(history.read().selectExpr("*", "false AS is_new"))
        verdicts_df = materialize(
            evaluate_series(series_df, periods, width).filter("is_new").drop("is_new")
        )
        outbox.compact(run_id, first_date)
        run_concurrently(
            run.spark,
            lambda: _append_by_date(
                run.path(f"{service}_verdicts"), verdicts_df, batch_id, first_date
            ),
            lambda: outbox.publish(
                run_id,
                batch_id,
                alerts=with_alert_messages(
                    verdicts_df.filter("reason != 'ok'"), template
                ),
            ),
        )
        history.merge(verdicts_df, batch_id)

    return bins.start(run, f"{service}_alerts", evaluate_bins)


def read_verdicts(run: StreamRun) -> DataFrame:
    schema = f"{_SERIES_SCHEMA}, low double, high double, reason string"
    return run.read("feed_verdicts", schema).union(run.read("message_verdicts", schema))


def _append_by_date(
    table: str, rows: DataFrame, batch_id: int, first_date: date
) -> None:
    compact_daily_partitions(rows.sparkSession, table, "date=", first_date)
    append_summaries(
        rows.select("*", *named(date=utc_date("ts"))), table, "date", batch_id
    )


class _OpenBins(MergedTable):
    """Per-user state for open bins. Always includes the row with the maximum event time seen so far."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self.schema = schema


class _BinHistory(MergedTable):
    """Lookback window for the next verdict: the latest ``length`` closed bins of each series, regardless of age."""

    schema = _SERIES_SCHEMA

    def __init__(self, spark: SparkSession, path: str, length: int) -> None:
        super().__init__(spark, path, fan_in=1)
        self.length = length

    def _combined(self, rows: DataFrame) -> DataFrame:
        ranked_df = rows.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY slice, metric ORDER BY ts DESC) AS age",
        )
        return ranked_df.filter(f"age <= {self.length}").drop("age")


def _get_keys_and_measures(service: str) -> tuple[Sequence[str], Mapping[str, str]]:
    """Return a service's grouping keys and the per-row SQL expression for each measure."""
    if service == "feed":
        return ["os"], {
            "likes": "bigint(action <=> 'like')",
            "views": "bigint(action <=> 'view')",
        }
    if service == "message":
        return [], {"msg_sent": "1L"}
    raise ValueError(f"unknown service {service!r}")


def _filter_countable_events(
    events_df: DataFrame, service: str, interval: timedelta, lateness: timedelta
) -> DataFrame:
    valid_df = events_df.filter(
        f"user_id IS NOT NULL AND time <= received_at AND received_at < {bin_deadline_sql(interval, lateness)}"
    )
    return valid_df.filter(IS_KNOWN_OS) if service == "feed" else valid_df
