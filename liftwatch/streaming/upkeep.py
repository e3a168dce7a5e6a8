"""Streaming jobs that update tables incrementally. None uses a watermark, since late rows must always be included."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from liftwatch.functions import named
from liftwatch.operators.events import app_events
from liftwatch.operators.registry import ExperimentRegistry
from liftwatch.scratch import materialize
from liftwatch.sinks.incremental import DailyKpiTable
from liftwatch.sinks.logs import LogStore
from liftwatch.sinks.merged import MergedTable
from liftwatch.sinks.monitored import MonitoredArmsTable
from liftwatch.streaming.runner import StreamRun


def maintain_daily_kpis(feed_df: DataFrame, run: StreamRun) -> StreamingQuery:
    """Apply each micro-batch to :class:`DailyKpiTable` as one incremental update."""
    return run.start(
        feed_df.writeStream.foreachBatch(
            DailyKpiTable(run.spark, run.folder).resumed().apply
        ),
        "daily_kpis",
    )


def ingest_lines(
    lines_df: DataFrame, run: StreamRun, compact: bool = False
) -> StreamingQuery:
    """Append each micro-batch to its daily load in a :class:`LogStore`.

    The store tracks the IDs it has ingested, so the stream is stateless.
    """
    store = LogStore(run.spark, run.folder)
    return run.start(
        lines_df.writeStream.foreachBatch(
            lambda batch_df, _: store.append_lines(batch_df, compact)
        ),
        "lines",
    )


def monitor_experiments(
    feed_df: DataFrame, read_registry: Callable[[], ExperimentRegistry], run: StreamRun
) -> StreamingQuery:
    """Apply each micro-batch to :class:`MonitoredArmsTable` using the current experiment registry.

    The registry is read at startup and, with a processing-time trigger, again before every batch.
    """
    arms_table = MonitoredArmsTable(run.spark, run.folder).resumed()
    arms_table.follow(read_registry())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if run.every:
            arms_table.follow(read_registry())
        arms_table.apply(batch_df, batch_id)

    return run.start(feed_df.writeStream.foreachBatch(process_batch), "experiment_arms")


class _Adopters(MergedTable):
    schema = "user_id bigint, first_feed_time timestamp, first_message_time timestamp"
    combine = {"first_feed_time": "min", "first_message_time": "min"}


def track_adoption(
    feed_df: DataFrame, messages_df: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Track each user's first feed and message times in streaming state, and upsert updated users who have both."""
    first_time_exprs = named(
        first_feed_time="min(IF(service = 'feed', time, NULL))",
        first_message_time="min(IF(service = 'message', time, NULL))",
    )
    users_df = (
        app_events(feed_df, messages_df).groupBy("user_id").agg(*first_time_exprs)
    )
    table = _Adopters(run.spark, run.path("adopters")).resumed()

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        # Force evaluation: Spark only saves state for computed batches, and merge skips a batch it has already applied.
        table.merge(materialize(updates_df.dropna()), batch_id)

    return run.start(
        users_df.writeStream.outputMode("update").foreachBatch(upsert), "adopters"
    )


def read_adopters(run: StreamRun) -> DataFrame:
    """Return the users of both services with their ``adopted_at`` timestamp and ``first_service``."""
    adopters_df = _Adopters(run.spark, run.path("adopters")).read()
    return adopters_df.selectExpr(
        "*",
        "greatest(first_feed_time, first_message_time) AS adopted_at",
        """CASE WHEN first_feed_time < first_message_time THEN 'feed'
                WHEN first_feed_time > first_message_time THEN 'message'
                ELSE 'both' END AS first_service""",
    )
