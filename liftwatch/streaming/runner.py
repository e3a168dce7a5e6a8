"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from liftwatch import files
from liftwatch.sinks.partitions import read_stored

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's trigger and the base ``folder`` for its tables and checkpoints.

    If ``every`` is set to a processing-time interval such as ``"1 minute"``, queries run until stopped. Otherwise they
    process the available data and terminate, which suits scheduled jobs.
    """

    spark: SparkSession
    folder: str
    every: str | None = None

    def path(self, *parts: str) -> str:
        return files.join_path(self.folder, *parts)

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        triggered_writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        with _auto_state_partitions(self.spark):
            return triggered_writer.option(
                "checkpointLocation", self.path("checkpoints", name)
            ).start()

    def read(self, table: str, schema: str) -> DataFrame:
        return read_stored(self.spark, self.path(table), schema)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _auto_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state partition per core for queries started in local mode, unless shuffle partitions are configured.

    Adaptive query execution cannot coalesce state partitions, so every batch would commit all 200 default partitions.
    """
    if spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ) or not spark.sparkContext.master.startswith("local"):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
