"""Schema-validated batch and streaming reads of catalog tables, Parquet directories and database queries."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from liftwatch import files
from liftwatch.sinks.daily import is_compacted
from liftwatch.sinks.partitions import read_current
from liftwatch.sources import schemas
from liftwatch.sources.database import JdbcConnection, Split, read_query
from liftwatch.sources.schemas import Schema, conform_to_schema

TABLES: Mapping[str, Schema] = {
    "feed_actions": schemas.FEED_ACTIONS,
    "message_actions": schemas.MESSAGE_ACTIONS,
    "action_lines": schemas.ACTION_LINES,
    "experiments": schemas.EXPERIMENTS,
    "monitor_rules": schemas.MONITOR_RULES,
    "job_runs": schemas.JOB_RUNS,
}

# Session config key naming the column, usually a partition column, that holds each event's UTC date.
DATE_COLUMN = "spark.liftwatch.dateColumn"

_EVENT_COLUMNS = ("user_id", "time")


def _is_path(source: str) -> bool:
    return "/" in source


def _is_query(source: str) -> bool:
    return re.match(r"\s*(select|with)\s", source, re.IGNORECASE) is not None


def _read_raw(spark: SparkSession, source: str) -> DataFrame:
    return read_current(spark, source) if _is_path(source) else spark.table(source)


def read_table(
    spark: SparkSession,
    source: str,
    schema: Schema,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet path (any source containing a slash) or a catalog table and conform it to ``schema``.

    Event logs retain their UTC ``date`` column to enable partition pruning. It is detected automatically in tables
    written by the load jobs. Other tables must name it in ``DATE_COLUMN``, since an arbitrary date column could hold a
    local date or an arrival date.
    """
    df = _read_raw(spark, source)
    date_column = (
        "date" if "load_id" in df.columns else spark.conf.get(DATE_COLUMN, None)
    )
    if "time" in schema and date_column in df.columns:
        schema = {**schema, "date": "date"}
        column_mapping = {**(column_mapping or {}), "date": date_column}
    return conform_to_schema(df, schema, source, column_mapping)


def stream_table(
    spark: SparkSession, source: str, schema: Schema, max_files: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_table` that reads files oldest first, at most ``max_files`` per micro-batch."""
    reader = (
        spark.readStream
        if max_files is None
        else spark.readStream.option("maxFilesPerTrigger", max_files)
    )
    if not _is_path(source):
        return conform_to_schema(reader.table(source), schema, source)
    if is_compacted(spark, source):
        raise ValueError(
            f"the files of {source} get compacted, so a stream would read their rows twice"
        )
    parent_dir, _, name = source.rpartition("/")
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    pattern = f"{parent_dir}/{{{name}}}" if files.is_file(spark, source) else source
    return conform_to_schema(
        reader.schema(spark.read.parquet(source).schema).parquet(pattern),
        schema,
        source,
    )


@dataclass(frozen=True)
class Warehouse:
    """Reader for the app's tables, stored in a directory (``<name>.parquet`` or ``<name>``) or a catalog database.

    ``feed_source`` and ``message_source`` override a log's source with another path, a catalog table, or a ``SELECT``
    against the database configured in the environment. ``split`` controls how the JDBC read is partitioned.

    ``needs`` lists the log columns a job requires in addition to ``user_id`` and ``time``. Others may be missing.
    """

    spark: SparkSession
    location: str
    feed_source: str | None = None
    message_source: str | None = None
    split: Split | None = None

    def source(self, name: str) -> str:
        if override := {
            "feed_actions": self.feed_source,
            "message_actions": self.message_source,
        }.get(name):
            return override
        location = str(self.location)
        if not _is_path(location) and not files.exists(self.spark, location):
            return f"{location}.{name}"
        for path in (
            files.join_path(location, f"{name}.parquet"),
            files.join_path(location, name),
        ):
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(f"{location} has no table {name}")

    def table(self, name: str, needs: Sequence[str] | None = None) -> DataFrame:
        """Read all declared columns of a table, or only the required columns of a log if ``needs`` is given."""
        source = self.source(name)
        schema = _select_schema(name, needs)
        if _is_query(source):
            return read_query(
                self.spark,
                source,
                JdbcConnection.from_environment(),
                schema,
                self.split,
            )
        return read_table(self.spark, source, schema)

    def unchecked(self, name: str) -> DataFrame:
        """Read all stored columns of any table without schema validation."""
        return _read_raw(self.spark, self.source(name))

    def stream(
        self,
        name: str,
        max_files: int | None = None,
        needs: Sequence[str] | None = None,
    ) -> DataFrame:
        return stream_table(
            self.spark, self.source(name), _select_schema(name, needs), max_files
        )

    def feed(self, *needs: str) -> DataFrame:
        return self.table("feed_actions", needs)

    def messages(self, *needs: str) -> DataFrame:
        return self.table("message_actions", needs)

    def logs(self, *needs: str) -> tuple[DataFrame, DataFrame]:
        """Read the feed and message logs, each with the required columns that its schema declares."""
        return self.feed(*needs), self.messages(*needs)


def _select_schema(name: str, needs: Sequence[str] | None) -> Schema:
    if needs is None:
        return TABLES[name]
    return {
        column: data_type
        for column, data_type in TABLES[name].items()
        if column in (*_EVENT_COLUMNS, *needs)
    }
