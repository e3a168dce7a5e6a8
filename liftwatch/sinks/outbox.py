"""Outbox table of messages and chart data awaiting delivery by a downstream consumer."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit, struct, to_json

from liftwatch import files
from liftwatch.functions.clock import bin_offset_micros, utc_date
from liftwatch.periods import DAY, TimestampLike, as_utc
from liftwatch.sinks.daily import append_summaries, compact_daily_partitions
from liftwatch.sinks.partitions import read_stored, upsert_summaries

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def scheduled_run_id(job: str, scheduled_at: TimestampLike) -> str:
    """The id that all attempts of one scheduled run share, such as ``alert-2023-01-15T110000``."""
    return f"{job}-{as_utc(scheduled_at):%Y-%m-%dT%H%M%S.%f}".removesuffix(".000000")


def scheduled_run_id_sql(job: str, scheduled_at: str) -> str:
    """Build the SQL equivalent of :func:`scheduled_run_id` for a timestamp column."""
    micros = bin_offset_micros(scheduled_at, DAY)
    time_fields = f"{micros} div 3600000000, {micros} div 60000000 % 60, {micros} div 1000000 % 60, {micros} % 1000000"
    return f"replace(format_string('{job}-%sT%02d%02d%02d.%06d', string({utc_date(scheduled_at)}), {time_fields}), '.000000')"


@dataclass(frozen=True)
class Outbox:
    """The ``<folder>/outbox`` table of ``(run_id, item, payload)`` rows, where each payload is one JSON record.

    All items of a run share one file, so a reader sees the whole run or none of it. A retry atomically replaces the
    previous attempt on commit: wherever it is interrupted, :meth:`rows` returns exactly one of the two.
    """

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        return files.join_path(self.folder, "outbox")

    def publish(
        self, run_id: str, batch_id: int | None = None, **items: DataFrame
    ) -> None:
        """Publish the named DataFrames as the complete output of one run.

        Streaming callers pass ``batch_id``. Their rows are appended exactly once to the run ``<run_id>-<date>``, using
        the UTC date of each row's ``ts``.
        """
        if batch_id is not None:
            daily_run_id = expr(
                f"concat('{files.validate_label(run_id)}-', {utc_date('ts')})"
            )
            record_dfs = (
                _to_outbox_records(
                    df.withColumn("run_id", daily_run_id), item, "run_id"
                )
                for item, df in items.items()
            )
            append_summaries(
                reduce(DataFrame.union, record_dfs), self.path, "run_id", batch_id
            )
            return
        # Always write a manifest row so that a run with no output still overwrites an earlier attempt's rows.
        manifest_df = self.spark.range(1, numPartitions=1).select(
            lit(list(items)).alias("items")
        )
        record_dfs = [
            _to_outbox_records(df, item)
            for item, df in {"contents": manifest_df, **items}.items()
        ]
        outbox_df = reduce(DataFrame.union, record_dfs).withColumn(
            "run_id", lit(files.validate_label(run_id))
        )
        upsert_summaries(outbox_df, self.path, "run_id")

    def publish_runs(self, item: str, df: DataFrame) -> None:
        """Publish multiple single-item runs in one write, identified by the ``run_id`` column of ``df``."""
        upsert_summaries(_to_outbox_records(df, item, "run_id"), self.path, "run_id")

    def compact(self, run_id: str, cutoff_date: date) -> None:
        """Compact each of a stream's daily runs before ``cutoff_date`` into a single file."""
        compact_daily_partitions(
            self.spark,
            self.path,
            f"run_id={files.validate_label(run_id)}-",
            cutoff_date,
        )

    def rows(self) -> DataFrame:
        return read_stored(
            self.spark, self.path, "run_id string, item string, payload string"
        )

    def read(self, item: str, schema: str) -> DataFrame:
        """Read one item across all runs, returning ``run_id`` and the columns in ``schema``."""
        parsed_df = (
            self.rows()
            .filter(col("item") == item)
            .withColumn("record", from_json("payload", schema, _JSON_OPTIONS))
        )
        return parsed_df.select("run_id", "record.*")


def _to_outbox_records(df: DataFrame, item: str, *passthrough_cols: str) -> DataFrame:
    payload_cols = [name for name in df.columns if name not in passthrough_cols]
    return df.select(
        *passthrough_cols,
        lit(item).alias("item"),
        to_json(struct(*payload_cols), _JSON_OPTIONS).alias("payload"),
    )
