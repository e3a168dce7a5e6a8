"""Event log storage, partitioned by load and date, with a quarantine for invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from liftwatch import files
from liftwatch.functions import named
from liftwatch.functions.clock import utc_date
from liftwatch.operators.events import events
from liftwatch.operators.frames import broadcast_if_small, parameter_grid
from liftwatch.scratch import materialize
from liftwatch.session import run_concurrently
from liftwatch.sinks.daily import compact_daily_partitions
from liftwatch.sinks.line_index import LineIndex, compute_id_ranges
from liftwatch.sinks.partitions import (
    PathContextFactory,
    adding,
    recover_pending_writes,
    read_stored,
    replacing,
    write_partition,
)
from liftwatch.sources.lines import parse_lines
from liftwatch.sources.schemas import (
    ACTION_LINES,
    FEED_ACTIONS,
    MESSAGE_ACTIONS,
    to_ddl,
)

_LOGS = {
    "feed": ("feed_actions", FEED_ACTIONS),
    "message": ("message_actions", MESSAGE_ACTIONS),
}

# The partition to which Spark writes rows with a null date.
_UNDATED = "date=__HIVE_DEFAULT_PARTITION__"

_LINE_TABLES = (*(table for table, _ in _LOGS.values()), "quarantine/action_lines")
_STREAMED = "stream-"


@dataclass(frozen=True)
class LogStore:
    """Stores events in ``<folder>/<table>/load_id=<id>/date=<date>``.

    Invalid rows go to ``<folder>/quarantine/<table>/load_id=<id>``. Rerunning a load overwrites only that load, and
    late-arriving rows never modify what earlier loads wrote for the same date. ``folder`` can be used as job input.
    """

    spark: SparkSession
    folder: str

    def store_log(
        self, table: str, log_df: DataFrame, load_id: object
    ) -> tuple[DataFrame, DataFrame]:
        """Write valid events and quarantine the other rows as ``no_time`` or ``no_user``. Returns both as stored."""
        table_path = files.join_path(self.folder, table)
        load_partition = _format_load_partition(load_id)
        with replacing(self.spark, table_path) as staging:
            invalid_df = self._write_by_date(
                log_df.drop("date"), staging, load_partition
            ).filter("user_id IS NULL OR time IS NULL")
            status_expr = "IF(time IS NULL, 'no_time', 'no_user') AS status"
            quarantined_df = self._quarantine(
                table, invalid_df.selectExpr("*", status_expr), load_id
            )
        return (
            self.spark.read.schema(events(log_df).schema).parquet(
                files.join_path(table_path, load_partition)
            ),
            quarantined_df,
        )

    def store_lines(self, export_df: DataFrame, load_id: object) -> DataFrame:
        """Deduplicate lines against other loads, then route each to its service's log or to quarantine.

        Quarantined lines keep their payload and status. Returns all distinct lines of the export, parsed.
        """
        lines = _parse_distinct_lines(export_df)
        self._route(lines, files.validate_label(load_id), replacing)
        return lines

    def append_lines(self, batch_df: DataFrame, compact: bool = False) -> None:
        """Append lines that are not yet stored to the load ``stream-<date>``, using the batch's latest arrival date.

        Existing files are not modified, so a streaming reader sees each row exactly once, even if this call is retried.
        With ``compact``, the loads of earlier days are instead rewritten into a few large files.
        """
        lines = _parse_distinct_lines(batch_df)
        (arrival_date,) = lines.selectExpr(f"max({utc_date('received_at')})").first()
        if arrival_date is None:
            return
        for table in _LINE_TABLES if compact else ():
            subpartition_cols = [] if table.startswith("quarantine") else ["date"]
            compact_daily_partitions(
                self.spark,
                files.join_path(self.folder, table),
                _format_load_partition(_STREAMED),
                arrival_date,
                subpartition_cols,
            )
        self._route(lines, f"{_STREAMED}{arrival_date}", adding)

    def stored_lines(self) -> DataFrame:
        """Return all stored lines from the service logs and the quarantine."""
        columns = {
            "load_id": "string",
            "line_id": "bigint",
            "received_at": "timestamp",
            "time": "timestamp",
        }
        quarantine_path = files.join_path(self.folder, "quarantine", "action_lines")
        lines = read_stored(
            self.spark,
            quarantine_path,
            to_ddl({**columns, "service": "string", "status": "string"}),
        )
        for service, (table, _) in _LOGS.items():
            service_df = read_stored(
                self.spark, files.join_path(self.folder, table), to_ddl(columns)
            ).filter("line_id IS NOT NULL")
            lines = lines.union(
                service_df.selectExpr("*", f"'{service}' AS service", "'ok' AS status")
            )
        return lines

    def _route(self, lines: DataFrame, load_id: str, by: PathContextFactory) -> None:
        new_df = self._claim_new(
            lines, load_id, replaced=load_id if by is replacing else None
        )

        def write_service_log(service: str) -> None:
            table, schema = _LOGS[service]
            valid_df = new_df.filter(f"status = 'ok' AND service = '{service}'").select(
                "line_id", *schema
            )
            with by(self.spark, files.join_path(self.folder, table)) as staging:
                self._write_by_date(valid_df, staging, _format_load_partition(load_id))

        def write_quarantine() -> None:
            invalid_df = new_df.filter("status != 'ok'").select(*ACTION_LINES, "status")
            if by is replacing or not invalid_df.isEmpty():
                self._quarantine("action_lines", invalid_df, load_id, by)

        run_concurrently(
            self.spark,
            lambda: write_service_log("feed"),
            lambda: write_service_log("message"),
            write_quarantine,
        )

    def _claim_new(
        self, lines: DataFrame, load_id: str, replaced: str | None
    ) -> DataFrame:
        """Drop lines already stored in any load other than ``replaced``, then index and return the remaining lines.

        Only loads with overlapping index ranges are listed, and Parquet statistics skip their out-of-range files.
        """
        index, (ranges, count) = self._index(), compute_id_ranges(lines)
        if candidate_loads := [
            load for load in index.loads_near(ranges) if load != replaced
        ]:
            candidates_df = self._ids_in(candidate_loads).filter(
                " OR ".join(f"line_id BETWEEN {low} AND {high}" for low, high in ranges)
            )
            duplicates_df = materialize(
                candidates_df.join(
                    broadcast_if_small(lines.select("line_id"), count),
                    "line_id",
                    "left_semi",
                )
            )
            lines = lines.join(
                broadcast_if_small(duplicates_df, duplicates_df.count()),
                "line_id",
                "left_anti",
            )
            ranges, _ = compute_id_ranges(lines)
        index.enter((load_id, id_range) for id_range in ranges)
        return lines

    def _index(self) -> LineIndex:
        """Open the line index, rebuilding it from the stored rows if it is missing."""
        index = LineIndex(self.spark, self.folder)
        if not index.exists and any(
            files.exists(self.spark, files.join_path(self.folder, name))
            for name in _LINE_TABLES
        ):
            load_ranges_df = (
                self.stored_lines()
                .groupBy("load_id")
                .agg(*named(ids="array(min(line_id), max(line_id))"))
            )
            index.enter(load_ranges_df.collect())
        return index

    def _ids_in(self, load_ids: Sequence[str]) -> DataFrame:
        paths = []
        for table_path in (files.join_path(self.folder, name) for name in _LINE_TABLES):
            recover_pending_writes(
                self.spark, table_path, *map(_format_load_partition, load_ids)
            )
            paths += [
                files.join_path(table_path, _format_load_partition(load_id))
                for load_id in load_ids
            ]
        paths, schema = [
            path for path in paths if files.exists(self.spark, path)
        ], "line_id bigint"
        if not paths:
            return parameter_grid(self.spark, schema, [])
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write_by_date(
        self, rows: DataFrame, staging: str, load_partition: str
    ) -> DataFrame:
        """Write valid events partitioned by date, scanning the input once.

        Logs are ordered by arrival time, so events that arrived on their event date are written without a shuffle. The
        rest are staged and then rebalanced by date, so that each task does not write a small file for every old date.

        Returns the few deferred rows: those that are invalid or did not arrive on their event date.
        """
        target_path = files.join_path(staging, load_partition)
        deferred_path = files.join_path(staging, "_second_look", "rows")
        is_same_day_event = (
            f"user_id IS NOT NULL AND {utc_date('time')} = {utc_date('received_at')}"
        )
        dated_df = rows.selectExpr(
            "*", f"IF({is_same_day_event}, {utc_date('time')}, NULL) AS date"
        )
        dated_df.write.partitionBy("date").parquet(target_path)
        if files.exists(self.spark, files.join_path(target_path, _UNDATED)):
            files.move(
                self.spark, files.join_path(target_path, _UNDATED), deferred_path
            )
        deferred_df = read_stored(self.spark, deferred_path, rows.schema.toDDL())
        events(deferred_df).hint("rebalance", "date").write.mode("append").partitionBy(
            "date"
        ).parquet(target_path)
        return deferred_df

    def _quarantine(
        self,
        table: str,
        rows: DataFrame,
        load_id: object,
        by: PathContextFactory = replacing,
    ) -> DataFrame:
        return write_partition(
            rows,
            files.join_path(self.folder, "quarantine", table),
            "load_id",
            load_id,
            by,
        )


def _parse_distinct_lines(export_df: DataFrame) -> DataFrame:
    return materialize(parse_lines(export_df.dropDuplicates(["line_id"])))


def _format_load_partition(load_id: object) -> str:
    return f"load_id={files.validate_label(load_id)}"
