"""Per-user counts kept in sync with a growing event log and a changing experiment registry."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from liftwatch import files
from liftwatch.functions import named
from liftwatch.functions.clock import utc_date
from liftwatch.operators.frames import join_group_stats
from liftwatch.operators.registry import (
    DEFINITION_COLUMNS,
    DEFINITION_SCHEMA,
    EFFECTIVE_END_DATE,
    RESTATEMENT_SCHEMA,
    ExperimentRegistry,
    aggregate_experiment_days,
    join_experiments,
    diff_registries,
    compute_restatement,
)
from liftwatch.operators.units import PAIR_COLUMNS, filter_arm_events
from liftwatch.periods import ALL_TIME, TimestampLike, Period
from liftwatch.scratch import materialize
from liftwatch.session import run_concurrently
from liftwatch.sinks.deliveries import filter_merged_rows, find_pending_batches
from liftwatch.sinks.merged import MergedTable
from liftwatch.sinks.partitions import read_stored, write_partition

_log = logging.getLogger(__name__)

_DEFINITIONS = f"{DEFINITION_SCHEMA}, revision bigint"
_CENSUS = "exp_group int, date date, rows bigint"


class RegisteredUnits(MergedTable):
    """Cumulative counts for every unit of every valid experiment, under the most recently applied registry.

    Each merge atomically commits its counts, the :meth:`definitions` used for all counts, and the number of source rows
    merged so far per arm and date. Comparing the definitions with the registry detects edits, and comparing the row
    counts with the event log shows whether the rows needed for a correction are still available.

    Counts carry the ``revision`` of their definition. Stale revisions are filtered out on read and dropped when their
    part is next compacted, so an edit does not require rewriting the other experiments.
    """

    schema = (
        "experiment_id bigint, revision bigint, exp_group int, user_id bigint, "
        "views bigint, likes bigint, first_seen timestamp"
    )
    combine = {"views": "sum", "likes": "sum", "first_seen": "min"}

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 8) -> None:
        super().__init__(spark, path, fan_in, tidy=False)

    def definitions(self) -> DataFrame:
        """Return each tracked experiment's period, arms, and the ``revision`` that set its current start and arms."""
        return self._latest("definitions", _DEFINITIONS)

    def read(self) -> DataFrame:
        # Moving an end date earlier leaves zero counts for users first seen after it, so filter them out.
        units_df = _attach_definitions(self.definitions(), super().read()).filter(
            f"{utc_date('first_seen')} <= {EFFECTIVE_END_DATE}"
        )
        return units_df.select("experiment_id", "exp_group", "user_id", *self.combine)

    def catch_up(
        self,
        feed: DataFrame,
        registry: ExperimentRegistry,
        cuts: Sequence[TimestampLike],
        open_end: bool = True,
        allow_expired: bool = False,
    ) -> None:
        """Sync with the registry via :meth:`follow`, then :meth:`apply` each batch from :func:`find_pending_batches`."""
        pending_batches = find_pending_batches(self, [feed], cuts, open_end)
        self.follow(registry, filter_merged_rows(self, feed), allow_expired)
        for batch in pending_batches:
            self.apply(feed.filter(batch.arrived), batch.label)

    def publish_restatements(self, table: str) -> DataFrame:
        """Record each registry edit's effect on the metrics in a Parquet table, and return that table.

        Each edit is a ``revision`` partition with one row per changed experiment. The before and after values cover the
        same batches, so any difference is due to the edit alone. Rows are computed from stored table versions rather
        than the event log, so the next call backfills any edit that an interrupted run failed to record. An edit
        reapplied after a :meth:`rewind` is recorded again under its new revision.
        """
        existing_partitions = set(files.names_in(self.spark, table))
        for index, part in enumerate(self._parts):
            if (
                index
                and part.delivery.isdecimal()
                and f"revision={part.delivery}" not in existing_partitions
            ):
                before = self._as_of(index)
                after = self._as_of(index + 1)
                changes_df = diff_registries(before.definitions(), after.definitions())
                write_partition(
                    compute_restatement(changes_df, before.read(), after.read()),
                    table,
                    "revision",
                    part.delivery,
                )
        return read_stored(self.spark, table, f"revision bigint, {RESTATEMENT_SCHEMA}")

    def apply(self, feed: DataFrame, label: str) -> None:
        """Merge a batch of events into every experiment, unless it has already been merged."""
        if not self.has(label):
            definitions = self.definitions()
            row_counts_df = _merge_row_counts(
                self._latest("census", _CENSUS),
                _count_rows_by_arm_and_date(feed, ALL_TIME),
            )
            self._commit(
                label,
                aggregate_experiment_days(feed, ExperimentRegistry.of(definitions)),
                definitions,
                row_counts_df,
            )

    def follow(
        self,
        registry: ExperimentRegistry,
        merged: DataFrame,
        allow_expired: bool = False,
    ) -> None:
        """Apply ``registry`` to the table retroactively. ``merged`` contains the events merged so far.

        An experiment that is new, or whose start date or arms changed, is recomputed from its start. If only the end
        date changed, only the days between the old and new end dates are read, then added or subtracted. Removing an
        experiment reads no events.

        Raises ``ValueError`` if rows for those days have expired from the event log. With ``allow_expired``, a full
        recompute or an end date extension proceeds with the remaining rows.
        """
        revision = self._commits.next_serial
        ranges_df = materialize(
            _compare_date_ranges(self.definitions(), registry.usable, revision)
        )
        if ranges_df.filter("counted_to IS DISTINCT FROM wanted_to").isEmpty():
            return
        corrections = ExperimentRegistry.of(_build_corrections(ranges_df))
        _log.info(
            "the register has changed, so %s corrects %d experiments",
            self.path,
            corrections.size,
        )
        changes_df, row_counts_df = self._rows([]), self._latest("census", _CENSUS)
        if corrections.size and self.deliveries():
            _require_source_rows(corrections, row_counts_df, merged, allow_expired)
            changes_df = aggregate_experiment_days(merged, corrections)
            changes_df = changes_df.withColumns(
                {
                    metric: changes_df["sign"] * changes_df[metric]
                    for metric in ("views", "likes")
                }
            )
        self._commit(
            revision,
            changes_df,
            ranges_df.filter("wanted_to IS NOT NULL").select(
                *DEFINITION_COLUMNS, "revision"
            ),
            row_counts_df,
        )

    def _commit(
        self,
        delivery: object,
        changes_df: DataFrame,
        definitions: DataFrame,
        census: DataFrame,
    ) -> None:
        parts_to_compact = self._due_for_folding()
        stored_df = self._rows(parts_to_compact)
        retained_df = (
            _attach_definitions(definitions, stored_df).select(*stored_df.columns)
            if parts_to_compact
            else stored_df
        )
        merged_df = self._combined(
            retained_df.union(changes_df.select(*stored_df.columns))
        )
        with self._next_part(delivery, superseded=parts_to_compact) as folder:
            tables = {"rows": merged_df, "definitions": definitions, "census": census}
            writes = (
                partial(df.write.parquet, files.join_path(folder, name))
                for name, df in tables.items()
            )
            run_concurrently(self.spark, *writes)


def _attach_definitions(definitions: DataFrame, counts_df: DataFrame) -> DataFrame:
    return join_group_stats(
        counts_df, definitions, ["experiment_id", "revision"], definitions.count()
    )


def _compare_date_ranges(
    stored_df: DataFrame, registry_df: DataFrame, revision: int
) -> DataFrame:
    """Return the stored (``counted_to``) and target (``wanted_to``) end dates per experiment, start date and arms.

    An end date is null if the definition is absent from that side.
    """
    old_df = stored_df.selectExpr("*", f"{EFFECTIVE_END_DATE} AS counted_to").drop(
        "end_date"
    )
    new_df = registry_df.selectExpr(
        *DEFINITION_COLUMNS, f"{EFFECTIVE_END_DATE} AS wanted_to"
    )
    end_date_aggs = {
        name: f"max({name})" for name in ("end_date", "counted_to", "wanted_to")
    }
    grouped = old_df.unionByName(new_df, allowMissingColumns=True).groupBy(
        "experiment_id", "start_date", *PAIR_COLUMNS
    )
    return grouped.agg(
        *named(**end_date_aggs, revision=f"nvl(max(revision), {revision:d}L)")
    )


def _build_corrections(ranges_df: DataFrame) -> DataFrame:
    """Return the date range to add (``sign`` 1) or subtract (``sign`` -1) per experiment, in registry format."""
    return ranges_df.filter(
        "wanted_to IS NOT NULL AND counted_to IS DISTINCT FROM wanted_to"
    ).select(
        "experiment_id",
        "revision",
        *PAIR_COLUMNS,
        *named(
            start_date="greatest(start_date, nvl2(counted_to, least(counted_to, wanted_to) + 1, NULL))",
            end_date="greatest(counted_to, wanted_to)",
            sign="IF(wanted_to < counted_to, -1, 1)",
        ),
    )


def _count_rows_by_arm_and_date(feed: DataFrame, period: Period) -> DataFrame:
    return (
        filter_arm_events(feed, period)
        .groupBy("exp_group", "date")
        .agg(*named(rows="count(*)"))
    )


def _merge_row_counts(census: DataFrame, deltas_df: DataFrame) -> DataFrame:
    return (
        census.union(deltas_df)
        .groupBy("exp_group", "date")
        .agg(*named(rows="sum(rows)"))
    )


def _require_source_rows(
    corrections: ExperimentRegistry,
    census: DataFrame,
    merged: DataFrame,
    allow_expired: bool,
) -> None:
    """Check that the rows needed for ``corrections`` still exist, using the stored row counts in ``census``.

    Missing rows that must be subtracted raise even with ``allow_expired``, as they would otherwise stay in the counts.
    """
    negated_counts_df = _count_rows_by_arm_and_date(
        merged, corrections.period
    ).selectExpr("exp_group", "date", "-rows AS rows")
    missing_df = join_experiments(
        _merge_row_counts(census, negated_counts_df).filter("rows > 0"), corrections
    )
    if gap := missing_df.orderBy("sign", "experiment_id", "date").first():
        message = f"experiment {gap.experiment_id} has changed, but its rows of {gap.date} are gone from the log"
        if not allow_expired or gap.sign < 0:
            raise ValueError(message)
        _log.warning(message)
