"""Live control and treatment metrics for every experiment, for a stream that cannot replay earlier batches."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from liftwatch import files
from liftwatch.functions import named
from liftwatch.operators.events import CTR
from liftwatch.operators.frames import join_group_stats
from liftwatch.operators.registry import (
    DEFINITION_COLUMNS,
    DEFINITION_SCHEMA,
    ExperimentRegistry,
    join_experiments,
    aggregate_unit_days,
)
from liftwatch.operators.units import IS_CONTROL
from liftwatch.periods import ALL_TIME
from liftwatch.scratch import materialize
from liftwatch.session import run_concurrently
from liftwatch.sinks.merged import TablePart, RollupTable
from liftwatch.sinks.partitions import read_stored, upsert_summaries

_log = logging.getLogger(__name__)

_KEY = ("experiment_id", "role")
_ARM = "experiment_id bigint, role string, exp_group int"
_COUNTS = "views bigint, likes bigint"
_DAYS = f"exp_group int, user_id bigint, date date, {_COUNTS}"
_TOTALS = f"{_ARM}, users bigint, {_COUNTS}, viewers bigint, ctr_sum double"
_PUBLISHED = f"{_ARM}, users bigint, {_COUNTS}, global_ctr double, mean_ctr double"


class MonitoredArmsTable(RollupTable):
    """Unit-level rollup that publishes arm size and CTR to ``<folder>/experiment_arms``, one partition per arm.

    Along with the units, each merge commits the experiment definitions used to aggregate them and its counts per unit
    and date, including counts that match no experiment yet. An experiment added or edited later is backfilled from
    these daily counts under a new ``revision``, so the raw events do not need to be retained.
    """

    schema = f"{_ARM}, revision bigint, user_id bigint, {_COUNTS}"
    combine = {"views": "sum", "likes": "sum"}
    group = (*_KEY, "exp_group", "revision")
    per_user = {
        "users": "1L",
        "viewers": "bigint(views > 0)",
        "ctr_sum": f"nvl({CTR}, 0)",
    }

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 8) -> None:
        super().__init__(spark, files.join_path(folder, "monitored_units"), fan_in)
        if files.exists(spark, files.join_path(self.path, "_register")):
            raise ValueError(
                f"{self.path} was started without daily counts, and cannot be resumed; use a new folder"
            )
        self.published = files.join_path(folder, "experiment_arms")
        self._register: ExperimentRegistry | None = None
        self._fingerprint: int | None = None

    def read(self) -> DataFrame:
        """Read the published arm metrics."""
        return read_stored(self.spark, self.published, _PUBLISHED)

    def follow(self, registry: ExperimentRegistry) -> None:
        """Apply the definitions in ``registry`` retroactively to the metrics. Call this before :meth:`apply`.

        Only experiments whose period or arms changed are recomputed, and only their partitions are overwritten.
        """
        fingerprint = registry.fingerprint()
        if fingerprint == self._fingerprint:
            return
        revision = self._commits.next_serial
        stored_definitions = self._latest(
            "definitions", f"{DEFINITION_SCHEMA}, revision bigint"
        )
        self._register = ExperimentRegistry.of(
            materialize(
                _assign_revisions(stored_definitions, registry.usable, revision)
            )
        )
        if self._parts and not _have_same_rows(
            stored_definitions, self._register.usable
        ):
            changed_experiments = ExperimentRegistry.of(
                self._register.usable.filter(f"revision = {revision:d}")
            )
            _log.info(
                "the register has changed, so %s counts %d experiments anew",
                self.path,
                changed_experiments.size,
            )
            self._recount(changed_experiments, f"edit-{revision:d}")
        if files.exists(self.spark, self.published):
            self._reconcile()
        self._fingerprint = fingerprint

    def apply(self, feed: DataFrame, delivery: int) -> None:
        """Merge a batch of feed events into every experiment, skipping batches that were already applied."""
        if self._register is None:
            raise RuntimeError("follow a register before applying rows")
        if self.has(delivery):
            return
        parts_to_compact = self._due_for_folding()
        with self._next_part(delivery, superseded=parts_to_compact) as folder:
            _write_unit_days(
                aggregate_unit_days(feed, ALL_TIME).drop("first_seen"), folder
            )
            daily_counts = self._read(_DAYS, files.join_path(folder, "days"))
            self._write_counts(
                _join_experiment_roles(daily_counts, self._register),
                parts_to_compact,
                folder,
            )

    def _recount(self, changed_experiments: ExperimentRegistry, label: str) -> None:
        daily_counts = self._beside(self._current(), "days", _DAYS).filter(
            changed_experiments.covers("date")
        )
        parts_to_compact = self._due_for_folding()
        with self._next_part(label, superseded=parts_to_compact) as folder:
            _write_unit_days(self._read(_DAYS), folder)
            self._write_counts(
                _join_experiment_roles(daily_counts, changed_experiments),
                parts_to_compact,
                folder,
            )

    def _write_counts(
        self, changes: DataFrame, parts_to_compact: Sequence[TablePart], folder: str
    ) -> None:
        """Finish a part that has its own daily counts. Append compacted counts last, as ``changes`` may read that path."""
        write_definitions = partial(
            self._register.usable.write.parquet, files.join_path(folder, "definitions")
        )
        run_concurrently(
            self.spark,
            partial(self._write, changes, parts_to_compact, folder),
            write_definitions,
        )
        if parts_to_compact:
            grouped_counts = self._beside(parts_to_compact, "days", _DAYS).groupBy(
                "exp_group", "user_id", "date"
            )
            _write_unit_days(
                grouped_counts.agg(*named(views="sum(views)", likes="sum(likes)")),
                folder,
            )

    def _retained(self, stored: DataFrame) -> DataFrame:
        join_keys = ["experiment_id", "revision"]
        current_rows = join_group_stats(
            stored,
            self._register.usable.select(*join_keys),
            join_keys,
            self._register.size,
        )
        return current_rows.select(*stored.columns)

    def _publish(self, totals: DataFrame) -> None:
        upsert_summaries(_figures(totals), self.published, *_KEY)

    def _reconcile(self) -> None:
        """Delete arms that no longer have rows and roll back uncommitted metrics published by an interrupted merge."""
        committed = _figures(self._latest("totals", _TOTALS))
        published = self.read()
        stale_keys = published.select(*_KEY).subtract(committed.select(*_KEY)).collect()
        rows_to_upsert = committed.subtract(published)
        if stale_keys or not rows_to_upsert.isEmpty():
            upsert_summaries(rows_to_upsert, self.published, *_KEY, emptied=stale_keys)


def _assign_revisions(
    stored_definitions: DataFrame, registered_definitions: DataFrame, revision: int
) -> DataFrame:
    """Return each registered definition with its stored revision, or with ``revision`` if it is new or changed."""
    all_definitions = stored_definitions.union(
        registered_definitions.selectExpr(
            *DEFINITION_COLUMNS, f"{revision:d}L AS revision"
        )
    )
    revision_ranges = all_definitions.groupBy(*DEFINITION_COLUMNS).agg(
        *named(revision="min(revision)", newest="max(revision)")
    )
    return revision_ranges.filter(f"newest = {revision:d}").drop("newest")


def _have_same_rows(df: DataFrame, other: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows, assuming neither contains duplicates."""
    return df.union(other).groupBy(*df.columns).count().filter("count = 1").isEmpty()


def _write_unit_days(days: DataFrame, folder: str) -> None:
    """Append daily unit counts, sorted by date so that backfills can skip data outside their experiment periods."""
    days.sortWithinPartitions("date").write.mode("append").parquet(
        files.join_path(folder, "days")
    )


def _join_experiment_roles(days: DataFrame, registry: ExperimentRegistry) -> DataFrame:
    return join_experiments(days, registry).selectExpr(
        "*", f"IF({IS_CONTROL}, 'control', 'treatment') AS role"
    )


def _figures(totals: DataFrame) -> DataFrame:
    ctr_exprs = named(global_ctr=CTR, mean_ctr="try_divide(ctr_sum, viewers)")
    return totals.select(*_KEY, "exp_group", "users", "views", "likes", *ctr_exprs)
