"""Parquet tables with exactly-once batch merges, at a cost that scales with the batch size."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from functools import reduce
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from liftwatch import files
from liftwatch.functions import named
from liftwatch.operators.frames import broadcast_if_small, parameter_grid
from liftwatch.scratch import materialize
from liftwatch.sinks.commits import CommitLog, archive_paths

_log = logging.getLogger(__name__)


class TablePart(NamedTuple):
    """The directory written by merge number ``last``, containing the rows of merges ``first`` through ``last``."""

    name: str
    first: int
    last: int
    delivery: str

    @classmethod
    def named(cls, name: str) -> Self:
        _serial, first, last, *batch_id_tokens, _suffix = name.split("-")
        return cls(name, int(first), int(last), "-".join(batch_id_tokens))


class _MergedDeliveries(NamedTuple):
    """The IDs of the merged batches. Numeric IDs, such as streaming batch IDs, are stored compactly as ranges."""

    names: Sequence[str] = ()
    spans: Sequence[Sequence[int]] = ()

    def holds(self, batch_id: str) -> bool:
        if batch_id.isdecimal():
            return any(first <= int(batch_id) <= last for first, last in self.spans)
        return batch_id in self.names

    def plus(self, batch_id: str) -> Self:
        if not batch_id.isdecimal():
            return self._replace(names=[*self.names, batch_id])
        batch_number = int(batch_id)
        spans = list(self.spans)
        first = (
            spans.pop()[0]
            if spans and spans[-1][1] == batch_number - 1
            else batch_number
        )
        return self._replace(spans=[*spans, [first, batch_number]])


class MergedTable:
    """A table with one row per key, whose other columns are aggregated across batches by ``sum``, ``min`` or ``max``.

    Subclasses declare ``schema`` and, in ``combine``, the aggregate function for each non-key column.

    A merge writes a new part directory and then commits a snapshot listing the table's parts and batches. An
    interrupted merge therefore leaves the table unchanged, no batch is merged twice, and opening the table reads one
    small file. A part contains only its own batch's changes until ``fan_in`` parts at one level are compacted into one
    at the next. Read and write amplification thus grow logarithmically with the number of merges. With a ``fan_in`` of
    1 every merge rewrites the whole table, which suits small tables.

    An instance sees the snapshot it opened plus its own merges, and a concurrent writer is rejected. If ``tidy`` is
    set, it stops tracking superseded parts and deletes those it wrote itself. Otherwise they are retained so that the
    table can be rolled back.
    """

    schema: str
    combine: ClassVar[Mapping[str, str]]

    def __init__(
        self, spark: SparkSession, path: str, fan_in: int = 8, tidy: bool = True
    ) -> None:
        self.spark = spark
        self.path = path
        self.fan_in = fan_in
        self.tidy = tidy
        if files.exists(spark, files.join_path(path, "_merged")):
            raise ValueError(
                f"{path} has the layout of version 0.1, which cannot be resumed; use a new folder"
            )
        self._commits = CommitLog(spark, path)
        self._parts = [
            TablePart.named(name) for name in self._commits.state.get("parts", [])
        ]
        self._merged = _MergedDeliveries(*self._commits.state.get("merged", []))
        self._written: list[files.ManagedDirectory] = []

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table or raise, so that readers do not mistake a mistyped path for an empty table."""
        table = cls(spark, path)
        if not table._parts:
            raise FileNotFoundError(f"nothing has been merged into {path}")
        return table

    def read(self) -> DataFrame:
        """Return the table's rows, or an empty DataFrame before the first merge."""
        parts = self._current()
        return (
            self._combined(self._rows(parts)) if len(parts) > 1 else self._rows(parts)
        )

    def deliveries(self) -> list[str]:
        """Return the non-numeric batch IDs in merge order."""
        return list(self._merged.names)

    def has(self, batch_id: object) -> bool:
        return self._merged.holds(str(batch_id))

    def rewind(self, batch_id: str) -> None:
        """Roll back to the version before the given batch. Readers see the rollback once the next merge commits."""
        if len(self._parts) < self._merges:
            raise ValueError(f"{self.path} has not kept its earlier versions")
        del self._parts[[part.delivery for part in self._parts].index(batch_id) :]
        self._merged = reduce(
            _MergedDeliveries.plus,
            (part.delivery for part in self._parts),
            _MergedDeliveries(),
        )

    def resumed(self) -> Self:
        """Archive stale parts left by earlier runs. Intended for writers that restart repeatedly."""
        referenced = {
            *self._commits.state.get("parts", []),
            *self._commits.state.get("previous", []),
        }
        next_prefix = f"{self._commits.next_serial:010d}"
        folders = (
            name
            for name in files.names_in(self.spark, self.path)
            if name[0].isdecimal() and name < next_prefix
        )
        archive_paths(
            self.spark, self.path, [name for name in folders if name not in referenced]
        )
        return self

    def merge(self, changes_df: DataFrame, batch_id: object) -> None:
        """Merge ``changes_df`` into the stored rows, unless the batch has already been merged."""
        if self.has(batch_id):
            _log.info("delivery %s is already in %s", batch_id, self.path)
            return
        parts_to_compact = self._due_for_folding()
        with self._next_part(batch_id, superseded=parts_to_compact) as folder:
            self._write(changes_df, parts_to_compact, folder)

    def replace(self, df: DataFrame, batch_id: object) -> None:
        """Overwrite the table with ``df``, for callers that perform the merge themselves."""
        with self._next_part(batch_id, superseded=self._current()) as folder:
            df.write.parquet(files.join_path(folder, "rows"))

    @property
    def _merges(self) -> int:
        return self._parts[-1].last + 1 if self._parts else 0

    def _as_of(self, merge_count: int) -> Self:
        """Return the table as of ``merge_count`` merges, for reading only. Requires ``tidy=False``."""
        snapshot = copy(self)
        snapshot._parts = self._parts[:merge_count]
        return snapshot

    @contextmanager
    def _next_part(
        self, batch_id: object, superseded: Sequence[TablePart]
    ) -> Iterator[str]:
        """Yield the path of a new part and commit it when the block succeeds."""
        previous = [part.name for part in self._current()]
        span = f"{min((part.first for part in superseded), default=self._merges)}-{self._merges}"
        folder = files.ManagedDirectory(
            self.spark, self.path, f"{self._commits.next_serial:010d}-{span}-{batch_id}"
        )
        yield folder.path
        parts = [
            part for part in self._parts if not (self.tidy and part in superseded)
        ] + [TablePart.named(folder.name)]
        merged_batches = self._merged.plus(str(batch_id))
        self._commits.commit(
            {
                "parts": [part.name for part in parts],
                "previous": previous,
                "merged": merged_batches,
            }
        )
        _log.info("merged delivery %s into %s", batch_id, self.path)
        self._parts, self._merged = parts, merged_batches
        if self.tidy:
            # Retain the previous snapshot's parts for readers that are still scanning them.
            self._remove_own_folders(but=set(previous))
            self._written.append(folder)

    def _due_for_folding(self) -> list[TablePart]:
        """Return the parts to compact into the next part.

        That part covers as many merges as the largest power of ``fan_in`` that divides the new merge count.
        """
        merge_count = self._merges + 1
        span = merge_count if self.fan_in == 1 else 1
        while span < merge_count and merge_count % (span * self.fan_in) == 0:
            span *= self.fan_in
        return [part for part in self._current() if part.last >= merge_count - span]

    def _remove_own_folders(self, but: set[str]) -> None:
        for folder in [folder for folder in self._written if folder.name not in but]:
            self._written.remove(folder)
            folder.remove()

    def _write(
        self, changes_df: DataFrame, parts_to_compact: Sequence[TablePart], folder: str
    ) -> None:
        stored_df = self._retained(self._rows(parts_to_compact))
        merged_df = self._combined(
            stored_df.union(changes_df.select(*stored_df.columns))
        )
        self._arranged(merged_df).write.parquet(files.join_path(folder, "rows"))

    def _current(self) -> list[TablePart]:
        """Return the active parts, newest first. Together they cover every merge exactly once."""
        parts = self._parts[-1:]
        for part in reversed(self._parts):
            if part.last == parts[-1].first - 1:
                parts.append(part)
        return parts

    def _rows(self, parts: Sequence[TablePart]) -> DataFrame:
        return self._beside(parts, "rows", self.schema)

    def _latest(self, name: str, schema: str) -> DataFrame:
        """Read the latest version of a small sidecar table that every merge rewrites in full."""
        return self._beside(self._parts[-1:], name, schema)

    def _beside(self, parts: Sequence[TablePart], name: str, schema: str) -> DataFrame:
        """Read the dataset in subdirectory ``name`` of the given parts."""
        return self._read(
            schema, *(files.join_path(self.path, part.name, name) for part in parts)
        )

    def _read(self, schema: str, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else parameter_grid(self.spark, schema, [])
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        """Aggregate stored and incoming rows to one row per key."""
        return _aggregate_by_key(df, self.combine)

    def _retained(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows or totals to retain in a rewrite."""
        return stored_df

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df


class RollupTable(MergedTable):
    """A :class:`MergedTable` of users in a few very large groups that also maintains per-group totals.

    User counts and sums of per-user ratios are not additive across batches. A merge therefore looks up only the users
    in the batch and applies their deltas to the totals. The other stored users are not shuffled.

    Subclasses declare the ``group`` columns and the ``per_user`` expressions to sum, and implement :meth:`_publish`.
    The totals also include the ``combine`` columns.
    """

    group: ClassVar[Sequence[str]]
    per_user: ClassVar[Mapping[str, str]]

    def _publish(self, totals_df: DataFrame) -> None:
        """Write the updated totals of the groups affected by a batch. Called again on retry."""
        raise NotImplementedError

    def _write(
        self, changes_df: DataFrame, parts_to_compact: Sequence[TablePart], folder: str
    ) -> None:
        if parts_to_compact:
            changes_df = materialize(
                self._combined(changes_df.select(*self._rows([]).columns))
            )
        super()._write(changes_df, parts_to_compact, folder)
        deltas_df = self._differences(
            changes_df
            if parts_to_compact
            else self._read(self.schema, files.join_path(folder, "rows"))
        )
        aggregations = {
            **self.combine,
            **dict.fromkeys(self.per_user, "sum"),
            "touched": "any",
        }
        schema = _aggregate_by_key(deltas_df, aggregations).schema.toNullable().toDDL()
        previous_totals_df = self._retained(self._latest("totals", schema)).withColumn(
            "touched", lit(False)
        )
        totals_df = _aggregate_by_key(
            deltas_df.unionByName(previous_totals_df), aggregations
        )
        totals_df.write.parquet(files.join_path(folder, "totals"))
        self._publish(
            self._read(schema, files.join_path(folder, "totals")).filter("touched")
        )

    def _differences(self, changes_df: DataFrame) -> DataFrame:
        """Compute the delta to the totals for each user in the batch."""
        additions_df = changes_df.select(
            *self.group, *self.combine, *named(**self.per_user, touched="true")
        )
        if not self._parts:
            return additions_df
        keys = [name for name in changes_df.columns if name not in self.combine]
        leading_col = self.group[0]
        group_sizes = dict(changes_df.groupBy(leading_col).count().collect())
        candidates_df = self._rows(self._current()).filter(
            col(leading_col).isin(list(group_sizes))
        )
        stored_df = candidates_df.join(
            broadcast_if_small(changes_df.select(*keys), sum(group_sizes.values())),
            keys,
            "left_semi",
        )
        # Emit each stored row twice: to subtract the user's old metrics and to add the updated ones.
        signed_df = stored_df.selectExpr("*", "stack(2, -1, 1) AS sign").unionByName(
            changes_df.selectExpr("*", "1 AS sign")
        )
        sum_exprs = {
            name: name for name, agg_func in self.combine.items() if agg_func == "sum"
        } | dict(self.per_user)
        delta_cols = {
            name: expr(f"sign * ({expression})")
            for name, expression in sum_exprs.items()
        }
        return (
            self._combined(signed_df)
            .withColumns({**delta_cols, "touched": lit(True)})
            .select(*additions_df.columns)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Cluster rows by the leading group column so that lookups skip other groups. Spark splits skewed partitions."""
        return df.hint("rebalance", self.group[0]).sortWithinPartitions(self.group[0])


def _aggregate_by_key(df: DataFrame, aggregations: Mapping[str, str]) -> DataFrame:
    keys = [name for name in df.columns if name not in aggregations]
    return df.groupBy(*keys).agg(
        *named(
            **{name: f"{agg_func}({name})" for name, agg_func in aggregations.items()}
        )
    )
