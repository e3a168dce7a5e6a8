"""Incremental load planning: find the rows of a growing log that have not yet been merged into a table.

Arrival-time cutoffs split a log into numbered deliveries. Each run merges the newly arrived rows of a delivery as one
*batch*, and the table records its time range and row count. The next run resumes after the last range. If late rows
appear within a merged range, or a new cutoff splits one, the table is rolled back and reprocessed from that batch.
"""

from __future__ import annotations

import logging
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from liftwatch import files
from liftwatch.functions import named
from liftwatch.periods import EPOCH, MICROSECOND, TimestampLike, Period, as_utc
from liftwatch.sinks.merged import MergedTable

_log = logging.getLogger(__name__)

_ARRIVAL = "unix_micros(received_at)"


class DeliveryBatch(NamedTuple):
    """One batch of a ``delivery``: its inclusive arrival range in epoch microseconds and its row count."""

    delivery: int
    first: int
    last: int
    rows: int

    @property
    def label(self) -> str:
        return "_".join(map(str, self))

    @property
    def arrived(self) -> str:
        """The SQL predicate that selects this batch's rows by arrival time."""
        return Period(
            EPOCH + self.first * MICROSECOND, EPOCH + (self.last + 1) * MICROSECOND
        ).holds("received_at")

    def is_cut_by(self, boundaries: Sequence[int]) -> bool:
        """Return whether the sorted ``boundaries`` assign any of this batch's rows to a different delivery."""
        return (
            not self.delivery - 1
            == bisect_right(boundaries, self.first)
            == bisect_right(boundaries, self.last)
        )


def find_pending_batches(
    table: MergedTable,
    log_dfs: Sequence[DataFrame],
    cuts: Sequence[TimestampLike],
    open_end: bool = True,
) -> Iterator[DeliveryBatch]:
    """Return the batches to merge, in order and each under its label, for the table to match a full rebuild.

    Rolls the table back first if a merged batch is no longer valid. If ``open_end`` is false, rows from the last cutoff
    onward are deferred. Merged rows may be deleted from the logs; raises ``ValueError`` if they would need reprocessing.
    """
    arrivals = reduce(DataFrame.union, (df.select("received_at") for df in log_dfs))
    boundaries = sorted((as_utc(cutoff) - EPOCH) // MICROSECOND for cutoff in cuts)
    merged = _merged(table)
    pending = _find_batches_after_merged(merged, arrivals, boundaries)
    row_deltas = [0] * len(merged)
    # The total row count, available from Parquet metadata, is usually enough to show that no merged range has changed.
    if merged and arrivals.count() != sum(batch.rows for batch in [*merged, *pending]):
        file_cache = _VerifiedFileCache(table, log_dfs)
        if any(
            batch.is_cut_by(boundaries) for batch in merged
        ) or file_cache.others_reach_back(merged[-1].last):
            row_deltas = _growth(merged, arrivals)
        if max(row_deltas) <= 0:
            file_cache.include_all()
    valid_count = _count_valid_batches(merged, row_deltas, boundaries)
    if valid_count < len(merged):
        _log.warning(
            "the log or its cuts have changed, so %s goes back to instalment %d",
            table.path,
            valid_count,
        )
        table.rewind(merged[valid_count].label)
        pending = _find_batches_after_merged(merged[:valid_count], arrivals, boundaries)
    return (batch for batch in pending if open_end or batch.delivery <= len(boundaries))


def filter_merged_rows(table: MergedTable, log_df: DataFrame) -> DataFrame:
    """Filter a log to the rows that belong to batches already merged into the table."""
    merged = _merged(table)
    return log_df.filter(
        merged[0]._replace(last=merged[-1].last).arrived if merged else "false"
    )


def _merged(table: MergedTable) -> list[DeliveryBatch]:
    return [DeliveryBatch(*map(int, label.split("_"))) for label in table.deliveries()]


def _find_batches_after_merged(
    merged: Sequence[DeliveryBatch], arrivals: DataFrame, boundaries: Sequence[int]
) -> list[DeliveryBatch]:
    pending_period = Period(
        start=EPOCH + (merged[-1].last + 1) * MICROSECOND if merged else None
    )
    by_delivery = arrivals.filter(pending_period.holds("received_at")).groupBy(
        *named(delivery=f"1 + {_arrival_bucket_sql(boundaries)}")
    )
    batches_df = by_delivery.agg(
        *named(first=f"min({_ARRIVAL})", last=f"max({_ARRIVAL})", rows="count(*)")
    )
    return sorted(DeliveryBatch(*row) for row in batches_df.collect())


class _VerifiedFileCache(MergedTable):
    """Cache of the log files verified to contain no unmerged rows within a merged range.

    Once old rows expire, the total row count can no longer detect changes. This avoids a full scan on every later run.
    """

    schema = "file bigint"

    def __init__(self, table: MergedTable, log_dfs: Sequence[DataFrame]) -> None:
        super().__init__(table.spark, files.join_path(table.path, "_checked_files"))
        try:
            metadata_df = reduce(
                DataFrame.union,
                (
                    df.select("received_at", df.metadataColumn("_metadata"))
                    for df in log_dfs
                ),
            )
        except AnalysisException:
            self._arrivals = None
        else:
            mtime_col = "_metadata.file_modification_time"
            file_hash_expr = (
                f"xxhash64(_metadata.file_path, _metadata.file_size, {mtime_col})"
            )
            self._arrivals = metadata_df.select(
                "received_at",
                *named(file=file_hash_expr, written=f"unix_micros({mtime_col})"),
            )

    def others_reach_back(self, until: int) -> bool:
        """Return whether an unverified file has a row that arrived at or before ``until`` (epoch microseconds).

        Conservatively returns true if the logs are not file-based or the cache is empty.
        """
        if self._arrivals is None or not self._parts:
            return True
        unverified_df = (
            self._arrivals.select("file", "written")
            .distinct()
            .join(self.read(), "file", "left_anti")
        )
        (min_mtime,) = unverified_df.selectExpr("min(written)").first()
        if min_mtime is None:
            return False
        overlapping_df = (
            self._arrivals.filter(f"written >= {min_mtime} AND {_ARRIVAL} <= {until}")
            .select("file")
            .distinct()
        )
        return not overlapping_df.join(self.read(), "file", "left_anti").isEmpty()

    def include_all(self) -> None:
        if self._arrivals is not None:
            self.resumed().replace(
                self._arrivals.select("file").distinct(), self._merges
            )


def _growth(merged: Sequence[DeliveryBatch], arrivals: DataFrame) -> list[int]:
    """Return the change in row count for each merged range. Requires a full scan of ``arrivals``."""
    bucket_expr = _arrival_bucket_sql([batch.last + 1 for batch in merged])
    counts = dict(
        arrivals.dropna().groupBy(*named(position=bucket_expr)).count().collect()
    )
    return [
        counts.get(position, 0) - batch.rows for position, batch in enumerate(merged)
    ]


def _count_valid_batches(
    merged: Sequence[DeliveryBatch],
    row_deltas: Sequence[int],
    boundaries: Sequence[int],
) -> int:
    """Count the leading merged batches that do not need reprocessing."""
    for position, batch in enumerate(merged):
        if row_deltas[position] > 0 or batch.is_cut_by(boundaries):
            if min(row_deltas[position:]) < 0:
                reason = "has gained rows or a cut, but its earlier rows are gone"
                raise ValueError(f"delivery {batch.delivery} {reason}")
            return position
    return len(merged)


def _arrival_bucket_sql(boundaries: Sequence[int], before: int = 0) -> str:
    """Build a binary-search SQL expression that counts the sorted ``boundaries`` at or before a row's arrival time."""
    if not boundaries:
        return f"int({before})"
    mid = len(boundaries) // 2
    left_expr = _arrival_bucket_sql(boundaries[:mid], before)
    right_expr = _arrival_bucket_sql(boundaries[mid + 1 :], before + mid + 1)
    return f"IF({_ARRIVAL} < {boundaries[mid]}, {left_expr}, {right_expr})"
