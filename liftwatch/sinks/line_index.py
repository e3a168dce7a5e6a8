"""Index of line ID ranges per load, so that a new export is deduplicated only against the loads it may overlap."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from liftwatch.functions import named
from liftwatch.sinks.commits import CommitLog

# Minimum and maximum ID, both inclusive.
IdRange = Sequence[int]

# Limits on the number of ID ranges. Using several ranges stops one old redelivered line from forcing a full scan.
_RANGES_PER_EXPORT = 32
_RANGES_PER_LOAD = 8


class LineIndex:
    """Maps each load to a few ranges covering all its IDs. Loads are indexed before being written, so none is missed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._commits = CommitLog(spark, path, "_line_ids")

    @property
    def exists(self) -> bool:
        return self._commits.next_serial > 0

    def loads_near(self, ranges: Sequence[IdRange]) -> list[str]:
        """Return the IDs of the loads whose indexed ranges overlap any of ``ranges``."""
        return [
            load_id
            for load_id, load_ranges in self._commits.state.items()
            if any(
                load_low <= high and low <= load_high
                for load_low, load_high in load_ranges
                for low, high in ranges
            )
        ]

    def enter(self, entries: Iterable[tuple[str, IdRange]]) -> None:
        """Add ``(load_id, id_range)`` entries to the index and commit it."""
        ranges_by_load = dict(self._commits.state)
        for load_id, id_range in entries:
            ranges_by_load[load_id] = _coalesce_ranges(
                [*ranges_by_load.get(load_id, []), id_range], _RANGES_PER_LOAD
            )
        self._commits.commit(ranges_by_load)


def compute_id_ranges(lines: DataFrame) -> tuple[list[IdRange], int]:
    """Return a bounded number of ranges covering every ``line_id``, along with the row count."""
    low, high, count = lines.selectExpr(
        "nvl(min(line_id), 0)", "nvl(max(line_id), 0)", "count(*)"
    ).first()
    if high - low < 2 * count:
        return [(low, high)], count
    buckets = lines.groupBy(
        expr(f"line_id div {(high - low) // _RANGES_PER_EXPORT + 1}")
    )
    return [
        (row.low, row.high)
        for row in buckets.agg(
            *named(low="min(line_id)", high="max(line_id)")
        ).collect()
    ], count


def _coalesce_ranges(ranges: Iterable[IdRange], max_ranges: int) -> list[IdRange]:
    """Merge ``ranges`` into at most ``max_ranges`` covering ranges, splitting at the widest gaps."""
    lows, highs = zip(*sorted(map(tuple, ranges)))
    running_max = list(accumulate(highs, max))
    gaps = sorted(
        ((lows[i] - running_max[i - 1], i) for i in range(1, len(lows))), reverse=True
    )
    split_points = sorted(i for width, i in gaps[: max_ranges - 1] if width > 1)
    return [
        (lows[start], running_max[stop - 1])
        for start, stop in pairwise([0, *split_points, len(lows)])
    ]
