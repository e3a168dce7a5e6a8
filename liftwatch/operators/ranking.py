"""Exact ranks and quantiles for groups that are too large for one task.

A window ordered by value would sort an entire arm or day in a single partition. Instead, equal values are aggregated
into one weighted row and the rows are range-partitioned by value. Each partition is ranked locally, then offset by the
cumulative weight of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from liftwatch.functions import double, named
from liftwatch.scratch import materialize


def value_counts(
    df: DataFrame, value: str, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return one row per group and distinct ``value``, including null. ``weight`` counts non-null occurrences."""
    return df.groupBy(*by, *named(value=value)).agg(
        *named(weight=f"count({value})", **extra_aggs)
    )


def with_ranks(
    weighted: DataFrame, by: Sequence[str], order_by: Sequence[str] = ("value",)
) -> DataFrame:
    """Add ``below``, the cumulative ``weight`` of the group's preceding rows, and ``total``, the group's total weight.

    ``order_by`` must be unique within a group. A row covers the zero-based positions from ``below`` (inclusive) to
    ``below + weight`` (exclusive).
    """
    # The checkpoint fixes the sampled range boundaries, so both consumers and any retried task see the same partitions.
    partitioned = materialize(
        weighted.repartitionByRange(*by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    local_keys = ", ".join([*by, "_range"])
    running_window = f"OVER (PARTITION BY {local_keys} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    ranked = partitioned.selectExpr(
        "*",
        f"sum(weight) {running_window} - weight AS below",
        f"sum(weight) OVER (PARTITION BY {local_keys}) AS total",
    )
    if partitioned.rdd.getNumPartitions() <= 1:
        return ranked.drop("_range")
    group_window = f"PARTITION BY {', '.join(by)}"
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*named(size="sum(weight)"))
        .selectExpr(
            f"struct({local_keys}) AS _part",
            f"sum(size) OVER ({group_window} ORDER BY _range) - size AS _earlier",
            f"sum(size) OVER ({group_window}) - size AS _elsewhere",
        )
        .filter("_elsewhere > 0")
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    return (
        ranked.selectExpr("*", f"struct({local_keys}) AS _part")
        .join(broadcast(offsets), "_part", "left")
        .selectExpr(
            *weighted.columns,
            "below + nvl(_earlier, 0) AS below",
            "total + nvl(_elsewhere, 0) AS total",
        )
    )


def value_at_position(position: str) -> str:
    """Return a SQL aggregate over ranked rows for the value at a zero-based position."""
    return f"max(IF(below <= {position} AND {position} < below + weight, value, NULL))"


def exact_quantile(level: float) -> str:
    """Return a SQL aggregate over ranked rows for the value at position ``floor(level * n)``, without interpolation.

    For the values 1 to 10 at level 0.9 this gives 10, whereas ``percentile_disc`` gives 9.
    """
    if not 0 <= level <= 1:
        raise ValueError("a quantile's level lies between 0 and 1")
    fraction = Fraction(level).limit_denominator(1_000_000)
    return value_at_position(
        f"least(total * {fraction.numerator} div {fraction.denominator}, total - 1)"
    )


def interpolated_quantile(level: float) -> str:
    """Return a SQL aggregate over ranked rows for the linearly interpolated quantile, matching ``percentile``."""
    position = f"((total - 1) * {double(level)})"
    lower = value_at_position(f"floor({position})")
    upper = value_at_position(f"ceil({position})")
    return f"({lower} + max({position} % 1) * ({upper} - {lower}))"
