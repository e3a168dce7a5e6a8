"""Histogram data for charts, with automatic binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.operators.frames import join_group_stats, unpivot_metrics
from liftwatch.operators.ranking import interpolated_quantile, value_counts, with_ranks

# Prevents floating-point error from adding a bin or assigning a value on a bin edge to the previous bin.
_TOLERANCE = "1e-9"

# NumPy's "auto" rule: the smaller of the Sturges and Freedman-Diaconis widths, the latter capped at 2 * sqrt(n) bins.
_AUTO_BIN_WIDTH = (
    "least(span / (log2(n) + 1), greatest(2 * iqr / cbrt(n), span / (2 * sqrt(n))))"
)
_AUTO_BIN_COUNT = f"ceil(span / {_AUTO_BIN_WIDTH} - {_TOLERANCE})"


def histogram(
    df: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    bins: int | None = None,
    common_bins: bool = True,
) -> DataFrame:
    """Count each metric column's non-null values per group and equal-width bin, including empty bins.

    Returns ``metric, by..., bin, bin_low, bin_high, count``. With ``common_bins`` a metric's groups share the bins
    chosen from their pooled values. The last bin includes its upper edge, and constant values get a single bin.
    """
    if bins is not None and bins < 1:
        raise ValueError("bins must be at least 1")
    group_keys = ["metric", *by]
    binning_keys = ["metric"] if common_bins else group_keys
    counts = value_counts(
        unpivot_metrics(df, by, metrics).filter("value IS NOT NULL"),
        "value",
        group_keys,
    )
    ranked = with_ranks(counts, binning_keys, ["value", *by])
    bin_specs = (
        ranked.groupBy(*binning_keys)
        .agg(
            *named(
                n="max(total)",
                lowest="min(value)",
                span="max(value) - min(value)",
                iqr=f"{interpolated_quantile(0.75)} - {interpolated_quantile(0.25)}",
            )
        )
        .selectExpr(
            *binning_keys,
            "lowest",
            "span",
            f"int(IF(span = 0, 1, {bins or _AUTO_BIN_COUNT})) AS bins",
        )
    )
    non_empty_bins = (
        join_group_stats(
            ranked, bin_specs, binning_keys, len(metrics) if common_bins else None
        )
        .groupBy(
            *group_keys,
            "lowest",
            "span",
            "bins",
            *named(
                filled=f"int(IF(span = 0, 0, least(bins - 1, floor(bins * (value - lowest) / span + {_TOLERANCE}))))"
            ),
        )
        .agg(*named(weight="sum(weight)"))
    )
    # Fill gaps: each non-empty bin generates the empty bins after it, and the first also generates those before it.
    window = f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY filled)"
    return (
        non_empty_bins.selectExpr(
            "*",
            f"IF(lag(filled) {window} IS NULL, 0, filled) AS first_bin",
            f"coalesce(lead(filled) {window}, bins) - 1 AS last_bin",
        )
        .selectExpr("*", "explode(sequence(first_bin, last_bin)) AS bin")
        .selectExpr(
            *group_keys,
            "bin",
            "lowest + bin * span / bins AS bin_low",
            "lowest + (bin + 1) * span / bins AS bin_high",
            "IF(bin = filled, weight, 0) AS count",
        )
    )
