"""Anomaly detection: flag values outside the smoothed interquartile range (IQR) band of the preceding values.

Window functions run over pre-aggregated series, so partition size grows with the time range, not with event volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from liftwatch.functions import double, named
from liftwatch.functions.clock import add_interval, bin_offset_micros, utc_date
from liftwatch.operators import series as monitored
from liftwatch.operators.events import ACTIONS, app_events, events
from liftwatch.operators.frames import pad_missing_keys
from liftwatch.operators.series import IS_MONITORED, SERIES_KEYS
from liftwatch.periods import DAY, HOUR, QUARTER_HOUR, TimestampLike, Period, as_utc

# Low-traffic series often fall exactly on a bound. This keeps floating-point summation order from changing the result.
TOLERANCE = 1e-9

IS_BREACH = "reason IN ('below', 'above')"

_BOUND_COLUMNS = ("low", "high")

_RULE_VALIDATION_ERROR = f"""CASE WHEN NOT coalesce({IS_MONITORED}, false) THEN 'unknown_series'
                         WHEN NOT coalesce(periods >= 1, false) THEN 'bad_periods'
                         WHEN NOT coalesce(width >= 0 AND width < double('inf'), false) THEN 'bad_width' END"""


def iqr_bands(
    series: DataFrame,
    periods: int = 4,
    width: float = 1.5,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add the quartiles ``q25`` and ``q75`` of the preceding ``periods`` values, and the unsmoothed IQR bounds.

    ``raw_low`` and ``raw_high`` lie ``width`` IQRs beyond the quartiles. All four columns are null unless the window
    has ``periods`` non-null values. The window is row-based, not time-based, so missing bins are skipped.
    """
    if periods < 1 or not 0 <= width < math.inf:
        raise ValueError(
            "periods must be at least 1, and width finite and not negative"
        )
    history_expr = f"collect_list(value) {_time_window(by, f'ROWS BETWEEN {periods:d} PRECEDING AND 1 PRECEDING')}"
    return _with_bounds(series, history_expr, str(periods), double(width)).drop(
        "history"
    )


def smooth_bands(
    bands: DataFrame,
    periods: int = 4,
    causal: bool = False,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add ``low`` and ``high``: the centered moving average of the non-null raw bounds over ``periods`` rows.

    A centered window looks ahead, which suits charts. ``causal`` excludes the following rows, so each row gets the
    band it had when it was the latest row.
    """
    lookahead = 0 if causal else (periods - 1) // 2
    return _with_mean_bounds(
        bands,
        _time_window(
            by, f"ROWS BETWEEN {periods // 2} PRECEDING AND {lookahead} FOLLOWING"
        ),
    )


def with_reason(bands: DataFrame) -> DataFrame:
    """Add ``reason``: ``no_value``, ``no_band``, ``below``, ``above`` or ``ok``. A value on a bound is ``ok``."""
    return bands.selectExpr(
        "*",
        f"""CASE WHEN value IS NULL THEN 'no_value'
                 WHEN low IS NULL THEN 'no_band'
                 WHEN low - value > {TOLERANCE} THEN 'below'
                 WHEN value - high > {TOLERANCE} THEN 'above'
                 ELSE 'ok' END AS reason""",
    )


def evaluate_series(
    series: DataFrame,
    periods: int = 5,
    width: float = 3,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add point-in-time ``low``, ``high`` and ``reason`` columns to every bin, without lookahead."""
    bands = smooth_bands(
        iqr_bands(series, periods, width, by), periods, causal=True, by=by
    )
    return with_reason(bands.select(*series.columns, "low", "high"))


def required_bins(periods: int) -> int:
    """Return the number of bins needed to evaluate a bin, including that bin itself."""
    return periods + periods // 2 + 1


def latest_alert(bands: DataFrame, by: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Evaluate the latest bin of each series. A missing value or band also needs attention, so it sets ``is_alert``."""
    latest_bins = bands.selectExpr(
        "*", f"lead(ts) {_time_window(by)} IS NULL AS is_newest"
    ).filter("is_newest")
    return with_reason(
        latest_bins.select(*by, "ts", "value", "low", "high")
    ).selectExpr("*", "reason != 'ok' AS is_alert")


def recent_bands(
    feed: DataFrame,
    messages: DataFrame,
    as_of: TimestampLike,
    periods: int = 5,
    width: float = 3,
    fill_gaps: bool = False,
) -> DataFrame:
    """Return the ten monitored series with centered bands, from the start of yesterday to the last closed bin.

    Without ``fill_gaps`` empty bins have no rows, so a total outage goes undetected and an older bin is re-evaluated.
    """
    period = Period.closed_bins(as_of)
    series = monitored.build_monitored_series(feed, messages, period)
    if fill_gaps:
        series = monitored.fill_gaps(series, period)
    return smooth_bands(iqr_bands(series, periods, width), periods).select(
        *SERIES_KEYS, "ts", "value", "low", "high"
    )


def scan_anomalies(
    feed: DataFrame,
    messages: DataFrame,
    as_of: TimestampLike,
    periods: int = 5,
    width: float = 3,
    fill_gaps: bool = False,
) -> DataFrame:
    """Return the alert status of each monitored series at ``as_of``."""
    return latest_alert(recent_bands(feed, messages, as_of, periods, width, fill_gaps))


def alert_context(
    bands: DataFrame, alerts: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Return today's values and bands for the alerting series, for use in each alert's chart."""
    today = Period(start=as_utc(as_utc(as_of).date()))
    return bands.filter(today.holds("ts")).join(
        alerts.filter("is_alert"), list(SERIES_KEYS), "left_semi"
    )


def change_breakdown(
    feed: DataFrame,
    as_of: TimestampLike,
    periods: int = 5,
    by: Sequence[str] = ("os", "exp_group"),
) -> DataFrame:
    """Compute each group's ``change`` in views and likes: the last closed bin minus the mean of the preceding bins.

    ``share`` is a group's change divided by the sum of all groups' absolute changes, so opposite changes do not cancel.
    """
    stop = Period.closed_bins(as_of).stop
    latest_bin = Period(stop - QUARTER_HOUR, stop)
    scan_period = Period(stop - (periods + 1) * QUARTER_HOUR, stop)
    return (
        events(feed, scan_period)
        .filter(f"action IN {ACTIONS}")
        .groupBy(*named(metric="IF(action = 'view', 'views', 'likes')"), *by)
        .agg(
            *named(
                value=f"count_if({latest_bin.holds('time')})",
                baseline=f"(count(*) - value) / {periods:d}",
            )
        )
        .selectExpr("*", "value - baseline AS change")
        .selectExpr(
            "*",
            "try_divide(change, sum(abs(change)) OVER (PARTITION BY metric)) AS share",
        )
    )


def merge_breaches(evaluations: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Sessionize each slice's breaches into incidents, starting a new incident after a gap longer than ``max_gap``."""
    slice_window = _time_window(["slice"])
    return (
        evaluations.filter(IS_BREACH)
        .selectExpr(
            "*",
            f"ts > {add_interval(f'lag(ts) {slice_window}', max_gap)} AS after_calm",
        )
        .selectExpr("*", f"count_if(after_calm) {slice_window} AS episode")
        .groupBy("slice", "episode")
        .agg(
            *named(
                first_ts="min(ts)",
                last_ts="max(ts)",
                breaches="count(*)",
                metrics="count(DISTINCT metric)",
            )
        )
        .drop("episode")
    )


def seasonal_verdicts(
    series: DataFrame, lookback_days: int = 14, width: float = 3, min_history: int = 5
) -> DataFrame:
    """Evaluate each bin against the same time of day over the past ``lookback_days``; ``history`` is the sample size."""
    history_expr = f"""collect_list(value) OVER (PARTITION BY slice, metric, {bin_offset_micros("ts", DAY)}
                                            ORDER BY unix_date({utc_date("ts")})
                                            RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING)"""
    bands = _with_bounds(series, history_expr, f"{min_history:d}", double(width))
    return with_reason(
        bands.selectExpr(
            *series.columns, "history", "raw_low AS low", "raw_high AS high"
        )
    )


def activity_bursts(
    feed: DataFrame, messages: DataFrame, periods: int = 5, width: float = 3
) -> DataFrame:
    """Find dates when a user's event count in a service exceeds the upper bound from their previous active dates."""
    keys = ["user_id", "service"]
    daily_counts = (
        app_events(feed, messages)
        .groupBy(*keys, *named(ts="date"))
        .agg(*named(value="count(*)"))
    )
    bursts = evaluate_series(daily_counts, periods, width, keys).filter(
        "reason = 'above'"
    )
    return bursts.selectExpr(*keys, "ts AS date", "value AS actions", "high")


def unusable_rules(rules: DataFrame) -> DataFrame:
    """Return the candidate rules that fail validation, with the error code in ``problem``."""
    return rules.selectExpr("*", f"{_RULE_VALIDATION_ERROR} AS problem").filter(
        "problem IS NOT NULL"
    )


def backtest(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each valid rule's outcomes over the whole series, using one query plan for all window lengths."""
    valid_rules = rules.filter(f"{_RULE_VALIDATION_ERROR} IS NULL")
    evaluations = with_reason(
        _with_mean_bounds(
            _raw_bands_by_rule(series, valid_rules), _rule_window("reach div 2")
        )
    )
    count_exprs = named(
        bins="count(ts)",
        unjudged="count_if(reason IN ('no_value', 'no_band'))",
        below="count_if(reason = 'below')",
        above="count_if(reason = 'above')",
    )
    return (
        pad_missing_keys(evaluations, valid_rules.select("rule_id"))
        .groupBy("rule_id")
        .agg(*count_exprs)
    )


def simulate_faults(
    series: DataFrame, rules: DataFrame, levels: Sequence[int], length: int
) -> DataFrame:
    """Count each valid rule's ``hits`` and ``misses`` on injected faults that scale ``length`` bins to ``level_percent``.

    A fault is simulated from every possible start bin and is a hit if any of its bins is a breach. Only the raw bounds
    of the fault's own bins need recomputing; each smoothed band is then adjusted by their contribution to the average.
    """
    if length < 1 or not levels:
        raise ValueError("give at least one level, and a length of at least 1")
    valid_rules = rules.filter(f"{_RULE_VALIDATION_ERROR} IS NULL")
    smoothing_window = _rule_window("reach div 2")
    levels_expr = f"explode(array({', '.join(f'{level:d}' for level in sorted(set(levels)))})) AS level_percent"
    scaled_history_expr = "transform(earlier, (old, at) -> IF(size(earlier) - at <= step, old * level_percent / 100, old))"
    trial_keys = ["rule_id", "level_percent", "onset"]
    faulty_bins = (
        _with_mean_bounds(_raw_bands_by_rule(series, valid_rules), smoothing_window)
        .selectExpr("*", f"count(raw_low) {smoothing_window} AS averaged")
        .selectExpr("*", f"explode(sequence(0, {length - 1:d})) AS step")
        .selectExpr("*", "position - step AS onset", levels_expr)
        .filter(f"onset BETWEEN 1 AND length - {length - 1:d}")
        .selectExpr(
            *trial_keys,
            *("position", "reach", "periods", "width", "averaged"),
            "struct(raw_low, raw_high, low, high) AS sound",
            "value * level_percent / 100 AS value",
            f"{scaled_history_expr} AS earlier",
        )
    )
    trial_window = _rule_window("reach div 2", trial_keys)
    adjusted_bounds = {
        bound: f"sound.{bound} + nvl(sum(raw_{bound} - sound.raw_{bound}) {trial_window} / averaged, 0)"
        for bound in _BOUND_COLUMNS
    }
    bands = _with_bounds(faulty_bins, "earlier", "periods", "width").select(
        *trial_keys, "value", *named(**adjusted_bounds)
    )
    trials = (
        with_reason(bands).groupBy(*trial_keys).agg(*named(hit=f"bool_or({IS_BREACH})"))
    )
    count_exprs = named(hits="count_if(hit)", misses="count_if(NOT hit)")
    return (
        pad_missing_keys(trials, valid_rules.selectExpr("rule_id", levels_expr))
        .groupBy("rule_id", "level_percent")
        .agg(*count_exprs)
    )


def _raw_bands_by_rule(series: DataFrame, valid_rules: DataFrame) -> DataFrame:
    """Join rules to their series and add each bin's ``position``, ordered ``earlier`` values and raw bounds."""
    numbered = series.selectExpr(
        "*",
        f"row_number() {_time_window(SERIES_KEYS)} AS position",
        f"lag(value) {_time_window(SERIES_KEYS)} AS previous",
        "count(*) OVER (PARTITION BY slice, metric) AS length",
    )
    # A rule that needs more history than the series has never produces a band, so skip its lookback.
    rule_bins = numbered.join(valid_rules, list(SERIES_KEYS)).selectExpr(
        "*", "IF(periods < length, periods, 1) AS reach"
    )
    # Repartition explicitly: Spark would size this stage by its small input and ignore the cost of the many sorts.
    rule_bins = rule_bins.repartition(
        rule_bins.sparkSession.sparkContext.defaultParallelism, "rule_id"
    )
    rule_bins = rule_bins.selectExpr(
        "*", f"collect_list(previous) {_rule_window('reach - 1')} AS earlier"
    )
    return _with_bounds(rule_bins, "earlier", "periods", "width")


def _time_window(by: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(by)} ORDER BY ts {frame})"


def _rule_window(lookback_expr: str, by: Sequence[str] = ("rule_id",)) -> str:
    """Build a window clause covering the current row and a per-rule number of preceding rows.

    Frame bounds must be constants, so positions are scaled to fit that many rows into ``RANGE 1 PRECEDING``.
    """
    return f"OVER (PARTITION BY {', '.join(by)} ORDER BY position / ({lookback_expr} + 0.5D) RANGE 1 PRECEDING)"


def _with_bounds(
    df: DataFrame, history_expr: str, min_history_expr: str, width_expr: str
) -> DataFrame:
    """Add ``history``, the quartiles and the raw bounds, given a SQL expression for the array of preceding values."""

    def quantile_expr(probability: str) -> str:
        position = f"((size(sample) - 1) * {probability})"
        lower = f"get(sample, int(floor({position})))"
        upper = f"get(sample, int(ceil({position})))"
        return f"IF(size(sample) >= {min_history_expr}, {lower} + {position} % 1 * ({upper} - {lower}), NULL)"

    return df.selectExpr("*", f"sort_array({history_expr}) AS sample").selectExpr(
        *df.columns,
        "bigint(size(sample)) AS history",
        f"{quantile_expr('0.25D')} AS q25",
        f"{quantile_expr('0.75D')} AS q75",
        f"q25 - {width_expr} * (q75 - q25) AS raw_low",
        f"q75 + {width_expr} * (q75 - q25) AS raw_high",
    )


def _with_mean_bounds(bands: DataFrame, window: str) -> DataFrame:
    return bands.selectExpr(
        "*", f"avg(raw_low) {window} AS low", f"avg(raw_high) {window} AS high"
    )
