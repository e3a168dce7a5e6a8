"""Day-ahead forecasts of the monitored counts based on daily seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.functions.clock import bin_offset_micros, utc_date
from liftwatch.operators.series import SERIES_KEYS
from liftwatch.periods import DAY

_METHODS = ("baseline", "mean_rhythm", "median_rhythm", "median_count")


def forecast_day(series: DataFrame, day: date, backtest_days: int = 7) -> DataFrame:
    """Forecast each bin of ``day`` from gap-free series that end on that day.

    Every method is backtested on the preceding ``backtest_days``, using only earlier days for each forecast. Each
    series gets the ``method`` with the lowest absolute error in the backtest:

    - ``baseline`` is the mean at the same time of day over the previous seven days;
    - the two ``rhythm`` methods multiply the expected daily total by the typical share for that time of day;
    - ``median_count`` is the median at that time of day, which suits sparse series.
    """
    candidates = _with_candidate_forecasts(series)
    in_backtest = (
        f"date BETWEEN DATE '{day - backtest_days * DAY}' AND DATE '{day - DAY}'"
    )
    errors = {
        name: f"sum(IF({in_backtest}, abs(value - {name}), 0)) OVER (PARTITION BY slice, metric)"
        for name in _METHODS
    }
    structs = ", ".join(
        f"struct({errors[name]} AS error, '{name}' AS method, {name} AS forecast)"
        for name in _METHODS
    )
    return (
        candidates.selectExpr("*", f"least({structs}) AS best")
        .filter(f"date = DATE '{day}'")
        .selectExpr(
            *SERIES_KEYS,
            "ts",
            "bigint(value) AS actual",
            "best.forecast",
            "best.method",
            "baseline",
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute error of the forecast and the baseline for each series."""
    errors = named(
        model_error="avg(abs(actual - forecast))",
        baseline_error="avg(abs(actual - baseline))",
    )
    return forecasts.groupBy(*SERIES_KEYS, "method").agg(*errors)


def _with_candidate_forecasts(series: DataFrame) -> DataFrame:
    """Add every method's forecast for each bin, using only data from earlier days."""

    def trailing_window(days: int) -> str:
        frame = f"ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING"
        return f"OVER (PARTITION BY slice, metric, time_of_day ORDER BY date {frame})"

    day_partition = "PARTITION BY slice, metric, date"
    time_of_day_window = "OVER (PARTITION BY slice, metric, time_of_day ORDER BY date)"
    # A day with no events is a data collection gap. Its total is null, so the ``rhythm`` methods skip it.
    with_totals = series.selectExpr(
        "*",
        f"{utc_date('ts')} AS date",
        f"{bin_offset_micros('ts', DAY)} AS time_of_day",
    ).selectExpr(
        "*",
        f"sum(IF(value > 0, value, NULL)) OVER ({day_partition}) AS total",
        f"avg(value) OVER ({day_partition} ORDER BY ts ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS nearby",
    )
    # The median of the past week's median total and this weekday's last two totals is robust to one outlier day.
    total_estimates = ", ".join(
        ["usual_total", *(f"coalesce(total_{weeks}, usual_total)" for weeks in (1, 2))]
    )
    return with_totals.selectExpr(
        *SERIES_KEYS,
        "ts",
        "date",
        "value",
        f"coalesce(avg(value) {trailing_window(7)}, 0) AS baseline",
        f"coalesce(percentile(value, 0.5) {trailing_window(28)}, 0) AS median_count",
        f"avg(nearby / total) {trailing_window(28)} AS mean_share",
        f"percentile(nearby / total, 0.5) {trailing_window(28)} AS median_share",
        f"percentile(total, 0.5) {trailing_window(7)} AS usual_total",
        *(
            f"lag(total, {7 * weeks}) {time_of_day_window} AS total_{weeks}"
            for weeks in (1, 2)
        ),
    ).selectExpr(
        "*",
        f"sort_array(array({total_estimates}))[1] AS expected_total",
        "coalesce(expected_total * mean_share, 0) AS mean_rhythm",
        "coalesce(expected_total * median_share, 0) AS median_rhythm",
    )
