"""CTR comparisons between two experiment arms, built on the unit-level tables and statistical tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.operators.frames import (
    join_group_stats,
    parameter_grid,
    pad_missing_keys,
    unpivot_metrics,
)
from liftwatch.operators.inference import (
    WELCH_COLUMNS,
    mann_whitney,
    welch_ttest,
    with_significance,
)
from liftwatch.operators.ranking import exact_quantile, value_counts, with_ranks
from liftwatch.operators.units import (
    GLOBAL_CTR,
    PAIR_COLUMNS,
    PAIR_SCHEMA,
    ArmPair,
    assign_buckets,
    linearized_likes,
    pivot_arms,
    smoothed_ctr,
)
from liftwatch.scratch import materialize

_VERDICT_COLUMNS = ("metric", "n_control", "n_treatment", "statistic", "p_value")


def welch_by_metric(
    paired_units: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = PAIR_COLUMNS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Run Welch's t-test on several columns in one pass, returning a row per group and ``metric``."""
    return welch_ttest(
        _metric_values(paired_units, metrics, by, expected), "value", [*by, "metric"]
    )


def smoothed_ttest(
    paired_units: DataFrame,
    alpha: float = 5,
    by: Sequence[str] = PAIR_COLUMNS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Run Welch's t-test on smoothed CTR."""
    return welch_ttest(
        smoothed_ctr(paired_units, alpha, by, _expected_arm_count(expected)),
        "smoothed_ctr",
        by,
        expected,
    )


def linearized_comparison(
    paired_units: DataFrame,
    by: Sequence[str] = PAIR_COLUMNS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Run Welch's t-test on raw CTR and on linearized likes, the more sensitive metric."""
    return welch_by_metric(
        linearized_likes(paired_units, by, _expected_arm_count(expected)),
        ["ctr", "linearized_likes"],
        by,
        expected,
    )


def bucket_tests(
    paired_units: DataFrame,
    buckets: int = 50,
    by: Sequence[str] = PAIR_COLUMNS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Hash users into buckets and run Welch and Mann-Whitney tests, with each bucket's CTR as one observation."""
    bucket_values = materialize(
        _metric_values(
            _bucket_ctr(paired_units, buckets, by), ["bucket_ctr"], by, expected
        )
    )
    return _welch_and_mann_whitney(bucket_values, bucket_values, by)


def experiment_summary(
    paired_units: DataFrame,
    significance_level: float = 0.05,
    alpha: float = 5,
    buckets: int = 50,
    by: Sequence[str] = PAIR_COLUMNS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Run five tests per group: Welch on raw, smoothed and bucket CTR, and Mann-Whitney on raw and bucket CTR.

    ``paired_units`` is read several times, so pass a stored or materialized table.
    """
    bucket_values = _metric_values(
        _bucket_ctr(paired_units, buckets, by), ["bucket_ctr"], by, expected
    )
    smoothed = smoothed_ctr(paired_units, alpha, by, _expected_arm_count(expected))
    welch_input = _metric_values(smoothed, ["ctr", "smoothed_ctr"], by, expected).union(
        bucket_values
    )
    mann_whitney_input = _metric_values(paired_units, ["ctr"], by, expected).union(
        bucket_values
    )
    return with_significance(
        _welch_and_mann_whitney(welch_input, mann_whitney_input, by), significance_level
    )


def quantile_effects(
    units: DataFrame, pairs: Sequence[ArmPair], metric: str = "ctr"
) -> DataFrame:
    """Compute both arms' exact deciles and their differences, to reveal effects that cancel out in the mean."""
    deciles = range(1, 10)
    map_args = ", ".join(
        f"{decile}, {exact_quantile(decile / 10)}" for decile in deciles
    )
    quantiles = (
        with_ranks(value_counts(units, metric, ["exp_group"]), ["exp_group"])
        .groupBy("exp_group")
        .agg(*named(deciles=f"map({map_args})"))
        .selectExpr("exp_group", "explode(deciles) AS (decile, q)")
    )
    expected = parameter_grid(
        units.sparkSession, f"{PAIR_SCHEMA}, decile int", pairs, deciles
    )
    pivoted = pivot_arms(quantiles, pairs, ["q"], ["decile"], expected)
    return pivoted.selectExpr("*", "q_control - q_treatment AS difference")


def covariate_adjusted_ttest(
    paired_units: DataFrame,
    outcome: str,
    covariate: str,
    by: Sequence[str] = PAIR_COLUMNS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Run Welch's t-test on the outcome adjusted for a pre-experiment covariate (CUPED; Deng et al., 2013).

    ``theta`` is the slope of the outcome on the covariate, pooled over both arms, or 0 if the covariate is constant.
    """
    padded = pad_missing_keys(materialize(paired_units), expected)
    slope_expr = f"try_divide(covar_pop({covariate}, {outcome}), var_pop({covariate}))"
    cuped_params = padded.groupBy(*by).agg(
        *named(
            theta=f"IF(min({covariate}) < max({covariate}), {slope_expr}, 0)",
            centre=f"avg({covariate})",
        )
    )
    with_params = join_group_stats(
        padded, cuped_params, by, _expected_arm_count(expected)
    )
    adjusted = with_params.selectExpr(
        "*", f"{outcome} - theta * ({covariate} - centre) AS adjusted"
    )
    return welch_ttest(adjusted, "adjusted", [*by, "theta"]).select(
        *by, "theta", *WELCH_COLUMNS
    )


def _expected_arm_count(expected: DataFrame | None) -> int | None:
    """Return an upper bound on the number of arms in the expected comparisons."""
    return None if expected is None else 2 * expected.count()


def _group_keys(by: Sequence[str]) -> list[str]:
    """Return the deduplicated grouping columns that identify a comparison and an arm."""
    return list(dict.fromkeys([*by, *PAIR_COLUMNS, "exp_group"]))


def _metric_values(
    paired_units: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str],
    expected: DataFrame | None,
) -> DataFrame:
    return unpivot_metrics(
        pad_missing_keys(paired_units, expected), _group_keys(by), metrics
    )


def _bucket_ctr(paired_units: DataFrame, buckets: int, by: Sequence[str]) -> DataFrame:
    return (
        assign_buckets(paired_units, buckets)
        .groupBy(*_group_keys(by), "bucket")
        .agg(*named(bucket_ctr=GLOBAL_CTR))
    )


def _welch_and_mann_whitney(
    welch_input: DataFrame, mann_whitney_input: DataFrame, by: Sequence[str]
) -> DataFrame:
    keys = [*by, "metric"]
    welch_results = welch_ttest(welch_input, "value", keys).selectExpr(
        *by, "'welch' AS test", *_VERDICT_COLUMNS
    )
    mann_whitney_results = mann_whitney(mann_whitney_input, "value", keys).selectExpr(
        *by, "'mann_whitney' AS test", *_VERDICT_COLUMNS
    )
    return welch_results.union(mann_whitney_results)
