"""Two-sample significance tests implemented as aggregations.

The tests take rows labelled by :func:`liftwatch.operators.units.join_arm_pairs`, drop null values, and run once per
``by`` group, so any number of tests takes a single pass. ``expected`` lists groups that get a row even without data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftwatch.functions import double, named
from liftwatch.functions.tails import normal_tail, student_tail
from liftwatch.operators.frames import pad_missing_keys
from liftwatch.operators.ranking import value_counts, with_ranks
from liftwatch.operators.units import IS_CONTROL, PAIR_COLUMNS, ROLE_CONDITIONS

# Relative tolerance for floating-point error. Values within it are treated as constant.
ROUNDING_TOLERANCE = 1e-12

WELCH_COLUMNS = (
    "n_control",
    "n_treatment",
    "mean_control",
    "mean_treatment",
    "statistic",
    "dof",
    "p_value",
)


def compute_arm_moments(
    paired: DataFrame, metric: str, by: Sequence[str] = PAIR_COLUMNS
) -> DataFrame:
    """Compute count (``n_``), mean (``mean_``) and sample variance (``var_``) for ``control`` and ``treatment``."""
    moments = {}
    for role, condition in ROLE_CONDITIONS.items():
        value = f"IF({condition}, double({metric}), NULL)"
        is_constant = f"count({value}) > 1 AND max({value}) - min({value}) <= {ROUNDING_TOLERANCE} * abs(max({value}))"
        moments[f"n_{role}"] = f"count({value})"
        moments[f"mean_{role}"] = f"avg({value})"
        moments[f"var_{role}"] = f"IF({is_constant}, 0, var_samp({value}))"
    return paired.groupBy(*by).agg(*named(**moments))


def welch_from_moments(moments: DataFrame) -> DataFrame:
    """Add Welch's ``statistic``, ``dof`` and two-sided ``p_value`` to the output of :func:`compute_arm_moments`.

    All three are null if an arm has fewer than two values or both arms are constant.
    """
    control_se_sq = "(var_control / n_control)"
    treatment_se_sq = "(var_treatment / n_treatment)"
    is_testable = (
        "n_control > 1 AND n_treatment > 1 AND var_control + var_treatment > 0"
    )
    dof_denominator = f"pow({control_se_sq}, 2) / (n_control - 1) + pow({treatment_se_sq}, 2) / (n_treatment - 1)"
    return moments.selectExpr(
        "*",
        f"IF({is_testable}, (mean_control - mean_treatment) / sqrt({control_se_sq} + {treatment_se_sq}), NULL) AS statistic",
        f"IF({is_testable}, pow({control_se_sq} + {treatment_se_sq}, 2) / ({dof_denominator}), NULL) AS dof",
    ).selectExpr("*", f"{student_tail('statistic', 'dof')} AS p_value")


def welch_ttest(
    paired: DataFrame,
    metric: str,
    by: Sequence[str] = PAIR_COLUMNS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Run Welch's (1947) t-test for equal means under unequal variances."""
    return welch_from_moments(
        compute_arm_moments(pad_missing_keys(paired, expected), metric, by)
    ).select(*by, *WELCH_COLUMNS)


def compute_rank_sums(
    df: DataFrame, metric: str, in_first_sample: str, by: Sequence[str]
) -> DataFrame:
    """Compute the first sample's Mann-Whitney U statistic from ranks, avoiding a cross join.

    Returns ``n_first``, ``n_second``, ``wins`` (U: the number of pairs where the first sample's value is greater, with
    ties counting half) and ``ties`` (the sum of t^3 - t over groups of t equal values). ``in_first_sample`` is a SQL
    predicate; all other rows belong to the second sample.
    """
    counts = value_counts(
        df, metric, by, firsts=f"count(IF({in_first_sample}, {metric}, NULL))"
    )
    n_first = "sum(firsts)"
    n_second = "sum(weight - firsts)"
    # Centering the ranks keeps the sum small enough to stay exact.
    centered_rank_sum = "sum(firsts * (below + (weight - total) / 2))"
    return (
        with_ranks(counts, by)
        .groupBy(*by)
        .agg(
            *named(
                n_first=n_first,
                n_second=n_second,
                wins=f"IF({n_first} > 0 AND {n_second} > 0, {centered_rank_sum} + {n_first} / 2 * {n_second}, NULL)",
                ties="sum(pow(weight, 3) - weight)",
                all_tie="count(value) = 1",
            )
        )
    )


def mann_whitney(
    paired: DataFrame,
    metric: str,
    by: Sequence[str] = PAIR_COLUMNS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Run the two-sided Mann-Whitney (1947) U test, using the tie- and continuity-corrected normal approximation.

    ``statistic`` is the control arm's U. If all values tie, ``z`` is null and ``p_value`` is 1. If either arm is empty,
    all three are null.
    """
    n_total = "double(n_first + n_second)"
    n_pairs = "(double(n_first) * n_second)"
    std_dev = (
        f"sqrt({n_pairs} / 12 * ({n_total} + 1 - ties / ({n_total} * ({n_total} - 1))))"
    )
    results = compute_rank_sums(
        pad_missing_keys(paired, expected), metric, IS_CONTROL, by
    ).selectExpr(
        *by,
        "n_first AS n_control",
        "n_second AS n_treatment",
        "wins AS statistic",
        f"IF(wins IS NULL OR all_tie, NULL, (abs(wins - {n_pairs} / 2) - 0.5D) / {std_dev}) AS z",
    )
    return results.selectExpr(
        "*", f"IF(statistic IS NULL, NULL, least(1, {normal_tail('z')})) AS p_value"
    )


def benjamini_hochberg(results: DataFrame) -> DataFrame:
    """Add ``adjusted_p``, which controls the false discovery rate over all rows that have a ``p_value``.

    The windows are unpartitioned, which is safe because the input has one row per test regardless of user count.
    """
    scaled_p = "p_value * count(p_value) OVER () / count(p_value) OVER (ORDER BY p_value NULLS LAST)"
    return results.selectExpr(
        "*", f"IF(p_value IS NULL, NULL, {scaled_p}) AS scaled"
    ).selectExpr(
        *results.columns,
        "min(scaled) OVER (ORDER BY p_value DESC NULLS FIRST) AS adjusted_p",
    )


def with_significance(
    results: DataFrame, alpha: float, p_value_col: str = "p_value"
) -> DataFrame:
    """Add ``significant``: whether the p-value is at most ``alpha``, or null if the p-value is null."""
    if not 0 < alpha < 1:
        raise ValueError("the significance level lies between 0 and 1")
    return results.selectExpr("*", f"{p_value_col} <= {double(alpha)} AS significant")
