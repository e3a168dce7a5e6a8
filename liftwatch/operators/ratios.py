"""Standard errors and inference for an arm's global CTR using the delta method (Deng, Knoblich and Lu, 2018).

The randomization unit is the user, not the view, so the standard error of total likes over total views must come from
the variance between users. For large arms this matches the bootstrap and needs only two aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from liftwatch.functions import double, named
from liftwatch.operators.frames import join_group_stats
from liftwatch.operators.units import PAIR_COLUMNS, ArmPair, global_ctr, pivot_arms


def compute_ctr_with_std_error(
    units: DataFrame, by: Sequence[str] = (), groups: int | None = None
) -> DataFrame:
    """Compute ``users``, ``global_ctr`` and its ``std_error`` for each arm with at least two users and one view."""
    arm_keys = [*by, "exp_group"]
    return (
        join_group_stats(units, global_ctr(units, by), arm_keys, groups)
        .groupBy(*arm_keys, "global_ctr")
        .agg(
            *named(
                users="count(*)",
                total_views="sum(views)",
                squares="sum(pow(likes - global_ctr * views, 2))",
            )
        )
        .filter("users > 1 AND total_views > 0")
        .selectExpr(
            *arm_keys,
            "users",
            "global_ctr",
            "sqrt(users / (users - 1) * squares) / total_views AS std_error",
        )
    )


def detectable_effect(
    units: DataFrame, alpha: float = 0.05, power: float = 0.8, target_lift: float = 0.01
) -> DataFrame:
    """Run a power analysis for each arm, assuming an experiment with two arms of that size and variance.

    ``detectable_effect`` is the minimum detectable absolute change in CTR at the given power, and ``users_needed`` is
    the sample size per arm needed to detect a relative change of ``target_lift``.
    """
    multiplier = round(_critical_value(alpha) + NormalDist().inv_cdf(power), 6)
    return compute_ctr_with_std_error(units).selectExpr(
        "*",
        f"{double(multiplier)} * sqrt(2) * std_error AS detectable_effect",
        f"users * pow(try_divide(detectable_effect, {double(target_lift)} * global_ctr), 2) AS users_needed",
    )


def compute_lift_intervals(
    units: DataFrame, pairs: Sequence[ArmPair], alpha: float = 0.05
) -> DataFrame:
    """Compute ``lift``, the treatment's relative change in global CTR over control, with a confidence interval."""
    std_error = "try_divide(hypot(std_error_treatment, (1 + lift) * std_error_control), global_ctr_control)"
    margin = f"{double(_critical_value(alpha))} * {std_error}"
    return pivot_arms(
        compute_ctr_with_std_error(units, groups=2 * len(pairs)),
        pairs,
        ["global_ctr", "std_error"],
    ).selectExpr(
        *PAIR_COLUMNS,
        "global_ctr_control",
        "global_ctr_treatment",
        "try_divide(global_ctr_treatment, global_ctr_control) - 1 AS lift",
        f"lift - {margin} AS ci_low",
        f"lift + {margin} AS ci_high",
    )


def sequential_test(
    cumulative_units: DataFrame, pairs: Sequence[ArmPair], typical_effect: float = 0.01
) -> DataFrame:
    """Compute each date's cumulative global CTR ``difference`` and an always-valid ``p_value`` that allows peeking.

    This is the mixture sequential probability ratio test (Johari et al., 2017). It is most sensitive to absolute
    differences near ``typical_effect``, which must be chosen before looking at the data.
    """
    prior_var = double(typical_effect**2)
    exponent = (
        f"pow(difference, 2) * {prior_var} / (2 * variance * (variance + {prior_var}))"
    )
    inverse_ratio = f"IF(variance > 0, least(1, sqrt(1 + {prior_var} / variance) * exp(-{exponent})), NULL)"
    return (
        pivot_arms(
            compute_ctr_with_std_error(cumulative_units, ["date"]),
            pairs,
            ["global_ctr", "std_error"],
            ["date"],
        )
        .selectExpr(
            "*",
            "global_ctr_control - global_ctr_treatment AS difference",
            "pow(std_error_control, 2) + pow(std_error_treatment, 2) AS variance",
        )
        .selectExpr(
            *PAIR_COLUMNS,
            "date",
            "difference",
            "sqrt(variance) AS std_error",
            f"min({inverse_ratio}) OVER (PARTITION BY {', '.join(PAIR_COLUMNS)} ORDER BY date) AS p_value",
        )
    )


def _critical_value(alpha: float) -> float:
    return NormalDist().inv_cdf(1 - alpha / 2)
