"""Uplift modeling: a cross-fitted linear model of the treatment effect on each user's CTR."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from liftwatch.functions import double, named
from liftwatch.operators.events import events
from liftwatch.operators.units import ArmPair
from liftwatch.periods import Period

FEATURES = ("on_ios", "prior_ctr", "prior_activity", "prior_writer")

# The OS interaction is not regularized. Other interaction coefficients are halved at this sample size and shrunk
# less as the sample grows, so that targeting does not overfit to noise in small experiments.
_SHRINKAGE_PRIOR_USERS = 4000


def uplift_examples(
    feed: DataFrame, messages: DataFrame, period: Period, pair: ArmPair
) -> DataFrame:
    """Return ``exp_group``, ``ctr`` and features for users with views in one arm and no events in the other.

    All features except the OS come from the pre-period, so the treatment cannot have affected them.
    """
    control, treatment = pair
    in_period = period.holds("time")
    arm_expr = f"IF({in_period} AND exp_group IN ({control:d}, {treatment:d}), exp_group, NULL)"
    message_events = events(messages, period.previous()).selectExpr(
        "user_id", "time", "true AS is_message"
    )
    all_events = events(feed, Period(period.previous().start, period.stop)).unionByName(
        message_events, allowMissingColumns=True
    )
    user_stats = all_events.groupBy("user_id").agg(
        *named(
            lowest_arm=f"min({arm_expr})",
            highest_arm=f"max({arm_expr})",
            views=f"count_if({arm_expr} IS NOT NULL AND action = 'view')",
            likes=f"count_if({arm_expr} IS NOT NULL AND action = 'like')",
            ios_rows=f"count_if({in_period} AND os = 'iOS')",
            prior_views=f"count_if(NOT {in_period} AND action = 'view')",
            prior_likes=f"count_if(NOT {in_period} AND action = 'like')",
            prior_messages="count(is_message)",
        )
    )
    return user_stats.filter("lowest_arm = highest_arm AND views > 0").selectExpr(
        "user_id",
        "lowest_arm AS exp_group",
        f"lowest_arm = {treatment:d} AS treated",
        "likes / views AS ctr",
        "double(ios_rows > 0) AS on_ios",
        "least(1, (prior_likes + 1) / (prior_views + 5)) AS prior_ctr",
        "ln(1 + prior_views) AS prior_activity",
        "double(prior_messages > 0) AS prior_writer",
    )


def cross_fitted_uplift(
    examples: DataFrame, num_folds: int = 10, seed: int = 0
) -> DataFrame:
    """Add an out-of-fold ``uplift`` prediction for each user.

    CTR is regressed on the features and their interactions with the treatment; the interaction terms give the uplift.
    A single aggregation computes each fold's Gram matrix, from which all the models are solved.
    """
    if num_folds < 2:
        raise ValueError("cross-fitting needs at least two folds")
    predictors = ["1D", *FEATURES]
    terms = [
        *predictors,
        *(f"IF(treated, 0.5D, -0.5D) * {name}" for name in predictors),
        "ctr",
    ]
    with_folds = examples.selectExpr(
        "*", f"int(pmod(xxhash64({seed:d}L, user_id), {num_folds:d})) AS fold"
    )
    gram_rows = (
        with_folds.selectExpr(
            "*", f"posexplode(array({', '.join(terms)})) AS (place, term)"
        )
        .groupBy("fold", "place")
        .agg(
            *named(
                products=f"array({', '.join(f'sum(term * {term})' for term in terms)})"
            )
        )
    )
    gram_matrices = np.zeros((num_folds, len(terms), len(terms)))
    for row in gram_rows.collect():
        gram_matrices[row.fold, row.place] = row.products
    coefs = np.array(
        [
            _fit_interaction_coefficients(
                np.delete(gram_matrices, fold, axis=0).sum(axis=0)
            )
            for fold in range(num_folds)
        ]
    )
    coef_exprs = [
        f"array({', '.join(map(double, coef_by_fold))})[fold]"
        for coef_by_fold in coefs.T
    ]
    uplift_expr = " + ".join(
        f"{coef} * {name}" for coef, name in zip(coef_exprs, predictors)
    )
    return with_folds.selectExpr(*examples.columns, f"{uplift_expr} AS uplift")


def uplift_quality(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error of ``uplift`` and of a baseline that predicts one constant per OS.

    Individual treatment effects are unobservable, so errors are measured against the transformed outcome: twice the
    centered CTR, negated for control users. Its expectation is the treatment effect (Athey and Imbens, 2016).
    """
    (mean_ctr,) = predictions.selectExpr("coalesce(avg(ctr), 0)").first()
    return (
        predictions.selectExpr(
            "*", f"IF(treated, 2, -2) * (ctr - {double(mean_ctr)}) AS outcome"
        )
        .groupBy("on_ios")
        .agg(
            *named(
                n="count(*)",
                model="sum(pow(uplift - outcome, 2))",
                baseline="count(*) * var_pop(outcome)",
            )
        )
        .agg(
            *named(
                users="sum(n)",
                model_mse="sum(model) / sum(n)",
                baseline_mse="sum(baseline) / sum(n)",
            )
        )
    )


def _fit_interaction_coefficients(gram: np.ndarray) -> np.ndarray:
    """Solve the ridge regression and return the coefficients of the treatment and its interaction terms."""
    num_predictors = 1 + len(FEATURES)
    num_users = max(gram[0, 0], 1)
    variances = np.maximum(
        np.diag(gram)[:num_predictors] / num_users
        - (gram[0, :num_predictors] / num_users) ** 2,
        0,
    )
    is_penalized = np.array([False, *(name != "on_ios" for name in FEATURES)])
    penalty = np.concatenate(
        [
            np.zeros(num_predictors),
            is_penalized * variances * _SHRINKAGE_PRIOR_USERS / 4,
        ]
    )
    return np.linalg.lstsq(
        gram[:-1, :-1] + np.diag(penalty), gram[:-1, -1], rcond=1e-10
    )[0][num_predictors:]
