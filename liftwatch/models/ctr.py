"""Models of per-user CTR variation within an experiment arm."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row

from liftwatch import kernels
from liftwatch.functions import double, named
from liftwatch.operators.frames import parameter_grid
from liftwatch.operators.units import aggregate_cells
from liftwatch.scratch import materialize

# Both models treat views as binomial trials and likes as successes, so units that violate this are excluded.
_IS_BINOMIAL = "views > 0 AND likes <= views"

_RATE_MARGIN = 1e-6
_EMPTY_GROUP_THRESHOLD = 1e-9


def fit_prior(
    units: DataFrame,
    ctr_bounds: tuple[float, float] = (0.0001, 0.9999),
    alpha_bounds: tuple[float, float] = (0.1, 10_000),
) -> DataFrame:
    """Fit a maximum-likelihood beta-binomial model per arm. ``alpha`` is the estimated smoothing strength.

    The likelihood depends only on the histograms of likes, misses and views per user. Since k distinct counts require
    about k^2 / 2 events, the histograms grow at most with the square root of the event count, so a single task can
    fit them. ``log_likelihood`` is the mean per user, excluding the binomial coefficient.
    """
    histograms = (
        units.filter(_IS_BINOMIAL)
        .selectExpr(
            "exp_group",
            "stack(3, 'likes', likes, 'misses', views - likes, 'views', views) AS (kind, count)",
        )
        .groupBy("exp_group", "kind", "count")
        .agg(*named(users="count(*)"))
    )
    return histograms.groupBy("exp_group").applyInArrow(
        lambda histogram: kernels.fit_beta_binomial(
            histogram, ctr_bounds, alpha_bounds
        ),
        "exp_group int, users bigint, prior_ctr double, alpha double, log_likelihood double",
    )


@dataclass(frozen=True)
class _Mixture:
    users: int
    low_ctr: float
    high_ctr: float
    high_share: float

    def log_odds(self) -> str:
        """Return a SQL array of the high-CTR component's log-odds terms: prior, per like, per view without a like."""
        prior = _safe_log(self.high_share) - _safe_log(1 - self.high_share)
        per_like = math.log(self.high_ctr / self.low_ctr)
        per_miss = math.log1p(-self.high_ctr) - math.log1p(-self.low_ctr)
        return f"array({double(prior)}, {double(per_like)}, {double(per_miss)})"

    def refitted(self, totals: Row) -> _Mixture:
        def estimate_ctr(component: str, current_ctr: float) -> float:
            if totals[f"{component}_users"] < _EMPTY_GROUP_THRESHOLD:
                return current_ctr
            return _clip_rate(
                totals[f"{component}_likes"] / totals[f"{component}_views"]
            )

        high_share = totals.high_users / self.users
        return _Mixture(
            self.users,
            estimate_ctr("low", self.low_ctr),
            estimate_ctr("high", self.high_ctr),
            high_share,
        )


def fit_mixture(units: DataFrame, iterations: int = 30) -> DataFrame:
    """Fit a two-component binomial mixture (``low_ctr`` and ``high_ctr``) per arm by expectation-maximization.

    Each iteration runs one aggregation over the cells of all arms and collects six sufficient statistics per arm.
    """
    cells = materialize(aggregate_cells(units.filter(_IS_BINOMIAL), ["exp_group"]))
    arms = cells.groupBy("exp_group").agg(
        *named(size="sum(users)", ctr="sum(users * likes) / sum(users * views)")
    )
    fits = {
        arm: _Mixture(size, _clip_rate(ctr / 2), _clip_rate((1 + ctr) / 2), 0.5)
        for arm, size, ctr in arms.collect()
    }
    weighted_sums = named(
        **{
            f"{component}_{name}": f"sum(users * {count} / (1 + exp({sign}log_odds)))"
            for component, sign in (("low", "+"), ("high", "-"))
            for name, count in (("users", "1"), ("likes", "likes"), ("views", "views"))
        }
    )
    for _ in range(iterations if fits else 0):
        terms = f"element_at(map({', '.join(f'{arm}, {fit.log_odds()}' for arm, fit in fits.items())}), exp_group)"
        scored = cells.selectExpr(
            "*",
            f"{terms}[0] + {terms}[1] * likes + {terms}[2] * (views - likes) AS log_odds",
        )
        totals = scored.groupBy("exp_group").agg(*weighted_sums).collect()
        fits = {row.exp_group: fits[row.exp_group].refitted(row) for row in totals}
    schema = "exp_group int, users bigint, low_ctr double, high_ctr double, high_share double"
    return parameter_grid(
        units.sparkSession, schema, [(arm, *astuple(fit)) for arm, fit in fits.items()]
    )


def _clip_rate(rate: float) -> float:
    return min(max(rate, _RATE_MARGIN), 1 - _RATE_MARGIN)


def _safe_log(probability: float) -> float:
    return math.log(probability) if probability > 0 else -math.inf
