"""Brute-force reference implementations for verifying the distributed statistics."""

from __future__ import annotations

import math

import numpy as np

from liftwatch.plans import common_sql
from tests.support import run_sql


def unit_counts(data_dir: str, dates: str, arm: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-unit view and like counts for an experiment arm."""
    query = f"WITH {common_sql.LOG_CTES} FROM {common_sql.units(dates)} WHERE exp_group = {arm} ORDER BY user_id"
    units = run_sql(data_dir, query)
    return units["views"].to_numpy(), units["likes"].to_numpy()


def student_tail(t: float, dof: float) -> float:
    """Compute the two-sided tail probability of Student's t-distribution by Gauss-Legendre quadrature."""
    upper = math.atan(abs(t) / math.sqrt(dof))
    area = upper / 2 * _WEIGHTS @ np.cos(upper / 2 * (_NODES + 1)) ** (dof - 1)
    return (
        1
        - 2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
        * area
    )


def welch_p_value(x: np.ndarray, y: np.ndarray) -> float | None:
    if min(len(x), len(y)) < 2 or max(np.ptp(x), np.ptp(y)) < 1e-12:
        return None
    se2_x = x.var(ddof=1) / len(x)
    se2_y = y.var(ddof=1) / len(y)
    dof = (se2_x + se2_y) ** 2 / (se2_x**2 / (len(x) - 1) + se2_y**2 / (len(y) - 1))
    return student_tail((x.mean() - y.mean()) / math.sqrt(se2_x + se2_y), dof)


def mann_whitney_u(x: np.ndarray, y: np.ndarray) -> float:
    """Count the pairs in which the ``x`` value exceeds the ``y`` value, counting ties as 0.5."""
    return float((np.sign(np.subtract.outer(x, y)) + 1).sum() / 2)


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return (
        mann_whitney_u(scores[labels], scores[~labels]) / labels.sum() / (~labels).sum()
    )


def kolmogorov_distance(x: np.ndarray, y: np.ndarray) -> float:
    points = np.concatenate([x, y])
    ecdfs = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (x, y)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)
