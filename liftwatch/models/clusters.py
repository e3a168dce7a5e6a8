"""User segmentation with k-means on views, likes, messages and active days.

MLlib's k-means supports neither custom initial centroids nor restarts, and a single run can converge to a poor local
optimum when the users include an outlier such as a bot. Multiple starts therefore run together on all users, in one
aggregation per iteration. Once their costs plateau, only the lowest-cost start continues to convergence.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame

from liftwatch.functions import double, named
from liftwatch.scratch import materialize

BEHAVIOUR_FEATURES = ("views", "likes", "messages", "active_days")

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in BEHAVIOUR_FEATURES)

# Convergence tolerances on the relative cost reduction, for the multi-start phase and for refining the best start.
_LEVELLED_OFF, _SETTLED = 0.02, 4e-6
_EPSILON = 1e-12


def user_behaviour(user_days: DataFrame) -> DataFrame:
    totals = named(
        views="sum(views)",
        likes="sum(likes)",
        messages="sum(messages)",
        active_days="count(*)",
    )
    return user_days.groupBy("user_id").agg(*totals)


def cluster_users(
    users: DataFrame,
    num_clusters: int = 5,
    seed: int = 0,
    num_starts: int = 16,
    max_steps: int = 200,
) -> DataFrame:
    """Add each user's standardized log counts and ``cluster``, numbered from least to most active.

    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct feature vectors. Raises
    ``RuntimeError`` if the centroids do not converge within ``max_steps``. ``users`` is scanned several times.
    """
    scaled = _standardize(users)
    points = materialize(
        scaled.groupBy(*BEHAVIOUR_FEATURES, *_SCALED_FEATURES).agg(
            *named(weight="count(*)")
        )
    )
    num_clusters = min(num_clusters, points.count())
    if not num_clusters:
        return scaled.selectExpr("*", "0 AS cluster")
    candidates, costs = _run_lloyd(
        points,
        _init_centroids(points, num_clusters, num_starts, seed),
        _LEVELLED_OFF,
        max_steps,
    )
    (centroids,), _ = _run_lloyd(
        points, candidates[[costs.argmin()]], _SETTLED, max_steps
    )
    return _with_nearest_centroid(
        scaled, centroids[None, np.argsort(centroids.sum(axis=1))]
    ).drop("start", "distance")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid, plus its mean raw counts to help interpret the segment."""
    centroid = {
        f"centre_{name}": f"avg({column})"
        for name, column in zip(BEHAVIOUR_FEATURES, _SCALED_FEATURES)
    }
    means = {f"mean_{name}": f"avg({name})" for name in BEHAVIOUR_FEATURES}
    return clustered.groupBy("cluster").agg(
        *named(users="count(*)", **centroid, **means)
    )


def _standardize(users: DataFrame) -> DataFrame:
    feature_stats = users.selectExpr(
        *(
            f"struct(min({name}) < max({name}), avg(log1p({name})), stddev_pop(log1p({name})))"
            for name in BEHAVIOUR_FEATURES
        )
    ).first()
    scaled_exprs = {
        scaled_name: (
            f"(log1p({name}) - {double(mean)}) / {double(stddev)}"
            if has_variance
            else "0D"
        )
        for name, scaled_name, (has_variance, mean, stddev) in zip(
            BEHAVIOUR_FEATURES, _SCALED_FEATURES, feature_stats
        )
    }
    return users.select("*", *named(**scaled_exprs))


def _init_centroids(
    points: DataFrame, num_clusters: int, num_starts: int, seed: int
) -> np.ndarray:
    """Initialize centroids with k-means++, returning an array indexed by start, cluster and feature.

    Points are sampled in proportion to their weighted squared distance from the nearest centroid, by dividing each
    sampling weight by an exponential variate and taking the maximum.
    """
    centroids = np.empty((num_starts, 0, len(_SCALED_FEATURES)))
    for cluster in range(num_clusters):
        hash_expr = (
            f"xxhash64({seed:d}L, {cluster}, start, {', '.join(BEHAVIOUR_FEATURES)})"
        )
        exponential = (
            f"-ln((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {double(2**52)})"
        )
        sample = f"max_by(array({', '.join(_SCALED_FEATURES)}), weight * nvl(distance, 1) / {exponential})"
        samples = dict(
            _with_nearest_centroid(points, centroids)
            .groupBy("start")
            .agg(*named(centre=sample))
            .collect()
        )
        centroids = np.concatenate(
            [centroids, [[samples[start]] for start in range(num_starts)]], axis=1
        )
    return centroids


def _run_lloyd(
    points: DataFrame, centroids: np.ndarray, tol: float, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until no start's relative cost reduction exceeds ``tol``. Return centroids and costs.

    An empty cluster is reinitialized at the point farthest from its assigned centroid.
    """
    centroids = centroids.copy()
    means = ", ".join(
        f"sum(weight * {name}) / sum(weight)" for name in _SCALED_FEATURES
    )
    aggs = named(
        cost="sum(weight * distance)", weight="sum(weight)", mean=f"array({means})"
    )
    for _ in range(max_steps):
        assigned = _with_nearest_centroid(points, centroids)
        new_centroids = centroids.copy()
        costs = np.zeros(centroids.shape[:2])
        weights = np.zeros(centroids.shape[:2])
        for start, cluster, cost, weight, mean in (
            assigned.groupBy("start", "cluster").agg(*aggs).collect()
        ):
            (
                new_centroids[start, cluster],
                costs[start, cluster],
                weights[start, cluster],
            ) = (mean, cost, weight)
        cost_reductions = (
            weights * ((new_centroids - centroids) ** 2).sum(axis=2)
        ).sum(axis=1)
        if (
            weights.all()
            and (cost_reductions <= tol * costs.sum(axis=1) + _EPSILON).all()
        ):
            return centroids, costs.sum(axis=1) - cost_reductions
        for start in np.flatnonzero(~weights.all(axis=1)):
            farthest = assigned.filter(f"start = {start}").orderBy(
                "distance", *BEHAVIOUR_FEATURES, ascending=False
            )
            new_centroids[start, weights[start].argmin()] = farthest.select(
                *_SCALED_FEATURES
            ).first()
        centroids = new_centroids
    raise RuntimeError(f"the clusters have not settled after {max_steps} steps")


def _with_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per point and ``start``, with the nearest centroid as ``cluster`` and its squared ``distance``."""
    centroids_expr = (
        f"from_json('{json.dumps(centroids.tolist())}', 'array<array<array<double>>>')"
    )
    distances = (
        " + ".join(
            f"pow({name} - centres[{cluster}][{dim}], 2)"
            for dim, name in enumerate(_SCALED_FEATURES)
        )
        for cluster in range(centroids.shape[1])
    )
    return (
        points.selectExpr("*", f"posexplode({centroids_expr}) AS (start, centres)")
        .selectExpr(
            "*", f"CAST(array({', '.join(distances)}) AS array<double>) AS distances"
        )
        .selectExpr(
            *points.columns,
            "start",
            "array_min(distances) AS distance",
            "int(array_position(distances, distance)) - 1 AS cluster",
        )
    )
