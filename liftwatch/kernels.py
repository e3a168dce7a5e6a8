"""NumPy kernels that run inside Spark tasks, each on a bounded chunk of a distributed table."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Weights = Callable[[np.random.Generator, np.ndarray, int], np.ndarray]


def _seeded_rng(*keys: int) -> np.random.Generator:
    return np.random.default_rng([key % 2**64 for key in keys])


def poisson_weights(
    generator: np.random.Generator, users: np.ndarray, replicates: int
) -> np.ndarray:
    """Draw each cell's total Poisson bootstrap weight. The sum of k users' Poisson(1) weights is Poisson(k)."""
    return generator.poisson(users, (replicates, len(users)))


def coin_weights(
    generator: np.random.Generator, users: np.ndarray, splits: int
) -> np.ndarray:
    """Draw random 50/50 splits of each cell's users. Return all first-arm counts, then all second-arm counts."""
    first_arm_counts = generator.binomial(users, 0.5, (splits, len(users)))
    return np.concatenate([first_arm_counts, users - first_arm_counts])


def weighted_totals(
    cells: pa.Table,
    keys: Sequence[str],
    measures: Sequence[str],
    weight_fn: Weights,
    num_draws: int,
) -> pa.Table:
    """Compute randomly weighted sums of the measures for one chunk of cells, with one row per weight vector."""
    cells = cells.sort_by([("views", "ascending"), ("likes", "ascending")])
    weights = weight_fn(
        _seeded_rng(cells["seed"][0].as_py()), cells["users"].to_numpy(), num_draws
    )
    totals = weights.astype(float) @ np.column_stack(
        [cells[name].to_numpy() for name in measures]
    ).astype(float)
    key_columns = {name: pa.repeat(cells[name][0], len(totals)) for name in keys}
    return pa.table(
        {
            **key_columns,
            "draw": np.arange(len(totals), dtype=np.int32),
            **dict(zip(measures, totals.T)),
        }
    )


def sample_positions(
    requests: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Append ``positions``: ``sample_size`` indices per row, sampled from ``range(population)`` without replacement."""
    for batch in requests:
        for offset in range(0, len(batch), batch_size):
            chunk = batch.slice(offset, batch_size)
            samples = [
                _seeded_rng(row["seed"]).choice(
                    row["population"], row["sample_size"], replace=False, shuffle=False
                )
                for row in chunk.to_pylist()
            ]
            yield chunk.append_column(
                "positions", pa.array(samples, pa.list_(pa.int64()))
            )


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Combine a partition's batches into tables of approximately ``chunk_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _index_edges(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's distinct user ids, and each edge's source and target as indices into that array."""
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    users, indices = np.unique(endpoints, return_inverse=True)
    return users, indices[: len(edges)], indices[len(edges) :]


def local_component_roots(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Find connected components within each edge chunk, mapping each user to the member with the lowest ticket."""
    for edges in _rechunk_batches(batches, chunk_rows):
        users, source, target = _index_edges(edges)
        priorities = np.empty(len(users), dtype=np.int64)
        priorities[source], priorities[target] = (
            edges["source_ticket"].to_numpy(),
            edges["target_ticket"].to_numpy(),
        )
        order = np.argsort(priorities, kind="stable")
        rank = np.argsort(order)
        users, source, target, parent = (
            users[order],
            rank[source],
            rank[target],
            np.arange(len(users)),
        )
        while len(source):
            np.minimum.at(
                parent, np.maximum(source, target), np.minimum(source, target)
            )
            while not np.array_equal(parent[parent], parent):
                parent = parent[parent]
            unmerged = parent[source] != parent[target]
            source = parent[source[unmerged]]
            target = parent[target[unmerged]]
        yield pa.record_batch({"user_id": users, "leader": users[parent]})


def propagate_local_routes(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Relax each chunk's edges from sources with known routes, yielding each user's shortest route if it improved."""
    for edges in _rechunk_batches(batches, chunk_rows):
        users, source, target = _index_edges(edges)
        has_route = edges["hops"].is_valid().to_numpy()
        if not has_route.any():
            continue
        origins, origin_idx = np.unique(
            edges["origin"].drop_null().to_numpy(), return_inverse=True
        )
        # Encode each route as a single integer that sorts by hop count, then by origin.
        initial = np.full(len(users), np.iinfo(np.int64).max)
        initial[source[has_route]] = (
            edges["hops"].drop_null().to_numpy().astype(np.int64) * len(origins)
            + origin_idx
        )
        best, frontier = initial.copy(), has_route
        while frontier.any():
            previous = best.copy()
            np.minimum.at(
                best, target[frontier], previous[source[frontier]] + len(origins)
            )
            frontier = (best < previous)[source]
        updated = best < initial
        hops, origin_idx = np.divmod(best[updated], len(origins))
        yield pa.record_batch(
            {
                "user_id": users[updated],
                "hops": hops.astype(np.int32),
                "origin": origins[origin_idx],
            }
        )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma to about 1e-11 using Stirling's series at ``x + 8`` and the gamma recurrence."""
    y = x + 8
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * y**2)) / y**2) / y**2) / y
    rising_factorial = math.prod(x + step for step in range(8))
    return (
        (y - 0.5) * np.log(y)
        - y
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )


def fit_beta_binomial(
    freqs: pa.Table,
    rate_range: tuple[float, float],
    strength_range: tuple[float, float],
) -> pa.Table:
    """Fit a beta-binomial model to one arm by maximum likelihood, from histograms of per-user likes, misses and views.

    For a fixed prior strength the log-likelihood is concave in the rate, so bisection finds the optimal rate. Concavity
    is not guaranteed in the strength, so it is optimized by a grid search that is refined around the best point.
    """
    freqs = freqs.sort_by("count")
    kind, count, users = (freqs[name].to_numpy() for name in ("kind", "count", "users"))
    histograms = {
        name: (count[kind == name], users[kind == name])
        for name in ("likes", "misses", "views")
    }
    num_users = int(histograms["views"][1].sum())

    def likelihood_term(name: str, shape: np.ndarray) -> np.ndarray:
        counts, weights = histograms[name]
        return _log_gamma(shape[:, None] + counts) @ (weights / num_users) - _log_gamma(
            shape
        )

    def rate_terms(rate: np.ndarray, strength: np.ndarray) -> np.ndarray:
        return likelihood_term("likes", strength * rate) + likelihood_term(
            "misses", strength * (1 - rate)
        )

    for grid_size in (41, 9, 9, 9, 9):
        strength = np.geomspace(*strength_range, grid_size)
        low = np.full(grid_size, rate_range[0])
        high = np.full(grid_size, rate_range[1])
        for _ in range(36):
            rate, delta = (low + high) / 2, (high - low) / 16
            increasing = rate_terms(rate + delta, strength) > rate_terms(
                rate - delta, strength
            )
            low = np.where(increasing, rate - delta, low)
            high = np.where(increasing, high, rate + delta)
        log_likelihood = rate_terms(rate, strength) - likelihood_term("views", strength)
        best = int(log_likelihood.argmax())
        strength_range = (
            strength[max(best - 1, 0)],
            strength[min(best + 1, grid_size - 1)],
        )
    fit = {
        "users": num_users,
        "prior_ctr": rate[best],
        "alpha": strength[best],
        "log_likelihood": log_likelihood[best],
    }
    return pa.table(
        {
            "exp_group": freqs["exp_group"][:1],
            **{name: [value] for name, value in fit.items()},
        }
    )
