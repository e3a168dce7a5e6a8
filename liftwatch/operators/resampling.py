"""Bootstrapping, random re-splits and fixed-size sampling.

Each draw is seeded from the caller's seed and the keys being sampled, never from row position, so results are
deterministic under reordering, repartitioning and task retries. No operation here is O(users * replicates).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftwatch import kernels
from liftwatch.functions import double, named
from liftwatch.operators.comparisons import experiment_summary
from liftwatch.operators.frames import (
    broadcast_if_small,
    parameter_grid,
    pad_missing_keys,
)
from liftwatch.operators.inference import (
    ROUNDING_TOLERANCE,
    compute_arm_moments,
    welch_from_moments,
)
from liftwatch.operators.ranking import with_ranks
from liftwatch.operators.units import (
    IS_CONTROL,
    IS_TREATMENT,
    PAIR_COLUMNS,
    ROLE_CONDITIONS,
    ArmPair,
    aggregate_cells,
    join_arm_pairs,
)
from liftwatch.scratch import materialize

# Cells are sampled in square (views x likes) tiles, so a task holds at most _TILE_SIDE ** 2 cells at once.
_TILE_SIDE = 64

# Approximate number of sampled positions per output batch.
_POSITIONS_PER_BATCH = 250_000

# The (test, metric) pairs whose statistical power is compared.
_METHODS = (
    *(("welch", metric) for metric in ("ctr", "smoothed_ctr", "bucket_ctr")),
    *(("mann_whitney", metric) for metric in ("ctr", "bucket_ctr")),
    ("bootstrap", "global_ctr"),
)


def poisson_bootstrap(
    units: DataFrame, num_replicates: int = 2000, seed: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``likes``, ``views`` and ``ctr`` per arm and ``replicate``, weighting each unit by a Poisson(1) draw.

    Units with identical counts are grouped into a cell and sampled together. This gives exactly the same distribution
    with one draw per cell instead of one per user.
    """
    arm_keys = [*by, "exp_group"]
    cells = aggregate_cells(units, arm_keys)
    tile_totals = _compute_weighted_totals(
        cells,
        arm_keys,
        ["likes", "views"],
        kernels.poisson_weights,
        num_replicates,
        seed,
    )
    total_aggs = named(
        likes="sum(bigint(likes))",
        views="sum(bigint(views))",
        ctr="try_divide(sum(likes), sum(views))",
    )
    return tile_totals.groupBy(*arm_keys, *named(replicate="draw")).agg(*total_aggs)


def bootstrap_difference(
    paired_draws: DataFrame,
    by: Sequence[str] = PAIR_COLUMNS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Pivot both arms' totals to one row per replicate, and add their CTRs and the CTR ``difference``."""
    sum_exprs = {
        f"{metric}_{role}": f"sum(IF({condition}, bigint({metric}), 0))"
        for role, condition in ROLE_CONDITIONS.items()
        for metric in ("likes", "views")
    }
    return (
        pad_missing_keys(paired_draws, expected)
        .groupBy(*by, "replicate")
        .agg(*named(**sum_exprs))
        .selectExpr(
            "*",
            "try_divide(likes_control, views_control) AS ctr_control",
            "try_divide(likes_treatment, views_treatment) AS ctr_treatment",
            "ctr_control - ctr_treatment AS difference",
        )
    )


def bootstrap_interval(
    paired_units: DataFrame,
    num_replicates: int = 2000,
    level: float = 0.05,
    seed: int = 0,
    by: Sequence[str] = PAIR_COLUMNS,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Compute the observed ``difference`` in overall CTR and its percentile bootstrap confidence interval.

    The result is ``significant`` if the interval excludes 0.
    """
    replicates = poisson_bootstrap(
        paired_units, num_replicates, seed, by=list(dict.fromkeys([*by, *PAIR_COLUMNS]))
    )
    # Include the unweighted units as an extra replicate, identified by a null replicate number.
    observed = pad_missing_keys(paired_units, expected)
    differences = bootstrap_difference(pad_missing_keys(replicates, observed), by)
    resampled_diff_sql = "IF(replicate IS NULL, NULL, difference)"
    return (
        differences.groupBy(*by)
        .agg(
            *named(
                difference="max(IF(replicate IS NULL, difference, NULL))",
                ci_low=f"percentile({resampled_diff_sql}, {double(level / 2)})",
                ci_high=f"percentile({resampled_diff_sql}, {double(1 - level / 2)})",
            )
        )
        .selectExpr("*", "ci_low > 0 OR ci_high < 0 AS significant")
    )


@dataclass(frozen=True)
class SamplingPopulation:
    """Units with a non-null CTR from two arms, indexed for sampling: even indices for control, odd for treatment."""

    numbered: DataFrame
    pair: ArmPair
    sizes: tuple[int, int]

    @classmethod
    def of(cls, units: DataFrame, pair: ArmPair) -> SamplingPopulation:
        eligible_units = join_arm_pairs(units, [pair]).filter("ctr IS NOT NULL")
        ranked_units = with_ranks(
            eligible_units.selectExpr("*", "1L AS weight"), ["exp_group"], ["user_id"]
        )
        indexed_units = materialize(
            ranked_units.selectExpr(
                *eligible_units.columns, f"2 * below + int({IS_TREATMENT}) AS number"
            )
        )
        arm_sizes = indexed_units.selectExpr(
            f"count_if({IS_CONTROL})", f"count_if({IS_TREATMENT})"
        ).first()
        return cls(indexed_units, pair, tuple(arm_sizes))

    def feasible(self, sample_size: int) -> int:
        """Return ``sample_size`` if both arms have enough units, otherwise half the size of the smaller arm."""
        return sample_size if min(self.sizes) >= sample_size else min(self.sizes) // 2

    def samples(
        self, sample_sizes: Sequence[int], num_iterations: int, seed: int = 0
    ) -> DataFrame:
        """Sample exactly ``sample_size`` units per arm without replacement, for each size and ``iteration``.

        Indices are sampled first and then joined to the units, so cost scales with sample size rather than arm size.
        """
        if any(not 0 < size <= min(self.sizes) for size in sample_sizes):
            raise ValueError(
                f"cannot draw {list(sample_sizes)} units from arms of sizes {self.sizes}"
            )
        sizes_sql = ", ".join(f"{size:d}" for size in sample_sizes)
        sample_requests = (
            self.numbered.sparkSession.range(num_iterations)
            .selectExpr(
                "int(id) AS iteration",
                f"explode(CAST(array({sizes_sql}) AS array<int>)) AS sample_size",
            )
            .selectExpr(
                "*",
                f"posexplode(array({self.sizes[0]}L, {self.sizes[1]}L)) AS (side, population)",
            )
            .selectExpr(
                "*", f"xxhash64({seed:d}L, iteration, sample_size, side) AS seed"
            )
        )
        requests_per_batch = max(
            1, _POSITIONS_PER_BATCH // max(sample_sizes, default=1)
        )
        sampled_indices = (
            sample_requests.mapInArrow(
                lambda batches: kernels.sample_positions(batches, requests_per_batch),
                f"{sample_requests.schema.toDDL()}, positions array<bigint>",
            )
            .selectExpr(
                "sample_size", "iteration", "side", "explode(positions) AS position"
            )
            .selectExpr("sample_size", "iteration", "2 * position + side AS number")
        )
        return sampled_indices.join(
            broadcast_if_small(self.numbered, sum(self.sizes)), "number"
        ).drop("number")


def aa_pvalues(
    population: SamplingPopulation,
    sample_size: int = 500,
    num_iterations: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Sample both arms and run Welch's t-test on CTR per ``iteration``. Return no rows if ``sample_size < 2``."""
    samples = population.samples(
        [sample_size] if sample_size > 1 else [], num_iterations, seed
    )
    test_results = welch_from_moments(
        compute_arm_moments(samples, "ctr", ["iteration", "sample_size"])
    )
    return test_results.select(
        "iteration",
        "sample_size",
        "mean_control",
        "mean_treatment",
        "var_control",
        "var_treatment",
        "p_value",
    )


def aa_false_positive_rate(
    pvalues: DataFrame, level: float = 0.05, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of non-null p-values at or below ``level``. A valid A/A split gives about ``level``."""
    rate_sql = f"try_divide(count_if(p_value <= {double(level)}), count(p_value))"
    return pvalues.groupBy(*by).agg(*named(false_positive_rate=rate_sql))


def resplit_pvalues(
    users: DataFrame, num_splits: int = 1000, seed: int = 0
) -> DataFrame:
    """Repeatedly split users with views into two random arms, testing ``ctr`` and ``linearized_likes`` on each split.

    Returns ``metric, split, users, p_value``. Both tests use only per-arm sums and sums of products, so no second pass
    over the users is needed once the control CTR is known.
    """
    # Per metric: the sum, the sum of squares, and the magnitude of the terms in the sum of squares.
    metric_sums_sql = """stack(2, 'ctr', ctr, ctr_squared, ctr_squared,
                       'linearized_likes', likes - g * views,
                       likes_squared - 2 * g * product + g * g * views_squared,
                       likes_squared + g * g * views_squared) AS (metric, total, squares, magnitude)"""
    squared_deviations_sql = "(squares - try_divide(total * total, n))"
    moment_exprs = {
        "n": "n",
        "mean": "try_divide(total, n)",
        "var": f"IF({squared_deviations_sql} <= {ROUNDING_TOLERANCE} * magnitude, 0, try_divide({squared_deviations_sql}, n - 1))",
    }
    pivot_exprs = {
        f"{name}_{role}": f"max(IF(role = '{role}', {moment_exprs[name]}, NULL))"
        for name in moment_exprs
        for role in ROLE_CONDITIONS
    }
    arm_moments = (
        _aggregate_random_splits(users.filter("views > 0"), num_splits, seed)
        .selectExpr(
            "*",
            "max(IF(role = 'control', try_divide(likes, views), NULL)) OVER (PARTITION BY split) AS g",
        )
        .selectExpr("*", metric_sums_sql)
        .groupBy("metric", "split")
        .agg(*named(users="bigint(sum(n))", **pivot_exprs))
    )
    return welch_from_moments(arm_moments).select("metric", "split", "users", "p_value")


def compute_detection_rates(
    population: SamplingPopulation,
    sample_sizes: Sequence[int],
    num_trials: int = 100,
    num_replicates: int = 200,
    level: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Estimate how often each of the five tests and the bootstrap reports significance at each sample size.

    ``detection_rate`` uses the actual arm assignments. ``false_alarm_rate`` uses randomly reassigned arms, and reveals
    methods that only appear sensitive because their false positive rate exceeds ``level``. All methods are evaluated on
    the same samples. Infeasible sample sizes get null rates and a reason in ``problem``.
    """
    (control, treatment), unique_sizes = population.pair, sorted(set(sample_sizes))
    feasible_sizes = [
        size for size in unique_sizes if 2 <= size <= min(population.sizes)
    ]
    random_assignment_sql = (
        f"xxhash64({seed:d}L, sample_size, iteration, exp_group, user_id) < 0"
    )
    samples = materialize(
        population.samples(feasible_sizes, num_trials, seed)
    ).selectExpr(
        "* EXCEPT (exp_group)",
        f"stack(2, true, exp_group, false, IF({random_assignment_sql}, {control:d}, {treatment:d})) AS (true_arms, exp_group)",
    )
    trial_keys = ["true_arms", "sample_size", "iteration"]
    test_results = experiment_summary(samples, level, by=trial_keys).select(
        "test", "metric", *trial_keys, "significant"
    )
    bootstrap_results = bootstrap_interval(
        samples, num_replicates, level, seed, trial_keys
    ).selectExpr(
        "'bootstrap' AS test", "'global_ctr' AS metric", *trial_keys, "significant"
    )
    rate_aggs = named(
        trials="count_if(true_arms)",
        detection_rate="try_divide(count_if(true_arms AND significant), count_if(true_arms))",
        false_alarm_rate="try_divide(count_if(NOT true_arms AND significant), count_if(NOT true_arms))",
        problem=f"""CASE WHEN sample_size < 2 THEN 'too_small_to_test'
                         WHEN sample_size > {min(population.sizes)} THEN 'larger_than_an_arm' END""",
    )
    expected_keys = parameter_grid(
        samples.sparkSession,
        "test string, metric string, sample_size int",
        _METHODS,
        unique_sizes,
    )
    return (
        pad_missing_keys(test_results.union(bootstrap_results), expected_keys)
        .groupBy("test", "metric", "sample_size")
        .agg(*rate_aggs)
    )


def _aggregate_random_splits(users: DataFrame, num_splits: int, seed: int) -> DataFrame:
    """Compute the user count ``n`` and the sum of each measure per random ``split`` and ``role``."""
    measure_exprs = {
        "n": "1D",
        "ctr": "likes / views",
        "ctr_squared": "pow(likes / views, 2)",
        "likes_squared": "pow(likes, 2)",
        "views_squared": "pow(views, 2)",
        "product": "double(likes) * views",
    }
    measure_cols = ["likes", "views", *measure_exprs]
    cells = aggregate_cells(users).select("*", *named(**measure_exprs))
    tile_totals = _compute_weighted_totals(
        cells, [], measure_cols, kernels.coin_weights, num_splits, seed
    )
    return (
        pad_missing_keys(
            tile_totals,
            parameter_grid(users.sparkSession, "draw int", range(2 * num_splits)),
        )
        .groupBy(
            *named(
                split=f"draw % {num_splits:d}",
                role=f"IF(draw < {num_splits:d}, 'control', 'treatment')",
            )
        )
        .agg(*named(**{name: f"coalesce(sum({name}), 0)" for name in measure_cols}))
    )


def _compute_weighted_totals(
    cells: DataFrame,
    by: Sequence[str],
    measure_cols: Sequence[str],
    weight_fn: kernels.Weights,
    num_draws: int,
    seed: int,
) -> DataFrame:
    """Compute randomly weighted sums of the measures per group, tile and ``draw``. Callers must sum across tiles."""
    if num_draws < 1:
        raise ValueError("at least one draw is needed")
    tile_keys = [*by, "views_tile", "likes_tile"]
    tiled_cells = cells.selectExpr(
        "*",
        f"views div {_TILE_SIDE} AS views_tile",
        f"likes div {_TILE_SIDE} AS likes_tile",
        f"xxhash64({seed:d}L, {', '.join(tile_keys)}) AS seed",
    )
    output_schema = cells.selectExpr(
        *by, "0 AS draw", *(f"double({name}) AS {name}" for name in measure_cols)
    ).schema
    # Repartition explicitly: Spark would size this stage by its small input, ignoring the many draws per row.
    repartitioned_cells = tiled_cells.repartition(
        cells.sparkSession.sparkContext.defaultParallelism, *tile_keys
    )
    return repartitioned_cells.groupBy(*tile_keys).applyInArrow(
        lambda tile: kernels.weighted_totals(
            tile, by, measure_cols, weight_fn, num_draws
        ),
        output_schema,
    )
