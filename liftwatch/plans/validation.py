"""Experiment validation: randomization checks, test calibration and power analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftwatch.functions import named
from liftwatch.operators import ratios, resampling, splitting, timelines
from liftwatch.operators.events import LIKES, VIEWS, events
from liftwatch.operators.histograms import histogram
from liftwatch.operators.resampling import SamplingPopulation
from liftwatch.operators.units import ROLE_CONDITIONS, ArmPair, summarize_arms, user_ctr
from liftwatch.periods import Period
from liftwatch.plans.defaults import (
    AS_OF,
    EXPERIMENT_WEEK,
    MAIN_PAIR,
    PRE_EXPERIMENT_WEEK,
    UNTREATED_PAIR,
)
from liftwatch.scratch import materialize
from liftwatch.session import run_concurrently
from liftwatch.sinks.runs import LATEST, RunOutput
from liftwatch.sources.tables import Warehouse


def aa_split_validation(
    spark: SparkSession,
    data: str,
    *,
    period: Period = PRE_EXPERIMENT_WEEK,
    pair: ArmPair = UNTREATED_PAIR,
    sample_size: int = 500,
    iterations: int = 10_000,
    level: float = 0.05,
    seed: int = 0,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Run an A/A test on samples from two untreated arms. The false positive rate should be close to ``level``.

    If an arm is smaller than ``sample_size``, half of the smaller arm is sampled instead. Returns one summary row. Also
    writes per-user metrics, arm sizes, all p-values, and histograms of CTR and p-values. P-values should be uniform.
    """
    run = RunOutput(spark, output, run_id)
    user_ctr_df = run.save(
        "aa_users", user_ctr(_read_arm_feed(spark, data), period, pair)
    )

    def sample_pvalues() -> tuple[int, DataFrame]:
        population = SamplingPopulation.of(user_ctr_df, pair)
        feasible_size = population.feasible(sample_size)
        return feasible_size, run.save(
            "aa_pvalues",
            resampling.aa_pvalues(population, feasible_size, iterations, seed),
        )

    (feasible_size, pvalues_df), arm_stats, _ = run_concurrently(
        spark,
        sample_pvalues,
        lambda: {
            row.exp_group: row
            for row in run.save("aa_arms", summarize_arms(user_ctr_df)).collect()
        },
        lambda: run.save(
            "aa_ctr_histogram", histogram(user_ctr_df, ["ctr"], ["exp_group"])
        ),
    )
    count_exprs = {
        f"{prefix}_{role}": f"{arm_stats[arm][column] if arm in arm_stats else 0}L"
        for prefix, column in (("users", "users"), ("n", "users_with_ctr"))
        for role, arm in zip(ROLE_CONDITIONS, pair)
    }
    summary_df = resampling.aa_false_positive_rate(pvalues_df, level).select(
        *named(
            **count_exprs,
            iterations=f"{iterations:d}",
            sample_size=f"{feasible_size:d}",
        ),
        "false_positive_rate",
    )
    return run_concurrently(
        spark,
        lambda: run.save("aa_summary", summary_df),
        lambda: run.save("aa_pvalue_histogram", histogram(pvalues_df, ["p_value"])),
    )[0]


def aa_pvalues(
    spark: SparkSession,
    data: str,
    *,
    period: Period = PRE_EXPERIMENT_WEEK,
    pair: ArmPair = UNTREATED_PAIR,
    sample_size: int = 500,
    iterations: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Return the sample moments and p-value for each pair of samples in an A/A test."""
    population = SamplingPopulation.of(
        user_ctr(_read_arm_feed(spark, data), period, pair), pair
    )
    return resampling.aa_pvalues(
        population, population.feasible(sample_size), iterations, seed
    )


def aa_resplit_calibration(
    spark: SparkSession,
    data: str,
    *,
    period: Period = PRE_EXPERIMENT_WEEK,
    splits: int = 1000,
    level: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Estimate the false positive rates of the plain and linearized tests over repeated random splits of all users."""
    feed_df = Warehouse(spark, data).feed("action")
    user_totals_df = (
        events(feed_df, period).groupBy("user_id").agg(*named(views=VIEWS, likes=LIKES))
    )
    pvalues_df = resampling.resplit_pvalues(user_totals_df, splits, seed)
    rates_df = resampling.aa_false_positive_rate(pvalues_df, level, ["metric", "users"])
    return rates_df.selectExpr(
        "metric", "users", f"{splits:d} AS splits", "false_positive_rate"
    )


def arm_balance(
    spark: SparkSession, data: str, *, period: Period = PRE_EXPERIMENT_WEEK
) -> DataFrame:
    """Return each arm's pre-treatment size, user share and CTR, which should be similar across arms."""
    return summarize_arms(user_ctr(_read_arm_feed(spark, data), period)).selectExpr(
        "exp_group",
        "users",
        "users_with_ctr",
        "users / sum(users) OVER () AS share",
        "views",
        "likes",
        "global_ctr",
        "mean_ctr",
    )


def arm_crossover_users(
    spark: SparkSession, data: str, *, period: Period = EXPERIMENT_WEEK
) -> DataFrame:
    """Return users who appear in more than one arm and therefore contaminate the comparison."""
    return timelines.find_arm_crossovers(
        Warehouse(spark, data).feed("exp_group"), period
    )


def experiment_detectable_effect(
    spark: SparkSession,
    data: str,
    *,
    period: Period = PRE_EXPERIMENT_WEEK,
    level: float = 0.05,
    power: float = 0.8,
    change: float = 0.01,
) -> DataFrame:
    """Return each arm's minimum detectable effect on CTR and the sample size needed to detect a relative ``change``."""
    return ratios.detectable_effect(
        materialize(user_ctr(_read_arm_feed(spark, data), period)), level, power, change
    )


def sensitivity_study(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pair: ArmPair = MAIN_PAIR,
    sample_sizes: Sequence[int] = (100, 400, 1600),
    trials: int = 50,
    level: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Compare the detection rates (empirical power) of the five tests and the bootstrap across sample sizes.

    Every requested size appears in the result. Infeasible sizes have no rates, and ``problem`` gives the reason. As the
    sample size approaches the size of the smaller arm, the trials become nearly identical.
    """
    population = SamplingPopulation.of(
        user_ctr(_read_arm_feed(spark, data), period, pair), pair
    )
    return resampling.compute_detection_rates(
        population, sample_sizes, trials, level=level, seed=seed
    )


def next_experiment_split(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    arms: int = 5,
    seed: int = 0,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Assign all feed users to new arms, stratified by previous arm and activity, and write the assignments."""
    history_df = splitting.summarize_user_history(
        _read_arm_feed(spark, data), Period.until(as_of)
    )
    assignments_df = splitting.stratified_split(
        history_df, ["former_group", "activity"], arms, seed
    )
    return RunOutput(spark, output, run_id).save("experiment_split", assignments_df)


def _read_arm_feed(spark: SparkSession, data: str) -> DataFrame:
    return Warehouse(spark, data).feed("action", "exp_group")
