"""Analyses of an experiment's treatment effect on CTR, and their supporting tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftwatch.operators import comparisons, covariates, inference, ratios, resampling
from liftwatch.operators import units as unit_tables
from liftwatch.operators.events import OPERATING_SYSTEMS
from liftwatch.operators.frames import parameter_grid
from liftwatch.operators.histograms import histogram
from liftwatch.operators.series import IS_KNOWN_OS
from liftwatch.operators.units import (
    PAIR_COLUMNS,
    PAIR_SCHEMA,
    ArmPair,
    get_distinct_arms,
    join_arm_pairs,
)
from liftwatch.periods import Period
from liftwatch.plans.defaults import EXPERIMENT_WEEK, MAIN_PAIR, PAIRS
from liftwatch.scratch import materialize
from liftwatch.session import run_concurrently
from liftwatch.sinks.runs import LATEST, RunOutput
from liftwatch.sources.tables import Warehouse


def ab_experiment_analysis(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pair: ArmPair = MAIN_PAIR,
    level: float = 0.05,
    replicates: int = 2000,
    seed: int = 0,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Evaluate an experiment's effect on CTR with five tests, since any single test can miss some kinds of change.

    Returns the test results. Also writes user metrics, bucket metrics, bootstrap replicates and histograms.
    """
    run = RunOutput(spark, output, run_id)
    units = materialize(_load_units(spark, data, period, pair))
    paired_units = join_arm_pairs(units, [pair])

    def save_test_results() -> DataFrame:
        summary = comparisons.experiment_summary(
            paired_units, level, expected=parameter_grid(spark, PAIR_SCHEMA, [pair])
        )
        return run.save("verdicts", summary.drop(*PAIR_COLUMNS))

    def save_user_metrics() -> DataFrame:
        saved_users = run.save(
            "users", unit_tables.smoothed_ctr(units, groups=len(pair))
        )
        return run.save(
            "user_histograms",
            histogram(saved_users, ["ctr", "smoothed_ctr"], ["exp_group"]),
        )

    def save_bucket_metrics() -> DataFrame:
        return run.save(
            "buckets", unit_tables.bucket_metrics(unit_tables.assign_buckets(units))
        )

    def save_bootstrap_replicates() -> DataFrame:
        saved_replicates = run.save(
            "replicates", _compute_bootstrap_replicates(units, pair, replicates, seed)
        )
        return run.save(
            "replicate_histograms",
            histogram(saved_replicates, ["ctr_control", "ctr_treatment", "difference"]),
        )

    return run_concurrently(
        spark,
        save_test_results,
        save_user_metrics,
        save_bucket_metrics,
        save_bootstrap_replicates,
    )[0]


def linearized_likes_analysis(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Test each arm pair on raw CTR and linearized likes to show the sensitivity gained by linearization.

    Returns the test results. Also writes user metrics per pair and histograms of both metrics per arm.
    """
    run = RunOutput(spark, output, run_id)
    metrics = ["ctr", "linearized_likes"]
    linearized_units = run.save(
        "linearized_users", _load_linearized_units(spark, data, period, pairs)
    )
    test_results = comparisons.welch_by_metric(
        linearized_units, metrics, expected=parameter_grid(spark, PAIR_SCHEMA, pairs)
    )
    return run_concurrently(
        spark,
        lambda: run.save("linearized_tests", test_results),
        lambda: run.save(
            "linearized_histograms",
            histogram(
                linearized_units,
                metrics,
                [*PAIR_COLUMNS, "exp_group"],
                common_bins=False,
            ),
        ),
    )[0]


def user_ctr(
    spark: SparkSession, data: str, *, period: Period = EXPERIMENT_WEEK
) -> DataFrame:
    """Return views, likes and CTR per user and arm, the input to all tests."""
    return _load_units(spark, data, period)


def global_ctr(
    spark: SparkSession, data: str, *, period: Period = EXPERIMENT_WEEK
) -> DataFrame:
    """Compute each arm's global CTR as total likes divided by total views."""
    return unit_tables.global_ctr(_load_units(spark, data, period))


def smoothed_ctr(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pair: ArmPair = MAIN_PAIR,
    alpha: float = 5,
) -> DataFrame:
    """Shrink each user's CTR toward their arm's CTR to reduce noise from users with few views."""
    smoothed_units = unit_tables.smoothed_ctr(
        _load_units(spark, data, period, pair), alpha, groups=len(pair)
    )
    return smoothed_units.drop("ctr")


def linearized_likes(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Compute each user's linearized likes: actual likes minus views times the control arm's CTR."""
    return _load_linearized_units(spark, data, period, pairs).drop("ctr")


def assign_buckets(spark: SparkSession, data: str, *, buckets: int = 50) -> DataFrame:
    """Assign a stable hash bucket to every user in the full feed history."""
    return unit_tables.assign_buckets(
        Warehouse(spark, data).feed().select("user_id").dropna().distinct(), buckets
    )


def bucket_metrics(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pair: ArmPair = MAIN_PAIR,
    buckets: int = 50,
) -> DataFrame:
    """Compute global CTR and the 0.9 quantile of user CTR per arm and user bucket."""
    return unit_tables.bucket_metrics(
        unit_tables.assign_buckets(_load_units(spark, data, period, pair), buckets)
    )


def ctr_histogram(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pair: ArmPair = MAIN_PAIR,
) -> DataFrame:
    """Build user CTR histograms for both arms with shared bins, making bimodality easy to spot."""
    return _to_user_histogram(
        histogram(_load_units(spark, data, period, pair), ["ctr"], ["exp_group"])
    )


def linearized_histogram(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pair: ArmPair = PAIRS[0],
) -> DataFrame:
    """Build histograms of linearized likes for both arms, with separate bins per arm."""
    linearized_units = _load_linearized_units(spark, data, period, [pair])
    return _to_user_histogram(
        histogram(
            linearized_units, ["linearized_likes"], ["exp_group"], common_bins=False
        )
    )


def poisson_bootstrap(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pair: ArmPair = MAIN_PAIR,
    replicates: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Generate bootstrap replicates of both arms' global CTR and their difference to show sampling variability."""
    return _compute_bootstrap_replicates(
        _load_units(spark, data, period, pair), pair, replicates, seed
    )


def bootstrap_intervals(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
    replicates: int = 2000,
    level: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Estimate each pair's difference in global CTR with a bootstrap confidence interval."""
    paired_units = _load_paired_units(spark, data, period, pairs)
    return resampling.bootstrap_interval(
        paired_units,
        replicates,
        level,
        seed,
        expected=parameter_grid(spark, PAIR_SCHEMA, pairs),
    )


def ctr_lift_intervals(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
    level: float = 0.05,
) -> DataFrame:
    """Estimate the relative lift in global CTR with an analytic confidence interval (no resampling)."""
    return ratios.compute_lift_intervals(
        materialize(_load_units(spark, data, period, get_distinct_arms(pairs))),
        pairs,
        level,
    )


def experiment_summary(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
    level: float = 0.05,
) -> DataFrame:
    """Run the five CTR tests for multiple arm pairs without saving the results."""
    paired_units = materialize(_load_paired_units(spark, data, period, pairs))
    return comparisons.experiment_summary(
        paired_units, level, expected=parameter_grid(spark, PAIR_SCHEMA, pairs)
    )


def welch_ttest(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Test whether the arms differ in mean user CTR."""
    return inference.welch_ttest(
        _load_paired_units(spark, data, period, pairs),
        "ctr",
        expected=parameter_grid(spark, PAIR_SCHEMA, pairs),
    )


def mann_whitney(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Test whether user CTR tends to be higher in one arm, regardless of the means."""
    return inference.mann_whitney(
        _load_paired_units(spark, data, period, pairs),
        "ctr",
        expected=parameter_grid(spark, PAIR_SCHEMA, pairs),
    )


def smoothed_ttest(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
    alpha: float = 5,
) -> DataFrame:
    """Test whether the arms differ in mean smoothed CTR."""
    paired_units = materialize(_load_paired_units(spark, data, period, pairs))
    return comparisons.smoothed_ttest(
        paired_units, alpha, expected=parameter_grid(spark, PAIR_SCHEMA, pairs)
    )


def linearized_comparison(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Compare the tests on raw CTR and linearized likes without saving the results."""
    paired_units = materialize(_load_paired_units(spark, data, period, pairs))
    return comparisons.linearized_comparison(
        paired_units, expected=parameter_grid(spark, PAIR_SCHEMA, pairs)
    )


def bucket_tests(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
    buckets: int = 50,
) -> DataFrame:
    """Test whether the arms differ in global CTR, using mean- and rank-based tests on user buckets."""
    paired_units = _load_paired_units(spark, data, period, pairs)
    return comparisons.bucket_tests(
        paired_units, buckets, expected=parameter_grid(spark, PAIR_SCHEMA, pairs)
    )


def capped_linearized_test(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
    cap_level: float = 0.99,
) -> DataFrame:
    """Test linearized likes after winsorizing the most active users, for logs where bot traffic masks the effect."""
    winsorized_units = unit_tables.winsorize_units(
        materialize(_load_paired_units(spark, data, period, pairs)),
        cap_level,
        len(pairs),
    )
    linearized_units = unit_tables.linearized_likes(
        materialize(winsorized_units), groups=len(pairs)
    )
    return inference.welch_ttest(
        linearized_units, "linearized_likes", [*PAIR_COLUMNS, "cap"]
    )


def welch_ttest_by_day(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Test CTR on each day of the pre-period, experiment and post-period to show when an effect occurs."""
    extended_period = Period(period.previous().start, period.following().stop)
    daily_units = unit_tables.user_ctr(
        _read_arm_feed(spark, data),
        extended_period,
        get_distinct_arms(pairs),
        by=["date"],
    )
    return inference.welch_ttest(
        join_arm_pairs(daily_units.filter("views > 0"), pairs),
        "ctr",
        [*PAIR_COLUMNS, "date"],
    )


def welch_ttest_by_exposure(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Test CTR by ``exposure_day``, counted from each user's first day in the arm, to detect novelty effects."""
    daily_units = unit_tables.user_ctr(
        _read_arm_feed(spark, data), period, get_distinct_arms(pairs), by=["date"]
    )
    exposed_units = covariates.with_exposure_day(daily_units).filter("views > 0")
    return inference.welch_ttest(
        join_arm_pairs(exposed_units, pairs), "ctr", [*PAIR_COLUMNS, "exposure_day"]
    )


def mann_whitney_by_os(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Run a Mann-Whitney test on user CTR per operating system to detect shifts that leave the mean unchanged."""
    feed = Warehouse(spark, data).feed("action", "os", "exp_group")
    units = unit_tables.user_ctr(
        feed.filter(IS_KNOWN_OS), period, get_distinct_arms(pairs), ["os"]
    )
    expected_groups = parameter_grid(
        spark, f"{PAIR_SCHEMA}, os string", pairs, OPERATING_SYSTEMS
    )
    return inference.mann_whitney(
        join_arm_pairs(units, pairs), "ctr", [*PAIR_COLUMNS, "os"], expected_groups
    )


def bucket_quantile_test(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Test the upper tail of user CTR, treating each bucket's 0.9 quantile as an observation."""
    bucket_stats = unit_tables.bucket_metrics(
        unit_tables.assign_buckets(
            _load_units(spark, data, period, get_distinct_arms(pairs))
        )
    )
    return inference.welch_ttest(
        join_arm_pairs(bucket_stats, pairs),
        "ctr9",
        expected=parameter_grid(spark, PAIR_SCHEMA, pairs),
    )


def ctr_quantile_effects(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Compare user CTR between arms at each decile, for treatments that help some users and hurt others."""
    return comparisons.quantile_effects(
        _load_units(spark, data, period, get_distinct_arms(pairs)), pairs
    )


def cumulative_experiment_test(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Test cumulative linearized likes as of each day. The p-values are not corrected for peeking."""
    group_cols = [*PAIR_COLUMNS, "date"]
    cumulative_units = join_arm_pairs(
        unit_tables.compute_cumulative_units(
            _read_arm_feed(spark, data), period, get_distinct_arms(pairs)
        ),
        pairs,
    )
    expected_groups = parameter_grid(
        spark, f"{PAIR_SCHEMA}, date date", pairs, period.dates()
    )
    linearized_units = unit_tables.linearized_likes(
        cumulative_units, group_cols, len(pairs) * len(period.dates())
    )
    return inference.welch_ttest(
        linearized_units, "linearized_likes", group_cols, expected_groups
    )


def sequential_experiment_test(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
    typical_effect: float = 0.01,
) -> DataFrame:
    """Run a daily sequential test of global CTR that allows early stopping at the first significant result."""
    cumulative_units = unit_tables.compute_cumulative_units(
        _read_arm_feed(spark, data), period, get_distinct_arms(pairs)
    )
    return ratios.sequential_test(cumulative_units, pairs, typical_effect)


def preperiod_adjusted_test(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Test views and likes per user, adjusting for their pre-period values as covariates."""
    counts = join_arm_pairs(
        covariates.counts_with_history(
            _read_arm_feed(spark, data), period, get_distinct_arms(pairs)
        ),
        pairs,
    )
    expected_groups = parameter_grid(
        spark, f"{PAIR_SCHEMA}, metric string", pairs, ["views", "likes"]
    )
    return comparisons.covariate_adjusted_ttest(
        counts, "during", "before", [*PAIR_COLUMNS, "metric"], expected_groups
    )


def guardrail_tests(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pairs: Sequence[ArmPair] = PAIRS,
) -> DataFrame:
    """Test a feed experiment's guardrail metrics: messages sent and post-experiment retention."""
    logs = Warehouse(spark, data).logs("exp_group")
    outcomes = join_arm_pairs(
        covariates.guardrail_outcomes(*logs, period, get_distinct_arms(pairs)), pairs
    )
    expected_groups = parameter_grid(spark, PAIR_SCHEMA, pairs)
    return comparisons.welch_by_metric(
        outcomes, ["messages_sent", "returned"], expected=expected_groups
    )


def segment_effects(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pair: ArmPair = MAIN_PAIR,
) -> DataFrame:
    """Test CTR per segment (OS, messenger usage, prior feed activity) to find heterogeneous treatment effects."""
    segments = covariates.unit_segments(
        *Warehouse(spark, data).logs("action", "os", "exp_group"), period, pair
    )
    return inference.welch_ttest(
        join_arm_pairs(segments, [pair]), "ctr", ["dimension", "segment"]
    )


def _load_units(
    spark: SparkSession, data: str, period: Period, arms: Sequence[int] | None = None
) -> DataFrame:
    return unit_tables.user_ctr(_read_arm_feed(spark, data), period, arms)


def _load_paired_units(
    spark: SparkSession, data: str, period: Period, pairs: Sequence[ArmPair]
) -> DataFrame:
    return join_arm_pairs(
        _load_units(spark, data, period, get_distinct_arms(pairs)), pairs
    )


def _load_linearized_units(
    spark: SparkSession, data: str, period: Period, pairs: Sequence[ArmPair]
) -> DataFrame:
    return unit_tables.linearized_likes(
        _load_paired_units(spark, data, period, pairs), groups=len(pairs)
    )


def _compute_bootstrap_replicates(
    units: DataFrame, pair: ArmPair, replicates: int, seed: int
) -> DataFrame:
    paired_replicates = join_arm_pairs(
        resampling.poisson_bootstrap(units, replicates, seed), [pair]
    )
    expected_replicates = parameter_grid(
        units.sparkSession, "replicate int", range(replicates)
    )
    return resampling.bootstrap_difference(
        paired_replicates, by=(), expected=expected_replicates
    )


def _to_user_histogram(bins: DataFrame) -> DataFrame:
    return bins.drop("metric").withColumnRenamed("count", "users")


def _read_arm_feed(spark: SparkSession, data: str) -> DataFrame:
    return Warehouse(spark, data).feed("action", "exp_group")
