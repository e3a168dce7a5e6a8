"""Check the statistical guarantees of the overall CTR analyses on simulated experiments."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from liftwatch.operators import ratios
from liftwatch.plans import experiments
from tests.support import action, collect_records, write_tables

PAIRS = [(2 * index, 2 * index + 1) for index in range(100)]


def simulate_cumulative_counts(spark, lift, days, users_per_arm=200):
    """Simulate cumulative daily counts for 100 independent experiments in which CTR varies by user."""
    rng = np.random.default_rng(0)
    shape = (2 * len(PAIRS), users_per_arm, days)
    arm, _, day = np.indices(shape)
    views = rng.poisson(8, shape)
    likes = rng.binomial(
        views, rng.beta(8, 32, (*shape[:2], 1)) * (1 + lift * (arm % 2))
    )
    columns = {
        "exp_group": arm,
        "date": day,
        "views": views.cumsum(axis=2),
        "likes": likes.cumsum(axis=2),
    }
    return spark.createDataFrame(
        pa.table({name: values.ravel() for name, values in columns.items()})
    )


def test_lift_intervals_have_expected_coverage_and_width(spark):
    intervals = ratios.compute_lift_intervals(
        simulate_cumulative_counts(spark, lift=0.2, days=1), PAIRS
    ).toPandas()
    assert ((intervals.ci_low < 0.2) & (0.2 < intervals.ci_high)).mean() >= 0.9
    assert (intervals.ci_high - intervals.lift).mean() == pytest.approx(
        1.96 * intervals.lift.std(), rel=0.2
    )


@pytest.mark.parametrize(
    ("lift", "stopped"),
    [(0, pd.Interval(0, 0.05, "both")), (0.2, pd.Interval(0.9, 1, "both"))],
)
def test_early_stopping_controls_false_positive_rate_and_retains_power(
    spark, lift, stopped
):
    daily_results = ratios.sequential_test(
        simulate_cumulative_counts(spark, lift, days=8), PAIRS, typical_effect=0.02
    ).toPandas()
    assert (
        daily_results.groupby("control_group").p_value.min() <= 0.05
    ).mean() in stopped


def test_capping_recovers_effect_masked_by_outlier_user(spark, tmp_path):
    actions_by_user = {
        user: ["view"] * 10 + ["like"] * (user % 3 + user % 2) for user in range(600)
    }
    actions_by_user[-1] = ["view"] * 2500
    feed = [
        action(user, "2023-01-02", action_type, arm=1 + user % 2)
        for user in actions_by_user
        for action_type in actions_by_user[user]
    ]
    data = write_tables(tmp_path, feed_actions=feed)
    uncapped_df = experiments.linearized_likes_analysis(
        spark, data, pairs=[(1, 2)]
    ).where("metric = 'linearized_likes'")
    assert collect_records(uncapped_df)[0]["p_value"] > 0.5
    assert (
        collect_records(experiments.capped_linearized_test(spark, data))[0]["p_value"]
        < 1e-9
    )
