"""Tests for fitted models, using brute-force references or accuracy on held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from liftwatch.models import clusters, ctr
from liftwatch.operators.frames import parameter_grid
from liftwatch.periods import as_utc
from liftwatch.plans import learning
from liftwatch.plans.common_sql import EXPERIMENT_WEEK, LOG_CTES, units
from liftwatch.plans.monitoring_sql import SLICED_EVENTS, series
from tests import samples
from tests.brute_force import auc, unit_counts
from tests.support import (
    action,
    assert_same_rows,
    collect_records,
    run_sql,
    collect_tuples,
    write_tables,
)

UNIT_COUNTS = "exp_group int, views bigint, likes bigint"
EXTREME_ARMS = {
    0: [(5, 0), (9, 0), (1, 0)],
    1: [(3, 3), (7, 7)],
    2: [(10, 2)] * 30,
    3: [(50_000_000, 400_000), (4, 1), (12, 6), (1, 0), (30, 9)],
    4: [(1, 1)],
    5: [(900, 0), (800, 800), (700, 0)],
}


def query_to_pandas(data, query):
    return run_sql(data, f"WITH {LOG_CTES} {query}").to_pandas()


def binomial_arms(data):
    arms = {arm: unit_counts(data, EXPERIMENT_WEEK, arm) for arm in range(5)}
    return {
        arm: [(views, likes) for views, likes in zip(*counts) if 0 < views >= likes]
        for arm, counts in arms.items()
    }


def make_units_df(spark, arms):
    invalid_counts = [(0, 0), (1, 2)]
    return parameter_grid(
        spark,
        UNIT_COUNTS,
        [
            (arm, *unit)
            for arm, counts in arms.items()
            for unit in counts + invalid_counts
        ],
    )


def log_likelihood(counts, rate, strength):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    a, b = strength * rate, strength * (1 - rate)
    return np.mean(
        [log_beta(likes + a, views - likes + b) for views, likes in counts]
    ) - log_beta(a, b)


def assert_best_priors(fits, arms):
    assert [fit[:2] for fit in fits] == [
        (arm, len(counts)) for arm, counts in arms.items()
    ]
    for arm, _, rate, strength, fitted_log_likelihood in fits:
        assert 0.0001 <= rate <= 0.9999 and 0.1 <= strength <= 10_000
        assert fitted_log_likelihood == pytest.approx(
            log_likelihood(arms[arm], rate, strength), abs=1e-6
        )
        multipliers = np.array([0.7, 0.95, 0.995, 1, 1.005, 1.05, 1.4])
        rates = np.clip([*np.linspace(0, 1, 12), *(rate * multipliers)], 0.0001, 0.9999)
        strengths = np.clip(
            [*np.geomspace(0.1, 10_000, 11), *(strength * multipliers)], 0.1, 10_000
        )
        assert (
            max(log_likelihood(arms[arm], r, s) for r in rates for s in strengths)
            < fitted_log_likelihood + 1e-5
        )


def test_priors_maximize_likelihood(spark, sample_data):
    assert_best_priors(
        collect_tuples(learning.ctr_prior_fit(spark, sample_data)),
        binomial_arms(sample_data),
    )


def test_prior_fit_handles_extreme_arms(spark):
    assert_best_priors(
        collect_tuples(ctr.fit_prior(make_units_df(spark, EXTREME_ARMS))), EXTREME_ARMS
    )


def reference_mixture(counts):
    views, likes = np.array(counts, dtype=float).T
    overall_ctr = likes.sum() / views.sum()
    rates = np.clip([overall_ctr / 2, (1 + overall_ctr) / 2], 1e-6, 1 - 1e-6)
    weights = np.array([0.5, 0.5])
    for _ in range(30):
        with np.errstate(divide="ignore"):
            log_joint = (
                np.log(weights)
                + np.outer(likes, np.log(rates))
                + np.outer(views - likes, np.log1p(-rates))
            )
        posterior = np.exp(log_joint - np.logaddexp(*log_joint.T)[:, None])
        weights = posterior.mean(axis=0)
        for component in np.flatnonzero(posterior.sum(axis=0) >= 1e-9):
            rates[component] = np.clip(
                posterior[:, component] @ likes / (posterior[:, component] @ views),
                1e-6,
                1 - 1e-6,
            )
    return len(counts), *rates, weights[1]


def test_mixture_fit_matches_per_user_reference(spark, sample_data):
    expected = [
        (arm, *reference_mixture(counts))
        for arm, counts in binomial_arms(sample_data).items()
    ]
    assert np.allclose(
        collect_tuples(learning.ctr_mixture_fit(spark, sample_data)),
        expected,
        rtol=0,
        atol=1e-9,
    )


def test_mixture_fit_handles_extreme_arms(spark):
    expected = [
        (arm, *reference_mixture(counts)) for arm, counts in EXTREME_ARMS.items()
    ]
    assert np.allclose(
        collect_tuples(ctr.fit_mixture(make_units_df(spark, EXTREME_ARMS))),
        expected,
        rtol=0,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("job", "outcome", "truth"),
    [
        (
            learning.next_day_return_model,
            "returned",
            """SELECT user_id, bool_or(date = '2023-01-14') AS outcome,
                      count(*) FILTER (date BETWEEN '2023-01-07' AND '2023-01-13') AS baseline
               FROM active GROUP BY user_id HAVING bool_or(date = '2023-01-13')""",
        ),
        (
            learning.messenger_adoption_model,
            "adopted",
            f"""SELECT user_id, bool_or(service = 'message' AND date <= '2023-01-14') AS outcome,
                       count(DISTINCT date) FILTER (date {EXPERIMENT_WEEK}) AS baseline
                FROM app GROUP BY user_id HAVING max(service) FILTER (date < '2023-01-08') = 'feed'""",
        ),
    ],
    ids=["return", "adoption"],
)
@pytest.mark.parametrize("dataset", ["sample_data", "large_data"])
def test_propensity_holdout_auc_is_no_worse_than_recent_activity_baseline(
    spark, request, tmp_path, dataset, job, outcome, truth
):
    data = request.getfixturevalue(dataset)
    predictions = job(spark, data, output=str(tmp_path)).toArrow()
    users = predictions.to_pandas().merge(
        query_to_pandas(data, truth), on="user_id", how="outer", validate="1:1"
    )
    assert users[outcome].equals(users.outcome) and users.score.between(0, 1).all()
    model_auc, baseline_auc = (
        auc(users.outcome.to_numpy(), users[name].to_numpy())
        for name in ("score", "baseline")
    )
    assert model_auc >= baseline_auc - 0.01
    report = collect_records(spark.read.parquet(str(tmp_path / f"{outcome}_quality")))
    assert {row["predictor"]: row["auc"] for row in report} == pytest.approx(
        {"model": model_auc, "baseline": baseline_auc}
    )
    assert_same_rows(job(spark, data, model=report[0]["model"]), predictions)


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (learning.next_day_return_model, "2023-01-14", "returned"),
        (learning.messenger_adoption_model, "2023-01-08", "adopted"),
        (learning.intraday_forecast, "2023-01-14", "actual"),
    ],
    ids=["return", "adoption", "forecast"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, tmp_path, job, cutoff, outcome
):
    tables = samples.make_edge_case_tables(seed=2)
    feed = tables["feed_actions"]
    messages = tables["message_actions"][:150]
    full_data = write_tables(
        tmp_path / "whole", feed_actions=feed, message_actions=messages
    )
    pre_cutoff_data = write_tables(
        tmp_path / "past",
        feed_actions=[row for row in feed if row[1] and row[1] < as_utc(cutoff)],
        message_actions=[row for row in messages if row[2] and row[2] < as_utc(cutoff)],
    )
    predictions = job(spark, full_data).toArrow()
    assert any(predictions[outcome].to_pylist())
    assert_same_rows(
        predictions.drop_columns(outcome), job(spark, pre_cutoff_data).drop(outcome)
    )


def test_uplift_mse_is_no_worse_than_per_os_baseline(spark, large_data, tmp_path):
    ground_truth = query_to_pandas(
        large_data,
        f"""SELECT user_id, any_value(exp_group) AS exp_group, any_value(ctr) AS ctr,
                   user_id IN (SELECT user_id FROM feed WHERE os = 'iOS' AND date {EXPERIMENT_WEEK}) AS on_ios
            FROM {units(EXPERIMENT_WEEK)} WHERE exp_group IN (1, 2)
            GROUP BY user_id HAVING count(*) = 1 AND sum(views) > 0""",
    )
    predictions = learning.treatment_uplift_model(
        spark, large_data, output=str(tmp_path)
    ).toPandas()
    users = predictions.merge(ground_truth, on=["user_id", "exp_group", "ctr"])
    assert len(users) == len(predictions) == len(ground_truth)
    transformed_outcome = (
        2 * (users.ctr - users.ctr.mean()) * np.where(users.exp_group == 2, 1, -1)
    )
    os_baseline = transformed_outcome.groupby(users.on_ios).transform("mean")
    model_mse, baseline_mse = (
        ((estimate - transformed_outcome) ** 2).mean()
        for estimate in (users.uplift, os_baseline)
    )
    assert model_mse <= 1.005 * baseline_mse
    report_df = spark.read.parquet(str(tmp_path / "uplift_quality")).drop("run_id")
    assert collect_tuples(report_df) == [
        pytest.approx((len(users), model_mse, baseline_mse))
    ]


def test_user_uplift_is_independent_of_own_arm_and_ctr(spark, tmp_path):
    other_actions = [
        action(user, "2023-01-02", "view", arm=1 + user % 2) for user in range(1, 60)
    ]
    other_actions += [
        action(user, "2023-01-02", "like", arm=1 + user % 2) for user in range(1, 60, 3)
    ]

    def predict_uplift(scenario, arm, likes):
        user_actions = [
            action(0, "2023-01-03", action_type, arm=arm)
            for action_type in ["view"] + ["like"] * likes
        ]
        data = write_tables(
            tmp_path / scenario, feed_actions=other_actions + user_actions
        )
        return np.array(
            [
                row[-1]
                for row in collect_tuples(learning.treatment_uplift_model(spark, data))
            ]
        )

    abs_diff = np.abs(
        predict_uplift("before", arm=1, likes=0)
        - predict_uplift("after", arm=2, likes=40)
    )
    assert abs_diff[0] < 1e-12 and abs_diff.max() > 0.1


def best_kmeans_cost(points, num_restarts=60):
    """Return the lowest k-means cost found across random restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data"])
@pytest.mark.parametrize("seed", [0, 1])
def test_clustering_converges_to_near_optimal_cost(
    spark, request, tmp_path, dataset, seed
):
    data = request.getfixturevalue(dataset)
    users = learning.user_behaviour_clusters(
        spark, data, seed=seed, output=str(tmp_path)
    ).toPandas()
    log_features = np.log1p(users[list(clusters.BEHAVIOUR_FEATURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(users.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == users.cluster).mean() >= 0.98
    assert distances[
        np.arange(len(users)), users.cluster
    ].sum() <= 1.2 * best_kmeans_cost(points.to_numpy())
    saved_clusters = (
        spark.read.parquet(str(tmp_path / "clusters")).toPandas().sort_values("cluster")
    )
    assert list(saved_clusters.users) == list(users.groupby("cluster").size())
    assert np.allclose(saved_clusters.filter(like="centre_"), centroids)


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_distinct_user_profiles_get_separate_clusters_up_to_k(spark, tmp_path, kinds):
    feed = [
        action(user, "2023-01-09")
        for user in range(4 * kinds)
        for _ in range(1 + user % kinds)
    ]
    users = learning.user_behaviour_clusters(
        spark, write_tables(tmp_path, feed_actions=feed)
    ).toPandas()
    assert users.groupby("views").cluster.nunique().eq(1).all()
    assert set(users.cluster) == set(range(min(kinds, 5)))


@pytest.mark.parametrize("dataset", ["sample_data", "large_data"])
@pytest.mark.parametrize("day", [date(2023, 1, 12), date(2023, 1, 14)], ids=str)
def test_forecast_mae_is_no_worse_than_previous_week_mean(
    spark, request, tmp_path, dataset, day
):
    data = request.getfixturevalue(dataset)
    ground_truth = query_to_pandas(
        data,
        f"""SELECT slice, metric, DATE '{day}' + ts::TIME AS ts, sum(value) FILTER (ts::DATE = '{day}') AS truth,
                   sum(value) FILTER (DATE '{day}' - ts::DATE BETWEEN 1 AND 7) / 7 AS baseline
            FROM {series(SLICED_EVENTS)} GROUP BY ALL""",
    )
    bins = pd.DataFrame(
        collect_records(
            learning.intraday_forecast(spark, data, day=day, output=str(tmp_path))
        )
    )
    bins = bins.merge(ground_truth, on=["slice", "metric", "ts"], how="left").fillna(
        {"truth": 0, "baseline": 0}
    )
    assert (
        len(bins) == 768
        and bins.actual.eq(bins.truth).all()
        and bins.forecast.ge(0).all()
    )
    model_mae, baseline_mae = (
        (bins[name] - bins.actual).abs().mean() for name in ("forecast", "baseline")
    )
    assert model_mae <= baseline_mae
    report = spark.read.parquet(str(tmp_path / "forecast_errors")).toPandas()
    assert (
        len(report),
        report.model_error.mean(),
        report.baseline_error.mean(),
    ) == pytest.approx((8, model_mae, baseline_mae))


@pytest.mark.parametrize(
    "job",
    [
        learning.ctr_prior_fit,
        learning.ctr_mixture_fit,
        learning.next_day_return_model,
        learning.messenger_adoption_model,
        learning.treatment_uplift_model,
        learning.user_behaviour_clusters,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


def test_predictions_are_neutral_without_history(spark, tmp_path):
    data = write_tables(tmp_path, feed_actions=[action(1, "2023-01-13 08:00")])
    assert collect_tuples(learning.next_day_return_model(spark, data)) == [
        (1, False, pytest.approx(0.5))
    ]
    assert {
        row[-1]
        for row in collect_tuples(
            learning.intraday_forecast(spark, data, day=date(2023, 1, 13))
        )
    } == {0}


def test_clustering_raises_when_not_converged(spark):
    users_df = spark.range(200).selectExpr(
        "id AS views", "id % 7 AS likes", "id % 3 AS messages", "1L AS active_days"
    )
    with pytest.raises(RuntimeError, match="not settled"):
        clusters.cluster_users(users_df, max_steps=1)


def test_return_model_respects_training_days(spark, tmp_path):
    historical_actions = [
        action(user, f"2022-11-{day}") for user in range(20) for day in range(15, 25)
    ]
    data = write_tables(
        tmp_path, feed_actions=[*historical_actions, action(99, "2023-01-13")]
    )
    ((_, _, score),) = collect_tuples(
        learning.next_day_return_model(spark, data, training_days=60)
    )
    assert score > 0.8
