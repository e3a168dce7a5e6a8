"""Check significance tests, exact ranks and histograms against worked examples and brute-force references."""

import numpy as np
import pytest

from liftwatch.functions import named
from liftwatch.operators import comparisons, inference, ranking, units
from liftwatch.operators.events import with_ctr
from liftwatch.operators.frames import parameter_grid
from liftwatch.operators.histograms import histogram
from liftwatch.operators.units import PAIR_SCHEMA, join_arm_pairs
from tests import brute_force
from tests.support import AS_IF_LARGE, collect_records, settings, collect_tuples

PAIR = [(1, 2)]


@pytest.fixture
def worked_example(spark):
    """Return two arms of five users each, with overall CTRs of 0.2 and 0.4."""
    counts = [
        (10, 1),
        (20, 4),
        (10, 3),
        (40, 8),
        (20, 4),
        (10, 3),
        (10, 5),
        (20, 8),
        (20, 4),
        (40, 20),
    ]
    rows = [
        (1 + user // 5, user, views, likes)
        for user, (views, likes) in enumerate(counts)
    ]
    return with_ctr(
        parameter_grid(
            spark, "exp_group int, user_id bigint, views bigint, likes bigint", rows
        )
    )


def make_arm_pair(spark, control, treatment):
    rows = [
        (arm, value)
        for arm, values in ((1, control), (2, treatment))
        for value in values
    ]
    return join_arm_pairs(parameter_grid(spark, "exp_group int, x double", rows), PAIR)


def outcome(result_df, *columns):
    (row,) = collect_records(result_df)
    return [row[name] for name in columns]


def test_welch_matches_worked_example(worked_example):
    result_df = inference.welch_ttest(join_arm_pairs(worked_example, PAIR), "ctr")
    assert outcome(result_df, "statistic", "dof", "p_value") == pytest.approx(
        [-2.713602, 6.165605, 0.034003], abs=1e-6
    )


def test_smoothed_ttest_matches_worked_example(worked_example):
    result_df = comparisons.smoothed_ttest(join_arm_pairs(worked_example, PAIR))
    assert outcome(result_df, "statistic", "dof", "p_value") == pytest.approx(
        [-3.705650, 5.642735, 0.011193], abs=1e-6
    )


def test_linearized_likes_match_worked_example(worked_example):
    paired_df = join_arm_pairs(worked_example, PAIR)
    assert [row[-1] for row in collect_tuples(units.linearized_likes(paired_df))] == [
        -1,
        0,
        1,
        0,
        0,
        1,
        3,
        4,
        0,
        12,
    ]
    result_df = comparisons.linearized_comparison(paired_df).filter(
        "metric = 'linearized_likes'"
    )
    assert outcome(result_df, "statistic", "dof", "p_value") == pytest.approx(
        [-1.865010, 4.177690, 0.132565], abs=1e-6
    )


def test_mann_whitney_matches_worked_example(worked_example):
    result_df = inference.mann_whitney(join_arm_pairs(worked_example, PAIR), "ctr")
    assert outcome(result_df, "statistic", "z", "p_value") == pytest.approx(
        [3, 1.952374, 0.050894], abs=1e-6
    )


def test_statistics_are_symmetric_when_arms_are_swapped(worked_example):
    paired_df = join_arm_pairs(worked_example, [(1, 2), (2, 1)])
    for test_fn, expected_sum in (
        (inference.welch_ttest, 0),
        (inference.mann_whitney, 25),
    ):
        original, swapped = collect_records(test_fn(paired_df, "ctr"))
        assert original["statistic"] + swapped["statistic"] == pytest.approx(
            expected_sum
        )
        assert original["p_value"] == pytest.approx(swapped["p_value"])


@pytest.mark.parametrize(
    ("control", "treatment", "welch_p", "rank_p"),
    [
        ([], [], None, None),
        ([1.0, 2.0], [None], None, None),
        ([1.0], [0.0, 2.0], None, 1.0),
        ([0.1] * 37, [0.1] * 41, None, 1.0),
        ([0.1] * 3, [0.7] * 3, None, 0.046854),
        ([1.0, 1.0], [0.0, 2.0, None], 1.0, 1.0),
    ],
)
def test_degenerate_arms(spark, control, treatment, welch_p, rank_p):
    paired_df = make_arm_pair(spark, control, treatment)
    expected_pairs_df = parameter_grid(spark, PAIR_SCHEMA, PAIR)
    assert outcome(
        inference.welch_ttest(paired_df, "x", expected=expected_pairs_df), "p_value"
    ) == [welch_p]
    mann_whitney_df = inference.mann_whitney(paired_df, "x", expected=expected_pairs_df)
    assert outcome(mann_whitney_df, "p_value") == pytest.approx([rank_p], abs=1e-6)


def test_mann_whitney_matches_brute_force_across_range_partitions(spark):
    rng = np.random.default_rng(3)
    control, treatment = (
        np.round(rng.normal(mean, 1, 900), 2) * (rng.random(900) > 1 / 3)
        for mean in (0, 0.2)
    )
    with settings(spark, AS_IF_LARGE):
        result_df = inference.mann_whitney(
            make_arm_pair(spark, control, treatment), "x"
        )
        assert outcome(result_df, "statistic") == [
            brute_force.mann_whitney_u(control, treatment)
        ]


def test_millions_of_ties_do_not_overflow(spark):
    df = spark.range(6_000_000).selectExpr(
        "int(1 + id % 2) AS exp_group", "double(id < 10) AS x"
    )
    assert outcome(
        inference.mann_whitney(join_arm_pairs(df, PAIR), "x"), "statistic", "p_value"
    ) == [4.5e12, 1]


def test_only_mann_whitney_detects_bimodal_treatment_with_equal_mean(spark):
    paired_df = make_arm_pair(
        spark, np.linspace(0.15, 0.25, 400), np.repeat([0.1, 0.5], [300, 100])
    )
    assert outcome(inference.welch_ttest(paired_df, "x"), "p_value") > [0.9]
    assert outcome(inference.mann_whitney(paired_df, "x"), "p_value") < [1e-6]


def test_similar_buckets_are_not_significant(spark):
    rows = [(1 + user % 2, user, 10, user % 7) for user in range(700)]
    paired_df = join_arm_pairs(
        parameter_grid(
            spark, "exp_group int, user_id bigint, views bigint, likes bigint", rows
        ),
        PAIR,
    )
    result_df = inference.with_significance(
        comparisons.bucket_tests(paired_df, buckets=10), 0.05
    )
    actual = collect_tuples(result_df.select("test", "n_control", "significant"))
    assert actual == [("mann_whitney", 10, False), ("welch", 10, False)]


def test_benjamini_hochberg_handles_ties_and_null_p_values(spark):
    p_values_df = parameter_grid(
        spark, "id int, p_value double", enumerate([0.04, None, 0.01, 0.04, 0.03, 0.9])
    )
    adjusted = [
        row[-1] for row in collect_tuples(inference.benjamini_hochberg(p_values_df))
    ]
    assert adjusted == pytest.approx([0.05, None, 0.05, 0.05, 0.05, 0.9])


def test_join_arm_pairs_rejects_identical_arms(worked_example):
    with pytest.raises(ValueError, match="two different arms"):
        join_arm_pairs(worked_example, [(1, 1)])


def test_quantiles_with_null_group_key(spark):
    df = parameter_grid(spark, "g string, x double", [None], [*range(1, 11), None])
    quantile_exprs = {
        f"exact_{index}": ranking.exact_quantile(level)
        for index, level in enumerate([0, 0.3, 0.9, 1])
    }
    with settings(spark, AS_IF_LARGE):
        ranked_df = ranking.with_ranks(ranking.value_counts(df, "x", ["g"]), ["g"])
        quantiles_df = ranked_df.groupBy("g").agg(
            *named(**quantile_exprs, between=ranking.interpolated_quantile(0.9))
        )
        assert collect_tuples(quantiles_df) == [
            (None, 1, 4, 10, 10, pytest.approx(9.1))
        ]


@pytest.mark.parametrize("common_bins", [True, False])
@pytest.mark.parametrize("bins", [None, 12])
def test_histograms_match_numpy(spark, bins, common_bins):
    rng = np.random.default_rng(5)
    arms = {1: np.append(rng.normal(size=700), 9), 2: rng.exponential(size=300) + 2}
    with settings(spark, AS_IF_LARGE):
        rows = collect_tuples(
            histogram(
                make_arm_pair(spark, *arms.values()),
                ["x"],
                ["exp_group"],
                bins,
                common_bins,
            )
        )
    for arm, values in arms.items():
        edges = np.histogram_bin_edges(
            np.concatenate(list(arms.values())) if common_bins else values,
            bins or "auto",
        )
        _, _, bin_indices, lower_edges, upper_edges, counts = zip(
            *(row for row in rows if row[1] == arm)
        )
        assert bin_indices == tuple(range(len(edges) - 1))
        assert [*lower_edges, upper_edges[-1]] == pytest.approx(edges)
        assert list(counts) == list(np.histogram(values, edges)[0])


def test_constant_values_produce_single_bin(spark):
    assert collect_tuples(
        histogram(make_arm_pair(spark, [2.5] * 3, [None]), ["x"], ["exp_group"])
    ) == [("x", 1, 0, 2.5, 2.5, 3)]
