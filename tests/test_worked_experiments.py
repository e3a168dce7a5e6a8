"""Test experiment jobs against hand-computed results, using small logs with rows on both sides of each boundary."""

from datetime import date, datetime
from math import erfc, sqrt

import pytest
from xxhash import xxh64_intdigest

from liftwatch.operators.units import PAIR_COLUMNS
from liftwatch.plans import experiments, portfolio, validation
from tests.support import action, assert_rows, message, write_tables

LAST_MOMENT = "23:59:59.999999"
MEANS = ("n_control", "n_treatment", "mean_control", "mean_treatment")


def make_unit_actions(user, arm, views, likes, time="2023-01-02", os="iOS"):
    return [
        action(user, time, action_type, os, arm)
        for action_type in ["view"] * views + ["like"] * likes
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on lists of feed rows and filters pairwise results to the arm pair (1, 2)."""

    def run_job(job, *feed, **tables):
        df = job(spark, write_tables(tmp_path, feed_actions=sum(feed, []), **tables))
        return (
            df.filter("control_group = 1").drop(*PAIR_COLUMNS)
            if "control_group" in df.columns
            else df
        )

    return run_job


def test_welch_ttest_evaluates_each_day_independently(run):
    single_day = [
        make_unit_actions(1, 1, 2, 0),
        make_unit_actions(2, 1, 1, 1),
        make_unit_actions(3, 2, 1, 1),
        make_unit_actions(4, 2, 1, 2),
        make_unit_actions(5, 2, 0, 9),
    ]
    boundary_times = [
        f"2022-12-24 {LAST_MOMENT}",
        "2022-12-25",
        f"2023-01-14 {LAST_MOMENT}",
        "2023-01-15",
    ]
    result_df = run(
        experiments.welch_ttest_by_day,
        *single_day,
        *(make_unit_actions(1, 1, 4, 1, time) for time in boundary_times),
    )
    # Two values per arm with variance 1/2 give t = -sqrt(2) with 2 degrees of freedom, so p = 1 - 1/sqrt(2).
    control_only = (1, 0, 0.25, None, None, None, None)
    both_arms = (date(2023, 1, 2), 2, 2, 0.5, 1.5, -sqrt(2), 2, 1 - 1 / sqrt(2))
    assert_rows(
        result_df,
        (date(2022, 12, 25), *control_only),
        both_arms,
        (date(2023, 1, 14), *control_only),
    )


def test_exposure_counts_calendar_days_from_first_user_event_in_arm(run):
    control = [
        make_unit_actions(1, 1, 0, 1, "2023-01-02"),
        make_unit_actions(1, 1, 2, 1, "2023-01-04"),
        make_unit_actions(1, 1, 9, 9, "2022-12-31"),
    ]
    result_df = run(
        experiments.welch_ttest_by_exposure,
        *control,
        make_unit_actions(1, 2, 4, 1, "2023-01-05"),
    )
    assert_rows(
        result_df.select("exposure_day", *MEANS),
        (0, 0, 1, None, 0.25),
        (2, 1, 0, 0.5, None),
    )


def test_mann_whitney_ranks_within_each_os(run):
    ios = [
        make_unit_actions(1, 1, 1, 3),
        make_unit_actions(2, 1, 1, 1),
        make_unit_actions(3, 2, 2, 2),
        make_unit_actions(4, 2, 1, 0),
        make_unit_actions(5, 2, 1, 0, os="ios"),
    ]
    android = [
        make_unit_actions(1, 1, 2, 1, os="Android"),
        make_unit_actions(3, 2, 4, 2, os="Android"),
    ]
    # Control {3, 1} exceeds treatment {1, 0} in three pairs and ties in one. Tie-corrected Var(U) = 4/12 * (5 - 6/12).
    z = (3.5 - 2 - 0.5) / sqrt(1.5)
    result_df = run(experiments.mann_whitney_by_os, *ios, *android)
    assert_rows(
        result_df,
        ("Android", 1, 1, 0.5, None, 1),
        ("iOS", 2, 2, 3.5, z, erfc(z / sqrt(2))),
    )


def test_bucket_quantile_selects_tenth_of_ten_or_eleven_values(run):
    users = [
        user
        for user in range(2000)
        if xxh64_intdigest(user.to_bytes(8, "little")) % 50 == 7
    ]
    feed = [
        make_unit_actions(user, arm, 1, likes)
        for arm, size in ((1, 10), (2, 11))
        for likes, user in enumerate(users[:size])
    ]
    assert_rows(
        run(experiments.bucket_quantile_test, *feed).select(*MEANS), (1, 1, 9, 9)
    )


def test_deciles_are_not_interpolated(run):
    effects_df = run(
        experiments.ctr_quantile_effects,
        *(make_unit_actions(likes, 1, 1, likes) for likes in range(5)),
        make_unit_actions(9, 2, 2, 1),
    )
    assert_rows(
        effects_df,
        *(
            (decile, q, 0.5, q - 0.5)
            for decile, q in enumerate([0, 1, 1, 2, 2, 3, 3, 4, 4], 1)
        ),
    )


def test_cumulative_test_includes_inactive_users_and_requires_control_views(run):
    control = [
        make_unit_actions(2, 1, 2, 1, f"2023-01-02 {LAST_MOMENT}"),
        make_unit_actions(3, 1, 2, 0, "2023-01-04"),
    ]
    feed = [make_unit_actions(1, 2, 4, 3, "2023-01-01"), *control]
    result_df = run(experiments.cumulative_experiment_test, *feed).selectExpr(
        "day(date) AS day", *MEANS
    )
    early_rows = ((day, 1, 1, 0, 3 - 4 / 2) for day in (2, 3))
    later_rows = ((day, 2, 1, 0, 3 - 4 / 4) for day in range(4, 8))
    assert_rows(result_df, (1, 0, 0, None, None), *early_rows, *later_rows)


def test_preperiod_adjustment_uses_prior_week_in_same_arm(run):
    preperiod = [
        make_unit_actions(2, 2, 2, 0, "2022-12-25"),
        make_unit_actions(1, 2, 7, 0, "2022-12-31"),
        make_unit_actions(1, 1, 5, 0, "2022-12-24"),
    ]
    result_df = run(
        experiments.preperiod_adjusted_test,
        *preperiod,
        make_unit_actions(1, 1, 1, 1),
        make_unit_actions(2, 2, 7, 4),
    )
    # Views go from (0, 2) to (1, 7), so theta = 3 explains the entire difference. The pre-period has no likes.
    assert_rows(
        result_df.select("metric", "theta", *MEANS),
        ("likes", 0, 1, 1, 1, 4),
        ("views", 3, 1, 1, 4, 4),
    )


def test_guardrails_count_only_sent_messages_and_next_week_retention(run):
    feed = [
        make_unit_actions(1, 1, 1, 0),
        make_unit_actions(2, 1, 0, 1),
        make_unit_actions(3, 2, 1, 0),
        make_unit_actions(3, 2, 1, 0, "2023-01-15"),
    ]
    messages = [
        message(1, 3, time)
        for time in ("2022-12-31", "2023-01-01", "2023-01-01", "2023-01-08")
    ]
    result_df = run(experiments.guardrail_tests, *feed, message_actions=messages)
    assert_rows(
        result_df.select("metric", *MEANS),
        ("messages_sent", 2, 1, 1, 0),
        ("returned", 2, 1, 0.5, 0),
    )


def test_segment_boundaries_are_twenty_views_and_experiment_start(run):
    in_experiment = [
        make_unit_actions(1, 1, 1, 0),
        make_unit_actions(1, 1, 0, 1, os="Android"),
        make_unit_actions(2, 2, 2, 1),
    ]
    preperiod = [
        make_unit_actions(1, 4, 20, 0, "2022-12-25"),
        make_unit_actions(2, 2, 19, 5, "2022-12-31"),
        make_unit_actions(2, 2, 1, 0, "2022-12-24"),
    ]
    messages = [message(1, 2, f"2022-12-31 {LAST_MOMENT}"), message(2, 1, "2023-01-01")]
    result_df = run(
        experiments.segment_effects,
        *in_experiment,
        *preperiod,
        message_actions=messages,
    )
    control_only = (1, 0, 1, None)
    treatment_only = (0, 1, None, 0.5)
    assert_rows(
        result_df.select("dimension", "segment", *MEANS),
        *[
            ("messenger", "no", *treatment_only),
            ("messenger", "yes", *control_only),
            ("os", "iOS", *treatment_only),
            ("os", "tie", *control_only),
        ],
        *[
            ("prior_views", "heavy", *control_only),
            ("prior_views", "light", *treatment_only),
        ],
    )


PRE_EXPERIMENT_UNITS = [
    make_unit_actions(1, 1, 4, 1, "2022-12-25"),
    make_unit_actions(2, 1, 0, 1, f"2022-12-31 {LAST_MOMENT}"),
    make_unit_actions(1, 99, 0, 2, "2022-12-26"),
]
EXCLUDED_UNITS = [
    make_unit_actions(3, 1, 5, 5, "2023-01-01"),
    make_unit_actions(4, None, 5, 5, "2022-12-26"),
]


def test_arm_balance_counts_likes_without_views_only_in_totals(run):
    arms_df = run(validation.arm_balance, *PRE_EXPERIMENT_UNITS, *EXCLUDED_UNITS)
    assert_rows(
        arms_df, (1, 2, 1, 2 / 3, 4, 2, 0.5, 0.25), (99, 1, 0, 1 / 3, 0, 2, None, None)
    )


def test_minimum_detectable_effect_requires_two_users_and_one_view(run):
    # At a CTR of 1/2 the residuals are -1 and 1, so the standard error is sqrt(2 * 2) / 4.
    mde = 2.801585 * sqrt(2) * 0.5
    arms_df = run(
        validation.experiment_detectable_effect, *PRE_EXPERIMENT_UNITS, *EXCLUDED_UNITS
    )
    assert_rows(arms_df, (1, 2, 0.5, 0.5, mde, 2 * (mde / 0.005) ** 2))


def test_crossover_breaks_timestamp_ties_by_arm(run):
    visits = [
        (3, "2023-01-01"),
        (3, "2023-01-02"),
        (1, "2023-01-02"),
        (None, "2023-01-03"),
        (0, "2023-01-08"),
    ]
    users_df = run(
        validation.arm_crossover_users,
        *(make_unit_actions(1, arm, 2, 0, time) for arm, time in visits),
        make_unit_actions(2, 1, 1, 0),
    )
    assert_rows(users_df, (1, 2, 3, 3, 2, datetime(2023, 1, 2)))


def test_sample_ratio_mismatch_threshold_is_four_users_versus_zero(run):
    feed = [
        *(
            make_unit_actions(user, 1, 1, 0, f"2023-01-0{user} {LAST_MOMENT}")
            for user in (1, 2, 3, 4)
        ),
        make_unit_actions(1, 3, 0, 1),
    ]
    start, end = date(2023, 1, 1), date(2023, 1, 3)
    registry = [
        (1, start, end, 1, 2),
        (2, start, None, 1, 2),
        (3, start, end, 3, 1),
        (4, end, start, 1, 2),
    ]
    assert_rows(
        run(
            portfolio.sample_ratio_check,
            *feed,
            experiments=[*registry, (5, start, None, 1, 1)],
        ),
        (1, 3, 0, 0, 3, erfc(sqrt(3 / 2)), False),
        (2, 4, 0, 0, 4, erfc(sqrt(4 / 2)), True),
        (3, 1, 3, 1, 1, erfc(sqrt(1 / 2)), False),
        (4, 0, 0, 0, None, None, None),
    )
