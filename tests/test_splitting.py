"""Test that stratified experiment splits are balanced and random, and that CTR changes are fully attributed."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest

from liftwatch.operators.splitting import stratified_split
from liftwatch.plans import reports, validation
from liftwatch.plans.validation_sql import USER_HISTORIES
from tests.support import (
    AS_IF_LARGE,
    action,
    assert_rows,
    assert_same_rows,
    collect_records,
    run_sql,
    settings,
    collect_tuples,
    write_tables,
)


def spread(groups, arms=5):
    sizes = [groups.count(arm) for arm in range(arms)]
    assert sum(sizes) == len(groups)
    return max(sizes) - min(sizes)


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data", "empty_data"])
def test_split_is_balanced_per_stratum_and_independent_of_user_id(
    spark, request, tmp_path, tables
):
    data = request.getfixturevalue(tables)
    with settings(spark, AS_IF_LARGE):
        split_df = validation.next_experiment_split(spark, data, output=str(tmp_path))
    assert_same_rows(split_df.drop("new_group"), run_sql(data, USER_HISTORIES))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "experiment_split")).drop("run_id"), split_df
    )
    users = collect_records(split_df.orderBy("user_id"))
    strata = defaultdict(list)
    for user in users:
        strata[user["former_group"], user["activity"]].append(user["new_group"])
    assert (
        max(map(spread, [[user["new_group"] for user in users], *strata.values()])) <= 1
    )
    adjacent_matches = sum(
        left == right for groups in strata.values() for left, right in pairwise(groups)
    )
    expected = sum(
        size * (size - 1) / len(groups)
        for groups in strata.values()
        for size in Counter(groups).values()
    )
    assert abs(adjacent_matches - expected) <= 1.5 * math.sqrt(len(users))


def test_split_depends_on_seed_not_row_order(spark):
    users_df = spark.range(3000).selectExpr(
        "id AS user_id", "nullif(id % 7, 0) AS kind"
    )
    first, second = (
        collect_tuples(stratified_split(users_df, ["kind"], 3, seed)) for seed in (1, 2)
    )
    assert (
        collect_tuples(
            stratified_split(
                users_df.repartition(5).sortWithinPartitions("kind"), ["kind"], 3, 1
            )
        )
        == first
    )
    transitions = Counter(
        (first_row[-1], second_row[-1]) for first_row, second_row in zip(first, second)
    )
    assert len(transitions) == 9 and all(
        280 < count < 390 for count in transitions.values()
    )


def test_user_history_boundary_conditions(spark, tmp_path):
    feed = [
        *(action(1, "2023-01-02", arm=arm) for arm in (3, 2)),
        action(1, "2001-01-01", arm=0),
        action(1, "2023-01-03", arm=None),
        action(1, "2023-01-15 11:00", arm=4),
        action(2, "2023-01-15 10:59:59", "like", arm=None),
        action(3, "2023-01-15 11:00"),
    ]
    split_df = validation.next_experiment_split(
        spark, write_tables(tmp_path, feed_actions=feed)
    )
    assert collect_tuples(split_df.drop("new_group")) == [(1, 2, 4, 3), (2, None, 0, 0)]
    assert [dtype for _, dtype in split_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "int",
        "int",
    ]


def test_ctr_change_attribution_matches_hand_computed_values(spark, tmp_path):
    """User 1 is retained and likes more, 2 churns and 3 is new. January 5 is omitted as the day before has no data."""
    counts = {
        (2, 1): (2, 0),
        (2, 2): (2, 2),
        (3, 1): (4, 1),
        (3, 3): (1, 1),
        (5, 1): (1, 1),
    }
    feed = [
        action(user, f"2023-01-0{day}", action_type)
        for (day, user), (views, likes) in counts.items()
        for action_type in ["view"] * views + ["like"] * likes
    ]
    effects_df = reports.ctr_change_attribution(
        spark, write_tables(tmp_path, feed_actions=feed)
    )
    assert_rows(effects_df, (date(2023, 1, 3), 0.4, 0.5, 0.1, -0.25, 0.1625, -0.1125))
