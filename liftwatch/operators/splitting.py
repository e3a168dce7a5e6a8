"""Stratified random assignment of users to the arms of a new experiment, to avoid carryover bias."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftwatch.functions import named
from liftwatch.operators.events import VIEWS, events
from liftwatch.operators.ranking import with_ranks
from liftwatch.periods import Period


def summarize_user_history(feed: DataFrame, period: Period) -> DataFrame:
    """Return each user's ``former_group``, ``views`` and ``activity`` (the bit length of the view count).

    ``former_group`` is the user's latest non-null ``exp_group``, or null if there is none. Ties go to the smallest.
    """
    user_arm_stats = (
        events(feed, period)
        .groupBy("user_id", "exp_group")
        .agg(*named(views=VIEWS, until="max(time)"))
    )
    latest_group_sql = "min_by(exp_group, struct(-unix_micros(until), exp_group)) FILTER (WHERE exp_group IS NOT NULL)"
    users = user_arm_stats.groupBy("user_id").agg(
        *named(former_group=latest_group_sql, views="sum(views)")
    )
    return users.selectExpr("*", "IF(views = 0, 0, length(bin(views))) AS activity")


def stratified_split(
    users: DataFrame, strata_cols: Sequence[str], arms: int, seed: int = 0
) -> DataFrame:
    """Assign a random ``new_group`` in ``[0, arms)``. Group sizes differ by at most 1 per stratum and overall.

    Strata are ordered randomly, as are the users within each stratum. Arms are then assigned round-robin, continuing
    across stratum boundaries. Global ranks are computed over balanced range partitions, so a large stratum does not end
    up in a single task.
    """
    if arms < 1:
        raise ValueError("arms must be at least 1")
    stratum_key_sql = f"to_json(struct({', '.join(strata_cols)}))"
    sort_keys = {
        "_stratum_lot": f"xxhash64({seed:d}L, {stratum_key_sql})",
        "_stratum": stratum_key_sql,
        "_lot": f"xxhash64({seed:d}L, 'split', user_id)",
    }
    ranked_users = with_ranks(
        users.select("*", *named(**sort_keys, _line="0", weight="1L")),
        ["_line"],
        [*sort_keys, "user_id"],
    )
    arm_order_sql = ", ".join(
        map(str, random.Random(f"split {seed:d}").sample(range(arms), arms))
    )
    return ranked_users.selectExpr(
        *users.columns, f"array({arm_order_sql})[below % {arms:d}] AS new_group"
    )
