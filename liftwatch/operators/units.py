"""Per-user metric tables for experiment analysis.

An *arm* is one value of ``exp_group``. A *unit* is a user within an arm, so a user seen in two arms is a unit of
each. A *pair* is a control arm and a treatment arm, and every difference is control minus treatment.

The optional ``groups`` parameter is an upper bound on the number of groups, which avoids an extra pass to count them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from liftwatch.functions import double, named
from liftwatch.functions.hashing import hash_bucket
from liftwatch.operators.events import LIKES, VIEWS, events, with_ctr
from liftwatch.operators.frames import join_group_stats, pad_missing_keys
from liftwatch.operators.ranking import exact_quantile, value_counts, with_ranks
from liftwatch.periods import Period
from liftwatch.scratch import materialize

ArmPair = tuple[int, int]

PAIR_COLUMNS = ("control_group", "treatment_group")
PAIR_SCHEMA = "control_group int, treatment_group int"
IS_CONTROL = "exp_group = control_group"
IS_TREATMENT = "exp_group = treatment_group"
ROLE_CONDITIONS = {"control": IS_CONTROL, "treatment": IS_TREATMENT}
GLOBAL_CTR = "try_divide(sum(likes), sum(views))"


def get_distinct_arms(pairs: Iterable[ArmPair]) -> list[int]:
    return sorted({arm for pair in pairs for arm in pair})


def filter_arm_events(
    feed: DataFrame, period: Period, arms: Iterable[int] | None = None
) -> DataFrame:
    """Filter feed events to the period and the given arms, or to any non-null arm if ``arms`` is ``None``."""
    arm_predicate = (
        "IS NOT NULL"
        if arms is None
        else f"IN ({', '.join(f'{arm:d}' for arm in arms)})"
    )
    return events(feed, period).filter(f"exp_group {arm_predicate}")


def user_ctr(
    feed: DataFrame,
    period: Period,
    arms: Iterable[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``views``, ``likes`` and ``ctr`` per unit, additionally grouped by the columns in ``by``."""
    grouped_events = filter_arm_events(feed, period, arms).groupBy(
        *by, "exp_group", "user_id"
    )
    return with_ctr(grouped_events.agg(*named(views=VIEWS, likes=LIKES)))


def summarize_arms(units: DataFrame) -> DataFrame:
    """Compute each arm's sample size, totals and CTR to check whether the split is balanced."""
    return units.groupBy("exp_group").agg(
        *named(
            users="count(*)",
            users_with_ctr="count(ctr)",
            views="sum(views)",
            likes="sum(likes)",
            global_ctr=GLOBAL_CTR,
            mean_ctr="avg(ctr)",
        )
    )


def global_ctr(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total likes divided by total views per arm. This differs from the mean of per-user CTRs."""
    return units.groupBy(*by, "exp_group").agg(*named(global_ctr=GLOBAL_CTR))


def smoothed_ctr(
    units: DataFrame,
    alpha: float = 5,
    by: Sequence[str] = (),
    groups: int | None = None,
) -> DataFrame:
    """Add ``global_ctr`` and ``smoothed_ctr``, the unit's CTR smoothed with ``alpha`` pseudo-views at its arm's CTR."""
    return join_group_stats(
        units, global_ctr(units, by), [*by, "exp_group"], groups
    ).selectExpr(
        "*",
        f"try_divide(likes + {double(alpha)} * global_ctr, views + {double(alpha)}) AS smoothed_ctr",
    )


def join_arm_pairs(df: DataFrame, pairs: Iterable[ArmPair]) -> DataFrame:
    """Return each row once for every pair that includes its arm, with the pair columns added."""
    pairs = list(dict.fromkeys(map(tuple, pairs)))
    if not pairs or any(control == treatment for control, treatment in pairs):
        raise ValueError("give at least one pair, each of two different arms")
    pair_literals = ", ".join(
        f"{control:d}, {treatment:d}" for control, treatment in pairs
    )
    paired_df = df.selectExpr(
        f"stack({len(pairs)}, {pair_literals}) AS (control_group, treatment_group)", "*"
    )
    return paired_df.filter(f"{IS_CONTROL} OR {IS_TREATMENT}")


def pivot_arms(
    arm_metrics: DataFrame,
    pairs: Iterable[ArmPair],
    metric_columns: Sequence[str],
    by: Sequence[str] = (),
    expected_keys: DataFrame | None = None,
) -> DataFrame:
    """Pivot per-arm rows to one row per pair, with each metric as ``<name>_control`` and ``<name>_treatment``."""
    pivot_exprs = {
        f"{name}_{role}": f"max(IF({condition}, {name}, NULL))"
        for name in metric_columns
        for role, condition in ROLE_CONDITIONS.items()
    }
    return (
        pad_missing_keys(join_arm_pairs(arm_metrics, pairs), expected_keys)
        .groupBy(*PAIR_COLUMNS, *by)
        .agg(*named(**pivot_exprs))
    )


def linearized_likes(
    paired_units: DataFrame, by: Sequence[str] = PAIR_COLUMNS, groups: int | None = None
) -> DataFrame:
    """Add ``linearized_likes``, defined as ``likes - control CTR * views``.

    This converts a ratio metric into a per-user metric suitable for a t-test (Budylin et al., 2018). It is null
    where the control arm has no views.
    """
    control_totals = paired_units.groupBy(*by).agg(
        *named(
            control_likes=f"double(sum(IF({IS_CONTROL}, likes, 0)))",
            control_views=f"double(sum(IF({IS_CONTROL}, views, 0)))",
        )
    )
    # Divide last so that mathematically equal results are also equal in floating point.
    linearized_expr = (
        "try_divide(likes * control_views - control_likes * views, control_views)"
    )
    return join_group_stats(paired_units, control_totals, by, groups).selectExpr(
        *paired_units.columns, f"{linearized_expr} AS linearized_likes"
    )


def winsorize_units(
    paired_units: DataFrame, quantile: float = 0.99, groups: int | None = None
) -> DataFrame:
    """Scale the counts of outlier units down to ``cap``, the given ``quantile`` of views plus likes within the pair.

    This preserves every unit and its CTR while preventing a single bot from dominating the comparison.
    """
    units_with_actions = paired_units.selectExpr("*", "views + likes AS actions")
    caps = (
        with_ranks(
            value_counts(units_with_actions, "actions", PAIR_COLUMNS), PAIR_COLUMNS
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(*named(cap=exact_quantile(quantile)))
    )
    scale_expr = "IF(actions > cap, cap / actions, 1)"
    return join_group_stats(units_with_actions, caps, PAIR_COLUMNS, groups).selectExpr(
        *PAIR_COLUMNS,
        "exp_group",
        "user_id",
        "cap",
        f"views * {scale_expr} AS views",
        f"likes * {scale_expr} AS likes",
    )


def assign_buckets(users: DataFrame, num_buckets: int = 50) -> DataFrame:
    """Add a deterministic ``bucket`` column by hashing ``user_id``."""
    return users.selectExpr("*", f"{hash_bucket('user_id', num_buckets)} AS bucket")


def bucket_metrics(bucketed_units: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Compute ``users``, overall ``bucket_ctr`` and ``ctr9`` (an exact quantile of user CTR) per arm and bucket."""
    bucket_keys = ["exp_group", "bucket"]
    ctr_counts = value_counts(
        bucketed_units,
        "ctr",
        bucket_keys,
        users="count(*)",
        likes="sum(likes)",
        views="sum(views)",
    )
    agg_exprs = named(
        users="sum(users)", bucket_ctr=GLOBAL_CTR, ctr9=exact_quantile(quantile)
    )
    return with_ranks(ctr_counts, bucket_keys).groupBy(*bucket_keys).agg(*agg_exprs)


def aggregate_cells(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each group's units with the same ``views`` and ``likes`` into one *cell* with a ``users`` count.

    Views and likes are small integers, so even a billion users produce only millions of cells.
    """
    return units.groupBy(*by, "views", "likes").agg(*named(users="count(*)"))


def compute_cumulative_units(
    feed: DataFrame, period: Period, arms: Iterable[int]
) -> DataFrame:
    """Compute each unit's cumulative views and likes for every date from its first event to the end of the period."""
    unit_window = "OVER (PARTITION BY exp_group, user_id ORDER BY date)"
    running_totals = user_ctr(feed, period, arms, by=["date"]).selectExpr(
        "exp_group",
        "user_id",
        f"sum(views) {unit_window} AS views",
        f"sum(likes) {unit_window} AS likes",
        "date AS since",
        f"coalesce(date_sub(lead(date) {unit_window}, 1), DATE '{period.last_date}') AS through",
    )
    forward_filled = materialize(running_totals).selectExpr(
        "*", "explode(sequence(0, datediff(through, since))) AS day"
    )
    return forward_filled.selectExpr(
        "date_add(since, day) AS date", "exp_group", "user_id", "views", "likes"
    )
