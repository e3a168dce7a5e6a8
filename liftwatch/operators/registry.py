"""Analyses of the manually maintained experiment registry, covering all experiments in one scan of the feed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from liftwatch.functions import double, named
from liftwatch.functions.tails import normal_tail
from liftwatch.operators.comparisons import welch_by_metric
from liftwatch.operators.events import LIKES, VIEWS, with_ctr
from liftwatch.operators.frames import join_group_stats, pad_missing_keys
from liftwatch.operators.inference import benjamini_hochberg, with_significance
from liftwatch.operators.units import (
    IS_CONTROL,
    IS_TREATMENT,
    PAIR_COLUMNS,
    PAIR_SCHEMA,
    filter_arm_events,
    linearized_likes,
)
from liftwatch.periods import ALL_TIME, DAY, Period, as_utc
from liftwatch.scratch import materialize

SCORECARD_METRICS = ("views", "likes", "ctr", "linearized_likes")

# Registry columns that determine which rows belong to an experiment.
DEFINITION_COLUMNS = ("experiment_id", "start_date", "end_date", *PAIR_COLUMNS)
DEFINITION_SCHEMA = (
    f"experiment_id bigint, start_date date, end_date date, {PAIR_SCHEMA}"
)
EFFECTIVE_END_DATE = f"coalesce(end_date, DATE '{date.max}')"

_VALIDATION_ERROR_SQL = """CASE WHEN start_date IS NULL THEN 'no_start_date'
                   WHEN control_group IS NULL OR treatment_group IS NULL THEN 'missing_arm'
                   WHEN control_group = treatment_group THEN 'same_arm' END"""

_CHANGE_TYPE_SQL = """CASE WHEN old IS NULL THEN 'added'
                  WHEN new IS NULL THEN 'withdrawn'
                  WHEN old.design != new.design THEN 'redefined'
                  WHEN old.last_date < new.last_date THEN 'extended'
                  WHEN old.last_date > new.last_date THEN 'shortened' END"""

_RESTATEMENT_FIELDS = [
    (metric, side)
    for metric in ("units", "views", "likes")
    for side in ("before", "after")
]
RESTATEMENT_SCHEMA = "experiment_id bigint, change string" + "".join(
    f", {'_'.join(field)} bigint" for field in _RESTATEMENT_FIELDS
)


@dataclass(frozen=True)
class ExperimentRegistry:
    """The ``usable`` experiments, which have a start and two different arms; one without an end is still running.

    ``period`` holds them all, so that the rest of the log need not be read.
    """

    usable: DataFrame
    size: int
    period: Period

    @classmethod
    def of(cls, experiments: DataFrame) -> ExperimentRegistry:
        valid_experiments = experiments.filter(f"{_VALIDATION_ERROR_SQL} IS NULL")
        size, first_date, last_date = valid_experiments.selectExpr(
            "count(*)", "min(start_date)", f"max({EFFECTIVE_END_DATE})"
        ).first()
        if not size:
            return cls(valid_experiments, size, ALL_TIME)
        return cls(
            valid_experiments,
            size,
            Period(
                as_utc(first_date),
                None if last_date == date.max else as_utc(last_date) + DAY,
            ),
        )

    def covers(self, date_col: str) -> str:
        """Return a pushdown-friendly SQL predicate for dates in ``period``, or ``false`` if the registry is empty."""
        if not self.size:
            return "false"
        last_date = (self.period.stop - DAY).date() if self.period.stop else date.max
        return f"{date_col} >= DATE '{self.period.first_date}' AND {date_col} <= DATE '{last_date}'"

    def fingerprint(self) -> int:
        """Return a hash of the valid experiment definitions, ignoring titles and row order."""
        definition_sql = f"to_json(struct({', '.join(DEFINITION_COLUMNS)}))"
        return self.usable.selectExpr(
            f"nvl(bit_xor(xxhash64({definition_sql})), 0)"
        ).first()[0]


def unusable_experiments(experiments: DataFrame) -> DataFrame:
    """Return the entries excluded from an :class:`ExperimentRegistry`, with the validation error in ``problem``."""
    return experiments.selectExpr("*", f"{_VALIDATION_ERROR_SQL} AS problem").filter(
        "problem IS NOT NULL"
    )


def diff_registries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of valid experiments and return the experiments that changed.

    ``change`` is ``added``, ``withdrawn``, ``redefined`` (different start date or arms), ``extended`` or ``shortened``.
    """
    definition_sql = f"struct(struct(start_date, {', '.join(PAIR_COLUMNS)}) AS design, {EFFECTIVE_END_DATE} AS last_date)"
    old_definitions = before.select("experiment_id", *named(old=definition_sql))
    new_definitions = after.select("experiment_id", *named(new=definition_sql))
    changes = old_definitions.join(new_definitions, "experiment_id", "full").select(
        "experiment_id", *named(change=_CHANGE_TYPE_SQL)
    )
    return changes.filter("change IS NOT NULL")


def compute_restatement(
    changes: DataFrame, units_before: DataFrame, units_after: DataFrame
) -> DataFrame:
    """Return unit, view and like totals before and after each change from :func:`diff_registries`."""
    all_units = units_before.selectExpr("*", "'before' AS side").unionByName(
        units_after.selectExpr("*", "'after' AS side")
    )
    affected_units = join_group_stats(
        all_units.selectExpr("*", "1 AS units"), changes, ["experiment_id"]
    )
    sum_exprs = {
        f"{metric}_{side}": f"nvl(sum({metric}) FILTER (WHERE side = '{side}'), 0)"
        for metric, side in _RESTATEMENT_FIELDS
    }
    return (
        pad_missing_keys(affected_units, changes)
        .groupBy("experiment_id", "change")
        .agg(*named(**sum_exprs))
    )


def aggregate_unit_days(feed: DataFrame, period: Period) -> DataFrame:
    """Aggregate ``views``, ``likes`` and ``first_seen`` per unit and date."""
    grouped_events = filter_arm_events(feed, period).groupBy(
        "exp_group", "user_id", "date"
    )
    return grouped_events.agg(*named(views=VIEWS, likes=LIKES, first_seen="min(time)"))


def aggregate_experiment_days(
    feed: DataFrame, registry: ExperimentRegistry
) -> DataFrame:
    """Return each row of :func:`aggregate_unit_days` once per matching experiment.

    Events are aggregated before the join fans them out to overlapping experiments.
    """
    return join_experiments(aggregate_unit_days(feed, registry.period), registry)


def join_experiments(daily_df: DataFrame, registry: ExperimentRegistry) -> DataFrame:
    """Join each row to every experiment whose arms and date range match its ``exp_group`` and ``date``."""
    arms = registry.usable.selectExpr(
        "*", "stack(2, control_group, treatment_group) AS exp_group"
    )
    return join_group_stats(daily_df, arms, ["exp_group"], 2 * registry.size).filter(
        f"date BETWEEN start_date AND {EFFECTIVE_END_DATE}"
    )


def scorecard(
    feed: DataFrame, registry: ExperimentRegistry, level: float = 0.05
) -> DataFrame:
    """Run Welch's t-test on four metrics per experiment, with Benjamini-Hochberg correction for multiple testing."""
    group_cols = ["experiment_id"]
    days_by_unit = aggregate_experiment_days(feed, registry).groupBy(
        *group_cols, *PAIR_COLUMNS, "exp_group", "user_id"
    )
    units = materialize(
        days_by_unit.agg(*named(views="sum(views)", likes="sum(likes)")).drop("user_id")
    )
    linearized_units = linearized_likes(with_ctr(units), group_cols, registry.size)
    test_results = welch_by_metric(
        linearized_units,
        SCORECARD_METRICS,
        group_cols,
        registry.usable.select(*group_cols),
    )
    return with_significance(benjamini_hochberg(test_results), level, "adjusted_p")


def check_sample_ratio(
    feed: DataFrame, registry: ExperimentRegistry, level: float = 0.05
) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM) with a chi-square test against a 50/50 split.

    Also counts the users who appear in both arms.
    """
    membership_aggs = named(
        control=f"bool_or({IS_CONTROL})", treatment=f"bool_or({IS_TREATMENT})"
    )
    users = (
        aggregate_experiment_days(feed, registry)
        .groupBy("experiment_id", "user_id")
        .agg(*membership_aggs)
    )
    arm_size_aggs = named(
        n_control="count_if(control)",
        n_treatment="count_if(treatment)",
        users_in_both="count_if(control AND treatment)",
    )
    return (
        pad_missing_keys(users, registry.usable.select("experiment_id"))
        .groupBy("experiment_id")
        .agg(*arm_size_aggs)
        .selectExpr(
            "*",
            "try_divide(pow(n_control - n_treatment, 2), n_control + n_treatment) AS chi_square",
        )
        .selectExpr("*", f"{normal_tail('sqrt(chi_square)')} AS p_value")
        .selectExpr("*", f"p_value <= {double(level)} AS mismatch")
    )
