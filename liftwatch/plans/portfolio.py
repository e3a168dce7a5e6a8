"""Jobs that analyze all registered experiments together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftwatch.operators import registry
from liftwatch.operators.registry import ExperimentRegistry
from liftwatch.session import run_concurrently
from liftwatch.sinks.runs import LATEST, RunOutput
from liftwatch.sources.tables import Warehouse


def experiment_scorecard(
    spark: SparkSession,
    data: str,
    *,
    level: float = 0.05,
    output: str | None = None,
    run_id: str = LATEST,
) -> DataFrame:
    """Test views, likes, CTR and linearized likes per experiment, controlling the false discovery rate at ``level``.

    Writes and returns the scorecard. Also writes out registry entries that cannot be analyzed.
    """
    warehouse = Warehouse(spark, data)
    run_output = RunOutput(spark, output, run_id)
    feed = warehouse.feed("action", "exp_group")
    experiments = warehouse.table("experiments")
    return run_concurrently(
        spark,
        lambda: run_output.save(
            "scorecard",
            registry.scorecard(feed, ExperimentRegistry.of(experiments), level),
        ),
        lambda: run_output.save(
            "unusable_experiments", registry.unusable_experiments(experiments)
        ),
    )[0]


def sample_ratio_check(
    spark: SparkSession, data: str, *, level: float = 0.05
) -> DataFrame:
    """Flag experiments with a sample ratio mismatch (SRM) and count the users present in both arms."""
    warehouse = Warehouse(spark, data)
    return registry.check_sample_ratio(
        warehouse.feed("action", "exp_group"),
        ExperimentRegistry.of(warehouse.table("experiments")),
        level,
    )
