"""Jobs that analyze the messenger's social graph, a source of spillover between experiment arms."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftwatch.operators import graph
from liftwatch.operators.units import ArmPair, filter_arm_events
from liftwatch.periods import Period
from liftwatch.plans.defaults import AS_OF, EXPERIMENT_WEEK, MAIN_PAIR
from liftwatch.sources.tables import Warehouse


def messenger_components(
    spark: SparkSession, data: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find connected components of the mutual messaging graph, for cluster randomization in messenger experiments."""
    edges = graph.build_message_edges(
        Warehouse(spark, data).messages("receiver_id"), Period.until(as_of), mutual=True
    )
    return graph.connected_components(edges)


def treatment_spillover_hops(
    spark: SparkSession,
    data: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    pair: ArmPair = MAIN_PAIR,
) -> DataFrame:
    """Count the message graph hops from each control user to the nearest treated user; null if no path exists."""
    feed, messages = Warehouse(spark, data).logs("exp_group", "receiver_id")
    control_users, treated_users = (
        filter_arm_events(feed, period, [arm]).select("user_id").distinct()
        for arm in pair
    )
    shortest_paths = graph.find_nearest_origins(
        graph.build_message_edges(messages, period), treated_users
    )
    return control_users.join(shortest_paths, "user_id", "left").withColumnRenamed(
        "origin", "nearest_treated"
    )
