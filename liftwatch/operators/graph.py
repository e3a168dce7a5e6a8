"""Connected components and shortest paths on the messenger's user graph.

Both algorithms alternate a shuffle with a local step in which each task fully traverses its own chunk of edges. The
shuffles alone guarantee correctness; the local step avoids the many nearly empty iterations that long paths would
otherwise need. No step collects a user's adjacency list, and no join sends all of a bot's edges to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from liftwatch import kernels
from liftwatch.functions import named
from liftwatch.operators.events import events
from liftwatch.operators.frames import join_skewed_groups, join_lookup
from liftwatch.periods import Period
from liftwatch.scratch import Materializer, materialize, scratch_tables, stored

# Number of edges a task processes at a time; about 100 MB of working memory.
EDGES_PER_CHUNK = 1_000_000


def build_message_edges(
    messages: DataFrame, period: Period, mutual: bool = False
) -> DataFrame:
    """Return one edge ``source < target`` per user pair with a message in either direction, or both if ``mutual``."""
    edges = (
        events(messages, period)
        .filter("user_id != receiver_id")
        .groupBy(
            *named(
                source="least(user_id, receiver_id)",
                target="greatest(user_id, receiver_id)",
            )
        )
        .agg(*named(answered="min(user_id) != max(user_id)"))
    )
    return (edges.filter("answered") if mutual else edges).drop("answered")


def connected_components(
    edges: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each user in the graph with ``component_id`` (the component's smallest user id) and ``component_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each user gets a random priority and merges into the
    nearby user with the lowest. Each iteration removes a constant fraction of users on average, regardless of id order.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges, merges = checkpoint(edges), []
        while not merges or not edges.isEmpty():
            leaders = checkpoint(_assign_leaders(edges, len(merges), chunk_links))
            edges = checkpoint(_contract_edges(edges, leaders, checkpoint))
            merges.append(leaders)
        # Resolve roots backwards from the last and smallest merge, so the full set of users is joined only once.
        roots = merges.pop()
        for leaders in reversed(merges):
            leader_roots = roots.selectExpr("user_id AS leader", "leader AS root")
            merged = join_lookup(
                leaders, leader_roots, "leader", roots.count(), checkpoint
            )
            roots = checkpoint(
                merged.selectExpr("user_id", "coalesce(root, leader) AS leader")
            )
        components = checkpoint(
            roots.groupBy("leader").agg(
                *named(component_id="min(user_id)", size="count(*)")
            )
        )
        members = join_skewed_groups(roots, components, "leader")
        return stored(
            members.selectExpr("user_id", "component_id", "size AS component_size"),
            "components",
        )


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each reachable user's nearest ``origin`` and its distance in ``hops``, breaking ties by smallest id.

    This is a multi-source shortest path search: paths improved in one iteration are extended in the next. Users whose
    distance is at most that of the shortest improved path are settled: they are written once, removed from the search,
    and their incoming edges are dropped. Only the frontier is re-aggregated, and edges are not shuffled while it is
    small.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        arcs = edges.selectExpr(
            "stack(2, source, target, target, source) AS (source, target)"
        )
        frontier = checkpoint(
            origins.selectExpr(
                "user_id", "0 AS hops", "user_id AS origin", "true AS new"
            ).distinct()
        )
        settled = []
        while True:
            min_hops, size = frontier.selectExpr(
                "min(hops) FILTER (WHERE new)", "count(*)"
            ).first()
            if min_hops is None:
                return materialize(
                    reduce(DataFrame.union, settled, frontier).drop("new")
                )
            settled.append(frontier.filter(f"hops <= {min_hops}"))
            closed = settled[-1].selectExpr("user_id AS target", "true AS closed")
            arcs = checkpoint(
                join_lookup(arcs, closed, "target", size, checkpoint)
                .filter("closed IS NULL")
                .select("source", "target")
            )
            updated_paths = frontier.filter("new").selectExpr(
                "user_id AS source", "hops", "origin"
            )
            arcs_with_paths = join_lookup(
                arcs, updated_paths, "source", size, checkpoint
            )
            # Coalesce the remaining edges into full chunks, so the last long paths are not fragmented across tasks.
            coalesced = arcs_with_paths.coalesce(arcs.count() // chunk_links + 1)
            frontier = checkpoint(
                _relax_paths(
                    frontier.filter(f"hops > {min_hops}"), coalesced, chunk_links
                )
            )


def _assign_leaders(edges: DataFrame, seed: int, chunk_links: int) -> DataFrame:
    """Assign each user in the graph the ``leader`` they merge into in this iteration."""

    def priority_sql(user_col: str) -> str:
        return f"xxhash64({seed}, {user_col})"

    return (
        edges.selectExpr(
            "*",
            f"{priority_sql('source')} AS source_ticket",
            f"{priority_sql('target')} AS target_ticket",
        )
        .mapInArrow(
            lambda batches: kernels.local_component_roots(batches, chunk_links),
            "user_id bigint, leader bigint",
        )
        .groupBy("user_id")
        .agg(*named(leader=f"min_by(leader, {priority_sql('leader')})"))
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    size = leaders.count()
    edges = join_lookup(
        edges,
        leaders.selectExpr("user_id AS source", "leader AS one"),
        "source",
        size,
        checkpoint,
    )
    edges = join_lookup(
        edges,
        leaders.selectExpr("user_id AS target", "leader AS other"),
        "target",
        size,
        checkpoint,
    )
    return (
        edges.filter("one != other")
        .selectExpr("least(one, other) AS source", "greatest(one, other) AS target")
        .distinct()
    )


def _relax_paths(
    paths: DataFrame, arcs_with_paths: DataFrame, chunk_links: int
) -> DataFrame:
    """Extend the ``new`` paths and return each user's best. Ties keep the existing path, which is not marked new."""
    candidates = arcs_with_paths.mapInArrow(
        lambda batches: kernels.propagate_local_routes(batches, chunk_links),
        "user_id bigint, hops int, origin bigint",
    )
    return (
        paths.selectExpr("user_id", "hops", "origin", "false AS new")
        .union(candidates.selectExpr("*", "true AS new"))
        .groupBy("user_id")
        .agg(*named(best="min(struct(hops, origin, new))"))
        .select("user_id", "best.*")
    )
