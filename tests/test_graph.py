"""Tests for connected components and shortest paths against a reference breadth-first search."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from liftwatch.operators import graph
from liftwatch.operators.frames import parameter_grid
from liftwatch.plans import network
from liftwatch.plans.common_sql import AS_OF, EXPERIMENT_WEEK, LOG_CTES
from tests.support import AS_IF_LARGE, run_sql, settings, collect_tuples

TINY_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}


def reference_bfs(edges, origins):
    """Map each reachable user to (distance, nearest origin), breaking ties by smallest origin ID."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    visited, frontier, hops = {}, {origin: origin for origin in origins}, 0
    while frontier:
        visited |= {user: (hops, origin) for user, origin in frontier.items()}
        candidates = [
            (origin, node)
            for user, origin in frontier.items()
            for node in neighbours[user]
            if node not in visited
        ]
        frontier, hops = {
            node: origin for origin, node in sorted(candidates, reverse=True)
        }, hops + 1
    return visited


def components(edges):
    rows_by_user = {}
    for user in sorted({user for edge in edges for user in edge}):
        if user not in rows_by_user:
            members = reference_bfs(edges, [user])
            rows_by_user |= {member: (member, user, len(members)) for member in members}
    return sorted(rows_by_user.values())


def make_edge_case_graph(chain_length):
    """Build a graph with a shuffled-ID chain, a hub, sparse random edges and an edge between the min and max IDs."""
    rng = random.Random(chain_length)
    chain = [1000, *rng.sample(range(1001, 1000 + chain_length), chain_length - 1)]
    random_edges = [tuple(rng.sample(range(-150, 150), 2)) for _ in range(200)]
    return [
        *pairwise(chain),
        *((0, spoke) for spoke in range(200, 400)),
        *random_edges,
        (-(2**63), 2**63 - 1),
    ]


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_messenger_components(spark, data):
    sent_pairs = set(
        collect_tuples(
            run_sql(
                data,
                f"WITH {LOG_CTES} SELECT user_id, receiver_id FROM messages WHERE time < {AS_OF}",
            )
        )
    )
    edges = [
        (sender, receiver)
        for sender, receiver in sent_pairs
        if sender != receiver and (receiver, sender) in sent_pairs
    ]
    assert collect_tuples(network.messenger_components(spark, data)) == components(
        edges
    )


def test_spillover_hops(spark, data):
    def query_experiment_week(query):
        return collect_tuples(
            run_sql(
                data,
                f"WITH {LOG_CTES} SELECT DISTINCT {query} AND date {EXPERIMENT_WEEK}",
            )
        )

    control, treated = (
        [
            user
            for (user,) in query_experiment_week(
                f"user_id FROM feed WHERE exp_group = {arm}"
            )
        ]
        for arm in (1, 2)
    )
    nearest_origins = reference_bfs(
        query_experiment_week(
            "user_id, receiver_id FROM messages WHERE receiver_id IS NOT NULL"
        ),
        treated,
    )
    expected = [(user, *nearest_origins.get(user, (None, None))) for user in control]
    assert collect_tuples(network.treatment_spillover_hops(spark, data)) == expected


@pytest.mark.parametrize("chunk_links", [1, graph.EDGES_PER_CHUNK])
def test_components_are_independent_of_chunk_size(spark, chunk_links):
    edges = make_edge_case_graph(400)
    with settings(spark, {**AS_IF_LARGE, **TINY_BATCHES}):
        actual_df = graph.connected_components(
            parameter_grid(spark, "source bigint, target bigint", edges), chunk_links
        )
    assert collect_tuples(actual_df) == components(edges)


@pytest.mark.parametrize(
    ("chain_length", "chunk_links"), [(12, 1), (3000, graph.EDGES_PER_CHUNK)]
)
def test_distances_are_independent_of_chunk_size(spark, chain_length, chunk_links):
    edges = make_edge_case_graph(chain_length)
    origins = [1000, 2**63 - 1, 9999, *range(-150, 150, 20)]
    input_dfs = parameter_grid(
        spark, "source bigint, target bigint", edges
    ), parameter_grid(spark, "user_id bigint", origins * 2)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **TINY_BATCHES}
    ):
        actual_df = graph.find_nearest_origins(*input_dfs, chunk_links)
    assert collect_tuples(actual_df) == sorted(
        (user, *nearest) for user, nearest in reference_bfs(edges, origins).items()
    )
