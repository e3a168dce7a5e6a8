"""Tests for skewed joins where the other side is too large to broadcast and adaptive query execution does not help."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from liftwatch.operators import frames
from liftwatch.operators.graph import connected_components, find_nearest_origins
from liftwatch.operators.kpis import with_os
from tests.support import AS_IF_LARGE, settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    with settings(
        spark, AS_IF_LARGE | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        yield


@pytest.fixture
def links(spark):
    """Return edges for a hub with 500 neighbours, one node two hops from the hub, and a disconnected pair."""
    rows = [(0, neighbour) for neighbour in range(1, 501)] + [(500, 501), (600, 601)]
    return spark.createDataFrame(rows, "source bigint, target bigint").coalesce(2)


def test_with_os_spreads_hot_key_across_partitions_without_dropping_rows(spark):
    skewed_df = spark.range(0, 12_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id, 1)) AS user_id"
    )
    user_os_df = spark.range(6000).selectExpr(
        "id AS user_id", "IF(id = 0, 'Android', 'iOS') AS os"
    )
    joined_rows = (
        with_os(skewed_df, user_os_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row.os for row in joined_rows) == {
        "Android": 6000,
        "iOS": 2999,
        "unknown": 3001,
    }
    assert max(Counter(row.task for row in joined_rows).values()) < 2000


def test_salted_join_emits_each_match_once_and_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 12_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id, 1)) AS word"
    )
    lookup_df = spark.range(6000).selectExpr(
        "nullif(id, 2) AS word", "explode(array('a', 'b')) AS entry"
    )
    joined_df = frames.salted_join(skewed_df, lookup_df, "word", 12_000)
    assert joined_df.columns == ["word", "entry"]
    joined_rows = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = {
        (word, entry): 1 if word else 6000
        for word in [0, *range(3, 6000, 2)]
        for entry in "ab"
    }
    assert Counter((row.word, row.entry) for row in joined_rows) == expected
    assert (
        max(Counter(row.task for row in joined_rows if row.word == 0).values()) < 4000
    )
    assert frames.salted_join(skewed_df.limit(0), lookup_df, "word", 12_000).isEmpty()


def test_connected_components_with_multiple_merge_rounds(links):
    rows = connected_components(links, chunk_links=20).collect()
    assert Counter((row.component_id, row.component_size) for row in rows) == {
        (0, 502): 502,
        (600, 2): 2,
    }


def test_connected_components_with_high_degree_node(links):
    actual = Counter(
        (row.component_id, row.component_size)
        for row in connected_components(links).collect()
    )
    assert actual == {(0, 502): 502, (600, 2): 2}


def test_shortest_paths_through_high_degree_node(spark, links):
    nearest_origins = find_nearest_origins(
        links, spark.range(1, 2).selectExpr("id AS user_id")
    ).collect()
    assert sorted(nearest_origins) == [
        (user, {1: 0, 0: 1, 501: 3}.get(user, 2), 1) for user in range(502)
    ]
