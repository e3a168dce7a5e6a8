"""DataFrame reshaping and skew-aware join helpers shared by the operators."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, count, expr, struct
from pyspark.sql.types import StructType

from liftwatch.scratch import Materializer, materialize

# Row count threshold for broadcast joins. Assumes rows of a few fixed-width columns.
BROADCAST_ROWS = 1_000_000

# Maximum number of groups :func:`join_skewed_groups` broadcasts, and the size a group must exceed to be broadcast.
HOT_GROUPS = 100_000
SMALL_GROUP = 100

# Number of hash buckets in :func:`key_bucket_sql`, and the row count up to which a bucket is never considered hot.
KEY_BUCKETS = 4096
SMALL_BUCKET = 10_000


def parameter_grid(spark: SparkSession, schema: str, *axes: Iterable) -> DataFrame:
    """Build the Cartesian product of job parameters, e.g. arm pairs by dates. Tuples expand to multiple columns."""
    struct_type = StructType.fromDDL(schema)
    rows = [
        [
            value
            for item in combination
            for value in (item if isinstance(item, tuple | list) else [item])
        ]
        for combination in itertools.product(*axes)
    ]
    table = pa.table(
        {
            name: [row[index] for row in rows]
            for index, name in enumerate(struct_type.names)
        }
    )
    return spark.createDataFrame(table, struct_type)


def pad_missing_keys(rows: DataFrame, expected: DataFrame | None) -> DataFrame:
    """Append a null-filled row per expected key, so aggregations also return keys that have no data."""
    return (
        rows
        if expected is None
        else rows.unionByName(expected, allowMissingColumns=True)
    )


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size``, a bound on the number of narrow rows, allows it, else a sort-merge join."""
    return broadcast(df) if size <= BROADCAST_ROWS else df.hint("merge")


def join_group_stats(
    rows: DataFrame, group_stats: DataFrame, by: Sequence[str], size: int | None = None
) -> DataFrame:
    """Join rows to their group's statistics with a null-safe key, allowing for a few very large groups.

    Small statistics tables are broadcast to avoid shuffling the rows by group. ``size`` is an upper bound on the group
    count; if omitted, the statistics are materialized and counted eagerly. For large tables Spark splits the skewed
    partitions, but only if no downstream step depends on their partitioning, hence the dedicated join key.
    """
    join_key = struct(*by).alias("_group")
    stats = group_stats.select(
        join_key, *(name for name in group_stats.columns if name not in by)
    )
    if size is None:
        stats = materialize(stats)
        size = stats.count()
    return (
        rows.select("*", join_key)
        .join(broadcast_if_small(stats, size), "_group")
        .drop("_group")
    )


def join_skewed_groups(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left-join ``members`` to ``groups``, which has one row per group with its member count in ``size``.

    Groups holding more than ``1 / HOT_GROUPS`` of all members are broadcast to avoid shuffling their members; there are
    at most ``HOT_GROUPS`` of them. The rest use a shuffle join. Both inputs should be stored tables.
    """
    (total,) = groups.selectExpr("nvl(sum(size), 0)").first()
    hot_groups = groups.filter(f"size > {max(total // HOT_GROUPS, SMALL_GROUP)}")
    other_members = members.join(broadcast(hot_groups.select(key)), key, "left_anti")
    return members.join(broadcast(hot_groups), key).unionByName(
        other_members.join(groups, key, "left")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    size: int,
    keep: Materializer = materialize,
) -> DataFrame:
    """Left-join rows with possibly skewed keys to a lookup table of at most ``size`` narrow rows, one per key.

    A small lookup table is broadcast. Otherwise rows are counted per key first, so :func:`join_skewed_groups` can avoid
    shuffling the hot keys. ``keep`` materializes the counts.
    """
    if size <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, "left")
    key_counts = rows.groupBy(key).agg(count("*").alias("size"))
    return join_skewed_groups(rows, keep(lookup.join(key_counts, key)), key).drop(
        "size"
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    size: int,
    keep: Materializer = materialize,
) -> DataFrame:
    """Inner-join rows with possibly skewed keys to a table of at most ``size`` narrow rows, any number per key.

    A small table is broadcast. Otherwise keys holding more than ``1 / HOT_GROUPS`` of the rows are salted into shards
    of about that size, and their table rows are replicated to every shard. ``keep`` materializes the rows and counts.
    """
    if size <= BROADCAST_ROWS:
        return rows.join(broadcast(table), key)
    # Materialize the salt so a retried task assigns each row to the same shard.
    rows = keep(
        rows.selectExpr("*", "xxhash64(monotonically_increasing_id()) AS _salt")
    )
    rows_per_shard = max(rows.count() // HOT_GROUPS, SMALL_GROUP)
    shard_counts = rows.groupBy(key).agg(
        ceil(count("*") / rows_per_shard).alias("_shards")
    )
    hot_keys = broadcast(keep(shard_counts.filter("_shards > 1")))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", expr("pmod(_salt, nvl(_shards, 1))")
    )
    replicated = table.join(hot_keys, key, "left").withColumn(
        "_salt", expr("explode(sequence(0L, nvl(_shards, 1) - 1))")
    )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [key, "_salt"])
        .drop("_salt")
    )


def key_bucket_sql(*key: str) -> str:
    """Return SQL for a key's non-null hash bucket. Bucket counts detect hot keys without aggregating per key."""
    return f"pmod(xxhash64({', '.join(key)}), {KEY_BUCKETS})"


def find_hot_buckets(bucket_sizes: Mapping[int, int]) -> list[int]:
    """Return the :func:`key_bucket_sql` buckets whose row count is far enough above the mean to suggest a hot key."""
    threshold = SMALL_BUCKET + 1.25 * sum(bucket_sizes.values()) / KEY_BUCKETS
    return [bucket for bucket, size in bucket_sizes.items() if size > threshold]


def get_shuffle_partition_count(spark: SparkSession, rows: int, per_task: int) -> int:
    """Return the session's shuffle partition count, raised if partitions would average over ``per_task`` rows."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / per_task)
    )


def unpivot_metrics(
    wide_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns to ``(keys..., metric, value)`` rows, the long format used by charts, tests and bands."""
    stack_args = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
    return wide_df.selectExpr(
        *keys, f"stack({len(metrics)}, {stack_args}) AS (metric, value)"
    )
