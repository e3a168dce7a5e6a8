"""Splitting conversations into time buckets does not change reply times, and only long ones are split."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from liftwatch import Warehouse
from liftwatch.operators import frames, timelines
from liftwatch.periods import DAY, MICROSECOND, QUARTER_HOUR, as_utc
from liftwatch.plans import reports, reports_sql
from tests.support import (
    AS_IF_LARGE,
    assert_same_rows,
    message,
    run_sql,
    settings,
    write_tables,
)

START = as_utc("2023-01-02 23:45")


def make_edge_case_messages():
    """Generate timestamp ties, duplicates, nulls, self-messages, roughly one-day delays and one long conversation."""
    rng = random.Random(1)
    users = [-1, 0, *range(1, 10), None]
    times = [
        START + day * DAY + quarter * QUARTER_HOUR + micro * MICROSECOND
        for day in (0, 1, 3)
        for quarter in (0, 1)
        for micro in (-1, 0, 1)
    ]
    short_conversations = [
        message(*rng.choices(users, k=2), rng.choice([*times, None]), START)
        for _ in range(600)
    ]
    long_conversation = [
        message(*rng.sample([1, 20], 2), START + timedelta(minutes=rng.randrange(3000)))
        for _ in range(500)
    ]
    return short_conversations + short_conversations[::5] + long_conversation


@pytest.mark.parametrize(
    "small_bucket", [10_000, 200, 0], ids=["none cut", "the long one cut", "all cut"]
)
def test_reply_times_are_independent_of_split_threshold(
    spark, tmp_path, monkeypatch, small_bucket
):
    monkeypatch.setattr(frames, "SMALL_BUCKET", small_bucket)
    data = write_tables(tmp_path, message_actions=make_edge_case_messages())
    with settings(spark, AS_IF_LARGE):
        assert_same_rows(
            reports.message_reply_times(spark, data),
            run_sql(data, reports_sql.MESSAGE_REPLY_TIMES),
        )


def test_short_conversations_are_shuffled_once(spark, awkward_data, capsys):
    timelines.compute_reply_times(
        Warehouse(spark, awkward_data).messages("receiver_id")
    ).explain()
    plan = capsys.readouterr().out
    assert re.findall("Exchange|Join|ExistingRDD", plan) == ["Exchange"]


def test_partition_count_scales_with_log_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(timelines, "MESSAGES_PER_TASK", 50)
    data = write_tables(
        tmp_path, message_actions=[message(user, -1, START) for user in range(1000)]
    )
    assert (
        timelines.compute_reply_times(
            Warehouse(spark, data).messages("receiver_id")
        ).rdd.getNumPartitions()
        == 20
    )


@pytest.mark.parametrize(
    "sent",
    [
        [],
        [
            message(1, 1, START),
            message(None, 1, START),
            message(1, None, START),
            message(1, 2, None, START),
        ],
    ],
    ids=["empty", "nothing usable"],
)
def test_log_without_conversations_returns_no_rows(spark, tmp_path, sent):
    assert (
        reports.message_reply_times(
            spark, write_tables(tmp_path, message_actions=sent)
        ).collect()
        == []
    )


def test_long_conversation_does_not_skew_partitions(spark):
    messages_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id % 2 AS user_id",
        "IF(id < 20000, 1 - id % 2, id) AS receiver_id",
        "timestamp_seconds(id * 10) AS time",
    )
    with settings(spark, AS_IF_LARGE):
        reply_times_df = timelines.compute_reply_times(messages_df).withColumn(
            "task", spark_partition_id()
        )
        task_counts = (
            reply_times_df.groupBy("task")
            .agg(F.sum("messages").alias("sent"), count("wait").alias("replied"))
            .collect()
        )
    assert (
        sum(row.sent for row in task_counts),
        sum(row.replied for row in task_counts),
    ) == (40_000, 19_999)
    assert max(row.sent for row in task_counts) < 10_000
