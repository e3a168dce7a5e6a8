"""Test the audit's duplicate detection: which rows count as duplicates and how many rows each task holds."""

import itertools
import re

import pytest

from liftwatch import Warehouse
from liftwatch.operators import frames, quality
from liftwatch.plans import ingestion, ingestion_sql
from tests.support import (
    AS_IF_LARGE,
    action,
    assert_same_rows,
    message,
    run_sql,
    settings,
    write_tables,
)

NOON = "2023-01-02 12:00"


def audit_plan(spark, data_dir, capsys):
    warehouse = Warehouse(spark, data_dir)
    quality.audit_logs(
        warehouse.table("feed_actions"), warehouse.table("message_actions")
    ).explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "small_bucket", [10_000, 400, 0], ids=["none hot", "some hot", "all hot"]
)
def test_only_identical_events_count_as_duplicates(
    spark, tmp_path, monkeypatch, small_bucket
):
    monkeypatch.setattr(frames, "SMALL_BUCKET", small_bucket)
    # The misspelled values are intentional, synthetic test data.
    attributes = itertools.product(
        ["view", "like", "View", "", None],
        ["iOS", "Android", "iOS ", None],
        [0, 1, 4, 5, None],
    )
    user_times = list(itertools.product([1, 2, None], [NOON, "2023-01-03", None]))
    feed = [
        action(*user_time, *attrs, received=NOON)
        for attrs in attributes
        for user_time in user_times
    ]
    feed += [(*row[:-1], row[-1].replace(hour=13)) for row in feed[::7]] + [
        action(1, NOON)
    ] * 500
    messages = [
        message(user, receiver, time, NOON)
        for user, time in user_times
        for receiver in (1, 1, 2, None, None)
    ]
    data_dir = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    with settings(spark, AS_IF_LARGE):
        assert_same_rows(
            ingestion.log_quality_audit(spark, data_dir),
            run_sql(data_dir, ingestion_sql.LOG_QUALITY_AUDIT),
        )


def test_no_partial_aggregation_before_shuffle(spark, awkward_data, capsys):
    plan = audit_plan(spark, awkward_data, capsys)
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(user_id.*\n\W*(\w+)", plan)
    assert len(shuffle_inputs) == plan.count("FileScan") == 2
    assert "HashAggregate" not in shuffle_inputs


def test_partition_count_scales_with_row_count(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 50)
    feed = [action(user, NOON) for user in range(1000)]
    messages = [message(user, 0, NOON) for user in range(2000)]
    plan = audit_plan(
        spark,
        write_tables(tmp_path, feed_actions=feed, message_actions=messages),
        capsys,
    )
    assert re.findall(r"hashpartitioning\(user_id[^)]*, (\d+)\)", plan) == ["20", "40"]
