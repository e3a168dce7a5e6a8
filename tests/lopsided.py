"""Run jobs on synthetic skewed logs in a dedicated Spark session and measure shuffle skew across tasks."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from liftwatch import get_session
from liftwatch.cli import JOBS
from tests import samples
from tests.support import AS_IF_LARGE, action, write_tables

ROWS = 300_000

# The AQE thresholds for splitting skewed partitions are scaled down to match the test data.
_SETTINGS = {
    **AS_IF_LARGE,
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def shuffles(
    folder: Path, jobs: Sequence[str], upkeep: Sequence[str]
) -> tuple[Counter, Counter]:
    """Return the shuffle records read by each job: the maximum for a single task and the total across tasks.

    The incremental jobs in ``upkeep`` first run an unmeasured full load, then are measured on 100 additional rows.
    """
    (folder / "events").mkdir()
    spark = get_session(
        "lopsided", {**_SETTINGS, "spark.eventLog.dir": str(folder / "events")}
    )
    data_dir = _write_skewed_logs(spark, folder / "data")
    write_tables(folder / "data", experiments=[(99, date(2023, 1, 1), None, 1, 2)])
    for name in upkeep:
        JOBS[name](spark, data_dir, output=str(folder / name))
    late_rows = [
        action(user_id, "2023-01-05", received="2023-01-20") for user_id in range(100)
    ]
    write_tables(folder / "data", feed_actions=late_rows)
    for name in upkeep:
        spark.sparkContext.setLocalProperty("liftwatch.job", name)
        JOBS[name](spark, data_dir, output=str(folder / name))
    for name in jobs:
        spark.sparkContext.setLocalProperty("liftwatch.job", name)
        JOBS[name](spark, data_dir).write.format("noop").mode("append").save()
    spark.stop()
    job_by_stage = {}
    max_read = Counter()
    total_read = Counter()
    (event_log,) = (folder / "events").glob("local-*")
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerJobStart":
                job_by_stage |= dict.fromkeys(
                    event["Stage IDs"], event["Properties"].get("liftwatch.job")
                )
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                name = job_by_stage[event["Stage ID"]]
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                max_read[name], total_read[name] = (
                    max(max_read[name], records_read),
                    total_read[name] + records_read,
                )
    return max_read, total_read


def _write_skewed_logs(spark: SparkSession, folder: Path) -> str:
    """Write skewed logs: a third of the rows are bot events with distinct timestamps, and a third duplicate one row.

    Half of the bot's messages are exchanged with a single user; the rest are spread across all users.
    """
    two_weeks_us = 14 * 86_400_000_000
    events = (
        spark.range(ROWS, numPartitions=16)
        .selectExpr("id % 3 = 0 AS is_robot", "IF(id % 3 = 1, 1, id) AS n")
        .selectExpr(
            "*",
            f"timestamp_micros(unix_micros(TIMESTAMP '2023-01-01 00:00:00Z') + pmod(xxhash64(n), {two_weeks_us})) AS time",
            "time AS received_at",
            "IF(is_robot, -1, n div 12) AS one",
            "CASE WHEN NOT is_robot THEN n div 12 + 1 WHEN n % 12 < 6 THEN 0 ELSE n div 12 END AS other",
        )
    )
    logs = {
        "feed_actions": events.selectExpr(
            "one AS user_id",
            "time",
            "IF(n % 5 = 0, 'like', 'view') AS action",
            "'iOS' AS os",
            "int(pmod(IF(is_robot, hash(n), one), 4)) AS exp_group",
            "received_at",
        ),
        "message_actions": events.selectExpr(
            "IF(n % 2 = 0, one, other) AS user_id",
            "IF(n % 2 = 0, other, one) AS receiver_id",
            "time",
            "received_at",
        ),
        "action_lines": events.selectExpr(
            "n AS line_id", "'feed' AS service", "received_at", "'{}' AS payload"
        ),
    }
    for name, df in logs.items():
        df.write.parquet(str(folder / name))
    metadata_tables = {
        name: rows
        for name, rows in samples.make_edge_case_tables(seed=1).items()
        if name not in logs
    }
    return write_tables(folder, **metadata_tables)
