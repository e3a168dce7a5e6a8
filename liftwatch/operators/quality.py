"""Row counts and data quality checks for the event logs."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftwatch.functions import named
from liftwatch.functions.clock import bin_start, utc_date
from liftwatch.operators.events import ACTIONS, ARMS, OPERATING_SYSTEMS, USERS
from liftwatch.operators.frames import (
    find_hot_buckets,
    key_bucket_sql,
    get_shuffle_partition_count,
)
from liftwatch.operators.series import bin_deadline_sql
from liftwatch.periods import HOUR
from liftwatch.scratch import materialize

# Approximate maximum number of rows per task during deduplication.
ROWS_PER_TASK = 500_000

_MOMENT = ("user_id", "time")
_FAULTS = ("no_user", "bad_action", "bad_os", "bad_arm", "no_receiver")
_FEED_CHECKS = {
    "no_user": "user_id IS NULL",
    "bad_action": f"action IS NULL OR action NOT IN {ACTIONS}",
    "bad_os": f"os IS NULL OR os NOT IN {OPERATING_SYSTEMS}",
    "bad_arm": f"exp_group IS NULL OR exp_group NOT IN {ARMS}",
}
_MESSAGE_CHECKS = {"no_user": "user_id IS NULL", "no_receiver": "receiver_id IS NULL"}


def audit_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count total rows and failures of each check per service and date. Rows with no event time get a null date.

    ``repeated`` counts duplicates ignoring arrival time, ``late`` counts rows that missed their 15-minute bin's
    deadline, and ``ahead`` counts rows whose event time is after their arrival time. A row can fail multiple checks.
    """
    feed_audit = _audit_log(
        feed, "feed", _FEED_CHECKS, compared=_encode_categories(feed)
    )
    return feed_audit.union(
        _audit_log(messages, "message", _MESSAGE_CHECKS, compared=messages)
    )


def summarize_load(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Summarize loaded and quarantined rows per ``status`` and date."""
    rows = loaded.selectExpr("*", "'loaded' AS status").unionByName(
        quarantined, allowMissingColumns=True
    )
    agg_exprs = named(
        row_count="count(*)", users=USERS, first_time="min(time)", last_time="max(time)"
    )
    return rows.groupBy("status", *named(date=utc_date("time"))).agg(*agg_exprs)


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Count ingested lines per ``service``, ``status`` and arrival hour, with their event time range."""
    by_hour = lines.groupBy(
        "service", "status", *named(ts=bin_start("received_at", HOUR))
    )
    return by_hour.agg(
        *named(lines="count(*)", first_time="min(time)", last_time="max(time)")
    )


def _audit_log(
    log: DataFrame, service: str, checks: Mapping[str, str], compared: DataFrame
) -> DataFrame:
    """Run row-level checks on ``log`` and count duplicates in ``compared``, the same rows in a possibly encoded form."""
    check_exprs = {name: checks.get(name, "false") for name in _FAULTS}
    flags = {
        **check_exprs,
        "late": f"received_at >= {bin_deadline_sql()}",
        "ahead": "time > received_at",
    }
    counts = materialize(
        log.select(
            *named(date=utc_date("time"), bucket=key_bucket_sql(*_MOMENT), **flags)
        )
        .groupingSets([["date"], ["bucket"]], "date", "bucket")
        .agg(
            *named(
                row_count="count(*)", **{name: f"count_if({name})" for name in flags}
            )
        )
    )
    bucket_sizes = dict(
        counts.filter("bucket IS NOT NULL").select("bucket", "row_count").collect()
    )
    distinct_rows = _deduplicate_log(compared.drop("received_at"), bucket_sizes)
    distinct_counts = distinct_rows.groupBy(*named(date=utc_date("time"))).agg(
        *named(originals="count(*)")
    )
    totals = {name: f"sum({name})" for name in ("row_count", *_FAULTS)}
    agg_exprs = named(
        **totals,
        repeated="sum(row_count) - sum(originals)",
        late="sum(late)",
        ahead="sum(ahead)",
    )
    daily_counts = counts.filter("bucket IS NULL").unionByName(
        distinct_counts, allowMissingColumns=True
    )
    return (
        daily_counts.groupBy("date")
        .agg(*agg_exprs)
        .selectExpr(f"'{service}' AS service", "*")
    )


def _encode_categories(feed: DataFrame) -> DataFrame:
    """Encode each known (arm, action, OS) combination as one integer, narrowing rows while preserving row equality."""
    cases = " ".join(
        f"WHEN exp_group = {arm} AND action = '{action}' AND os = '{os_name}' THEN {code}"
        for code, (arm, action, os_name) in enumerate(
            itertools.product(ARMS, ACTIONS, OPERATING_SYSTEMS)
        )
    )
    return (
        feed.selectExpr("*", f"CASE {cases} END AS _kind")
        .selectExpr(
            "*",
            "IF(_kind IS NULL, struct(exp_group, action, os), NULL) AS _unknown_kind",
        )
        .drop("exp_group", "action", "os")
    )


def _deduplicate_log(rows: DataFrame, bucket_sizes: Mapping[int, int]) -> DataFrame:
    """Return a log's distinct rows, given the row count of each ``(user_id, time)`` hash bucket.

    Duplicates are rare, so map-side deduplication would make each task hold its whole input for little gain. It is
    only used for hot buckets. Other rows are repartitioned first, with the partition count scaled to the row count.
    """
    num_partitions = get_shuffle_partition_count(
        rows.sparkSession, sum(bucket_sizes.values()), ROWS_PER_TASK
    )
    is_hot = expr(key_bucket_sql(*_MOMENT)).isin(find_hot_buckets(bucket_sizes))
    return (
        rows.filter(~is_hot)
        .repartition(num_partitions, *_MOMENT)
        .distinct()
        .union(rows.filter(is_hot).distinct())
    )
