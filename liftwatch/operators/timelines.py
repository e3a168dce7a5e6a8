"""Sessionization, arm crossover detection and reply matching over ordered user or conversation events.

A single bot can produce a third of a log, so no window here spans all of a user's events. To handle this skew, each
timeline is split into time slots that are processed independently, then combined using one summary row per slot.
Conversations that a row count shows to be small are not split.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from liftwatch.functions import named
from liftwatch.functions.clock import bin_start, add_interval, seconds_between, utc_date
from liftwatch.operators.events import LIKES, VIEWS, app_events, events
from liftwatch.operators.frames import (
    BROADCAST_ROWS,
    find_hot_buckets,
    key_bucket_sql,
    get_shuffle_partition_count,
)
from liftwatch.operators.ranking import exact_quantile, with_ranks
from liftwatch.operators.units import filter_arm_events
from liftwatch.periods import ALL_TIME, DAY, QUARTER_HOUR, Period
from liftwatch.scratch import materialize

# Approximate maximum number of messages each task sorts when matching replies in unsplit conversations.
MESSAGES_PER_TASK = 500_000

_SLOT = bin_start("time", QUARTER_HOUR)
_LOW = "least(user_id, receiver_id)"
_HIGH = "greatest(user_id, receiver_id)"


def sessionize(
    feed: DataFrame,
    messages: DataFrame,
    period: Period = ALL_TIME,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return one row per user session across both services. Inactivity longer than ``gap`` ends a session."""
    # The slot width equals the gap, so a slot cannot span two sessions and its first and last timestamps are enough.
    slot_summaries = (
        app_events(feed, messages, period)
        .groupBy("user_id", *named(slot=bin_start("time", gap)))
        .agg(
            *named(
                first_time="min(time)",
                last_time="max(time)",
                actions="count(*)",
                views=VIEWS,
                likes=LIKES,
                messages="count_if(service = 'message')",
            )
        )
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY slot)"
    sum_exprs = {
        name: f"sum({name})" for name in ("actions", "views", "likes", "messages")
    }
    return (
        slot_summaries.selectExpr(
            "*",
            f"first_time > {add_interval(f'lag(last_time) {user_window}', gap)} AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) {user_window} AS session")
        .groupBy("user_id", "session")
        .agg(
            *named(
                session_start="min(first_time)",
                session_end="max(last_time)",
                **sum_exprs,
            )
        )
        .drop("session")
    )


def find_arm_crossovers(feed: DataFrame, period: Period) -> DataFrame:
    """Return users seen in multiple ``arms``, with their first and last arm, switch count and first switch time.

    Events with the same timestamp are ordered by arm.
    """
    arm_events = filter_arm_events(feed, period).select("user_id", "time", "exp_group")
    crossover_users = materialize(
        arm_events.groupBy("user_id")
        .agg(*named(arms="count(DISTINCT exp_group)"))
        .filter("arms > 1")
    )
    # The semi join is only an optimization. If there are too many users to broadcast, the final join does the filtering.
    if crossover_users.count() <= BROADCAST_ROWS:
        crossover_users = broadcast(crossover_users)
        arm_events = arm_events.join(crossover_users, "user_id", "left_semi")
    slot_window = "OVER (PARTITION BY user_id, slot ORDER BY time, exp_group)"
    slot_summaries = (
        arm_events.distinct()
        .selectExpr("*", f"{_SLOT} AS slot")
        .selectExpr(
            "*",
            f"lag(exp_group) {slot_window} AS previous_arm",
            f"lead(exp_group) {slot_window} AS next_arm",
        )
        .groupBy("user_id", "slot")
        .agg(
            *named(
                opened_at="min(time)",
                opening_arm="max(IF(previous_arm IS NULL, exp_group, NULL))",
                closing_arm="max(IF(next_arm IS NULL, exp_group, NULL))",
                switches="count_if(exp_group != previous_arm)",
                first_switch="min(IF(exp_group != previous_arm, time, NULL))",
            )
        )
    )
    user_summaries = (
        slot_summaries.selectExpr(
            "*",
            "opening_arm != lag(closing_arm) OVER (PARTITION BY user_id ORDER BY slot) AS switched",
        )
        .groupBy("user_id")
        .agg(
            *named(
                first_arm="min_by(opening_arm, slot)",
                last_arm="max_by(closing_arm, slot)",
                switches="sum(switches) + count_if(switched)",
                first_switch="min(IF(switched, opened_at, first_switch))",
            )
        )
    )
    return crossover_users.join(user_summaries, "user_id")


def compute_reply_times(messages: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Return the send ``time``, count of ``messages`` and ``wait`` for a reply in seconds (null if unanswered).

    A reply is the recipient's earliest message to the sender that is strictly later and at most ``within`` later. To
    avoid a self-join, both directions share one timeline, where *up* means from the lower user ID to the higher.
    Duplicate messages may be aggregated into one row or returned as separate rows.
    """
    sent = (
        events(messages)
        .filter("user_id != receiver_id")
        .select("user_id", "receiver_id", "time")
    )
    # Most slots would hold a single message, so only split conversations that may be too large for one task.
    bucket = expr(key_bucket_sql(_LOW, _HIGH))
    bucket_sizes = dict(sent.groupBy(bucket).count().collect())
    hot_buckets = find_hot_buckets(bucket_sizes)
    num_partitions = get_shuffle_partition_count(
        sent.sparkSession, sum(bucket_sizes.values()), MESSAGES_PER_TASK
    )
    replies = _match_replies_by_conversation(
        sent.filter(~bucket.isin(hot_buckets)), num_partitions
    )
    if hot_buckets:
        replies = replies.unionByName(
            _match_replies_by_slot(sent.filter(bucket.isin(hot_buckets)))
        )
    return replies.selectExpr(
        "time",
        "messages",
        f"IF(reply <= {add_interval('time', within)}, {seconds_between('time', 'reply')}, NULL) AS wait",
    )


def aggregate_daily_reply_times(reply_times: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_reply_times` output into daily counts, reply rate, and mean and exact median wait."""
    wait_counts = reply_times.groupBy(*named(date=utc_date("time"), value="wait")).agg(
        *named(messages="sum(messages)", weight="sum(IF(wait IS NULL, 0, messages))")
    )
    agg_exprs = named(
        messages="sum(messages)",
        replied="sum(weight)",
        reply_rate="sum(weight) / sum(messages)",
        mean_wait="try_divide(sum(value * weight), sum(weight))",
        median_wait=exact_quantile(0.5),
    )
    return with_ranks(wait_counts, ["date"]).groupBy("date").agg(*agg_exprs)


def _match_replies_by_conversation(sent: DataFrame, num_partitions: int) -> DataFrame:
    """Find each message's ``reply`` time with a single shuffle that partitions by conversation."""
    strictly_later_frame = "DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    later_window = f"OVER (PARTITION BY low, high ORDER BY unix_micros(time) {strictly_later_frame})"
    reply_expr = f"IF(is_up, min(IF(is_up, NULL, time)) {later_window}, min(IF(is_up, time, NULL)) {later_window})"
    # Repartition first, because the window's implicit shuffle would also include all the derived columns.
    return (
        sent.repartition(num_partitions, expr(_LOW), expr(_HIGH))
        .select("time", *named(low=_LOW, high=_HIGH, is_up="user_id < receiver_id"))
        .selectExpr("time", "1L AS messages", f"{reply_expr} AS reply")
    )


def _match_replies_by_slot(sent: DataFrame) -> DataFrame:
    """Find ``reply`` times in conversations of any size by aggregating duplicates and partitioning by time slot."""
    slot_keys = ["low", "high", "slot"]
    counts_by_time = materialize(
        sent.groupBy(*named(low=_LOW, high=_HIGH, slot=_SLOT), "time")
        .agg(
            *named(
                up="count_if(user_id < receiver_id)",
                down="count_if(user_id > receiver_id)",
            )
        )
        .selectExpr(
            "*",
            "IF(up > 0, time, NULL) AS up_time",
            "IF(down > 0, time, NULL) AS down_time",
        )
    )
    strictly_later_frame = "DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    later_slots_window = (
        f"OVER (PARTITION BY low, high ORDER BY slot {strictly_later_frame})"
    )
    within_slot_window = (
        f"OVER (PARTITION BY low, high, slot ORDER BY time {strictly_later_frame})"
    )
    next_times_after_slot = (
        counts_by_time.groupBy(*slot_keys)
        .agg(*named(up_time="min(up_time)", down_time="min(down_time)"))
        .selectExpr(
            *slot_keys,
            f"min(up_time) {later_slots_window} AS next_up",
            f"min(down_time) {later_slots_window} AS next_down",
        )
    )
    return (
        counts_by_time.join(next_times_after_slot, slot_keys)
        .selectExpr(
            "time",
            "up",
            "down",
            f"coalesce(min(up_time) {within_slot_window}, next_up) AS next_up",
            f"coalesce(min(down_time) {within_slot_window}, next_down) AS next_down",
        )
        .selectExpr(
            "time", "stack(2, up, next_down, down, next_up) AS (messages, reply)"
        )
        .filter("messages > 0")
    )
