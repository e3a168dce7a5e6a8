"""Small random tables, all made up for the tests, in which odd rows are the rule rather than the exception."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta

from liftwatch.operators.series import MONITORED_SERIES
from liftwatch.periods import DAY, MICROSECOND, QUARTER_HOUR, as_utc

BOT_USER_ID = 4242
USERS = [0, -1, -(2**63), 2**63 - 1, 2**53 + 1, *range(1, 60)]

_START = as_utc("2022-12-10")
_MINUTE = timedelta(minutes=1)
_BOUNDARY_OFFSETS = [timedelta(0), MICROSECOND, -MICROSECOND, 5 * _MINUTE]


def make_edge_case_tables(
    seed: int, num_feed_rows: int = 5000
) -> dict[str, list[tuple]]:
    """Generate all six tables. A bot produces a third of the events; timestamps cluster at bin and day boundaries."""
    rng = random.Random(seed)
    return {
        "feed_actions": _with_duplicates(
            rng, [_random_action(rng) for _ in range(num_feed_rows)]
        ),
        "message_actions": _with_duplicates(
            rng, [_random_message(rng) for _ in range(num_feed_rows // 3)]
        ),
        "action_lines": _with_duplicates(
            rng, [_line(rng, line_id) for line_id in range(-3, num_feed_rows // 10)]
        ),
        "experiments": [
            _random_experiment(rng, experiment_id) for experiment_id in range(14)
        ],
        "monitor_rules": [_random_rule(rng, rule_id) for rule_id in range(30)],
        "job_runs": [_random_attempt(rng, attempt_id) for attempt_id in range(120)],
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_time(rng: random.Random) -> datetime:
    day = rng.choice([*range(37), 35, 35, 35, 36, 36, 36, *([34, 35, 36] * 4)])
    day += day in (11, 31)
    bin_index = rng.choice(
        [0, rng.randrange(96), rng.randrange(34, 46), rng.randrange(34, 46)]
    )
    return (
        _START
        + day * DAY
        + bin_index * QUARTER_HOUR
        + rng.choice([*_BOUNDARY_OFFSETS, *[rng.random() * QUARTER_HOUR] * 4])
    )


def _random_event_and_arrival_times(
    rng: random.Random,
) -> tuple[datetime | None, datetime]:
    event_time = _random_time(rng)
    delay = rng.choice([0, 0, 0, 0.01, 0.5, 5, 15, 20, 90, 3000, -1]) * _MINUTE
    invalid_times = [
        None,
        as_utc("1969-12-31 23:59:59.5"),
        as_utc("2001-01-01"),
        event_time + 365 * DAY,
    ]
    return (
        rng.choice(invalid_times) if rng.random() < 0.02 else event_time
    ), event_time + delay


def _random_user(rng: random.Random, timestamp: datetime, offset: int) -> int | None:
    """Sample a user ID, drawing regular users from a window that slides over time to simulate churn."""
    window_start = max(0, (timestamp - _START).days) + offset
    return rng.choices(
        [USERS[(window_start + rng.randrange(25)) % len(USERS)], BOT_USER_ID, None],
        [64, 33, 3],
    )[0]


def _random_action(rng: random.Random) -> tuple:
    event_time, received_at = _random_event_and_arrival_times(rng)
    user_id = _random_user(rng, received_at, 0)
    action_type = rng.choices(
        ["view", "like", "View", "like ", "", None], [60, 25, 2, 2, 2, 4]
    )[0]
    os = rng.choices(
        ["iOS", "Android", "IOS", "i\u041eS", "messenger", "", None],
        [40, 40, 2, 2, 2, 2, 4],
    )[0]
    arm = (
        rng.choice([*range(5), -1, 99, None])
        if user_id == BOT_USER_ID or rng.random() < 0.06
        else (user_id or 0) % 5
    )
    return (
        user_id,
        event_time,
        "like" if user_id == 22 else action_type,
        os,
        arm,
        received_at,
    )


def _random_message(rng: random.Random) -> tuple:
    event_time, received_at = _random_event_and_arrival_times(rng)
    user_id = _random_user(rng, received_at, 6)
    receiver_id = rng.choice(
        [
            None,
            user_id,
            BOT_USER_ID,
            777,
            *[(user_id or 0) ^ 1] * 3,
            _random_user(rng, received_at, 6),
        ]
    )
    return user_id, receiver_id, event_time, received_at


def _line(rng: random.Random, line_id: int) -> tuple:
    def sample_value(valid: list, invalid: list) -> object:
        return rng.choice(
            valid if rng.random() < 0.8 else [None, True, [1], {"user_id": 1}, *invalid]
        )

    invalid_times = [
        "2023-02-29 10:00:00",
        "2023-01-16 24:00:00",
        "2023-1-16 10:00:00",
        "2023-01-16T10:00:00",
        1673863200,
    ]
    fields = {
        "user_id": sample_value(USERS, ["7", 7.0, 2**63]),
        "time": sample_value(
            ["2023-01-16 00:00:00", "2023-03-12 02:30:00", "2024-02-29 23:59:59"],
            invalid_times,
        ),
        "action": sample_value(["view", " like", 'a "quoted" \u68ee', ""], [5]),
        "os": sample_value(["iOS", "Android"], [1.5]),
        "exp_group": sample_value([0, 4, -(2**31)], ["2", 2**31]),
        "receiver_id": sample_value(USERS, ["9"]),
        "reciever_id": sample_value(USERS, [1e3]),
    }
    text = json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.9}
    )
    payload = rng.choice(
        [
            *[text] * 30,
            *[f" {text}\n"] * 3,
            text[:-1],
            text * 2,
            f"[{text}]",
            "",
            "null",
            None,
        ]
    )
    service = rng.choices(["feed", "message", "Feed", ""], [10, 8, 1, 1])[0]
    return (
        line_id,
        service,
        as_utc("2023-01-16")
        + rng.randrange(8) * 2 * QUARTER_HOUR
        + rng.choice(_BOUNDARY_OFFSETS),
        payload,
    )


def _random_experiment(rng: random.Random, experiment_id: int) -> tuple:
    start = _START.date() + rng.randrange(40) * DAY
    end = rng.choice([None, date.max, start, start - DAY, *[start + 6 * DAY] * 4])
    control, treatment = rng.choices([0, 1, 2, 3, 7, None], [5, 5, 5, 5, 1, 1], k=2)
    return experiment_id, start if rng.random() < 0.9 else None, end, control, treatment


def _random_rule(rng: random.Random, rule_id: int) -> tuple:
    series = rng.choice(
        [
            *MONITORED_SERIES,
            *MONITORED_SERIES,
            ("iOS", "views"),
            ("messenger", "ctr"),
            (None, "views"),
        ]
    )
    periods = rng.choice([1, 2, 3, 4, 5, 8, 31, 2**31 - 1, 0, None])
    return (
        rule_id,
        *series,
        periods,
        rng.choice([*[0.0, 1.5, 3.0] * 4, -1.0, math.nan, math.inf, None]),
    )


def _random_attempt(rng: random.Random, attempt_id: int) -> tuple:
    scheduled_at = (
        as_utc("2023-01-09 10:00")
        + rng.randrange(8) * DAY
        + rng.choice([-40, 0, 2, 4]) * QUARTER_HOUR
    )
    scheduled_at += rng.choice([timedelta(0)] * 6 + _BOUNDARY_OFFSETS)
    started_at = scheduled_at + rng.choice([0, 0, 0.01, 5, 20, 1500, -10]) * _MINUTE
    job = rng.choice(["alert", "alert", "feed_report", "feed_report", "Alert"])
    return (
        attempt_id,
        job,
        scheduled_at,
        started_at,
        rng.choice(["success"] * 5 + ["failed", "SUCCESS", None]),
    )
