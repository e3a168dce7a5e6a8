"""Tests for periods and column-level helper functions."""

import math
from datetime import date, datetime

import pytest
import xxhash

from liftwatch.functions import double
from liftwatch.functions.clock import bin_start, utc_date
from liftwatch.functions.hashing import hash_bucket
from liftwatch.functions.tails import normal_tail, student_tail
from liftwatch.functions.text import fill_template, format_percentage
from liftwatch.operators.frames import parameter_grid
from liftwatch.periods import QUARTER_HOUR, Period, as_utc
from tests import brute_force
from tests.support import collect_tuples


def evaluate(spark, expression):
    return collect_tuples(spark.sql(f"SELECT {expression} AS value"))[0][0]


def test_week_ends_on_day_before_run_date():
    week = Period.days_before("2023-01-15T02:00+03:00")
    assert (week.first_date, week.last_date, len(week.dates())) == (
        date(2023, 1, 7),
        date(2023, 1, 13),
        7,
    )
    assert week.previous().stop == week.start and week.following().start == week.stop


@pytest.mark.parametrize(
    ("as_of", "stop"),
    [("11:00", "11:00"), ("11:14:59.999999", "11:00"), ("00:05", "00:00")],
)
def test_closed_bins_excludes_open_bin(as_of, stop):
    assert Period.closed_bins(f"2023-01-15 {as_of}") == Period(
        as_utc("2023-01-14"), as_utc(f"2023-01-15 {stop}")
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period.days("2023-01-07", "2023-01-01")


@pytest.mark.parametrize(
    ("time", "start"),
    [
        ("2023-01-15 00:00:00", "2023-01-15 00:00"),
        ("2023-01-14 23:59:59.999999", "2023-01-14 23:45"),
        ("1969-12-31 23:59:59.5", "1969-12-31 23:45"),
    ],
)
def test_bins_and_dates_use_utc(spark, time, start):
    literal = f"TIMESTAMP '{time}Z'"
    expected = datetime.fromisoformat(start)
    assert evaluate(spark, bin_start(literal, QUARTER_HOUR)) == expected
    assert evaluate(spark, utc_date(literal)) == expected.date()


@pytest.mark.parametrize(("kind", "size"), [("bigint", 8), ("int", 4)])
@pytest.mark.parametrize("buckets", [1, 7, 50, 2**31 - 1])
def test_hash_bucket_matches_reference_xxhash64(spark, kind, size, buckets):
    limit = 2 ** (8 * size - 1)
    ids = [-limit, *range(-300, 300), limit - 1]
    actual_df = parameter_grid(spark, f"id {kind}", ids).selectExpr(
        "id", f"{hash_bucket('id', buckets)} AS bucket"
    )
    hashes = [
        xxhash.xxh64_intdigest(key.to_bytes(size, "little", signed=True)) for key in ids
    ]
    assert collect_tuples(actual_df) == [
        (key, digest % buckets) for key, digest in zip(ids, hashes)
    ]


@pytest.mark.parametrize(
    ("t", "dof", "tail"),
    [
        (0, 3, 1),
        (1, 1, 0.5),
        (-2, 2, 1 - 2 / math.sqrt(6)),
        (1.3, 47.3, brute_force.student_tail(1.3, 47.3)),
        (1e-6, 5000, brute_force.student_tail(1e-6, 5000)),
        (2.5, 99_999, brute_force.student_tail(2.5, 99_999)),
        (2.5, 100_001, brute_force.student_tail(2.5, 100_001)),
        (1.96, 1e13, math.erfc(1.96 / math.sqrt(2))),
        (1e30, 2.5, 0),
    ],
)
def test_student_tail(spark, t, dof, tail):
    assert evaluate(spark, student_tail(double(t), double(dof))) == pytest.approx(
        tail, abs=2e-10
    )


def test_extreme_tail_probabilities_preserve_precision(spark):
    assert evaluate(spark, normal_tail("20")) == pytest.approx(
        math.erfc(20 / math.sqrt(2)), rel=1e-9, abs=0
    )
    assert evaluate(spark, student_tail("1e9", "1D")) == pytest.approx(
        2 / math.pi * 1e-9, rel=1e-9, abs=0
    )


def test_tail_probabilities_propagate_nulls(spark):
    assert evaluate(spark, normal_tail("double(NULL)")) is None
    assert evaluate(spark, student_tail("double(NULL)", "3D")) is None


def test_fill_template_preserves_special_characters_and_renders_nulls_as_unknown(spark):
    df = parameter_grid(spark, "n int, share double", [(1, 0.12345), (2, None)])
    text = fill_template(
        "{{{n}}} isn't 100%\\ {share}", share=format_percentage("share")
    )
    assert collect_tuples(df.select(text.alias("text"))) == [
        ("{1} isn't 100%\\ 12.35%",),
        ("{2} isn't 100%\\ unknown",),
    ]
