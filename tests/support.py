"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from liftwatch.periods import as_utc
from liftwatch.sources.tables import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def action(
    user_id, event_time, action_type="view", os="iOS", arm=1, received=None
) -> tuple:
    """Build a feed_actions row. The arrival time defaults to the event time."""
    return (
        user_id,
        event_time and as_utc(event_time),
        action_type,
        os,
        arm,
        as_utc(received or event_time),
    )


def message(user_id, receiver_id, event_time, received=None) -> tuple:
    return (
        user_id,
        receiver_id,
        event_time and as_utc(event_time),
        as_utc(received or event_time),
    )


def arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def feed_log(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table("feed_actions", rows))


def message_log(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table("message_actions", rows))


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each given table, and create any other missing tables as empty."""
    for name in TABLES:
        table_dir = data_dir / name
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write to a hidden file and then rename it, so a running stream never reads a partial file.
            pq.write_table(
                arrow_table(name, tables.get(name, [])), table_dir / "_arriving"
            )
            (table_dir / "_arriving").rename(
                table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
            )
    return str(data_dir)


def run_sql(data_dir: str, sql: str, also: Sequence[str] = ()) -> pa.Table:
    """Run a DuckDB query over the app's tables in ``data_dir``, plus any extra tables named in ``also``."""
    with duckdb.connect() as conn:
        for name in [*TABLES, *also]:
            file_path = Path(data_dir) / f"{name}.parquet"
            source = (
                file_path
                if file_path.is_file()
                else Path(data_dir) / name / "*.parquet"
            )
            conn.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        return conn.sql(sql).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    fields = zip(table.column_names, dtypes)
    return table.cast(pa.schema(fields)).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with floating-point columns last in the sort key."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    rows = sorted(
        collect_records(table),
        key=lambda row: [
            (row[field.name] is None, row[field.name]) for field in sort_fields
        ],
    )
    return [tuple(row.values()) for row in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a floating-point tolerance of 1e-9."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        collect_tuples(actual), collect_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row} differs from\n{expected_row}"


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    """Assert that rows equal ``expected`` in :func:`collect_tuples` order, with a floating-point tolerance of 1e-9."""
    approx_rows = [
        tuple(pytest.approx(x, 1e-9, 1e-9) if isinstance(x, float) else x for x in row)
        for row in collect_tuples(actual)
    ]
    assert approx_rows == list(
        expected
    ), f"{approx_rows} differs from\n{list(expected)}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Disable partition coalescing and automatic broadcast joins so small inputs execute like large ones.
AS_IF_LARGE = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Stopped(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def stopping(owner: object, step: str, at_call: int) -> Iterator[None]:
    """Patch the function named ``step`` on ``owner`` so call number ``at_call`` raises :class:`Stopped` instead."""
    original = getattr(owner, step)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == at_call:
            raise Stopped(step)
        return original(*args, **kwargs)

    with mock.patch.object(owner, step, inject_failure):
        yield
