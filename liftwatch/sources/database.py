"""Read SQL query results from an external database over JDBC."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftwatch.sources.schemas import Schema, conform_to_schema


@dataclass(frozen=True)
class JdbcConnection:
    """A JDBC ``url`` and extra reader ``options``, such as ``user`` and ``password``. Both are omitted from ``repr``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_environment(cls, prefix: str = "LIFTWATCH_DB_") -> JdbcConnection:
        """Read the URL from ``<prefix>URL`` and the options from the other environment variables with that prefix."""
        options = {
            name[len(prefix) :].lower(): value
            for name, value in os.environ.items()
            if name.startswith(prefix)
        }
        if "url" not in options:
            raise KeyError(f"{prefix}URL is not set")
        return cls(options.pop("url"), options)


@dataclass(frozen=True)
class Split:
    """Partitioning for a parallel read: equal ranges of a numeric or date ``column`` between ``low`` and ``high``.

    The bounds only balance the load. Out-of-range rows and nulls go to the first or last partition.
    """

    column: str
    low: int | date
    high: int | date
    readers: int = 8


def read_query(
    spark: SparkSession,
    query: str,
    connection: JdbcConnection,
    schema: Schema,
    partitioning: Split | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``query`` on the database and return the result, validated against ``schema`` like any other source.

    Each partition runs the query with its own range filter, so the source data must not change during the read.
    """
    options = {
        "fetchsize": "10000",
        **connection.options,
        "url": connection.url,
        "dbtable": f"({query}) answer",
    }
    if partitioning:
        options |= {
            "partitionColumn": partitioning.column,
            "lowerBound": str(partitioning.low),
            "upperBound": str(partitioning.high),
            "numPartitions": str(partitioning.readers),
        }
    # By default, timestamps without a time zone would be interpreted in each executor's local zone instead of UTC.
    result_df = (
        spark.read.format("jdbc")
        .option("preferTimestampNTZ", "true")
        .options(**options)
        .load()
    )
    return conform_to_schema(result_df, schema, "the query's result", columns)
