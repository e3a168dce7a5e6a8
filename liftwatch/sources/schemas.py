"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

FEED_ACTIONS: Schema = {
    "user_id": "bigint",
    "time": "timestamp",
    "action": "string",
    "os": "string",
    "exp_group": "int",
    "received_at": "timestamp",
}
MESSAGE_ACTIONS: Schema = {
    "user_id": "bigint",
    "receiver_id": "bigint",
    "time": "timestamp",
    "received_at": "timestamp",
}
ACTION_LINES: Schema = {
    "line_id": "bigint",
    "service": "string",
    "received_at": "timestamp",
    "payload": "string",
}
EXPERIMENTS: Schema = {
    "experiment_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    "control_group": "int",
    "treatment_group": "int",
}
MONITOR_RULES: Schema = {
    "rule_id": "bigint",
    "slice": "string",
    "metric": "string",
    "periods": "int",
    "width": "double",
}
JOB_RUNS: Schema = {
    "attempt_id": "bigint",
    "job": "string",
    "scheduled_at": "timestamp",
    "started_at": "timestamp",
    "status": "string",
}

# Legacy column names used by older sources.
COLUMN_ALIASES = {"receiver_id": "reciever_id"}

# Source types that can be losslessly cast to each declared type.
_WIDENS_FROM = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    source: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the declared columns, or raise a single :class:`SchemaError` listing every mismatch.

    ``column_mapping`` maps declared names to source names. Matching is case-insensitive, narrower numeric types are
    widened, and timestamps without a time zone are interpreted as UTC.
    """
    column_mapping = column_mapping or {}
    source_fields = {field.name.lower(): field for field in df.schema}
    errors = [
        f"{name} is not a declared column"
        for name in column_mapping
        if name not in schema
    ]
    select_exprs = []
    for name, target_type in schema.items():
        candidates = (
            [column_mapping[name]]
            if name in column_mapping
            else [name, COLUMN_ALIASES.get(name, name)]
        )
        field = next(
            (
                source_fields[candidate.lower()]
                for candidate in candidates
                if candidate.lower() in source_fields
            ),
            None,
        )
        if field is None:
            errors.append(f"column {candidates[0]} is missing")
            continue
        source_type = field.dataType.simpleString()
        if source_type == target_type or source_type in _WIDENS_FROM.get(
            target_type, ()
        ):
            select_exprs.append(
                f"{_cast_expr(df, field.name, source_type, target_type)} AS `{name}`"
            )
        else:
            errors.append(
                f"column {field.name} is {source_type}, expected {target_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def _cast_expr(df: DataFrame, name: str, source_type: str, target_type: str) -> str:
    """Build SQL to convert a column to ``target_type``.

    A plain cast allows predicate pushdown, but interprets ``timestamp_ntz`` in the session time zone, so it is only
    used for that type in a UTC session.
    """
    column = "`" + name.replace("`", "``") + "`"
    if source_type == "timestamp_ntz" and df.sparkSession.conf.get(
        "spark.sql.session.timeZone"
    ) not in ("UTC", "Etc/UTC"):
        return f"timestamp(concat(string({column}), 'Z'))"
    return f"CAST({column} AS {target_type})"
