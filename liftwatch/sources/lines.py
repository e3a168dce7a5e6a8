"""Parse exported JSON lines into typed feed and message rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, struct, when

from liftwatch.functions import named
from liftwatch.sources.schemas import ACTION_LINES, COLUMN_ALIASES

_FIELDS = (
    "user_id",
    "time",
    "action",
    "os",
    "exp_group",
    "receiver_id",
    COLUMN_ALIASES["receiver_id"],
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# from_json ignores anything after the first value. To detect trailing content, wrap the payload and its hash in an
# array: the hash is the second element only if the payload is a single JSON value.
_IS_SINGLE_JSON_VALUE = """
    get_json_object(concat('[', payload, ',', xxhash64(payload), ']'), '$[1]') <=> string(xxhash64(payload))
"""

_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _parse_variant_fields(*fields: str) -> Column:
    """Parse fields as variants to preserve their JSON types, which a typed schema would coerce ("7" or 7.0 to 7)."""
    schema = ", ".join([*(f"{name} variant" for name in fields), "malformed string"])
    return from_json("payload", schema, _STRICT_JSON)


def _with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` struct with the known payload fields; ``fields.malformed`` is set for invalid JSON.

    Valid JSON can contain values that a variant cannot represent, such as an object with duplicate keys. To preserve
    the other fields, a line that fails to parse is validated without decoding any values, then parsed field by field.
    """
    field_columns = [
        when(
            _parse_variant_fields(name).malformed.isNull(),
            _parse_variant_fields(name)[name],
        ).alias(name)
        for name in _FIELDS
    ]
    fallback_fields = struct(
        *field_columns, _parse_variant_fields().malformed.alias("malformed")
    )
    resolved_fields = when(expr("fields.malformed IS NULL"), col("fields")).otherwise(
        fallback_fields
    )
    return lines_df.withColumn("fields", _parse_variant_fields(*_FIELDS)).withColumn(
        "fields", resolved_fields
    )


def _typed_field_expr(field: str, json_type: str, sql_type: str | None = None) -> str:
    """Build SQL to extract a top-level field, yielding null unless it has ``json_type`` and fits the SQL type."""
    value = f"fields.{field}"
    return f"IF(schema_of_variant({value}) = '{json_type}', try_cast({value} AS {sql_type or json_type}), NULL)"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``status`` and the typed event columns to each line of a batch or streaming DataFrame.

    ``status`` is the first error found among ``bad_service``, ``bad_json``, ``bad_user`` and ``bad_time``, otherwise
    ``ok``. Event columns are populated only for valid lines, and only for the line's own service. An invalid optional
    field becomes null without invalidating the line.
    """
    parsed_df = _with_parsed_fields(lines_df).select(
        "*",
        *named(
            actor=_typed_field_expr("user_id", "BIGINT"),
            clock=_typed_field_expr("time", "STRING"),
            instant=f"IF(clock RLIKE r'{_TIME_PATTERN}', try_cast(concat(clock, 'Z') AS timestamp), NULL)",
            status=f"""CASE WHEN service IS NULL OR service NOT IN ('feed', 'message') THEN 'bad_service'
                            WHEN fields IS NULL OR fields.malformed IS NOT NULL OR NOT {_IS_SINGLE_JSON_VALUE} THEN 'bad_json'
                            WHEN actor IS NULL THEN 'bad_user'
                            WHEN instant IS NULL THEN 'bad_time'
                            ELSE 'ok' END""",
        ),
    )
    is_valid_feed = "status = 'ok' AND service = 'feed'"
    is_valid_message = "status = 'ok' AND service = 'message'"
    receiver_id_expr = f"coalesce({_typed_field_expr('receiver_id', 'BIGINT')}, {_typed_field_expr(COLUMN_ALIASES['receiver_id'], 'BIGINT')})"
    return parsed_df.select(
        *ACTION_LINES,
        "status",
        *named(
            user_id="IF(status = 'ok', actor, NULL)",
            time="IF(status = 'ok', instant, NULL)",
            action=f"IF({is_valid_feed}, {_typed_field_expr('action', 'STRING')}, NULL)",
            os=f"IF({is_valid_feed}, {_typed_field_expr('os', 'STRING')}, NULL)",
            exp_group=f"IF({is_valid_feed}, {_typed_field_expr('exp_group', 'BIGINT', 'INT')}, NULL)",
            receiver_id=f"IF({is_valid_message}, {receiver_id_expr}, NULL)",
        ),
    )
