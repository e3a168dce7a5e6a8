"""DuckDB SQL queries that reproduce the results of :mod:`liftwatch.plans.ingestion`."""

from liftwatch.plans.common_sql import (
    AS_OF,
    COUNTS,
    LOG_CTES,
    PAIR_COLUMNS,
    REGISTRY_CTES,
)

_DELIVERY = "(2 + sign(received_at::DATE - DATE '2023-01-07'))::INT"


def _json_integer_sql(field: str, kind: str = "BIGINT") -> str:
    return f"IF(json_type(body, '{field}') IN ('BIGINT', 'UBIGINT'), TRY_CAST(body ->> '{field}' AS {kind}), NULL)"


def _json_string_sql(field: str) -> str:
    return f"IF(json_type(body, '{field}') = 'VARCHAR', body ->> '{field}', NULL)"


LINES = rf"""(
    SELECT *, IF(json_valid(payload), payload, NULL) AS body, {_json_integer_sql("user_id")} AS actor, {_json_string_sql("time")} AS clock,
           IF(regexp_full_match(clock, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND clock >= '0001',
              try_strptime(clock, '%Y-%m-%d %H:%M:%S'), NULL) AS instant,
           CASE WHEN service NOT IN ('feed', 'message') THEN 'bad_service'
                WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN actor IS NULL THEN 'bad_user' WHEN instant IS NULL THEN 'bad_time' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT * FROM action_lines)
)"""

LOAD_FEED = f"""WITH {LOG_CTES}
SELECT CASE WHEN time IS NULL THEN 'no_time' WHEN user_id IS NULL THEN 'no_user' ELSE 'loaded' END AS status, date,
       count(*) AS row_count, count(DISTINCT user_id) AS users, min(time) AS first_time, max(time) AS last_time
FROM feed_rows GROUP BY ALL"""

LOAD_MESSAGES = f"WITH {LOG_CTES} SELECT user_id, receiver_id, time, received_at, date FROM messages"

INGEST_ACTION_LINES = f"""
SELECT line_id, service, status, IF(status = 'ok', actor, NULL) AS user_id, IF(status = 'ok', instant, NULL) AS time,
       IF(status = 'ok' AND service = 'feed', {_json_string_sql("action")}, NULL) AS action,
       IF(status = 'ok' AND service = 'feed', {_json_string_sql("os")}, NULL) AS os,
       IF(status = 'ok' AND service = 'feed', {_json_integer_sql("exp_group", "INT")}, NULL) AS exp_group,
       IF(status = 'ok' AND service = 'message',
          coalesce({_json_integer_sql("receiver_id")}, {_json_integer_sql("reciever_id")}), NULL) AS receiver_id
FROM {LINES}"""

_AUDIT = """count(*) FILTER (received_at >= ts + INTERVAL 20 MINUTE) AS late,
       count(*) FILTER (time > received_at) AS ahead"""

LOG_QUALITY_AUDIT = f"""WITH {LOG_CTES}
SELECT 'feed' AS service, date, count(*) AS row_count, count(*) - count(user_id) AS no_user,
       count(*) - count(*) FILTER (action IN ('view', 'like')) AS bad_action,
       count(*) - count(*) FILTER (os IN ('iOS', 'Android')) AS bad_os,
       count(*) - count(*) FILTER (exp_group BETWEEN 0 AND 4) AS bad_arm, 0::BIGINT AS no_receiver,
       count(*) - count(DISTINCT (user_id, time, action, os, exp_group)) AS repeated, {_AUDIT}
FROM feed_rows GROUP BY date
UNION ALL
SELECT 'message', date, count(*), count(*) - count(user_id), 0, 0, 0, count(*) - count(receiver_id),
       count(*) - count(DISTINCT (user_id, receiver_id, time)), {_AUDIT}
FROM message_rows GROUP BY date"""

DAILY_KPI_UPSERT = f"""WITH {LOG_CTES}
SELECT date, {COUNTS}, count(DISTINCT user_id) AS dau,
       min({_DELIVERY}) AS first_delivery, max({_DELIVERY}) AS last_delivery
FROM feed GROUP BY date"""

FIRST_ENTRY_UPSERT = f"""WITH {LOG_CTES}
SELECT user_id, service, min(date) AS first_entry, max(date) AS last_active, min({_DELIVERY}) AS first_delivery
FROM app WHERE time < {AS_OF} GROUP BY ALL"""

EXPERIMENT_UNITS_UPSERT = (
    f"WITH {LOG_CTES}, {REGISTRY_CTES} SELECT * EXCLUDE ({PAIR_COLUMNS}) FROM units"
)
