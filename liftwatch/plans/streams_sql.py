"""DuckDB SQL equivalents of the final results of :mod:`liftwatch.plans.streams`."""

from liftwatch.plans.common_sql import COUNTS, LOG_CTES, REGISTRY_CTES
from liftwatch.plans.ingestion_sql import LINES
from liftwatch.plans.monitoring_sql import (
    FEED_BIN_AGGREGATES,
    MESSAGE_BIN_AGGREGATES,
    SLICED_EVENTS,
    judged,
    series,
)

_CLOSED = f"""{LOG_CTES},
closed AS (
    FROM {SLICED_EVENTS} WHERE time <= received_at AND received_at < ts + INTERVAL 20 MINUTE
    QUALIFY max(time) OVER (PARTITION BY service) >= ts + INTERVAL 20 MINUTE
)"""

STREAM_FEED_INTRADAY = f"WITH {_CLOSED} SELECT os, ts, {FEED_BIN_AGGREGATES} FROM closed WHERE service = 'feed' GROUP BY ALL"

STREAM_MESSAGE_INTRADAY = f"WITH {_CLOSED} SELECT ts, {MESSAGE_BIN_AGGREGATES} FROM closed WHERE service = 'message' GROUP BY ALL"

STREAM_ALERTS = f"WITH {_CLOSED} FROM {judged(series('closed'))}"

STREAM_DAILY_KPIS = f"""WITH {LOG_CTES}
SELECT date, {COUNTS}, count(DISTINCT user_id) AS dau, max(received_at) AS last_received FROM feed GROUP BY date"""

STREAM_LINE_INGEST = f"""
SELECT service, status, date_trunc('hour', make_timestamp(epoch_us(received_at))) AS ts, count(*) AS lines,
       min(instant) FILTER (status = 'ok') AS first_time, max(instant) FILTER (status = 'ok') AS last_time
FROM {LINES} GROUP BY ALL"""

STREAM_EXPERIMENT_MONITOR = f"""WITH {LOG_CTES}, {REGISTRY_CTES}
SELECT experiment_id, IF(exp_group = control_group, 'control', 'treatment') AS role, exp_group, count(*) AS users,
       sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(likes) / nullif(sum(views), 0) AS global_ctr, avg(ctr) AS mean_ctr
FROM units GROUP BY ALL"""

STREAM_SERVICE_ADOPTION = f"""WITH {LOG_CTES}
SELECT *, greatest(first_feed_time, first_message_time) AS adopted_at,
       CASE WHEN first_feed_time = first_message_time THEN 'both'
            WHEN adopted_at = first_feed_time THEN 'message' ELSE 'feed' END AS first_service
FROM (SELECT user_id, min(time) AS first_feed_time FROM feed GROUP BY ALL)
JOIN (SELECT user_id, min(time) AS first_message_time FROM messages GROUP BY ALL) USING (user_id)"""
