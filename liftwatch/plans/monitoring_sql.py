"""DuckDB SQL equivalents of the jobs in :mod:`liftwatch.plans.monitoring`."""

from liftwatch.plans.common_sql import AS_OF, CTR, LIKES, LOG_CTES, VIEWS

SLICED_EVENTS = """(
    SELECT *, IF(service = 'feed', lower(os), 'messenger') AS slice
    FROM app WHERE service = 'message' OR os IN ('iOS', 'Android')
)"""
FEED_BIN_AGGREGATES = f"count(DISTINCT user_id) AS active_users, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr"
MESSAGE_BIN_AGGREGATES = "count(DISTINCT user_id) AS active_users, count(*) AS msg_sent"

_IS_RECENT = f"ts >= TIMESTAMP '2023-01-14' AND ts < {AS_OF}"
_MONITORED_SERIES = """(
    SELECT slice, unnest(['active_users', 'likes', 'views', 'ctr']) AS metric
    FROM (VALUES ('ios'), ('android')) systems(slice)
    UNION ALL VALUES ('messenger', 'active_users'), ('messenger', 'msg_sent')
)"""
_ALERT_REASON = """CASE WHEN value IS NULL THEN 'no_value' WHEN low IS NULL THEN 'no_band'
                WHEN value < low - 1e-9 THEN 'below' WHEN value > high + 1e-9 THEN 'above' ELSE 'ok' END AS reason"""


def series(rows: str, by: str = "slice") -> str:
    """Build a subquery that aggregates ``rows`` into the monitored series. Requires a ``slice`` column."""
    return f"""(
    SELECT {by}, metric, ts, value
    FROM (
        SELECT {by}, ts, unnest(['active_users', 'likes', 'views', 'ctr', 'msg_sent']) AS metric,
               unnest([active_users, likes, views, ctr, msg_sent]) AS value
        FROM (SELECT {by}, ts, {FEED_BIN_AGGREGATES}, count(*) AS msg_sent FROM {rows} GROUP BY ALL)
    ) JOIN {_MONITORED_SERIES} USING (slice, metric)
)"""


def judged(rows: str, by: str = "slice", ahead: int = 0) -> str:
    """Build a subquery that adds the band and reason using the default alert rule: five preceding values, 3 * IQR."""
    window_spec = f"PARTITION BY {by}, metric ORDER BY ts"
    return f"""(
    SELECT * EXCLUDE (five, a, b),
           avg(a - 3 * (b - a)) OVER nearby AS low, avg(b + 3 * (b - a)) OVER nearby AS high, {_ALERT_REASON}
    FROM (
        SELECT *, list_sort(list(value) OVER ({window_spec} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS five,
               IF(list_count(five) = 5, five[2], NULL) AS a, five[4] AS b
        FROM {rows}
    )
    WINDOW nearby AS ({window_spec} ROWS BETWEEN 2 PRECEDING AND {ahead} FOLLOWING)
)"""


def _format_decimal_sql(expr: str) -> str:
    return f"coalesce({expr}::VARCHAR::DECIMAL(18, 2)::VARCHAR, 'unknown')"


_BASE_CTES = f"""WITH {LOG_CTES},
series AS {series(SLICED_EVENTS)},
recent AS (FROM series WHERE {_IS_RECENT}),
newest AS (FROM {judged("recent")} QUALIFY ts = max(ts) OVER (PARTITION BY slice, metric))"""

FEED_INTRADAY = f"{_BASE_CTES} SELECT os, ts, {FEED_BIN_AGGREGATES} FROM feed WHERE os IN ('iOS', 'Android') AND {_IS_RECENT} GROUP BY ALL"

MESSAGE_INTRADAY = f"{_BASE_CTES} SELECT ts, {MESSAGE_BIN_AGGREGATES} FROM messages WHERE {_IS_RECENT} GROUP BY ALL"

SCAN_ANOMALIES = f"{_BASE_CTES} SELECT *, reason != 'ok' AS is_alert FROM newest"

ANOMALY_ALERT_RUN = f"""{_BASE_CTES}
SELECT *, reason != 'ok' AS is_alert,
       IF(is_alert,
          printf('Alert for %s in %s (%s): the value is %s, the usual range %s to %s', metric, slice, reason,
                 {_format_decimal_sql("value")}, {_format_decimal_sql("low")}, {_format_decimal_sql("high")}),
          NULL) AS message
FROM newest"""

ALERT_CONTEXT = f"""{_BASE_CTES}
SELECT slice, metric, ts, value, low, high
FROM {judged("recent", ahead=2)} SEMI JOIN (FROM newest WHERE reason != 'ok') USING (slice, metric)
WHERE ts >= TIMESTAMP '2023-01-15'"""

IQR_BANDS = f"""{_BASE_CTES},
raw AS (
    SELECT *, IF(count(value) OVER earlier = 4, quantile_cont(value, 0.25) OVER earlier, NULL) AS q25,
           IF(count(value) OVER earlier = 4, quantile_cont(value, 0.75) OVER earlier, NULL) AS q75,
           q25 - 1.5 * (q75 - q25) AS raw_low, q75 + 1.5 * (q75 - q25) AS raw_high
    FROM series WINDOW earlier AS (PARTITION BY slice, metric ORDER BY ts ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT *, avg(raw_low) OVER nearby AS low, avg(raw_high) OVER nearby AS high
FROM raw WINDOW nearby AS (PARTITION BY slice, metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)"""

OUTAGE_SCAN = f"""{_BASE_CTES},
bins AS (FROM {_MONITORED_SERIES}, range(TIMESTAMP '2023-01-14', {AS_OF}, INTERVAL 15 MINUTE) bins(ts)),
filled AS (
    SELECT bins.*, recent.ts IS NULL AS is_empty, IF(is_empty AND bins.metric != 'ctr', 0, value) AS value
    FROM bins LEFT JOIN recent USING (slice, metric, ts)
)
FROM {judged("filled")}"""

SEASONAL_ANOMALIES = f"""{_BASE_CTES},
quartiles AS (
    SELECT recent.*, count(old.value) AS history,
           IF(history >= 5, quantile_cont(old.value, 0.25), NULL) AS a, quantile_cont(old.value, 0.75) AS b
    FROM recent LEFT JOIN series old
      ON (old.slice, old.metric, old.ts::TIME) = (recent.slice, recent.metric, recent.ts::TIME)
     AND recent.ts::DATE - old.ts::DATE BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT * EXCLUDE (a, b), a - 3 * (b - a) AS low, b + 3 * (b - a) AS high, {_ALERT_REASON}
FROM quartiles"""

ALERT_EPISODES = f"""{_BASE_CTES},
breaches AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY slice ORDER BY ts) + INTERVAL 60 MINUTE AS starts
    FROM {judged("series")} WHERE reason IN ('below', 'above')
)
SELECT slice, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS breaches, count(DISTINCT metric) AS metrics
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY slice ORDER BY ts) AS episode FROM breaches)
GROUP BY slice, episode"""

ALERT_RULE_BACKTEST = f"""{_BASE_CTES},
rules AS (
    FROM monitor_rules JOIN {_MONITORED_SERIES} USING (slice, metric) WHERE periods >= 1 AND isfinite(width) AND width >= 0
),
raw AS (
    SELECT *, IF(count(value) OVER earlier = periods, quantile_cont(value, 0.25) OVER earlier, NULL) AS a,
           quantile_cont(value, 0.75) OVER earlier AS b
    FROM rules JOIN series USING (slice, metric)
    WINDOW earlier AS (PARTITION BY rule_id ORDER BY ts ROWS BETWEEN periods PRECEDING AND 1 PRECEDING)
),
verdicts AS (
    SELECT rule_id, value, avg(a - width * (b - a)) OVER nearby AS low, avg(b + width * (b - a)) OVER nearby AS high,
           {_ALERT_REASON}
    FROM raw WINDOW nearby AS (PARTITION BY rule_id ORDER BY ts ROWS periods // 2 PRECEDING)
)
SELECT rule_id, count(reason) AS bins, count(*) FILTER (reason IN ('no_value', 'no_band')) AS unjudged,
       count(*) FILTER (reason = 'below') AS below, count(*) FILTER (reason = 'above') AS above
FROM rules LEFT JOIN verdicts USING (rule_id) GROUP BY rule_id"""

ALERT_FAULT_DRILL = f"""{_BASE_CTES},
drills AS (
    SELECT *, unnest([10, 50, 100, 200]) AS level_percent
    FROM monitor_rules JOIN {_MONITORED_SERIES} USING (slice, metric) WHERE periods >= 1 AND isfinite(width) AND width >= 0
),
trials AS (
    SELECT rule_id, level_percent, periods::BIGINT AS p, width, ts, list(value) OVER needed AS sound
    FROM drills JOIN series USING (slice, metric)
    WINDOW needed AS (PARTITION BY rule_id, level_percent ORDER BY ts ROWS periods::BIGINT + periods // 2 + 3 PRECEDING)
    QUALIFY len(sound) >= 4
),
bins AS (
    SELECT * EXCLUDE (sound), unnest(sound) AS unchanged, generate_subscripts(sound, 1) - len(sound) AS position
    FROM (SELECT * REPLACE (IF(p < len(sound), sound, sound[-4:]) AS sound) FROM trials)
),
raw AS (
    SELECT *, IF(count(value) OVER earlier = p, quantile_cont(value, 0.25) OVER earlier, NULL) AS a,
           quantile_cont(value, 0.75) OVER earlier AS b
    FROM (SELECT *, IF(position > -4, unchanged * level_percent / 100, unchanged) AS value FROM bins)
    WINDOW earlier AS (PARTITION BY rule_id, level_percent, ts ORDER BY position
                       ROWS BETWEEN p PRECEDING AND 1 PRECEDING)
),
verdicts AS (
    SELECT *, avg(a - width * (b - a)) OVER nearby AS low, avg(b + width * (b - a)) OVER nearby AS high, {_ALERT_REASON}
    FROM raw WINDOW nearby AS (PARTITION BY rule_id, level_percent, ts ORDER BY position ROWS p // 2 PRECEDING)
),
outcomes AS (
    SELECT rule_id, level_percent, ts, bool_or(position > -4 AND reason IN ('below', 'above')) AS hit
    FROM verdicts GROUP BY ALL
)
SELECT rule_id, level_percent, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS misses
FROM drills LEFT JOIN outcomes USING (rule_id, level_percent) GROUP BY ALL"""

ALERT_RUN_REPLAY = f"""{_BASE_CTES},
attempts AS (
    SELECT attempt_id, make_timestamp(epoch_us(scheduled_at)) AS due, make_timestamp(epoch_us(started_at)) AS began
    FROM job_runs WHERE job = 'alert' AND status = 'success'
),
seen AS (FROM attempts JOIN {SLICED_EVENTS} ON ts >= due::DATE - 1 AND ts <= due - INTERVAL 15 MINUTE AND received_at < began)
FROM {judged(series("seen", "attempt_id, slice"), "attempt_id, slice")}
QUALIFY ts = max(ts) OVER (PARTITION BY attempt_id, slice, metric)"""

ALERT_DRILLDOWN = f"""{_BASE_CTES},
changes AS (
    SELECT action || 's' AS metric, os, exp_group, count(*) FILTER (ts = TIMESTAMP '2023-01-15 10:45:00') AS value,
           count(*) FILTER (ts < TIMESTAMP '2023-01-15 10:45:00') / 5 AS baseline, value - baseline AS change
    FROM feed WHERE action IN ('view', 'like') AND ts >= TIMESTAMP '2023-01-15 09:30:00' AND ts < {AS_OF}
    GROUP BY action, os, exp_group
)
SELECT *, change / nullif(sum(abs(change)) OVER (PARTITION BY metric), 0) AS share FROM changes"""

USER_ACTIVITY_ANOMALIES = f"""{_BASE_CTES},
daily AS (SELECT user_id, service AS metric, date AS ts, count(*) AS value FROM app GROUP BY user_id, service, date)
SELECT user_id, metric AS service, ts AS date, value AS actions, high
FROM {judged("daily", "user_id")} WHERE reason = 'above'"""
