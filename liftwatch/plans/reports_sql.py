"""DuckDB SQL equivalents of the jobs in :mod:`liftwatch.plans.reports`."""

from liftwatch.plans.audience_sql import AUDIENCE_CTES
from liftwatch.plans.common_sql import (
    AS_OF,
    COUNTS,
    CTR,
    LIKES,
    LOG_CTES,
    REPORT_WEEK,
    VIEWS,
)

_KPIS = f"{COUNTS}, count(DISTINCT user_id) AS dau"
_CTR_PERCENT = "coalesce((100 * ctr)::VARCHAR::DECIMAL(18, 2) || '%', 'unknown')"
_ENGAGEMENT = f"""{LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr,
           likes / nullif(count(DISTINCT user_id) FILTER (action = 'like'), 0) AS likes_per_user,
           views / nullif(count(DISTINCT user_id) FILTER (action = 'view'), 0) AS views_per_user,
           count(*) FILTER (service = 'message') AS messages_sent,
           messages_sent / nullif(count(DISTINCT user_id) FILTER (service = 'message'), 0) AS messages_sent_per_user,
           count(receiver_id) / nullif(count(DISTINCT receiver_id), 0) AS messages_received_per_user"""


def _unpivot_sql(table: str, *metrics: str) -> str:
    values = ", ".join(metrics)
    return f"SELECT date, unnest({list(metrics)}) AS metric, unnest([{values}])::DOUBLE AS value FROM {table}"


DAILY_FEED_REPORT = f"""WITH {LOG_CTES}
SELECT date, {_KPIS},
       IF(date = DATE '2023-01-14',
          concat_ws(chr(10), '<b>Feed on ' || date || '</b>', 'dau: ' || dau, 'views: ' || views,
                    'likes: ' || likes, 'ctr: ' || {_CTR_PERCENT}),
          NULL) AS summary
FROM feed WHERE date {REPORT_WEEK} GROUP BY date"""

FEED_KPIS = f"WITH {LOG_CTES} SELECT date, {_KPIS} FROM feed WHERE date {REPORT_WEEK} GROUP BY date"

FEED_KPIS_YESTERDAY = f"{FEED_KPIS} HAVING date = DATE '2023-01-14'"

_REPORT_WEEK_ENGAGEMENT = (
    f"SELECT date, {_ENGAGEMENT} FROM app WHERE date {REPORT_WEEK} GROUP BY date"
)

FEED_ENGAGEMENT = f"""WITH {LOG_CTES}
SELECT date, likes, views, ctr, likes_per_user, views_per_user FROM ({_REPORT_WEEK_ENGAGEMENT} HAVING min(service) = 'feed')"""

MESSAGE_ENGAGEMENT = f"WITH {LOG_CTES} SELECT date, COLUMNS('^messages') FROM ({_REPORT_WEEK_ENGAGEMENT} HAVING max(service) = 'message')"

APP_METRICS = (
    f"WITH {LOG_CTES} {_REPORT_WEEK_ENGAGEMENT} HAVING count(DISTINCT service) = 2"
)

DAILY_APP_REPORT = f"""WITH {AUDIENCE_CTES},
engagement AS ({APP_METRICS}),
adoption AS (
    SELECT greatest(first_feed, first_message) AS date, count(*) AS user_cnt
    FROM entries WHERE label = 'both' AND (first_feed = DATE '2023-01-14' OR first_message {REPORT_WEEK}) GROUP BY ALL
)
{_unpivot_sql("engagement", "likes", "views", "ctr", "likes_per_user", "views_per_user")}
UNION ALL {_unpivot_sql("engagement", "messages_sent", "messages_sent_per_user", "messages_received_per_user")}
UNION ALL {_unpivot_sql("audiences", "dau_both", "dau_feed", "dau_message")}
UNION ALL {_unpivot_sql("flow", "retain", "new", "gone")}
UNION ALL {_unpivot_sql("adoption", "user_cnt")}"""

APP_REPORT_BY_OS = f"""WITH {LOG_CTES},
systems AS (
    SELECT user_id, first(os ORDER BY time DESC, os) AS system
    FROM feed WHERE os IN ('iOS', 'Android') AND time < {AS_OF} GROUP BY user_id
),
engagement AS (
    SELECT coalesce(system, 'unknown') AS os, date, {_ENGAGEMENT}
    FROM app LEFT JOIN systems USING (user_id) WHERE date {REPORT_WEEK} GROUP BY system, date
)
SELECT *, IF(date = max(date) OVER (PARTITION BY os),
             concat_ws(chr(10), '<b>App (' || os || ') on ' || date || '</b>', 'likes: ' || likes, 'views: ' || views,
                       'ctr: ' || {_CTR_PERCENT}, 'messages_sent: ' || messages_sent),
             NULL) AS summary
FROM engagement"""

_PUBLISHED_CTES = f"""WITH {LOG_CTES},
standing AS (
    SELECT make_timestamp(epoch_us(scheduled_at)) AS due, attempt_id, make_timestamp(epoch_us(started_at)) AS began
    FROM job_runs WHERE job = 'feed_report' AND status = 'success'
    QUALIFY row_number() OVER (PARTITION BY scheduled_at ORDER BY started_at DESC, attempt_id DESC) = 1
),
published AS (
    SELECT due AS scheduled_at, attempt_id, due::DATE - 1 AS date, {_KPIS}
    FROM standing LEFT JOIN feed ON feed.date = due::DATE - 1 AND received_at < began GROUP BY due, attempt_id
)"""

OUTBOX_PUBLISH_RETRIES = f"{_PUBLISHED_CTES} FROM published"

REPORT_RESTATEMENTS = f"""{_PUBLISHED_CTES}
SELECT *, (current - reported) / nullif(current, 0) AS missed_share
FROM (
    SELECT scheduled_at, attempt_id, date, unnest(['views', 'likes', 'dau']) AS metric,
           unnest([published.views, published.likes, published.dau]) AS reported,
           unnest([today.views, today.likes, today.dau]) AS current
    FROM published JOIN (SELECT date, {_KPIS} FROM feed GROUP BY date) today USING (date)
)"""

FEED_KPI_SLICES = f"""WITH {LOG_CTES}
SELECT grouping(date) = 1 AS all_dates, grouping(os) = 1 AS all_os, grouping(exp_group) = 1 AS all_arms,
       date, os, exp_group, {COUNTS}, count(DISTINCT user_id) AS users
FROM feed WHERE date {REPORT_WEEK} GROUP BY CUBE (date, os, exp_group) HAVING count(*) > 0"""

KPI_PERIOD_CHANGE = f"""WITH {LOG_CTES},
daily AS (SELECT date, {_KPIS} FROM feed WHERE date <= DATE '2023-01-14' GROUP BY date),
figures AS ({_unpivot_sql("daily", "views", "likes", "ctr", "dau")})
SELECT now.*, day.value AS day_before, week.value AS week_before,
       (now.value - day.value) / nullif(day.value, 0) AS day_change,
       (now.value - week.value) / nullif(week.value, 0) AS week_change
FROM figures now
LEFT JOIN figures day ON day.metric = now.metric AND day.date = now.date - 1
LEFT JOIN figures week ON week.metric = now.metric AND week.date = now.date - 7"""

CTR_CHANGE_ATTRIBUTION = f"""WITH {LOG_CTES},
users AS (SELECT date, user_id, {COUNTS} FROM feed WHERE date <= DATE '2023-01-14' GROUP BY ALL),
daily AS (SELECT date, sum(views) AS views, sum(likes) / sum(views) AS ctr FROM users GROUP BY date),
days AS (
    SELECT now.*, old.views AS previous_views, old.ctr AS previous_ctr
    FROM daily now JOIN daily old ON old.date = now.date - 1 WHERE now.views > 0 AND old.views > 0
),
parts AS (
    SELECT days.date, days.ctr, previous_ctr, (now.likes - previous_ctr * now.views) / days.views AS later,
           (old.likes - previous_ctr * old.views) / previous_views AS earlier,
           (now.ctr - old.ctr) * (now.views / days.views + old.views / previous_views) / 2 AS rate
    FROM users now FULL JOIN users old ON old.user_id = now.user_id AND old.date = now.date - 1
    JOIN days ON days.date = coalesce(now.date, old.date + 1)
)
SELECT date, ctr, previous_ctr, coalesce(sum(later) FILTER (earlier IS NULL), 0) AS new_effect,
       coalesce(-sum(earlier) FILTER (later IS NULL), 0) AS gone_effect, coalesce(sum(rate), 0) AS rate_effect,
       coalesce(sum(later - earlier), 0) - rate_effect AS mix_effect
FROM parts GROUP BY date, ctr, previous_ctr"""

TOP_FEED_USERS = f"""WITH {LOG_CTES},
users AS (SELECT date, user_id, {COUNTS} FROM feed WHERE date {REPORT_WEEK} GROUP BY ALL)
SELECT date, (row_number() OVER (day ORDER BY views DESC, user_id))::INT AS position, user_id, views, likes,
       views / sum(views) OVER day AS view_share, ctr,
       (sum(likes) OVER day - likes) / nullif(sum(views) OVER day - views, 0) AS ctr_without
FROM users WINDOW day AS (PARTITION BY date) QUALIFY position <= 10 AND views > 0"""

MESSAGE_REPLY_TIMES = f"""WITH {LOG_CTES},
sent AS (FROM messages WHERE user_id != receiver_id),
waits AS (
    SELECT sent.date, (epoch_us(reply.time) - epoch_us(sent.time)) / 1e6 AS gap, IF(gap <= 86400, gap, NULL) AS wait
    FROM sent ASOF LEFT JOIN sent reply
      ON reply.user_id = sent.receiver_id AND reply.receiver_id = sent.user_id AND reply.time > sent.time
)
SELECT date, count(*) AS messages, count(wait) AS replied, count(wait) / count(*) AS reply_rate, avg(wait) AS mean_wait,
       list(wait ORDER BY wait NULLS LAST)[count(wait) // 2 + 1] AS median_wait
FROM waits GROUP BY date"""

REPORT_BACKFILL = f"""WITH {LOG_CTES},
days AS (
    SELECT date, {_KPIS}, 10000 * likes / nullif(views, 0) AS hundredths,
           IF(hundredths % 2 = 0.5, floor(hundredths), round(hundredths))::BIGINT * 0.01 || '%' AS shown
    FROM feed WHERE date <= DATE '2023-01-14' GROUP BY date
),
sent AS (SELECT date, count(*) AS messages_sent FROM messages GROUP BY date)
SELECT 'feed' AS report, date,
       concat('<b>', date, '</b> dau: ', dau, ', views: ', views, ', likes: ', likes, ', ctr: ', coalesce(shown, 'n/a'))
           AS message
FROM days
UNION ALL
SELECT 'app', date,
       concat('Résumé ', date, ': ', messages_sent, ' sent; ', likes, '/', views, ' = ', coalesce(shown, 'n/a'),
              ' (100% of ', date, ')')
FROM days JOIN sent USING (date)"""
