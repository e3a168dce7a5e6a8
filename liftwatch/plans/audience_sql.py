"""DuckDB reference queries for the jobs in :mod:`liftwatch.plans.audience`."""

from liftwatch.plans.common_sql import (
    AS_OF,
    FOUR_WEEKS,
    LIKES,
    LOG_CTES,
    REPORT_WEEK,
    VIEWS,
)

AUDIENCE_CTES = f"""{LOG_CTES},
entries AS (
    SELECT user_id, min(date) FILTER (service = 'feed') AS first_feed,
           min(date) FILTER (service = 'message') AS first_message,
           IF(count(DISTINCT service) = 2, 'both', min(service)) AS label
    FROM app WHERE time < {AS_OF} GROUP BY user_id
),
user_days AS (SELECT *, (user_id, date - 1) IN (SELECT (user_id, date) FROM active) AS retained FROM active),
flow AS (
    SELECT date, count(*) AS dau, count(*) FILTER (retained) AS retain, dau - retain AS new,
           retain - lag(dau, 1, 0) OVER (ORDER BY date) AS gone
    FROM user_days WHERE date >= DATE '2023-01-07' GROUP BY date QUALIFY date {REPORT_WEEK}
),
audiences AS (
    SELECT date, count(*) FILTER (label = 'both') AS dau_both, count(*) FILTER (label = 'feed') AS dau_feed,
           count(*) FILTER (label = 'message') AS dau_message
    FROM active JOIN entries USING (user_id) WHERE date {REPORT_WEEK} GROUP BY date
),
services AS (SELECT unnest(['feed', 'message', 'app']) AS service),
visits AS (SELECT service, user_id, date FROM app UNION SELECT 'app', user_id, date FROM app)"""

USER_SERVICE = f"WITH {AUDIENCE_CTES} SELECT user_id, label AS service FROM entries"

FIRST_ENTRY = (
    f"WITH {AUDIENCE_CTES} SELECT user_id, first_feed, first_message FROM entries"
)

DAU_BY_SERVICE = f"WITH {AUDIENCE_CTES} FROM audiences"

DAILY_RETENTION = f"WITH {AUDIENCE_CTES} SELECT date, dau, retain FROM flow"

AUDIENCE_FLOW = f"WITH {AUDIENCE_CTES} FROM flow"

USER_DAYS = f"""WITH {AUDIENCE_CTES}
SELECT user_id, date, bool_or(service = 'feed') AS used_feed, bool_or(service = 'message') AS used_messenger, retained
FROM user_days JOIN app USING (user_id, date)
WHERE date BETWEEN DATE '2023-01-07' AND DATE '2023-01-14' GROUP BY ALL"""

AUDIENCE_FLOW_CALENDAR = f"""WITH {AUDIENCE_CTES}
SELECT days.date, count(user_id) AS dau, count(*) FILTER (retained) AS retain, dau - retain AS new,
       retain - (SELECT count(*) FROM active WHERE active.date = days.date - 1) AS gone
FROM {FOUR_WEEKS} days LEFT JOIN user_days USING (date) GROUP BY days.date"""

FLOW_SERIES = f"""WITH {AUDIENCE_CTES}
SELECT date, unnest(['retain', 'new', 'gone']) AS component, unnest([0, retain, 0]) AS base,
       unnest([retain, new, gone]) AS value
FROM flow"""

CROSS_SERVICE_ADOPTION = f"""WITH {AUDIENCE_CTES}
SELECT greatest(first_feed, first_message) AS date, count(*) AS user_cnt,
       count(*) FILTER (first_feed < first_message) AS feed_first,
       count(*) FILTER (first_feed > first_message) AS message_first,
       count(*) FILTER (first_feed = first_message) AS same_day,
       avg(abs(first_feed - first_message)) AS mean_lag_days
FROM entries WHERE label = 'both' AND date {REPORT_WEEK} GROUP BY ALL"""

COHORT_RETENTION = f"""WITH {LOG_CTES},
members AS (SELECT user_id, min(date) AS cohort_date FROM active GROUP BY user_id),
cohorts AS (SELECT cohort_date, count(*) AS cohort_size FROM members GROUP BY cohort_date)
SELECT cohort_date, (date - cohort_date)::INT AS day_number, cohort_size, count(*) AS active_users,
       active_users / cohort_size AS retention
FROM active JOIN members USING (user_id) JOIN cohorts USING (cohort_date)
WHERE date <= DATE '2023-01-14' GROUP BY cohort_date, day_number, cohort_size"""

WEEKLY_GROWTH_ACCOUNTING = f"""WITH {AUDIENCE_CTES},
weeks AS (SELECT service, DATE '2022-12-18' + 7 * week::INT AS week_start FROM services, range(4) weeks(week)),
users AS (
    SELECT service, week_start, user_id, bool_or(date BETWEEN week_start AND week_start + 6) AS this_week,
           bool_or(date BETWEEN week_start - 7 AND week_start - 1) AS last_week, bool_or(date < week_start) AS known
    FROM weeks LEFT JOIN visits USING (service) GROUP BY ALL
)
SELECT service, week_start, count(*) FILTER (this_week) AS active_users,
       count(*) FILTER (this_week AND NOT known) AS first_time,
       count(*) FILTER (this_week AND last_week) AS retained,
       count(*) FILTER (this_week AND known AND NOT last_week) AS returned,
       -count(*) FILTER (last_week AND NOT this_week) AS gone
FROM users GROUP BY ALL"""

ROLLING_ACTIVE_USERS = f"""WITH {AUDIENCE_CTES}
SELECT service, days.date,
       count(DISTINCT user_id) FILTER (visits.date = days.date) AS dau,
       count(DISTINCT user_id) FILTER (visits.date BETWEEN days.date - 6 AND days.date) AS wau,
       count(DISTINCT user_id) FILTER (visits.date BETWEEN days.date - 27 AND days.date) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM (FROM services, {FOUR_WEEKS}) days LEFT JOIN visits USING (service) GROUP BY service, days.date"""

USER_SESSIONS = f"""WITH {LOG_CTES},
marked AS (
    SELECT *, time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS starts FROM app
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM marked)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS actions,
       {VIEWS} AS views, {LIKES} AS likes, count(*) FILTER (service = 'message') AS messages
FROM numbered GROUP BY user_id, visit"""

ACTIVATION_FUNNEL = f"""WITH {LOG_CTES},
seen AS (FROM app WHERE time < {AS_OF}),
viewed AS (SELECT user_id, min(time) AS began, min(time) AS reached FROM seen WHERE action = 'view' GROUP BY ALL),
liked AS (
    SELECT user_id, began, min(time) AS reached FROM viewed JOIN seen USING (user_id)
    WHERE action = 'like' AND time BETWEEN viewed.reached AND began + INTERVAL 168 HOUR GROUP BY ALL
),
wrote AS (
    SELECT user_id, began, min(time) AS reached FROM liked JOIN seen USING (user_id)
    WHERE service = 'message' AND time BETWEEN liked.reached AND began + INTERVAL 168 HOUR GROUP BY ALL
),
waits AS (
    SELECT began::DATE AS cohort_date, step, (epoch_us(reached) - epoch_us(began)) / 1e6 AS wait
    FROM (SELECT *, 1 AS step FROM viewed UNION ALL SELECT *, 2 FROM liked UNION ALL SELECT *, 3 FROM wrote)
),
cohorts AS (SELECT began::DATE AS cohort_date, count(*) AS size, unnest([1, 2, 3]) AS step FROM viewed GROUP BY 1)
SELECT cohort_date, step, count(wait) AS users, users / any_value(size) AS conversion,
       list(wait ORDER BY wait)[users // 2 + 1] AS median_wait, cohort_date <= DATE '2023-01-07' AS complete
FROM cohorts LEFT JOIN waits USING (cohort_date, step) GROUP BY cohort_date, step"""
