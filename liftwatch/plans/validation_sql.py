"""DuckDB SQL equivalents of the exact results of :mod:`liftwatch.plans.validation`."""

from liftwatch.plans.common_sql import (
    AS_OF,
    EXPERIMENT_WEEK,
    LOG_CTES,
    PRE_EXPERIMENT_WEEK,
    VIEWS,
    units,
)

ARM_BALANCE = f"""WITH {LOG_CTES}, units AS {units(PRE_EXPERIMENT_WEEK)}
SELECT exp_group, count(*) AS users, count(ctr) AS users_with_ctr, count(*) / (SELECT count(*) FROM units) AS share,
       sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(likes) / nullif(sum(views), 0) AS global_ctr, avg(ctr) AS mean_ctr
FROM units GROUP BY exp_group"""

ARM_CROSSOVER_USERS = f"""WITH {LOG_CTES}
SELECT user_id, count(DISTINCT exp_group) AS arms,
       first(exp_group ORDER BY time, exp_group) AS first_arm, last(exp_group ORDER BY time, exp_group) AS last_arm,
       count(*) FILTER (switched) AS switches, min(time) FILTER (switched) AS first_switch
FROM (
    SELECT *, exp_group != lag(exp_group) OVER (PARTITION BY user_id ORDER BY time, exp_group) AS switched
    FROM feed WHERE exp_group IS NOT NULL AND date {EXPERIMENT_WEEK}
)
GROUP BY user_id HAVING arms > 1"""

EXPERIMENT_DETECTABLE_EFFECT = f"""WITH {LOG_CTES}, units AS {units(PRE_EXPERIMENT_WEEK)},
arms AS (
    SELECT exp_group, count(*) AS users, sum(likes) / sum(views) AS global_ctr
    FROM units GROUP BY exp_group HAVING users > 1 AND sum(views) > 0
)
SELECT exp_group, users, global_ctr,
       sqrt(users / (users - 1) * sum((likes - global_ctr * views) ^ 2)) / sum(views) AS std_error,
       2.801585 * sqrt(2) * std_error AS detectable_effect,
       users * (detectable_effect / (0.01 * nullif(global_ctr, 0))) ^ 2 AS users_needed
FROM arms JOIN units USING (exp_group) GROUP BY exp_group, users, global_ctr"""

USER_HISTORIES = f"""WITH {LOG_CTES},
users AS (
    SELECT user_id, first(exp_group ORDER BY time DESC, exp_group) FILTER (exp_group IS NOT NULL) AS former_group,
           {VIEWS} AS views
    FROM feed WHERE time < {AS_OF} GROUP BY user_id
)
SELECT *, (SELECT count(*) FROM range(63) digits(digit) WHERE views >> digit > 0)::INT AS activity FROM users"""
