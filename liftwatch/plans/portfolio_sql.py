"""DuckDB SQL equivalents of the jobs in :mod:`liftwatch.plans.portfolio`."""

from liftwatch.plans.common_sql import LOG_CTES, REGISTRY_CTES, normal_tail, welch

_METRICS = "unnest(['views', 'likes', 'ctr', 'linearized_likes']) AS metric"

EXPERIMENT_SCORECARD = f"""WITH {LOG_CTES}, {REGISTRY_CTES},
controls AS (
    SELECT experiment_id, sum(likes) / nullif(sum(views), 0) AS g
    FROM units WHERE exp_group = control_group GROUP BY ALL
),
tested AS (
    SELECT experiment_id, exp_group = control_group AS is_control,
           {_METRICS}, unnest([views, likes, ctr, likes - g * views]) AS value
    FROM units LEFT JOIN controls USING (experiment_id)
),
tests AS MATERIALIZED (
    SELECT *, p_value * count(p_value) OVER () / row_number() OVER (ORDER BY p_value NULLS LAST) AS scaled
    FROM {welch("tested", f"(SELECT experiment_id, {_METRICS} FROM usable)", "experiment_id, metric")}
)
SELECT *, adjusted_p <= 0.05 AS significant
FROM (
    SELECT * EXCLUDE (scaled), (SELECT min(scaled) FROM tests later WHERE later.p_value >= tests.p_value) AS adjusted_p
    FROM tests
)"""

SAMPLE_RATIO_CHECK = f"""WITH {LOG_CTES}, {REGISTRY_CTES},
sizes AS (
    SELECT experiment_id,
           count(*) FILTER (exp_group = usable.control_group) AS n_control,
           count(*) FILTER (exp_group = usable.treatment_group) AS n_treatment,
           count(user_id) - count(DISTINCT user_id) AS users_in_both
    FROM usable LEFT JOIN units USING (experiment_id) GROUP BY experiment_id
)
SELECT *, (n_control - n_treatment) ^ 2 / nullif(n_control + n_treatment, 0) AS chi_square,
       {normal_tail("sqrt(chi_square)")} AS p_value, p_value <= 0.05 AS mismatch
FROM sizes"""
