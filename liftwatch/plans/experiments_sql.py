"""DuckDB SQL queries that exactly reproduce the results of :mod:`liftwatch.plans.experiments`."""

from liftwatch.plans.common_sql import (
    COUNTS,
    CTR,
    EXPERIMENT_WEEK,
    LOG_CTES,
    PAIR_COLUMNS,
    PAIRS,
    PRE_EXPERIMENT_WEEK,
    REPORT_WEEK,
    VIEWS,
    mann_whitney,
    units,
    welch,
)

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_UINT64_MODULUS = f"{2**64}::UHUGEINT"

_BUCKETS = f"""(
    SELECT user_id, (xor(h5, h5 >> 32) % 50)::INT AS bucket
    FROM (
        SELECT user_id,
               (user_id::HUGEINT + {2**64})::UHUGEINT % {_UINT64_MODULUS} * {_P2}::UHUGEINT % {_UINT64_MODULUS} AS h1,
               xor(({_P5} + 8)::UHUGEINT, ((h1 << 31) | (h1 >> 33)) % {_UINT64_MODULUS} * {_P1}::UHUGEINT % {_UINT64_MODULUS}) AS h2,
               (((h2 << 27) | (h2 >> 37)) % {_UINT64_MODULUS} * {_P1}::UHUGEINT + {_P4}::UHUGEINT) % {_UINT64_MODULUS} AS h3,
               xor(h3, h3 >> 33) * {_P2}::UHUGEINT % {_UINT64_MODULUS} AS h4,
               xor(h4, h4 >> 29) * {_P3}::UHUGEINT % {_UINT64_MODULUS} AS h5
        FROM (SELECT DISTINCT user_id FROM feed_actions WHERE user_id IS NOT NULL)
    )
)"""


def _join_arm_pairs_sql(relation: str) -> str:
    return f"(SELECT *, exp_group = control_group AS is_control FROM {PAIRS} JOIN {relation} ON exp_group IN ({PAIR_COLUMNS}))"


def _linearized_likes_sql(group_cols: str) -> str:
    control_window = f"FILTER (is_control) OVER (PARTITION BY {group_cols})"
    return f"likes - sum(likes) {control_window} / nullif(sum(views) {control_window}, 0) * views"


def _global_ctrs_sql(relation: str, group_cols: str) -> str:
    """Build a subquery for each arm's global CTR (total likes / total views) and its delta-method variance."""
    return f"""(
    SELECT {group_cols}, max(rate) FILTER (is_control) AS control, max(rate) FILTER (NOT is_control) AS treatment,
           max(variance) FILTER (is_control) AS control_variance,
           max(variance) FILTER (NOT is_control) AS treatment_variance
    FROM (
        SELECT {group_cols}, is_control, rate, var_samp(likes - rate * views) / count(*) / avg(views) ^ 2 AS variance
        FROM (
            SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS rate
            FROM {relation} WINDOW arm AS (PARTITION BY {group_cols}, is_control)
        )
        GROUP BY ALL HAVING variance IS NOT NULL
    )
    GROUP BY ALL
)"""


def _histogram_sql(relation: str, bin_group_expr: str) -> str:
    return f"""
, binned AS (SELECT exp_group, {bin_group_expr} AS scale, value FROM {relation} WHERE value IS NOT NULL),
layouts AS (
    SELECT scale, count(*) AS n, min(value) AS m, max(value) - min(value) AS r,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS q,
           IF(r = 0, 1, ceil(r / least(r / (log2(n) + 1), greatest(2 * q / cbrt(n), r / (2 * sqrt(n)))) - 1e-9)) AS k
    FROM binned GROUP BY scale
)
SELECT exp_group, bin::INT AS bin, m + bin * r / k AS bin_low, m + (bin + 1) * r / k AS bin_high,
       count(*) FILTER (bin = IF(r = 0, 0, least(k - 1, floor(k * (value - m) / r + 1e-9)))) AS users
FROM binned JOIN (SELECT *, unnest(range(k::INT)) AS bin FROM layouts) USING (scale)
GROUP BY ALL"""


_BASE_CTES = f"""WITH {LOG_CTES},
units AS {units(EXPERIMENT_WEEK)},
paired AS (SELECT *, {_linearized_likes_sql(PAIR_COLUMNS)} AS linearized_likes FROM {_join_arm_pairs_sql("units")}),
smoothed AS (
    SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS global_ctr,
           (likes + 5 * global_ctr) / (views + 5) AS smoothed_ctr
    FROM units WINDOW arm AS (PARTITION BY exp_group)
),
buckets AS (
    SELECT exp_group, bucket, count(*) AS users, sum(likes) / nullif(sum(views), 0) AS bucket_ctr,
           list(ctr ORDER BY ctr NULLS LAST)[9 * count(ctr) // 10 + 1] AS ctr9
    FROM units JOIN {_BUCKETS} USING (user_id) GROUP BY exp_group, bucket
)"""

USER_CTR = f"{_BASE_CTES} FROM units"

SMOOTHED_CTR = (
    f"{_BASE_CTES} SELECT * EXCLUDE (ctr) FROM smoothed WHERE exp_group IN (1, 2)"
)

LINEARIZED_LIKES = f"{_BASE_CTES} SELECT * EXCLUDE (ctr, is_control) FROM paired"

ASSIGN_BUCKETS = f"SELECT * FROM {_BUCKETS}"

BUCKET_METRICS = f"{_BASE_CTES} FROM buckets WHERE exp_group IN (1, 2)"

CTR_HISTOGRAM = _BASE_CTES + _histogram_sql(
    "(SELECT exp_group, ctr AS value FROM units WHERE exp_group IN (1, 2))", "0"
)

LINEARIZED_HISTOGRAM = _BASE_CTES + _histogram_sql(
    "(SELECT exp_group, linearized_likes AS value FROM paired WHERE control_group = 0)",
    "exp_group",
)

GLOBAL_CTR = f"{_BASE_CTES} SELECT DISTINCT exp_group, global_ctr FROM smoothed"

_CTR_TEST_CTES = f"""{_BASE_CTES},
observations AS (
    SELECT exp_group, 'ctr' AS metric, ctr AS value FROM units
    UNION ALL SELECT exp_group, 'smoothed_ctr', smoothed_ctr FROM smoothed
    UNION ALL SELECT exp_group, 'bucket_ctr', bucket_ctr FROM buckets
),
tests AS (SELECT *, unnest(['ctr', 'smoothed_ctr', 'bucket_ctr']) AS metric FROM {PAIRS}),
means AS {welch(_join_arm_pairs_sql("observations"), "tests", f"{PAIR_COLUMNS}, metric")},
ranks AS {mann_whitney(_join_arm_pairs_sql("observations"), "(FROM tests WHERE metric != 'smoothed_ctr')", f"{PAIR_COLUMNS}, metric")},
verdicts AS (
    SELECT {PAIR_COLUMNS}, test, metric, n_control, n_treatment, statistic, p_value, p_value <= 0.05 AS significant
    FROM (SELECT 'welch' AS test, * FROM means UNION ALL BY NAME SELECT 'mann_whitney' AS test, * FROM ranks)
)"""

EXPERIMENT_SUMMARY = f"{_CTR_TEST_CTES} FROM verdicts"

AB_EXPERIMENT_ANALYSIS = f"{_CTR_TEST_CTES} SELECT * EXCLUDE ({PAIR_COLUMNS}) FROM verdicts WHERE control_group = 1"

WELCH_TTEST = (
    f"{_CTR_TEST_CTES} SELECT * EXCLUDE (metric) FROM means WHERE metric = 'ctr'"
)

MANN_WHITNEY = (
    f"{_CTR_TEST_CTES} SELECT * EXCLUDE (metric) FROM ranks WHERE metric = 'ctr'"
)

SMOOTHED_TTEST = f"{_CTR_TEST_CTES} SELECT * EXCLUDE (metric) FROM means WHERE metric = 'smoothed_ctr'"

BUCKET_TESTS = f"{_CTR_TEST_CTES} SELECT * EXCLUDE (significant) FROM verdicts WHERE metric = 'bucket_ctr'"

CAPPED_LINEARIZED_TEST = f"""{_BASE_CTES},
caps AS (SELECT {PAIR_COLUMNS}, list_sort(list(views + likes))[99 * count(*) // 100 + 1] AS cap FROM paired GROUP BY ALL),
capped AS (
    SELECT * REPLACE (views * scale AS views, likes * scale AS likes)
    FROM (SELECT *, IF(views + likes > cap, cap / (views + likes), 1) AS scale FROM paired JOIN caps USING ({PAIR_COLUMNS}))
)
FROM {welch(f"(SELECT *, {_linearized_likes_sql(PAIR_COLUMNS)} AS value FROM capped)", "caps", f"{PAIR_COLUMNS}, cap")}"""

CTR_LIFT_INTERVALS = f"""{_BASE_CTES}
SELECT {PAIR_COLUMNS}, control AS global_ctr_control, treatment AS global_ctr_treatment, ratio - 1 AS lift,
       lift - 1.959963984540054 * error AS ci_low, lift + 1.959963984540054 * error AS ci_high
FROM (
    SELECT *, treatment / nullif(control, 0) AS ratio,
           sqrt(treatment_variance / control ^ 2 + control_variance * treatment ^ 2 / control ^ 4) AS error
    FROM {_global_ctrs_sql("paired", PAIR_COLUMNS)}
)"""

LINEARIZED_LIKES_ANALYSIS = f"""{_BASE_CTES},
tested AS (
    SELECT *, unnest(['ctr', 'linearized_likes']) AS metric, unnest([ctr, linearized_likes]) AS value FROM paired
),
tests AS (SELECT *, unnest(['ctr', 'linearized_likes']) AS metric FROM {PAIRS})
FROM {welch("tested", "tests", f"{PAIR_COLUMNS}, metric")}"""

LINEARIZED_COMPARISON = LINEARIZED_LIKES_ANALYSIS

WELCH_TTEST_BY_DAY = f"""{_BASE_CTES},
daily AS {units("BETWEEN DATE '2022-12-25' AND DATE '2023-01-14'", "date")},
tested AS (SELECT *, ctr AS value FROM {_join_arm_pairs_sql("daily")} WHERE views > 0)
FROM {welch("tested", f"(SELECT DISTINCT {PAIR_COLUMNS}, date FROM tested)", f"{PAIR_COLUMNS}, date")}"""

MANN_WHITNEY_BY_OS = f"""{_BASE_CTES},
tested AS (SELECT *, ctr AS value FROM {_join_arm_pairs_sql(units(EXPERIMENT_WEEK, "os"))}),
tests AS (SELECT *, unnest(['iOS', 'Android']) AS os FROM {PAIRS})
FROM {mann_whitney("tested", "tests", f"{PAIR_COLUMNS}, os")}"""

BUCKET_QUANTILE_TEST = f"""{_BASE_CTES},
tested AS (SELECT *, ctr9 AS value FROM {_join_arm_pairs_sql("buckets")})
FROM {welch("tested", PAIRS, PAIR_COLUMNS)}"""

CTR_QUANTILE_EFFECTS = f"""{_BASE_CTES},
arms AS (SELECT exp_group, list(ctr ORDER BY ctr) AS sorted FROM units WHERE views > 0 GROUP BY ALL)
SELECT {PAIR_COLUMNS}, decile::INT AS decile,
       control.sorted[decile * len(control.sorted) // 10 + 1] AS q_control,
       treatment.sorted[decile * len(treatment.sorted) // 10 + 1] AS q_treatment,
       q_control - q_treatment AS difference
FROM (SELECT *, unnest(range(1, 10)) AS decile FROM {PAIRS})
LEFT JOIN arms control ON control.exp_group = control_group
LEFT JOIN arms treatment ON treatment.exp_group = treatment_group"""

_CUMULATIVE_CTES = f"""{_BASE_CTES},
days AS (SELECT DATE '2023-01-01' + day::INT AS date FROM range(7) days(day)),
so_far AS (
    SELECT days.date, exp_group, user_id, {COUNTS}
    FROM days JOIN feed ON feed.date BETWEEN DATE '2023-01-01' AND days.date GROUP BY ALL
)"""

CUMULATIVE_EXPERIMENT_TEST = f"""{_CUMULATIVE_CTES},
tested AS (SELECT *, {_linearized_likes_sql(f"{PAIR_COLUMNS}, date")} AS value FROM {_join_arm_pairs_sql("so_far")})
FROM {welch("tested", f"(FROM {PAIRS}, days)", f"{PAIR_COLUMNS}, date")}"""

SEQUENTIAL_EXPERIMENT_TEST = f"""{_CUMULATIVE_CTES},
looks AS (
    SELECT *, control - treatment AS difference, sqrt(control_variance + treatment_variance) AS std_error,
           nullif(std_error, 0) AS narrow, sqrt(std_error ^ 2 + 0.01 ^ 2) AS wide,
           wide / narrow * exp(((difference / wide) ^ 2 - (difference / narrow) ^ 2) / 2) AS odds_of_no_effect
    FROM {_global_ctrs_sql(_join_arm_pairs_sql("so_far"), f"{PAIR_COLUMNS}, date")}
)
SELECT {PAIR_COLUMNS}, date, difference, std_error,
       min(IF(odds_of_no_effect > 1, 1, odds_of_no_effect)) OVER (PARTITION BY {PAIR_COLUMNS} ORDER BY date) AS p_value
FROM looks"""

WELCH_TTEST_BY_EXPOSURE = f"""{_BASE_CTES},
daily AS {units(EXPERIMENT_WEEK, "date")},
entries AS (SELECT exp_group, user_id, min(date) AS entered FROM daily GROUP BY ALL),
tested AS (
    SELECT *, ctr AS value, (date - entered)::INT AS exposure_day
    FROM {_join_arm_pairs_sql("daily")} JOIN entries USING (exp_group, user_id) WHERE views > 0
)
FROM {welch("tested", f"(SELECT DISTINCT {PAIR_COLUMNS}, exposure_day FROM tested)", f"{PAIR_COLUMNS}, exposure_day")}"""

PREPERIOD_ADJUSTED_TEST = f"""{_BASE_CTES},
counts AS (
    SELECT {PAIR_COLUMNS}, is_control, unnest(['views', 'likes']) AS metric, unnest([paired.views, paired.likes]) AS y,
           coalesce(x_views, 0) AS old_views, coalesce(x_likes, 0) AS old_likes, unnest([old_views, old_likes]) AS x
    FROM paired LEFT JOIN {units(PRE_EXPERIMENT_WEEK)} earlier(exp_group, user_id, x_views, x_likes) USING (exp_group, user_id)
),
tests AS (
    SELECT {PAIR_COLUMNS}, metric, coalesce(covar_pop(x, y) / nullif(var_pop(x), 0), 0) AS theta, avg(x) AS centre
    FROM (SELECT *, unnest(['views', 'likes']) AS metric FROM {PAIRS}) LEFT JOIN counts USING ({PAIR_COLUMNS}, metric)
    GROUP BY ALL
),
tested AS (SELECT *, y - theta * (x - centre) AS value FROM counts JOIN tests USING ({PAIR_COLUMNS}, metric))
SELECT * EXCLUDE (centre) FROM tests JOIN {welch("tested", "tests", f"{PAIR_COLUMNS}, metric")} USING ({PAIR_COLUMNS}, metric)"""

GUARDRAIL_TESTS = f"""{_BASE_CTES},
outcomes AS (
    SELECT *,
           (SELECT count(*) FROM messages WHERE user_id = paired.user_id AND date {EXPERIMENT_WEEK}) AS sent,
           (user_id IN (SELECT user_id FROM active WHERE date {REPORT_WEEK}))::INT AS returned
    FROM paired
),
tested AS (SELECT *, unnest(['messages_sent', 'returned']) AS metric, unnest([sent, returned]) AS value FROM outcomes),
tests AS (SELECT *, unnest(['messages_sent', 'returned']) AS metric FROM {PAIRS})
FROM {welch("tested", "tests", f"{PAIR_COLUMNS}, metric")}"""

SEGMENT_EFFECTS = f"""{_BASE_CTES},
counted AS (
    SELECT exp_group = 1 AS is_control, user_id, {CTR} AS value,
           count(*) FILTER (os = 'iOS') AS ios, count(*) FILTER (os = 'Android') AS android
    FROM feed WHERE exp_group IN (1, 2) AND date {EXPERIMENT_WEEK} GROUP BY ALL
),
labelled AS (
    SELECT *, (SELECT {VIEWS} FROM feed WHERE user_id = counted.user_id AND date {PRE_EXPERIMENT_WEEK}) AS earlier,
           user_id IN (SELECT user_id FROM messages WHERE date < DATE '2023-01-01') AS wrote
    FROM counted WHERE value IS NOT NULL
),
tested AS (
    SELECT *, unnest(['os', 'messenger', 'prior_views']) AS dimension,
           unnest([CASE WHEN ios > android THEN 'iOS' WHEN ios < android THEN 'Android' ELSE 'tie' END,
                   IF(wrote, 'yes', 'no'),
                   CASE WHEN earlier = 0 THEN 'none' WHEN earlier < 20 THEN 'light' ELSE 'heavy' END]) AS segment
    FROM labelled
)
FROM {welch("tested", "(SELECT DISTINCT dimension, segment FROM tested)", "dimension, segment")}"""
