"""Shared SQL fragments for the ``*_sql`` modules, which define a DuckDB reference query for each exact job.

The queries favor readability, using self-joins and full-group sorts. They run against views named after the tables and
use the jobs' default parameters. Tests compare job output against them. All timestamps are timezone-naive UTC.
"""

PRE_EXPERIMENT_WEEK = "BETWEEN DATE '2022-12-25' AND DATE '2022-12-31'"
EXPERIMENT_WEEK = "BETWEEN DATE '2023-01-01' AND DATE '2023-01-07'"
REPORT_WEEK = "BETWEEN DATE '2023-01-08' AND DATE '2023-01-14'"
AS_OF = "TIMESTAMP '2023-01-15 11:00:00'"
FOUR_WEEKS = "(SELECT DATE '2022-12-18' + day::INT AS date FROM range(28) days(day))"
PAIRS = "(VALUES (0, 3), (1, 2)) pairs(control_group, treatment_group)"
PAIR_COLUMNS = "control_group, treatment_group"

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"
COUNTS = f"{VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr"

_UTC_COLUMNS = """* REPLACE (make_timestamp(epoch_us(time)) AS time, make_timestamp(epoch_us(received_at)) AS received_at),
           make_timestamp(epoch_us(time))::DATE AS date,
           time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(time))) AS ts"""

LOG_CTES = f"""
feed_rows AS (SELECT {_UTC_COLUMNS} FROM feed_actions),
message_rows AS (SELECT {_UTC_COLUMNS} FROM message_actions),
feed AS (SELECT * FROM feed_rows WHERE user_id IS NOT NULL AND time IS NOT NULL),
messages AS (SELECT * FROM message_rows WHERE user_id IS NOT NULL AND time IS NOT NULL),
app AS (SELECT 'feed' AS service, * FROM feed UNION ALL BY NAME SELECT 'message' AS service, * FROM messages),
active AS (SELECT DISTINCT user_id, date FROM app)"""

REGISTRY_CTES = f"""
usable AS (SELECT * FROM experiments WHERE start_date IS NOT NULL AND control_group != treatment_group),
units AS (
    SELECT experiment_id, {PAIR_COLUMNS}, exp_group, user_id, {COUNTS}, min(time) AS first_seen
    FROM usable JOIN feed ON exp_group IN ({PAIR_COLUMNS}) AND date >= start_date AND (end_date IS NULL OR date <= end_date)
    GROUP BY ALL
)"""


def units(date_predicate: str, *by: str) -> str:
    keys = ", ".join([*by, "exp_group", "user_id"])
    return f"(SELECT {keys}, {COUNTS} FROM feed WHERE exp_group IS NOT NULL AND date {date_predicate} GROUP BY ALL)"


def _simpson_integral(integrand: str, upper: str, steps: int = 4000) -> str:
    """Build SQL that integrates an expression in ``x`` from 0 to ``upper`` using Simpson's rule."""
    x_values = f"list_transform(range({steps + 1}), lambda i: i * {upper} / {steps})"
    y_values = f"list_transform({x_values}, lambda x: {integrand})"
    weight = f"CASE WHEN i IN (1, {steps + 1}) THEN 1 WHEN i % 2 = 0 THEN 4 ELSE 2 END"
    return f"(list_sum(list_transform({y_values}, lambda y, i: y * {weight})) * {upper} / {3 * steps})"


def normal_tail(z: str) -> str:
    return f"(1 - 2 * {_simpson_integral('exp(-x * x / 2)', f'IF({z} > 10, 10, {z})')} / sqrt(2 * pi()))"


def student_tail(t: str, dof: str) -> str:
    integral = _simpson_integral(
        f"pow(cos(x), {dof} - 1)", f"atan(abs({t}) / sqrt({dof}))"
    )
    # Subtracting two large log-gamma values loses precision, so use a series expansion for large degrees of freedom.
    series = f"ln({dof} / 2) / 2 - 1 / (4 * {dof}) + 1 / (24 * {dof} ^ 3)"
    log_scale = (
        f"IF({dof} > 500, {series}, lgamma(({dof} + 1) / 2) - lgamma({dof} / 2))"
    )
    return f"(1 - 2 * exp({log_scale}) / sqrt(pi()) * {integral})"


def welch(samples: str, groups: str, keys: str) -> str:
    """Build SQL for Welch's t-test per row of ``groups``, on ``samples`` with non-null ``value`` and ``is_control``."""
    return f"""(
    SELECT {keys}, n_control, n_treatment, mean_control, mean_treatment,
           IF(testable, (mean_control - mean_treatment) / sqrt(a + b), NULL) AS statistic,
           IF(testable, (a + b) ^ 2 / (a ^ 2 / (n_control - 1) + b ^ 2 / (n_treatment - 1)), NULL) AS dof,
           {student_tail("statistic", "dof")} AS p_value
    FROM (
        SELECT {keys},
               count(value) FILTER (is_control) AS n_control, count(value) FILTER (NOT is_control) AS n_treatment,
               avg(value) FILTER (is_control) AS mean_control, avg(value) FILTER (NOT is_control) AS mean_treatment,
               var_samp(value) FILTER (is_control) / n_control AS a,
               var_samp(value) FILTER (NOT is_control) / n_treatment AS b,
               a + b > 1e-24 AS testable
        FROM {groups} LEFT JOIN {samples} USING ({keys})
        GROUP BY {keys}
    )
)"""


def mann_whitney(samples: str, groups: str, keys: str) -> str:
    """Build SQL for the Mann-Whitney U test, with the same inputs as :func:`welch`."""
    return f"""(
    SELECT {keys}, n_control, n_treatment,
           IF(n_treatment > 0, rank_sum - n_control * (n_control + 1) / 2, NULL) AS statistic,
           (abs(statistic - n_control * n_treatment / 2) - 0.5) / nullif(sqrt(variance), 0) AS z,
           CASE WHEN statistic IS NULL THEN NULL WHEN z > 0 THEN {normal_tail("z")} ELSE 1 END AS p_value
    FROM (
        SELECT {keys}, count(value) AS n,
               count(value) FILTER (is_control) AS n_control, count(value) FILTER (NOT is_control) AS n_treatment,
               sum(lowest_rank + (tied - 1) / 2) FILTER (is_control) AS rank_sum,
               n_control * n_treatment / 12 * (n + 1 - sum(tied * tied - 1) / nullif(n * (n - 1), 0)) AS variance
        FROM {groups} LEFT JOIN (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY value) AS lowest_rank,
                   count(*) OVER (PARTITION BY {keys}, value) AS tied
            FROM {samples} WHERE value IS NOT NULL
        ) USING ({keys})
        GROUP BY {keys}
    )
)"""
