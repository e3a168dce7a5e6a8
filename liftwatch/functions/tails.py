"""Two-sided tail probabilities, computed with the Commons Math library bundled with Spark.

The expressions run in the JVM on one summary row per test. Spark treats ``java_method`` as non-deterministic, so select
the result as a column before aggregating or joining on it.
"""

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"

# Above this many degrees of freedom the beta function loses precision; the corrected normal tail is accurate to 1e-11.
_NORMAL_APPROX_DOF = 100_000


def normal_tail(z: str) -> str:
    """Return ``2 * P(Z > z)`` for a standard normal variable Z."""
    return f"IF({z} IS NULL, NULL, double(java_method('{_SPECIAL_FUNCTIONS_PACKAGE}.Erf', 'erfc', double({z}) / sqrt(2))))"


def student_tail(t: str, dof: str) -> str:
    """Return the two-sided p-value of ``t`` under Student's t-distribution with ``dof`` degrees of freedom."""
    t_squared = f"({t} * {t})"
    z_approx = f"(abs({t}) * (1 - 0.25D / {dof}) / sqrt(1 + {t_squared} / (2 * {dof})))"
    # These forms are mathematically equivalent, but each preserves precision over a different range of t.
    small_t_tail = "1 - " + _regularized_beta(
        f"{t_squared} / ({dof} + {t_squared})", "0.5D", f"{dof} / 2"
    )
    large_t_tail = _regularized_beta(
        f"{dof} / ({dof} + {t_squared})", f"{dof} / 2", "0.5D"
    )
    return f"""CASE WHEN {t} IS NULL OR {dof} IS NULL THEN NULL
                    WHEN {dof} > {_NORMAL_APPROX_DOF} THEN {normal_tail(z_approx)}
                    WHEN {t_squared} < 1 THEN {small_t_tail}
                    ELSE {large_t_tail} END"""


def _regularized_beta(x: str, a: str, b: str) -> str:
    return f"double(java_method('{_SPECIAL_FUNCTIONS_PACKAGE}.Beta', 'regularizedBeta', {x}, {a}, {b}))"
