"""Column expression helpers. Unless noted, they take and return Spark SQL strings and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for use in ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def double(value: float) -> str:
    """Return a full-precision double literal. Spark would parse a bare ``0.1`` as a decimal."""
    return f"double('{float(value)!r}')"
