"""Number formatting and template rendering for messages."""

import re
from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

MISSING = "unknown"


def format_two_decimals(number: str) -> str:
    return f"IF({number} IS NULL, NULL, format_string('%.2f', double({number})))"


def format_percentage(ratio: str) -> str:
    return f"concat({format_two_decimals(f'100 * {ratio}')}, '%')"


def format_exact_percentage(count: str, total: str) -> str:
    """Format ``count / total`` as a two-decimal percentage, using integer arithmetic for exact half-even rounding."""
    quotient = f"(10000 * {count} div {total})"
    twice_remainder = f"(2 * (10000 * {count} % {total}))"
    rounded = f"({quotient} + int({twice_remainder} + {quotient} % 2 > {total}))"
    return f"IF({total} > 0, format_string('%d.%02d%%', {rounded} div 100, {rounded} % 100), NULL)"


def escape_braces_except(template: str, names: Iterable[str]) -> str:
    """Escape all braces in a template, except those of the placeholders listed in ``names``."""
    placeholder_pattern = "|".join(re.escape(f"{{{name}}}") for name in names)
    return re.sub(
        f"({placeholder_pattern})|[{{}}]",
        lambda match: match[1] or 2 * match[0],
        template,
    )


def fill_template(template: str, **fields: str) -> Column:
    """Render a template as a string column.

    Each ``{name}`` resolves to the matching SQL expression in ``fields``, falling back to the column of that name.
    Nulls are rendered as ``MISSING`` so that a single null does not make the whole message null.
    """
    parts = []
    for text, name, format_spec, conversion in Formatter().parse(template):
        if format_spec or conversion:
            raise ValueError(f"the placeholder for {name!r} cannot carry a format")
        parts.append(lit(text))
        if name is not None:
            parts.append(
                expr(f"coalesce(string({fields.get(name, name)}), '{MISSING}')")
            )
    return concat(*parts)
