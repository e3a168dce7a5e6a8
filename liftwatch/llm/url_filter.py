"""Classify URLs with host and path rules, falling back to a model trained on the rule-labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftwatch.llm.texts import literal
from liftwatch.llm.url_model import HOST, URL, fit_url_model

_PATH = f"regexp_extract({URL}, '://[^/?#]*([^?#]*)', 1)"


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a lowercase ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def fits(self) -> str:
        """SQL predicate that matches this rule against the ``host`` and ``path`` columns."""
        return f"endswith('.' || host, {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule`` and ``verdict`` (last two null if unmatched).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. A URL that is
    null or has no ``://`` gets an empty host and path. Ties are broken by the longer host, then block over allow.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )

    def build_case_expr(values: Sequence[str]) -> str:
        cases = "".join(
            f" WHEN {rule.fits} THEN {literal(value)}"
            for rule, value in zip(ranked, values)
        )
        return f"CASE{cases} END" if cases else "string(NULL)"

    rule = build_case_expr([r.host + r.path for r in ranked])
    verdict = build_case_expr([r.verdict for r in ranked])
    parsed = pages.withColumns({"host": expr(HOST), "path": expr(_PATH)})
    return parsed.withColumns({"rule": expr(rule), "verdict": expr(verdict)})


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5, order: int = 5
) -> DataFrame:
    """Run :func:`apply_rules`, then classify unmatched URLs with character n-gram models trained on the matched ones.

    Also adds every URL's per-character ``log_ratio`` and calibrated ``block_chance``. An unmatched URL is blocked if
    that probability exceeds ``threshold``.

    Null URLs are treated as empty strings. Duplicate rows each count in training and get the same verdict. Unless the
    rules produce both allowed and blocked examples, there is nothing to compare and every probability is 0.5.
    """
    labelled = apply_rules(pages, rules)
    examples = labelled.selectExpr("url", "verdict = 'block' AS blocked")
    verdict = f"nvl(verdict, IF(block_chance > {threshold}, 'block', 'allow'))"
    return (
        fit_url_model(examples, order)
        .score(labelled)
        .withColumn("verdict", expr(verdict))
    )
