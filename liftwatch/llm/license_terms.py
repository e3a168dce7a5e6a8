"""Licence labels, openness scores, and parsing and evaluation of SPDX licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from liftwatch.llm.license_identifiers import EXCEPTION_PATTERN, LICENSE_PATTERN

# Maps normalised licence notice phrases to their labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Openness score per licence family, from 0 (no reuse allowed) to 1 (unrestricted reuse).
OPENNESS = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], 1.0),
    **dict.fromkeys(["mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"], 0.9),
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl"], 0.7),
    **dict.fromkeys(["gpl", "agpl", "gfdl", "cc-by-sa"], 0.6),
    **dict.fromkeys(["cc-by-nc", "cc-by-nd", "busl", "sspl"], 0.2),
    "all-rights-reserved": 0.0,
}
UNKNOWN_OPENNESS = 0.5

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|[^ \t\r\n])")


class LicenseTerms(NamedTuple):
    """An evaluated expression: its ``openness`` score and the licences that must be complied with for that score."""

    openness: float
    licenses: tuple[str, ...]


def spdx_to_label(identifier: str) -> str:
    """Convert a lower-case SPDX identifier to a label by stripping ``.0``, ``-only``, ``-or-later`` and ``+`` suffixes."""
    return re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier)


def openness(label: str) -> float:
    """Return the openness score of the longest family prefix matching ``label``, or ``UNKNOWN_OPENNESS``."""
    families = [family for family in OPENNESS if f"{label}-".startswith(f"{family}-")]
    return OPENNESS[max(families, key=len)] if families else UNKNOWN_OPENNESS


def parse(text: str, start: int = 0) -> list[str]:
    """Parse the lower-case licence expression at ``start`` into postfix order using the shunting-yard algorithm.

    Operands must be known licence identifiers, or known exceptions after ``with``. Anything else is treated as free
    text, and the longest complete expression before it is returned, which may be empty. Raises ``ValueError`` if the
    expression is incomplete and not followed by free text.
    """
    output = []
    stack = []
    depth = 0
    expect_operand = True
    complete_length, complete_stack = 0, []
    for token in _tokenize(text, start):
        expect_exception = stack[-1:] == ["with"]
        if expect_operand and token == "(" and not expect_exception:
            stack.append(token)
            depth += 1
        elif expect_operand and (
            EXCEPTION_PATTERN if expect_exception else LICENSE_PATTERN
        ).fullmatch(token):
            output.append(token)
            expect_operand = False
        elif expect_operand and token != ")" and token not in _PRECEDENCE:
            return output[:complete_length] + complete_stack[::-1]
        elif not expect_operand and token in _PRECEDENCE:
            while stack and _PRECEDENCE.get(stack[-1], 0) >= _PRECEDENCE[token]:
                output.append(stack.pop())
            stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            while (operator := stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
        if not expect_operand and not depth:
            complete_length = len(output)
            complete_stack = list(stack)
    if expect_operand or depth:
        raise ValueError("the licence expression is incomplete")
    return output + stack[::-1]


def extract_license_labels(postfix: Sequence[str]) -> list[str]:
    """Return the labels of all licences in a postfix expression, excluding exceptions."""
    next_tokens = [*postfix[1:], ""]
    return [
        spdx_to_label(token)
        for token, next_token in zip(postfix, next_tokens)
        if token not in _PRECEDENCE and next_token != "with"
    ]


def evaluate(postfix: Sequence[str]) -> LicenseTerms:
    """Evaluate a postfix licence expression.

    ``or`` selects the more open operand, ``and`` requires both, and a ``with`` exception relaxes strong copyleft to
    weak copyleft.
    """
    stack: list[LicenseTerms] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(
                LicenseTerms(openness(spdx_to_label(token)), (spdx_to_label(token),))
            )
            continue
        right, left = stack.pop(), stack.pop()
        if token == "or":
            stack.append(right if right.openness > left.openness else left)
        elif token == "and":
            combined_licenses = tuple(dict.fromkeys(left.licenses + right.licenses))
            stack.append(
                LicenseTerms(min(left.openness, right.openness), combined_licenses)
            )
        else:
            stack.append(
                left._replace(openness=OPENNESS["lgpl"])
                if left.openness == OPENNESS["gpl"]
                else left
            )
    return stack.pop()


def _tokenize(text: str, start: int) -> Iterator[str]:
    while match := _TOKEN.match(text, start):
        yield match[1]
        start = match.end()
