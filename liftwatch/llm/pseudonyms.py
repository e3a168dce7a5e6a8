"""Format-preserving pseudonymization of PII, implemented entirely in Spark SQL.

The text is split at every position where a pattern starts to match, including inside another match. Scanning left to
right, the longest valid value at each position is selected unless it overlaps an earlier selection, so a failed
validation never hides a real value.

A value that passes its format's validation is encoded as a list of mixed-radix digits. A keyed Feistel network permutes
these lists, and the result is written back in the original format with recomputed check digits. Equal values therefore
get equal pseudonyms across documents without a lookup table, distinct values never collide, and anyone with the secret
can reverse the mapping.

The round function is SHA-256, but this is not a certified FF1 cipher. A key derived from the secret appears in query
plans, so protect event logs as carefully as the secret itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from liftwatch.llm.pseudonym_formats import FORMATS, PROSE_PATTERN, Format, let
from liftwatch.llm.texts import TEXT, literal

_FEISTEL_ROUNDS = 10


def pseudonymize(
    documents: DataFrame,
    secret: str,
    kinds: Sequence[str] = tuple(FORMATS),
    reverse: bool = False,
) -> DataFrame:
    """Replace valid values of the given ``kinds`` in each row's ``text`` with pseudonyms.

    Adds a ``spans`` column with each replacement's ``kind``, ``start`` (zero-based character offset) and ``length``.
    Text length is preserved, and values that fail validation are left unchanged.

    With ``reverse``, detected values are mapped back to their originals. This can misread a pseudonym that happens to
    form a valid number with adjacent text; :func:`restore` avoids that ambiguity.

    Null text stays null and has no spans. Rows are processed independently, so ids and duplicates have no effect.
    """
    if not secret or not kinds or set(kinds) - set(FORMATS):
        raise ValueError(f"give a secret and some of the kinds {', '.join(FORMATS)}")
    formats = {kind: fmt for kind, fmt in FORMATS.items() if kind in kinds}
    lookahead = literal(
        rf"(?<!\w)(?!{PROSE_PATTERN})(?=({'|'.join(fmt.pattern for fmt in formats.values())})(?!\w))"
    )
    is_selected = "covered[at] = 0 AND match.value IS NOT NULL"
    replacement = _let_all(
        _permute_value(formats, secret, reverse), kind="match.kind", value="match.value"
    )
    remainder = f"substr(chunks[at + 1], IF({is_selected}, length(match.value), covered[at]) + 1)"
    segments = f"transform(found, (match, at) -> IF({is_selected}, {replacement}, '') || {remainder})"
    span = "named_struct('kind', match.kind, 'start', starts[at + 1] - 1, 'length', length(match.value))"
    spans = f"array_compact(transform(found, (match, at) -> IF({is_selected}, {span}, NULL)))"
    covered_length = "IF(state > 0, state, nvl(length(found[at].value), 0))"
    replaced = _let_all(
        f"named_struct('text', substr(chunks[0], 2) || array_join({segments}, ''), 'spans', {spans})",
        # Prepend a space so there is always a chunk before the first match.
        chunks=f"split(' ' || text, {lookahead})",
        starts=_scan_left("size(chunks)", "state + length(chunks[at])"),
        covered=_scan_left(
            "size(found)", f"greatest(0, {covered_length} - length(chunks[at + 1]))"
        ),
    )
    matches = f"transform(regexp_extract_all(text, {lookahead}, 1), value -> {_longest_valid_prefix(formats)})"
    result = let(
        "found",
        matches,
        f"IF(exists(found, match -> match.value IS NOT NULL), {replaced}, NULL)",
    )
    result_df = documents.selectExpr("struct(*) AS row", f"{TEXT} AS text").selectExpr(
        "row", f"{result} AS result"
    )
    row = col("row").withField("text", F.expr("nvl(result.text, row.text)"))
    return result_df.select(
        row.withField("spans", F.expr("nvl(result.spans, array())")).alias("row")
    ).select("row.*")


def restore(pseudonymized: DataFrame, secret: str) -> DataFrame:
    """Reverse :func:`pseudonymize` exactly, using the ``spans`` it recorded."""

    def substring(start: str, length: str) -> str:
        return f"array_join(transform(array_repeat({start}, {length}), (start, step) -> symbols[start + step]), '')"

    original = _let_all(
        _permute_value(FORMATS, secret, True),
        kind="span.kind",
        value=substring("span.start", "span.length"),
    )
    gap_length = (
        "nvl(get(spans, at + 1).start, size(symbols)) - span.start - span.length"
    )
    segments = f"transform(spans, (span, at) -> {original} || {substring('span.start + span.length', gap_length)})"
    text = let(
        "symbols",
        "split(text, '')",
        f"left(text, spans[0].start) || array_join({segments}, '')",
    )
    return pseudonymized.withColumn(
        "text", F.expr(f"IF(size(spans) > 0, {text}, text)")
    )


def _let_all(body: str, **bindings: str) -> str:
    """Wrap ``body`` in nested let bindings, each of which may reference the earlier ones."""
    for name, value in reversed(bindings.items()):
        body = let(name, value, body)
    return body


def _case_by_kind(branches: Mapping[str, str]) -> str:
    return (
        "CASE kind "
        + " ".join(f"WHEN '{kind}' THEN {expr}" for kind, expr in branches.items())
        + " END"
    )


def _longest_valid_prefix(formats: Mapping[str, Format]) -> str:
    """Build SQL for a struct of a match's ``kind`` and ``value``, its longest valid whole-word prefix or null."""
    conditions = {
        kind: f"value RLIKE {literal(f'^(?:{fmt.pattern})$')}"
        for kind, fmt in formats.items()
    }
    kind = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{kind}'" for kind, condition in conditions.items()
        )
        + " END"
    )
    is_valid = _case_by_kind(
        {
            kind: f"IF({conditions[kind]}, {fmt.valid}, false)"
            for kind, fmt in formats.items()
        }
    )
    candidate = let(
        "value", "substring_index(value, ' ', words)", f"IF({is_valid}, value, NULL)"
    )
    longest = f"aggregate(sequence(size(split(value, ' ')), 1), string(NULL), (best, words) -> nvl(best, {candidate}))"
    value_expr = _case_by_kind({kind: fmt.own for kind, fmt in formats.items()})
    return _let_all(
        f"named_struct('kind', kind, 'value', {longest})", kind=kind, value=value_expr
    )


def _permute_value(formats: Mapping[str, Format], secret: str, reverse: bool) -> str:
    """Build SQL for the replacement of a valid ``value`` of the given ``kind``."""
    read, radices, write = (
        _case_by_kind({kind: getattr(fmt, field) for kind, fmt in formats.items()})
        for field in ("read", "radices", "write")
    )
    return _let_all(
        write,
        radices=radices,
        numbers=_feistel(read, hashlib.sha256(secret.encode()).hexdigest(), reverse),
    )


def _feistel(digits: str, key: str, reverse: bool) -> str:
    """Build a Feistel network in SQL: each round shifts alternate digits by a keyed hash of the rest, mod ``radices``."""
    rounds, sign = (
        (f"sequence({_FEISTEL_ROUNDS}, 1)", "-")
        if reverse
        else (f"sequence(1, {_FEISTEL_ROUNDS})", "+")
    )
    fixed_half = "filter(state, (number, at) -> (at + round) % 2 = 1)"
    digest = f"sha2(concat_ws('|', '{key}', kind, string(round), string(radices), string({fixed_half})), 256)"
    shifted = (
        f"int(pmod(number {sign} pmod(xxhash64(digest, at), radices[at]), radices[at]))"
    )
    step = let(
        "digest",
        digest,
        f"transform(state, (number, at) -> IF((at + round) % 2 = 1, number, {shifted}))",
    )
    return (
        f"aggregate({rounds}, CAST({digits} AS array<int>), (state, round) -> {step})"
    )


def _scan_left(count: str, step: str) -> str:
    """Build SQL for all states of a ``count``-step fold from 0. ``step`` is SQL over ``state`` and its index ``at``.

    Spark copies a growing array at every step, so states are accumulated in blocks to limit the cost of many matches.
    """
    block_size = f"int(sqrt({count}) + 8)"
    append_state = f"(states, at) -> concat(states, array({let('state', 'element_at(states, -1)', step)}))"
    indexes = f"sequence(first, least(first + {block_size}, {count}) - 1)"
    states = f"slice(aggregate({indexes}, array(element_at(done, -1)), {append_state}), 2, {block_size})"
    return f"aggregate(sequence(0, {count} - 1, {block_size}), array(0), (done, first) -> concat(done, {states}))"
