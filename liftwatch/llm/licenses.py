"""Detect licence notices and SPDX tags in a single Aho-Corasick pass per text, regardless of the number of phrases."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Mapping

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftwatch.functions import double
from liftwatch.llm import license_terms
from liftwatch.llm.license_terms import NOTICES, UNKNOWN_OPENNESS
from liftwatch.llm.texts import with_udf_fields

SPDX_TAG = "spdx license identifier"
MALFORMED = "malformed-expression"

_MATCH_SCHEMA = "struct<word bigint, phrase string, labels array<string>, binding array<string>, openness double>"

# Lower-cases ASCII letters and replaces non-alphanumeric ASCII bytes with spaces.
_WORD_BYTES = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES or byte > 127 else ord(" ") for byte in range(256)
).lower()

_TAG_SEPARATOR = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")


def scan_licenses(
    documents: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Add ``n_words``, the ordered notice and tag ``matches``, their distinct ``labels`` and an openness ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lower-cased. A phrase matches
    wherever its words appear consecutively, including within a longer phrase. Each match contains the 0-based index of
    its first ``word``, the ``phrase``, its licence ``labels``, the ``binding`` labels under the most permissive choice,
    and their ``openness``. Only known identifiers after a tag are matched, so trailing free text produces no label.

    ``score`` is the minimum openness of the matches, from 0 (no reuse) to 1 (unrestricted), or 0.5 if there are none.
    "All rights reserved" counts only if no licence is named, since many licence headers start with it.

    A null or empty text has no words. Rows are scanned independently, so ids and duplicates do not affect the result.
    """
    phrase_labels = {
        _normalize_text(phrase): label for phrase, label in notices.items()
    }
    scanned = with_udf_fields(
        documents,
        lambda: _build_scanner(phrase_labels),
        f"n_words bigint, matches array<{_MATCH_SCHEMA}>",
    )
    min_nonzero = "array_min(filter(matches.openness, openness -> openness > 0))"
    return scanned.withColumns(
        {
            "labels": expr("array_sort(array_distinct(flatten(matches.labels)))"),
            "score": expr(
                f"coalesce({min_nonzero}, array_min(matches.openness), {double(UNKNOWN_OPENNESS)})"
            ),
        }
    )


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


def _build_scanner(phrase_labels: Mapping[str, str]) -> Callable[[str], tuple]:
    automaton = ahocorasick.Automaton()
    for phrase in filter(None, [*phrase_labels, SPDX_TAG]):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan(text: str) -> tuple[int, list[tuple]]:
        normalized, matches = _normalize_text(text), []
        occurrences = list(_find_phrases(automaton, f" {normalized} "))
        for word_index, phrase in occurrences:
            if phrase != SPDX_TAG:
                label = phrase_labels[phrase]
                matches.append(
                    (
                        word_index,
                        phrase,
                        [label],
                        [label],
                        license_terms.openness(label),
                    )
                )
        if tag_indices := [
            word_index for word_index, phrase in occurrences if phrase == SPDX_TAG
        ]:
            matches.extend(_parse_tagged_expressions(text, tag_indices))
        return normalized.count(" ") + bool(normalized), sorted(matches)

    return scan


def _find_phrases(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[tuple[int, str]]:
    """Yield the starting word index and phrase of each match, in text order."""
    prev_start, word_index = 0, 0
    for start, phrase in sorted(
        (end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(padded_text)
    ):
        word_index += padded_text.count(" ", prev_start, start)
        prev_start = start
        yield word_index, phrase


def _parse_tagged_expressions(text: str, tag_indices: list[int]) -> Iterator[tuple]:
    """Parse the expression after each SPDX tag from the raw text, since normalisation strips parentheses and dots."""
    lowered = text.encode().lower()
    word_ends = [
        match.end()
        for match in re.finditer(b"[^ ]+", lowered.translate(_NORMALIZATION_TABLE))
    ]
    latin1_text = lowered.decode("latin-1")
    for word_index in tag_indices:
        try:
            postfix = license_terms.parse(
                latin1_text,
                _TAG_SEPARATOR.match(
                    latin1_text, word_ends[word_index + SPDX_TAG.count(" ")]
                ).end(),
            )
        except ValueError:
            yield word_index, SPDX_TAG, [MALFORMED], [], UNKNOWN_OPENNESS
            continue
        if postfix:
            terms = license_terms.evaluate(postfix)
            yield word_index, SPDX_TAG, license_terms.extract_license_labels(
                postfix
            ), list(terms.licenses), terms.openness
