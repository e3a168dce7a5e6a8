"""Dense text features for toxicity prediction, computed one batch of texts at a time."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftwatch.llm.texts import split_words

FEATURES = (
    "insult_density",
    "word_density",
    "strongest_word",
    "second_word",
    "stem_density",
    "strongest_stem",
    "second_stem",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_rate",
    "exclamation_rate",
    "punctuation_run_rate",
    "obfuscation_rate",
)

# Common English insults and profanity. Terms from other languages and communities are learned from the labels.
INSULTS = """
    asshole bastard bitch bullshit crap creep cretin damn dumb dumbass fool freak fuck fucking garbage idiot idiotic
    idiots imbecile jerk liar loser losers moron morons pathetic scum scumbag shit stupid ugly useless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves u ur du dich dir dein deine euch tu toi ton ta tes vous votre tú ti usted ustedes
""".split()

# Common leetspeak characters and the letters they replace.
_STAND_INS, _LETTERS = "013457@$", "oieastas"

# A stem is a fixed-length prefix, marked to distinguish it from a full word. It lets inflected forms share a weight.
_STEM_LETTERS, _STEM_MARK = 6, "-"

_OBFUSCATED_PATTERN = rf"\pL[{_STAND_INS}*]+\pL|^[@$]\pL|\pL\*\*"
_ELONGATED_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)


class Lexicon(NamedTuple):
    """Learned words and stems. ``weights[version, term]`` is in [0, 1], and is 0 if that version lacks the term."""

    terms: pa.Array
    weights: np.ndarray


def distinct_terms(texts: pa.Array) -> pa.Table:
    """Return one row per distinct word or stem (``term``) in each text, with the text's index as ``owner``."""
    vocabulary, token_ids, text_ids = split_words(texts, "@$*")
    normalized, _ = _normalize_spellings(vocabulary)
    terms = pa.concat_arrays([normalized, _stems(normalized)]).dictionary_encode()
    num_terms = len(terms.dictionary)
    term_ids = terms.indices.fill_null(-1).to_numpy().reshape(2, -1)[:, token_ids]
    text_ids, term_ids = np.divmod(
        _distinct((text_ids * num_terms + term_ids)[term_ids >= 0]), num_terms
    )
    return pa.table(
        {
            "owner": text_ids,
            "term": pa.DictionaryArray.from_arrays(term_ids, terms.dictionary),
        }
    )


def features(texts: pa.Array, lexicon: Lexicon, versions: np.ndarray) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text using its lexicon version. Texts without words get zeros."""
    vocabulary, token_ids, text_ids = split_words(texts, "@$*")
    normalized, is_obfuscated = _normalize_spellings(vocabulary)
    word_counts = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, word_values[token_ids], len(texts))

    is_insult, is_pronoun = (
        _to_numpy(pc.is_in(normalized, pa.array(words)))
        for words in (INSULTS, SECOND_PERSON)
    )
    toxicity = is_insult[token_ids].astype(float)
    lexicon_features = []
    for terms in (normalized, _stems(normalized)):
        term_ids = pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()[token_ids]
        positions = np.flatnonzero(term_ids >= 0)
        weights = lexicon.weights[versions[text_ids[positions]], term_ids[positions]]
        toxicity[positions] = np.maximum(toxicity[positions], weights)
        density = np.bincount(text_ids[positions], weights**2, len(texts)) / word_counts
        lexicon_features += [
            density,
            *_top_two_weights(text_ids[positions], weights, len(texts)),
        ]
    lengths = pc.utf8_length(vocabulary).to_numpy()
    return np.column_stack(
        [
            sum_by_text(is_insult) / word_counts,
            *lexicon_features,
            sum_by_text(is_pronoun) / word_counts,
            _proximity(
                toxicity, np.flatnonzero(is_pronoun[token_ids]), text_ids, len(texts)
            ),
            sum_by_text(pc.count_substring_regex(vocabulary, r"\p{Lu}").to_numpy())
            / np.maximum(sum_by_text(lengths), 1),
            sum_by_text(_to_numpy(pc.utf8_is_upper(vocabulary)) & (lengths > 2))
            / word_counts,
            pc.count_substring_regex(texts, "[!?]").to_numpy() / word_counts,
            pc.count_substring_regex(texts, "[!?#%&*]{2,}").to_numpy() / word_counts,
            sum_by_text(is_obfuscated) / word_counts,
        ]
    )


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _normalize_spellings(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words and undo obfuscation like ``st0pid`` or ``looooser``. Also return a mask of obfuscated words."""
    lowercased = pc.utf8_lower(vocabulary)
    is_obfuscated = pc.match_substring_regex(
        lowercased, f"{_OBFUSCATED_PATTERN}|{_ELONGATED_PATTERN}"
    )
    normalized = lowercased.filter(is_obfuscated)
    for symbol, letter in zip(_STAND_INS, _LETTERS):
        normalized = pc.replace_substring(normalized, symbol, letter)
    for letter in string.ascii_lowercase:
        normalized = pc.replace_substring_regex(normalized, f"{letter}{{3,}}", letter)
    return pc.replace_with_mask(lowercased, is_obfuscated, normalized), _to_numpy(
        is_obfuscated
    )


def _stems(words: pa.Array) -> pa.Array:
    """Return each word's stem, or null if the word has at most ``_STEM_LETTERS`` characters."""
    stems = pc.utf8_replace_slice(
        words, _STEM_LETTERS, np.iinfo(np.int32).max, _STEM_MARK
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), _STEM_LETTERS), stems, None)


def _top_two_weights(
    text_ids: np.ndarray, weights: np.ndarray, num_texts: int
) -> np.ndarray:
    order = np.lexsort((-weights, text_ids))
    rank = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    top_two = np.zeros((2, num_texts))
    top_two[rank[rank < 2], text_ids[rank < 2]] = weights[order][rank < 2]
    return top_two


def _proximity(
    toxicity: np.ndarray,
    pronoun_positions: np.ndarray,
    text_ids: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    """Return each text's maximum ratio of word toxicity to distance from the nearest second-person pronoun."""
    scores = np.zeros(num_texts)
    positions = np.flatnonzero(toxicity)
    for offset in (0, 1) if len(pronoun_positions) else ():
        nearest = pronoun_positions.take(
            np.searchsorted(pronoun_positions, positions) - offset, mode="clip"
        )
        inverse_distance = (text_ids[nearest] == text_ids[positions]) / np.maximum(
            np.abs(nearest - positions), 1
        )
        np.maximum.at(
            scores, text_ids[positions], toxicity[positions] * inverse_distance
        )
    return scores
