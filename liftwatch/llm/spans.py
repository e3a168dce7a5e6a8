"""Words represented as byte spans, so a task can process a whole slice of texts with vectorized operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from liftwatch.llm.texts import TEXT, bytes_to_texts, iter_slices, texts_to_bytes


class WordSpans(NamedTuple):
    """Word ``i`` spans bytes ``starts[i]:stops[i]``; ``firsts[t]`` is the index of the first word of text ``t``."""

    starts: np.ndarray
    stops: np.ndarray
    firsts: np.ndarray


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_words(word_mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the contiguous spans of bytes set in ``word_mask``, splitting at the text boundaries in ``offsets``."""
    is_mid_word = np.zeros(len(word_mask) + 1, bool)
    is_mid_word[1:-1] = word_mask[:-1] & word_mask[1:]
    is_mid_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_mid_word[:-1])
    stops = np.flatnonzero(word_mask & ~is_mid_word[1:]) + 1
    return WordSpans(starts, stops, np.searchsorted(starts, offsets))


def word_codes(word_bytes: np.ndarray, words: WordSpans) -> np.ndarray:
    """Dictionary-encode words, given their concatenated bytes without separators."""
    return numbered(bytes_to_texts(word_bytes, prefix_sums(words.stops - words.starts)))


def numbered(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive integers starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def expand_ranges(
    starts: np.ndarray | int, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges, returning the range index and value of each element."""
    lengths = np.maximum(stops - starts, 0)
    range_indexes = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indexes,
        np.arange(len(range_indexes))
        + (starts - prefix_sums(lengths)[:-1])[range_indexes],
    )


def word_count() -> Column:
    """Return a column with the number of words in each row's text, split on ASCII whitespace."""

    def count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for rows in iter_slices(texts):
            data, offsets = texts_to_bytes(texts[rows])
            counts[rows] = np.diff(
                find_words(non_whitespace_mask(data), offsets).firsts
            )
        return pa.array(counts)

    return arrow_udf(count, "bigint")(expr(TEXT))
