"""Sum character n-gram weights over batches of URLs. Each substring is identified by a 64-bit hash key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from liftwatch.llm.spans import expand_ranges, prefix_sums
from liftwatch.llm.texts import iter_slices, texts_to_bytes

# The shifts and multipliers of the SplitMix64 finaliser.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

# Hash key of the empty string.
_EMPTY = np.zeros(1, np.int64)


class SubstringWeights:
    """Weight lookup built from a ``key``/``weight`` table for a full model or a shard. Missing keys default to 0."""

    def __init__(self, entries: pa.Table, order: int) -> None:
        self._keys = pd.Index(entries["key"].to_numpy())
        self._weights = np.append(entries["weight"].to_numpy(), 0)
        self._order = order

    def per_character(self, padded_urls: pa.Array) -> np.ndarray:
        """Return each URL's total substring weight divided by its length, excluding ``order`` padding characters."""
        totals = np.zeros(len(padded_urls), np.int64)
        for batch_slice in iter_slices(padded_urls):
            for url_ids, keys in _substrings(padded_urls[batch_slice], self._order):
                np.add.at(totals[batch_slice], url_ids, self._of(keys))
        return totals / (
            pc.utf8_length(padded_urls).to_numpy() - self._order
        ) + self._of(_EMPTY)

    def _of(self, keys: np.ndarray) -> np.ndarray:
        return self._weights[self._keys.get_indexer(keys)]


def distinct_lookup_keys(padded_urls: pa.Array, order: int) -> pa.Array:
    """Return the distinct keys that :meth:`SubstringWeights.per_character` looks up for the given URLs."""
    return pa.chunked_array(
        [_EMPTY, *(keys for _, keys in _substrings(padded_urls, order))]
    ).unique()


def keys_of(strings: pa.Array) -> pa.Array:
    """Return the hash key of each whole string. Intended for short strings."""
    lengths = pc.utf8_length(strings).to_numpy()
    keys = np.repeat(_EMPTY, len(strings))
    for length, ngram_keys in enumerate(
        _keys_by_length(strings, lengths.max(initial=0)), 1
    ):
        keys[lengths == length] = ngram_keys[np.cumsum(lengths)[lengths == length] - 1]
    return pa.array(keys)


def _substrings(
    padded_urls: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield URL indices and hash keys for each n-gram length up to ``order + 1``.

    Only n-grams ending at or after the last character of the start padding are included.
    """
    offsets = prefix_sums(pc.utf8_length(padded_urls).to_numpy())
    for length, keys in enumerate(_keys_by_length(padded_urls, order + 1), 1):
        url_ids, positions = expand_ranges(
            offsets[:-1] + max(order, length) - 1, offsets[1:]
        )
        yield url_ids, keys[positions]


def _keys_by_length(strings: pa.Array, max_length: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_length``, yield the n-gram hashes ending at each position of the concatenated strings."""
    code_points = np.frombuffer(
        texts_to_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    keys = np.zeros(len(code_points), np.uint64)
    for _ in range(max_length):
        keys = np.roll(keys, 1) + code_points + 1
        for shift, multiplier in _HASH_MIX_STEPS:
            keys = (keys ^ keys >> shift) * multiplier
        yield keys.view(np.int64)
