"""Vectorised CRC-32 feature hashing of the word n-grams in a batch of texts.

Each distinct n-gram is hashed once. N-grams of equal length form the rows of a byte matrix, and their checksums are
updated together, one column at a time. The bucket ids are then mapped back to every occurrence of each n-gram.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from liftwatch.llm.spans import (
    find_words,
    numbered,
    expand_ranges,
    prefix_sums,
    word_codes,
)
from liftwatch.llm.texts import texts_to_bytes

# The reflected CRC-32 polynomial, and the mask used as both the initial value and the final XOR.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)

# Maximum matrix width. Longer n-grams are chunked, so a text without spaces does not cost one iteration per byte.
_WIDTH = 64

# Lower-cases ASCII letters and maps non-alphanumeric ASCII bytes to zero. Non-ASCII bytes are unchanged.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(256)
).lower()


def _build_crc_table() -> np.ndarray:
    registers = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        registers = (registers >> 1) ^ (registers & 1) * _POLYNOMIAL
    return registers


_CRC_TABLE = _build_crc_table()


def ngram_buckets(
    texts: pa.Array, max_words: int, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``max_words``, yield the bucket ids of all n-grams in order and the n-gram count per text."""
    data, offsets = texts_to_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    words = find_words(data > 0, offsets)
    word_bytes = data[data > 0]
    word_ids = word_codes(word_bytes, words)
    ends = prefix_sums(words.stops - words.starts)
    joined_words = np.insert(word_bytes, ends[1:], ord(" "))
    starts = ends + np.arange(len(ends))
    ngram_ids = word_ids.copy()
    for n in range(1, max_words + 1):
        _, positions = expand_ranges(words.firsts[:-1], words.firsts[1:] - n + 1)
        if n > 1:
            ngram_ids[positions] = numbered(
                ngram_ids[positions] * len(word_ids) + word_ids[positions + n - 1]
            )
        current_ids = ngram_ids[positions]
        position_by_id = np.zeros(current_ids.max(initial=-1) + 1, np.int64)
        position_by_id[current_ids] = positions
        checksums = crc32_of_spans(
            joined_words, starts[position_by_id], starts[position_by_id + n] - 1
        )
        yield (checksums % num_buckets)[current_ids], np.maximum(
            np.diff(words.firsts) - n + 1, 0
        )


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of each span of ``data``, matching ``zlib.crc32``. Spans must be non-empty."""
    span_ids, chunks_after = expand_ranges(0, -((starts - stops) // _WIDTH))
    chunk_stops = stops[span_ids] - chunks_after * _WIDTH
    chunk_starts = np.maximum(chunk_stops - _WIDTH, starts[span_ids])
    registers = (chunk_starts == starts[span_ids]) * _ALL_ONES
    widths = (chunk_stops - chunk_starts).astype(np.uint8)
    chunks_by_width = np.split(
        np.argsort(widths, kind="stable"), np.cumsum(np.bincount(widths))
    )
    for width, chunks in enumerate(chunks_by_width):
        if len(chunks):
            registers[chunks] = _update_crc(
                registers[chunks],
                sliding_window_view(data, width)[chunk_starts[chunks]],
            )
    return (
        np.bitwise_xor.reduceat(
            _shift_crc(registers, chunks_after), np.flatnonzero(chunks_after == 0)
        )
        ^ _ALL_ONES
    )


def _update_crc(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return each CRC register updated with the bytes in its row of ``matrix``."""
    for column in matrix.T:
        registers = _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _shift_crc(registers: np.ndarray, num_chunks: np.ndarray) -> np.ndarray:
    """Advance each register by ``num_chunks`` chunks of zeros. CRC is linear, so chunks can then be combined by XOR."""

    def apply_shift(values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [shift_table[256 * byte + (values >> 8 * byte & 0xFF)] for byte in range(4)]
        )

    single_bytes = np.concatenate(
        [np.arange(256, dtype=np.uint32) << 8 * byte for byte in range(4)]
    )
    shift_table = _update_crc(
        single_bytes, np.zeros((len(single_bytes), _WIDTH), np.uint8)
    )
    for bit in range(int(num_chunks.max(initial=0)).bit_length()):
        indices = np.flatnonzero(num_chunks >> bit & 1)
        registers[indices], shift_table = apply_shift(registers[indices]), apply_shift(
            shift_table
        )
    return registers
