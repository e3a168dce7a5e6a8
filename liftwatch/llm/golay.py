"""The perfect (23, 12) Golay code as a fuzzy hash: every 23-bit word lies within three bits of exactly one codeword."""

from __future__ import annotations

import itertools

import numpy as np

WORD_BITS = 23
_CHECK_BITS = 11

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def flips(num_bits: int, radius: int) -> np.ndarray:
    """Return every XOR mask that flips at most ``radius`` of the lowest ``num_bits`` bits."""
    bit_sets = (
        bits
        for weight in range(radius + 1)
        for bits in itertools.combinations(range(num_bits), weight)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


# Lookup table from each syndrome to its error pattern of at most three bits.
_ERROR_PATTERNS = flips(WORD_BITS, 3)[np.argsort(_syndromes(flips(WORD_BITS, 3)))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of each word's nearest codeword."""
    return (words ^ _ERROR_PATTERNS[_syndromes(words)]) >> _CHECK_BITS
