"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, whose 12 message
bits are its *index*. Decoding a word and its 23 neighbours gives one index, or six if the word is
on the boundary of its Hamming sphere. Two words within distance 2 share a neighbour, and therefore
an index.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
NUM_NEARBY_INDICES = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six indices per word, starting with its own.

    A word on the boundary of its Hamming sphere gets five neighbouring indices. Any other word
    repeats its own.
    """
    return (words >> CHECK_BITS)[:, None] ^ _index_changes()[_syndromes(words)]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _index_changes() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's message bits into nearby indices."""
    bit_masks = 1 << np.arange(WORD_BITS)
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    errors = errors[np.argsort(_syndromes(errors))]
    neighbour_errors = bit_masks ^ errors[_syndromes(errors[:, None] ^ bit_masks)]
    table = np.repeat(errors[:, None], NUM_NEARBY_INDICES, axis=1)
    for row, patterns in zip(table, neighbour_errors.tolist()):
        if other_patterns := sorted(set(patterns) - {row[0]}):
            row[1:] = other_patterns
    return table >> CHECK_BITS
