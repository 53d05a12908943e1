"""Fuzzy hashing with the binary Golay code.

This is a perfect code: each 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. A word's
hash keys are the indices of the codewords that it and its 23 one-bit neighbours decode to, giving either one or six
keys. Two words within Hamming distance 2 share a neighbour, and therefore a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motefield.llm.frames import array_literal

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
_CORRECTABLE_BITS = 3
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def flip_patterns(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    ]


def codeword_indices(word: Column) -> Column:
    """Return the hash keys of a 23-bit word. A codeword's index is its 12 most significant bits."""
    data_bits = F.shiftright(word, _CHECK_BITS).cast("int")
    parity_table = array_literal(
        [_syndrome(index << _CHECK_BITS) for index in range(1 << INDEX_BITS)],
        "array<int>",
    )
    syndrome = F.get(parity_table, data_bits).bitwiseXOR(
        word.bitwiseAND((1 << _CHECK_BITS) - 1).cast("int")
    )
    corrections = F.get(
        array_literal(_index_corrections(), "array<array<int>>"), syndrome
    )
    return F.transform(corrections, lambda correction: data_bits.bitwiseXOR(correction))


def _syndrome(word: int) -> int:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        if word >> bit & 1:
            word ^= _GENERATOR << bit - _CHECK_BITS
    return word


@cache
def _index_corrections() -> list[list[int]]:
    """Return, for each syndrome, the XOR masks that map a word's data bits to the indices of its nearby codewords."""
    errors = {
        _syndrome(error): error for error in flip_patterns(WORD_BITS, _CORRECTABLE_BITS)
    }
    flip_syndromes = {flip: _syndrome(flip) for flip in flip_patterns(WORD_BITS, 1)}
    return [
        sorted(
            {
                (flip ^ errors[syndrome ^ delta]) >> _CHECK_BITS
                for flip, delta in flip_syndromes.items()
            }
        )
        for syndrome in range(1 << _CHECK_BITS)
    ]
