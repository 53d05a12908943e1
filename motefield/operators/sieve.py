"""Bloom filtering of a large table before a join, to avoid shuffling rows that cannot match."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.operators.skew import key_hash
from motefield.workspace import materialize

_KEYS_PER_WORD = 4
_MOST_WORDS = 2**20
# Offsets of the four 6-bit fields of the key hash that select which bits to set in a word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


class KeyBloomFilter:
    """Bloom filter on the keys of ``wanted`` that splits possible matches from definite non-matches without a shuffle.

    The filter is stored as a broadcast table of 64-bit words. Its size is capped, so the false positive rate rises
    beyond roughly four million keys, but there are never false negatives.
    """

    def __init__(self, wanted: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._types = wanted.select(*keys).dtypes
        hashed_key = key_hash(keys)
        one = F.lit(1).cast("long")
        positions = (
            F.shiftrightunsigned(hashed_key, offset).cast("int") % 64
            for offset in _HASH_BIT_OFFSETS
        )
        self._bits = reduce(
            lambda a, b: a.bitwiseOR(b),
            (F.call_function("shiftleft", one, pos) for pos in positions),
        )
        self._word = F.pmod(
            hashed_key, F.lit(min(_MOST_WORDS, wanted.count() // _KEYS_PER_WORD + 1))
        )
        words_df = wanted.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_bits")
        )
        self._words = F.broadcast(materialize(words_df, "sieve"))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in ``wanted``, plus any false positives."""
        return rows.join(self._words, self._passes(rows), "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, the exact complement of :meth:`candidates`."""
        return rows.join(self._words, self._passes(rows), "left_anti")

    def _passes(self, rows: DataFrame) -> Column:
        if rows.select(*self._keys).dtypes != self._types:
            raise TypeError(
                f"the rows and the wanted keys must have the same types in {self._keys}"
            )
        return (self._word == F.col("_word")) & (
            self._bits.bitwiseAND(F.bitwise_not("_bits")) == 0
        )
