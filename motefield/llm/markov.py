"""Variable-order Markov models over the bytes of short strings, with Witten-Bell smoothing.

An n-gram of up to seven symbols is packed into a long, with the last symbol in the lowest bits. Symbols are nonzero,
so n-grams of different lengths never collide, and dropping the last symbol gives the context. A context followed by
a zero is the key for its escape probability: the probability mass reserved for the next shorter context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from motefield.llm.arrays import sizes_to_offsets, concat_ranges
from motefield.shipping import runs_on_executors

SYMBOL_BITS = 9
SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
MAX_ORDER = 6

_END, _START = 257, 258
_PREDICTED_SYMBOLS = 257


@runs_on_executors
def grams_by_length(strings: Sequence[bytes], order: int) -> Iterator[np.ndarray]:
    """For each context length from 0 to ``order``, yield the n-grams ending at every byte and end-of-string symbol."""
    lengths = np.array([len(string) for string in strings], np.int64)
    starts = sizes_to_offsets(lengths + order + 1)
    symbols = np.full(starts[-1], _START, np.int64)
    symbols[concat_ranges(starts[:-1] + order, lengths)] = (
        np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
    )
    symbols[starts[1:] - 1] = _END
    target_positions = concat_ranges(starts[:-1] + order, lengths + 1)
    ngrams = np.zeros(len(target_positions), np.int64)
    for lag in range(order + 1):
        ngrams = ngrams | symbols[target_positions - lag] << SYMBOL_BITS * lag
        yield ngrams


def suffix_masks(order: int) -> list[int]:
    """Return the bitmasks that extract an n-gram's suffix for each context length from 0 to ``order``."""
    return [(1 << SYMBOL_BITS * length) - 1 for length in range(1, order + 2)]


@dataclass(frozen=True)
class MarkovModel:
    """An interpolated Markov model stored as sorted lookup tables.

    P(symbol | context) = share(n-gram) + escape(context) * P(symbol | shorter context), where ``shares`` holds the
    discounted probabilities and ``escapes`` holds the escape probabilities.
    """

    order: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def from_shares(
        cls, order: int, ngrams: np.ndarray, probs: np.ndarray
    ) -> MarkovModel:
        """Build a model from discounted probabilities: n-gram count / (context count + number of distinct successors).

        The inputs also contain the escape entries.
        """
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        probs = probs[sort_indices]
        is_escape = ngrams & SYMBOL_MASK == 0
        return cls(
            order,
            ngrams[~is_escape],
            probs[~is_escape],
            ngrams[is_escape] >> SYMBOL_BITS,
            probs[is_escape],
        )

    def mean_log_likelihood(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return each string's mean log-likelihood (natural log) per symbol, including the end-of-string symbol."""
        sizes = np.array([len(string) + 1 for string in strings], np.int64)
        probability = np.full(sizes.sum(), 1 / _PREDICTED_SYMBOLS)
        for ngrams in grams_by_length(strings, self.order):
            escape = _lookup_sorted(
                self.contexts, self.escapes, ngrams >> SYMBOL_BITS, missing=1.0
            )
            probability = (
                _lookup_sorted(self.grams, self.shares, ngrams, missing=0.0)
                + escape * probability
            )
        return (
            np.add.reduceat(np.log(probability), sizes_to_offsets(sizes)[:-1]) / sizes
        )

    def longest_listed(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each n-gram's longest suffix in the model, and the last symbol's probability under it.

        Also exact for a partial model, provided it contains the suffixes and the context of each of its n-grams.
        """
        lengths = np.zeros(len(ngrams), np.int32)
        probability = np.full(len(ngrams), 1 / _PREDICTED_SYMBOLS)
        for mask in suffix_masks(self.order):
            discounted_prob = _lookup_sorted(
                self.grams, self.shares, ngrams & mask, missing=np.nan
            )
            escape = _lookup_sorted(
                self.contexts, self.escapes, (ngrams & mask) >> SYMBOL_BITS, missing=1.0
            )
            in_model = ~np.isnan(discounted_prob)
            probability = np.where(
                in_model, discounted_prob + escape * probability, probability
            )
            lengths += in_model
        return lengths, probability


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), missing)
    indices = np.searchsorted(keys[:-1], query_keys)
    return np.where(keys[indices] == query_keys, values[indices], missing)
