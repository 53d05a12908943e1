"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, implemented in NumPy.

A word's embedding is the sum of a few embedding table rows, indexed by hashes of the full word and its prefixes, so
unseen forms of a known word are still recognised. Filters of several widths are convolved over the words, k-max
pooling keeps each filter's top activations, and a logistic layer combines them. Keeping the second-highest activation
too (Kalchbrenner, Grefenstette and Blunsom, 2014) lets the network distinguish an isolated word from repeated use.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np

from motefield.llm.arrays import run_starts
from motefield.llm.letters import GAP, letter_chunks
from motefield.shipping import runs_on_executors

_UNKNOWN = 0
_WORDS_PER_BATCH = 4096
_MIN_EVIDENCE_RATIO = 0.15
_LETTER_WEIGHT = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


@runs_on_executors
@dataclass(frozen=True)
class NetShape:
    """Network architecture and training hyperparameters."""

    bucket_bits: int = 22
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    pooled: int = 2
    steps: int = 500
    batch_size: int = 32
    learning_rate: float = 0.05
    seed: int = 0

    def encode(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield an array for each text, with one row of hash buckets per word. Words are runs of letters."""
        current_row, parts = 0, []
        for chunk in letter_chunks(texts):
            starts, buckets = self._word_buckets(chunk.codes)
            for row, words in zip(
                chunk.rows,
                np.split(buckets, np.searchsorted(starts, chunk.offsets[1:-1])),
            ):
                if row != current_row:
                    yield np.concatenate(parts)
                    current_row, parts = row, []
                parts.append(words)
        if parts:
            yield np.concatenate(parts)

    def _word_buckets(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_letter = codes != GAP
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1])
        gap_idx = boundaries[::2]
        last_idx = boundaries[1::2]
        # Mix each letter with its position in the word, so any prefix hash is a difference of cumulative sums.
        word_offsets = np.repeat(
            np.append(0, gap_idx).astype(np.uint32),
            np.diff(gap_idx, prepend=0, append=len(codes)),
        )
        mixed = (
            codes * _LETTER_WEIGHT
            + (np.arange(len(codes), dtype=np.uint32) - word_offsets)
        ) * _SPREAD
        sums = np.cumsum((mixed ^ mixed >> 15) * _SPREAD, dtype=np.uint32)
        ends = np.stack(
            [
                last_idx,
                *(
                    np.minimum(last_idx, gap_idx + length)
                    for length in self.stem_lengths
                ),
            ],
            axis=1,
        )
        hashes = (
            sums[ends]
            - sums[gap_idx, None]
            + np.arange(ends.shape[1], dtype=np.uint32) * _SPREAD
        )
        return gap_idx, (hashes >> 32 - self.bucket_bits).astype(np.int32)


class ConvNet:
    """Holds the network weights and implements training and inference.

    Each bucket that occurs in at least two training texts gets its own embedding row, so the network grows with the
    vocabulary rather than the number of buckets. All other buckets and the padding share a row of zeros.
    """

    def __init__(self, config: NetShape):
        self.shape = config
        rng = np.random.default_rng(config.seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        # All filters are stored at the maximum width, with narrower ones zero-padded on the right.
        self._reach = (np.arange(widths.max())[:, None, None] < widths).astype(
            np.float32
        )
        filter_shape = (widths.max(), config.dimensions, len(widths))
        self.row_of_bucket = np.full(1 << config.bucket_bits, _UNKNOWN, np.uint32)
        self.embeddings = np.zeros((1, config.dimensions), np.float32)
        self.filters = rng.normal(0, 0.1, filter_shape).astype(np.float32) * self._reach
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.full((config.pooled, len(widths)), 1 / len(widths), np.float32)
        self.output_bias = np.zeros(1, np.float32)

    def probability(self, words: np.ndarray) -> float:
        """Return the probability of label 1 for an encoded text of any length."""
        return float(
            _sigmoid(
                self._evidence(self.row_of_bucket.take(words)) + self.output_bias[0]
            )
        )

    def _evidence(self, words: np.ndarray) -> float:
        pooled, _ = self._pool(self._padded(words))
        return np.vdot(np.maximum(pooled + self.filter_bias, 0), self.output)

    def _padded(self, words: np.ndarray) -> np.ndarray:
        padding = np.full(
            (len(self.filters) - 1 + self.shape.pooled, words.shape[1]),
            _UNKNOWN,
            words.dtype,
        )
        return np.concatenate([words, padding])

    def _embed(self, words: np.ndarray) -> np.ndarray:
        return self.embeddings.take(np.moveaxis(words, -1, 0), axis=0).sum(axis=0)

    def _pool(self, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations in descending order, and the start positions of their windows."""
        width, _, num_filters = self.filters.shape
        weights = self.filters.reshape(-1, num_filters).T
        filter_idx = np.arange(num_filters)
        maxima, positions = [], []
        for start in range(0, len(padded) - width + 1, _WORDS_PER_BATCH):
            vectors = self._embed(padded[start : start + _WORDS_PER_BATCH + width - 1])
            windows = np.concatenate(
                [vectors[i : len(vectors) - width + 1 + i] for i in range(width)],
                axis=1,
            )
            activations = weights @ windows.T
            for _ in range(self.shape.pooled):
                max_idx = activations.argmax(axis=1)
                maxima.append(activations[filter_idx, max_idx])
                positions.append(max_idx + start)
                activations[filter_idx, max_idx] = -np.inf
        maxima = np.array(maxima)
        top_k = np.argsort(-maxima, axis=0, kind="stable")[: self.shape.pooled]
        return maxima[top_k, filter_idx], np.array(positions)[top_k, filter_idx]

    def fit(self, examples: Sequence[bytes], labels: np.ndarray) -> ConvNet:
        """Train on UTF-8 texts, minimising log loss with AdaGrad.

        If either class is missing, the model predicts the smoothed positive rate for every text.
        """
        positive_rate = (labels.sum() + 0.1) / (len(labels) + 1)
        self.output_bias[0] = np.log(positive_rate / (1 - positive_rate))
        if not 0 < labels.sum() < len(labels):
            return self
        doc_freq = np.zeros(len(self.row_of_bucket), np.int32)
        for words in self.shape.encode(examples):
            doc_freq[_distinct(words)] += 1
        vocab_buckets = np.flatnonzero(doc_freq > 1)
        self.row_of_bucket[vocab_buckets] = np.arange(1, len(vocab_buckets) + 1)
        self.embeddings = np.zeros(
            (len(vocab_buckets) + 1, self.shape.dimensions), np.float32
        )
        texts = [
            self.row_of_bucket.take(words) for words in self.shape.encode(examples)
        ]
        self._start_from_counts(texts, labels)
        # Pooled activations are non-negative, so start the decision boundary midway between the class median scores.
        scores = np.array([self._evidence(words) for words in texts])
        self.output_bias -= (
            np.median(scores[labels == 0]) + np.median(scores[labels == 1])
        ) / 2

        rng = np.random.default_rng(self.shape.seed)
        weights = (
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )
        accumulators = [np.full_like(weight, 0.01) for weight in weights]
        for _ in range(self.shape.steps):
            batch = rng.integers(len(texts), size=self.shape.batch_size)
            rows, gradients = self.gradients(
                [texts[index] for index in batch], labels[batch]
            )
            for weight, acc, gradient, update_idx in zip(
                weights, accumulators, gradients, (rows, ..., ..., ..., ...)
            ):
                acc[update_idx] += gradient**2
                weight[update_idx] -= (
                    self.shape.learning_rate * gradient / np.sqrt(acc[update_idx])
                )
        return self

    def _start_from_counts(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialise the first embedding dimension to a conservative log ratio of per-class document frequencies.

        Each pooled activation backpropagates to a single window, so with random initialisation it would take many
        examples to find one predictive word among hundreds. A word is initialised to zero if every positive text
        containing it also contains a far more predictive word, as with rare words in a heavily duplicated text.
        """
        distinct_rows = [_distinct(words[words != _UNKNOWN]) for words in texts]
        doc_freq = np.zeros((2, len(self.embeddings)), np.float32)
        for rows, label in zip(distinct_rows, labels):
            doc_freq[int(label), rows] += 1
        pos_rate_lower = (
            np.maximum(doc_freq[1] - np.sqrt(2 * doc_freq[1]), 0) / labels.sum()
        )
        neg_rate_upper = (doc_freq[0] + np.sqrt(doc_freq[0]) + 1) / (
            len(labels) - labels.sum()
        )
        log_ratio = np.log(np.maximum(pos_rate_lower / neg_rate_upper, 1))
        evidence = doc_freq[1] * log_ratio**2
        is_predictive = np.zeros(len(log_ratio), bool)
        for rows in compress(distinct_rows, labels):
            is_predictive[rows] |= evidence[rows] >= _MIN_EVIDENCE_RATIO * evidence[
                rows
            ].max(initial=0)
        self.embeddings[:, 0] = log_ratio * is_predictive
        self.filters[0, 0] += 1 / texts[0].shape[1]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedding rows used and the gradients of the mean log loss with respect to all weights.

        ``texts`` must be encoded as embedding row indices.
        """
        padded = [self._padded(words) for words in texts]
        pooled, starts = zip(*map(self._pool, padded))
        # Axes: text, pooled activation, filter, position in the window, and hash (full word or prefix).
        windows = np.stack(
            [
                words[pos[..., None] + np.arange(len(self.filters))]
                for words, pos in zip(padded, starts)
            ]
        )
        features = np.maximum(np.stack(pooled) + self.filter_bias, 0)
        probabilities = _sigmoid(np.tensordot(features, self.output) + self.output_bias)
        errors = ((probabilities - labels) / len(labels)).astype(np.float32)[
            :, None, None
        ]
        grad_pooled = errors * self.output * (features > 0)

        rows, inverse_idx = np.unique(windows, return_inverse=True)
        grad_words = np.einsum("tpf,wdf->dtpfw", grad_pooled, self.filters).repeat(
            windows.shape[-1], axis=-1
        )
        grad_embeddings = np.stack(
            [np.bincount(inverse_idx.ravel(), grad.ravel()) for grad in grad_words],
            axis=1,
        )
        grad_embeddings[rows == _UNKNOWN] = 0
        grad_filters = (
            np.einsum("tpf,tpfwd->wdf", grad_pooled, self._embed(windows)) * self._reach
        )
        return rows, [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=(0, 1)),
            (errors * features).sum(axis=0),
            errors.sum(),
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_starts(sorted_values)]


def _sigmoid(logit):
    return np.exp(-np.logaddexp(0.0, -np.asarray(logit, np.float64)))
