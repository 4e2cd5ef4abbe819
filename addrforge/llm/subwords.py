"""A text classifier on averaged subword embeddings (Joulin et al., 2017), trained in NumPy.

Each passage is represented as a bag of hashed character n-grams, whose mean embedding feeds a
linear softmax layer. An unseen misspelling shares most of a word's n-grams, so its vector is close.

Averaging over a long document would dilute a short toxic section. Each text is therefore split into
even passages of bounded length, and its odds of label 1 are the power mean of the passage odds. A
low exponent lets several toxic passages outweigh a single ambiguous word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from addrforge.llm.batches import RaggedArray, lengths_to_offsets, split_on_whitespace

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
NGRAM_LENGTHS = range(3, 8)
# Order 1 would be dominated by the top-scoring passage; order 0 would average over the whole text.
POOLING_ORDER = 0.25
# Zero-pad smaller bags so that a few n-grams, as in "ha ha ha", cannot dominate the score.
MIN_BAG_SIZE = 80

# Block sizes that keep temporary arrays small regardless of the sample size.
_WORDS_PER_BLOCK = 1 << 13
_MEMBERS_PER_BLOCK = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”…"
# Learning rates for embeddings, weights and biases, and the embedding weight decay per epoch.
_EMBEDDING_RATE = 3.0
_WEIGHT_RATE = 0.02
_BIAS_RATE = 0.05
_DECAY = 0.005


def subwords(words: pa.Array) -> RaggedArray:
    """Return the n-gram hash buckets of each word, lowercased and wrapped in ``<`` and ``>``."""
    starts = range(0, max(len(words), 1), _WORDS_PER_BLOCK)
    blocks = [
        _hashed_ngrams(words[start : start + _WORDS_PER_BLOCK]) for start in starts
    ]
    lengths = np.concatenate([block.lengths for block in blocks])
    return RaggedArray(
        np.concatenate([block.values for block in blocks]), lengths_to_offsets(lengths)
    )


def _hashed_ngrams(words: pa.Array) -> RaggedArray:
    normalized = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION).cast(pa.string())
    wrapped = pc.binary_join_element_wise("<", normalized, ">", "")
    utf32 = RaggedArray.of_bytes(wrapped).values.tobytes().decode().encode("utf-32-le")
    chars = RaggedArray(
        np.frombuffer(utf32, np.uint32),
        lengths_to_offsets(pc.utf8_length(wrapped).to_numpy()),
    )
    num_chars = len(chars.values)
    padded = np.pad(chars.values, (0, NGRAM_LENGTHS.stop))
    hashes = np.zeros(num_chars, np.uint32)
    buckets = np.empty((num_chars, len(NGRAM_LENGTHS)), np.int32)
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = (
            (hashes ^ hashes >> 15) + padded[length - 1 :][:num_chars]
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets[:, NGRAM_LENGTHS.index(length)] = hashes >> 32 - BUCKET_BITS
    remaining = np.repeat(chars.offsets[1:], chars.lengths) - np.arange(num_chars)
    ngram_counts = sum(
        np.maximum(chars.lengths - length + 1, 0) for length in NGRAM_LENGTHS
    )
    return RaggedArray(
        buckets[remaining[:, None] >= NGRAM_LENGTHS], lengths_to_offsets(ngram_counts)
    )


@dataclass(frozen=True)
class Bags:
    """Bags of n-grams: maps ``texts`` to passages, ``passages`` to words, ``words`` to buckets."""

    texts: RaggedArray
    passages: RaggedArray
    words: RaggedArray

    @staticmethod
    def of(texts: pa.Array, passage_words: int) -> Bags:
        """Split full texts into passages. A null or blank text yields one empty passage."""
        vocab, token_ids = split_on_whitespace(texts)
        counts = np.maximum(-(-token_ids.lengths // passage_words), 1)
        passages = RaggedArray(np.arange(counts.sum()), lengths_to_offsets(counts))
        text_idx = passages.owners
        local_starts = (
            (passages.values - passages.offsets[text_idx])
            * token_ids.lengths[text_idx]
            // counts[text_idx]
        )
        starts = np.append(
            token_ids.offsets[text_idx] + local_starts, len(token_ids.values)
        )
        return Bags(passages, RaggedArray(token_ids.values, starts), subwords(vocab))

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.maximum(_segment_sum(self.words.lengths, self.passages), MIN_BAG_SIZE)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each passage's bag of n-grams."""
        return (
            _segment_sum(_segment_sum(values, self.words), self.passages) / self._sizes
        )

    def spread(self, passage_grads: np.ndarray, num_buckets: int) -> np.ndarray:
        """Backpropagate gradients from passages to buckets (the transpose of :meth:`means`)."""
        word_grads = _scatter_add(
            passage_grads / self._sizes, self.passages, len(self.words)
        )
        return _scatter_add(word_grads, self.words, num_buckets)

    def pool(self, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's pooled log odds and each passage's pooling weight."""
        max_log_odds = np.maximum.reduceat(log_odds, self.texts.offsets[:-1])
        powers = np.exp(
            POOLING_ORDER * (log_odds - np.repeat(max_log_odds, self.texts.lengths))
        )
        totals = _segment_sum(powers, self.texts)
        weights = powers / np.repeat(totals, self.texts.lengths)
        return (
            max_log_odds + np.log(totals / self.texts.lengths) / POOLING_ORDER,
            weights,
        )


def _blocks(segments: RaggedArray) -> Iterator[tuple[slice, RaggedArray]]:
    """Yield (row slice, block) pairs that cover a ragged array without splitting any row."""
    boundaries = np.searchsorted(
        segments.offsets, range(0, len(segments.values), _MEMBERS_PER_BLOCK)
    )
    for start, stop in pairwise(np.union1d(boundaries, [len(segments)]).tolist()):
        offsets = segments.offsets[start : stop + 1]
        values = segments.values[offsets[0] : offsets[-1]]
        yield slice(start, stop), RaggedArray(values, offsets - offsets[0])


def _segment_sum(values: np.ndarray, indices: RaggedArray) -> np.ndarray:
    sums = np.zeros(len(indices), values.dtype)
    for row_slice, block in _blocks(indices):
        sums[row_slice] = RaggedArray(values.take(block.values), block.offsets).sums()
    return sums


def _scatter_add(
    values: np.ndarray, indices: RaggedArray, output_size: int
) -> np.ndarray:
    values = values.astype(np.float64, copy=False)
    sums = np.zeros(output_size)
    for row_slice, block in _blocks(indices):
        np.add.at(sums, block.values, np.repeat(values[row_slice], block.lengths))
    return sums


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, equivalent to a two-class softmax."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class SubwordClassifier:
    """A softmax classifier over the ``embeddings`` of ``buckets``; other buckets embed as zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    passage_words: int

    @cached_property
    def _margins(self) -> np.ndarray:
        """Per-bucket margins. Both layers are linear, so weights can be applied before the mean."""
        margins = np.zeros(BUCKETS)
        margins[self.buckets] = self.embeddings @ (self.weights[1] - self.weights[0])
        return margins

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text."""
        bags = Bags.of(texts, self.passage_words)
        return sigmoid(
            bags.pool(bags.means(self._margins) + self.biases[1] - self.biases[0])[0]
        )


class _MomentumOptimizer:
    """Gradient descent with momentum, normalized by a running RMS of the largest gradient.

    The whole array shares one scale. Per-parameter scaling would let rare n-grams learn as fast as
    informative ones, and the model would overfit the training texts.
    """

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values = values.astype(np.float32)
        self._rate = learning_rate
        self._momentum = np.zeros_like(self.values)
        self._steepest = 0.0
        self._steps = 0

    def step(self, grads: np.ndarray) -> None:
        self._steps += 1
        ema_weight = max(1 / self._steps, 0.1)
        self._momentum += ema_weight * (grads - self._momentum)
        self._steepest += ema_weight * (
            float(np.abs(grads).max(initial=0)) ** 2 - self._steepest
        )
        self.values -= self._rate / (self._steepest**0.5 + 1e-6) * self._momentum


def train(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    embedding_dim: int,
    passage_words: int,
    epochs: int,
) -> SubwordClassifier:
    """Jointly fit the embeddings and softmax on cross-entropy weighted by ``sample_weights``."""
    bags = Bags.of(texts, passage_words)
    pa.default_memory_pool().release_unused()
    word_counts = np.bincount(bags.passages.values, minlength=len(bags.words))
    bucket_counts = _scatter_add(word_counts, bags.words, BUCKETS)
    buckets = np.flatnonzero(bucket_counts)
    embedding_idx = (np.cumsum(bucket_counts > 0, dtype=np.int32) - 1)[
        bags.words.values
    ]
    bags = replace(bags, words=RaggedArray(embedding_idx, bags.words.offsets))
    # Damp frequent n-grams, whose large gradients would otherwise determine the shared step size.
    damping = (1 / (1 + bucket_counts[buckets] / len(labels))).astype(np.float32)

    rng = np.random.default_rng(0)
    embeddings = _MomentumOptimizer(
        np.zeros((len(buckets), embedding_dim)), _EMBEDDING_RATE
    )
    weights = _MomentumOptimizer(
        rng.normal(0, embedding_dim**-0.5, (2, embedding_dim)), _WEIGHT_RATE
    )
    biases = _MomentumOptimizer(
        np.log(np.bincount(labels, sample_weights, 2) + 0.5), _BIAS_RATE
    )
    # With two classes, the logit gradients are equal and opposite.
    signs = np.array([-1, 1], np.float32)
    for _ in range(epochs if len(buckets) else 0):
        weight_diff = signs @ weights.values
        margins = bags.means(embeddings.values @ weight_diff) + signs @ biases.values
        log_odds, pooling_weights = bags.pool(margins)
        errors = (sigmoid(log_odds) - labels) * sample_weights
        passage_grads = np.repeat(errors, bags.texts.lengths) * pooling_weights
        bucket_grads = bags.spread(passage_grads, len(buckets)).astype(np.float32)
        weights.step(np.outer(signs, bucket_grads @ embeddings.values))
        biases.step(signs * errors.sum())
        embeddings.step(np.outer(bucket_grads * damping, weight_diff))
        embeddings.values *= 1 - _DECAY
    params = embeddings.values, weights.values, biases.values
    return SubwordClassifier(buckets, *params, passage_words)
