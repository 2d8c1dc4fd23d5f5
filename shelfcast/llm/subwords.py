"""A character n-gram text classifier, based on Joulin, Grave, Bojanowski and Mikolov (EACL 2017).

Each word's n-grams are hashed to embedding buckets. A text is represented by the mean of its n-gram
embeddings, which a linear softmax layer maps to class probabilities. Out-of-vocabulary words, such
as misspellings, still share most of their n-grams with words seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.texts import (
    GOLDEN_GAMMA,
    Words,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
)

_TRAINING_CHUNK_BYTES = 256 * 1024
_SMOOTHING_TEXTS = 40


@dataclass(frozen=True)
class SubwordSettings:
    """Hyperparameters for the n-grams, embeddings and optimiser."""

    shortest: int = 3
    longest: int = 5
    bucket_bits: int = 19
    dimensions: int = 8
    epochs: int = 5
    embedding_rate: float = 10.0
    softmax_rate: float = 0.5
    seed: int = 42

    def __post_init__(self):
        if not 1 <= self.shortest <= min(3, self.longest):
            raise ValueError("shortest must be from 1 to 3, and no more than longest")


@dataclass(frozen=True)
class SubwordClassifier:
    """Trained embeddings and softmax weights. The model size depends only on the settings."""

    settings: SubwordSettings
    embeddings: np.ndarray
    weights: np.ndarray

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each full text's logits under a uniform class prior, and its word count."""
        words = Words.of(pc.utf8_lower(texts))
        buckets, offsets = _hash_subwords(words.vocabulary, self.settings)
        word_sums = [_segment_sums(dim[buckets], offsets) for dim in self.embeddings]
        text_sums = np.column_stack(
            [_segment_sums(dim[words.codes], words.offsets) for dim in word_sums]
        )
        ngram_counts = _segment_sums(np.diff(offsets)[words.codes], words.offsets)
        return (
            text_sums / np.maximum(ngram_counts, 1)[:, None]
        ) @ self.weights, words.counts


def train(
    texts: pa.Array, labels: np.ndarray, num_classes: int, settings: SubwordSettings
) -> SubwordClassifier:
    """Train the embeddings and softmax weights jointly with SGD, one text per step.

    Each embedding has its own learning rate (AdaGrad), since an informative n-gram may contribute
    only a thousandth of a text's mean. The rate is scaled by the n-gram's class association. The
    softmax bias is fixed to the class priors and excluded from the model, so callers can supply
    other priors. Training is deterministic for the same texts in the same order.
    """
    rng = np.random.default_rng(settings.seed)
    ngram_bags = list(_iter_bucket_counts(texts, settings))
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    weights = rng.normal(size=(settings.dimensions, num_classes)).astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=num_classes) + 1).astype(np.float32)
    embedding_grad_sq_sum = np.full(len(embeddings), 1e-5, np.float32)
    softmax_grad_sq_sum = 1e-3
    learning_rates = settings.embedding_rate * _compute_bucket_relevance(
        ngram_bags, labels, len(embeddings)
    )

    for _ in range(settings.epochs):
        for text_index in rng.permutation(len(ngram_bags)):
            buckets, counts = ngram_bags[text_index]
            frequencies = counts.astype(np.float32) / np.float32(max(counts.sum(), 1))
            vectors = embeddings.take(buckets, axis=0)
            hidden = frequencies @ vectors
            logit_grad = softmax(hidden @ weights + bias)
            logit_grad[labels[text_index]] -= 1

            hidden_grad = weights @ logit_grad
            grad_sq_sum = embedding_grad_sq_sum.take(buckets) + frequencies**2 * (
                hidden_grad @ hidden_grad
            )
            embedding_grad_sq_sum[buckets] = grad_sq_sum
            vectors -= np.outer(
                learning_rates.take(buckets) * frequencies / np.sqrt(grad_sq_sum),
                hidden_grad,
            )
            embeddings[buckets] = vectors

            softmax_grad_sq_sum += (hidden @ hidden) * (logit_grad @ logit_grad)
            weights -= (
                settings.softmax_rate
                / np.sqrt(softmax_grad_sq_sum)
                * np.outer(hidden, logit_grad)
            )

    # The weights have rank at most num_classes, so only that subspace of the embeddings is needed.
    basis, weights = np.linalg.qr(weights)
    return SubwordClassifier(settings, basis.T @ embeddings.T, weights)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _hash_subwords(
    vocabulary: pa.Array, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Pad words with boundary markers and return their n-gram buckets and per-word offsets."""
    padded = "".join(f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(
        (padded + " " * settings.longest).encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(padded))

    ngram_sizes = np.arange(settings.shortest, settings.longest + 1)
    buckets = np.empty((len(padded), len(ngram_sizes)), np.int32)
    hashes = np.full(len(padded), GOLDEN_GAMMA)
    for size in range(1, settings.longest + 1):
        hashes = (
            hashes ^ code_points[size - 1 : size - 1 + len(padded)]
        ) * GOLDEN_GAMMA
        if size >= settings.shortest:
            buckets[:, size - settings.shortest] = hashes >> (64 - settings.bucket_bits)
    ngrams_per_word = np.maximum(lengths[:, None] - ngram_sizes + 1, 0).sum(axis=1)
    return buckets[remaining_chars[:, None] >= ngram_sizes], lengths_to_offsets(
        ngrams_per_word
    )


def _iter_bucket_counts(
    texts: pa.Array, settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their counts."""
    for chunk in iter_chunks(pc.binary_length(texts).to_numpy(), _TRAINING_CHUNK_BYTES):
        words = Words.of(pc.utf8_lower(texts[chunk]))
        buckets, offsets = _hash_subwords(words.vocabulary, settings)
        for start, end in zip(words.offsets, words.offsets[1:]):
            codes = words.codes[start:end]
            text_buckets = buckets[
                concat_ranges(offsets[codes], offsets[codes + 1] - offsets[codes])
            ]
            unique_buckets, counts = np.unique(text_buckets, return_counts=True)
            yield unique_buckets, counts.astype(
                np.min_scalar_type(counts.max(initial=0))
            )


def _compute_bucket_relevance(
    ngram_bags: list, labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Score each bucket's strongest class association as a squared, smoothed log-count ratio.

    The ratio follows Wang and Manning (ACL 2012). It is near zero for n-grams common to all
    classes, and for n-grams so rare that they would only cause overfitting.
    """

    def count_docs_per_bucket(text_indices: np.ndarray) -> np.ndarray:
        counts = np.zeros(num_buckets, np.float32)
        for text_index in text_indices:
            counts[ngram_bags[text_index][0]] += 1
        return counts

    total_counts = count_docs_per_bucket(np.arange(len(ngram_bags)))
    max_log_ratio = np.zeros(num_buckets, np.float32)
    for label in np.unique(labels):
        class_counts = count_docs_per_bucket(np.flatnonzero(labels == label))
        class_fraction = (float(class_counts.sum()) + 1) / (
            float(total_counts.sum()) + 2
        )
        in_class = class_counts / class_fraction
        out_of_class = (total_counts - class_counts) / (1 - class_fraction)
        max_log_ratio = np.maximum(
            max_log_ratio,
            np.log((in_class + _SMOOTHING_TEXTS) / (out_of_class + _SMOOTHING_TEXTS)),
        )
    return max_log_ratio**2


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums
