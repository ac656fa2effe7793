"""A bag-of-subwords text classifier (fastText; Joulin et al., 2017), implemented in NumPy.

A word's embedding is the sum of its character n-gram embeddings, a text's embedding is the mean
over its words, and a linear softmax layer maps that to class probabilities. A misspelled or
inflected word keeps most of its n-grams, so its embedding stays similar.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayline.llm.ragged import GOLDEN_GAMMA, RaggedArray, mix64, lengths_to_offsets
from stayline.llm.texts import (
    to_code_points,
    lookup_indices,
    split_words,
    sanitize_utf8,
)

_SHORTEST, _LONGEST = 3, 6
_OUTER_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
# Smoothing term added to every word count, so one chance n-gram cannot dominate a very short text.
_NEUTRAL_WORDS = 100
_USUAL_EMPHASIS = 5
_ROWS_PER_STEP = 1024
_LEARNING_RATE = 0.2
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.99


def extract_subwords(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the word IDs of each text and the character n-gram hashes of each distinct word.

    Words are lowercased, stripped of surrounding punctuation and wrapped in boundary markers.
    """
    words, word_ids = split_words(sanitize_utf8(texts))
    normalized = pc.utf8_trim(pc.utf8_lower(words), _OUTER_PUNCTUATION).cast(
        pa.string()
    )
    code_points = to_code_points(pc.binary_join_element_wise("<", normalized, ">", ""))
    n_chars = len(code_points.values)
    char_hashes = mix64(np.append(code_points.values, np.zeros(_LONGEST, np.uint64)))
    remaining_chars = np.repeat(
        code_points.offsets[1:], code_points.lengths
    ) - np.arange(n_chars)
    ngrams = np.empty((n_chars, _LONGEST - _SHORTEST + 1), np.uint64)
    rolling_hash = np.zeros(n_chars, np.uint64)
    for size in range(1, _LONGEST + 1):
        rolling_hash = (
            rolling_hash * GOLDEN_GAMMA + char_hashes[size - 1 : size - 1 + n_chars]
        )
        if size >= _SHORTEST:
            ngrams[:, size - _SHORTEST] = rolling_hash
    is_within_word = remaining_chars[:, None] >= np.arange(_SHORTEST, _LONGEST + 1)
    all_ngrams = RaggedArray(
        ngrams.ravel().view(np.int64), code_points.offsets * ngrams.shape[1]
    )
    return word_ids, all_ngrams.where(is_within_word.ravel())


@dataclass(frozen=True)
class SubwordBags:
    """A sparse matrix with one row per text: subword IDs and their counts divided by word count."""

    subwords: RaggedArray
    shares: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> SubwordBags:
        """Vectorize texts, ignoring subwords whose hashes are not in the vocabulary."""
        word_ids, ngrams = extract_subwords(texts)
        vocab_ids = lookup_indices(ngrams.values, vocabulary)
        subword_ids = word_ids.expand(
            RaggedArray(vocab_ids, ngrams.offsets).where(vocab_ids >= 0)
        )
        packed_keys, counts = np.unique(
            subword_ids.owners << 32 | subword_ids.values, return_counts=True
        )
        row_ids = packed_keys >> 32
        offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(word_ids)))
        frequencies = (counts / (word_ids.lengths[row_ids] + _NEUTRAL_WORDS)).astype(
            np.float32
        )
        return cls(RaggedArray(packed_keys.astype(np.int32), offsets), frequencies)

    def take(self, rows: np.ndarray) -> SubwordBags:
        frequencies = RaggedArray(self.shares, self.subwords.offsets).take(rows)
        return SubwordBags(self.subwords.take(rows), frequencies.values)

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Pool per-subword vectors into one vector per text, weighted by frequency."""
        return self._sum(
            vectors, self.subwords.values, self.subwords.owners, len(self.subwords)
        )

    def hand_back(self, gradients: np.ndarray, vocabulary_size: int) -> np.ndarray:
        """Backpropagate per-text gradients to the subwords (the transpose of ``average``)."""
        return self._sum(
            gradients, self.subwords.owners, self.subwords.values, vocabulary_size
        )

    def _sum(
        self, matrix: np.ndarray, src_ids: np.ndarray, dst_ids: np.ndarray, size: int
    ) -> np.ndarray:
        return np.column_stack(
            [np.bincount(dst_ids, c[src_ids] * self.shares, size) for c in matrix.T]
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier made of subword hashes, their embeddings and a softmax layer."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return class probabilities, with one row per text and one column per class."""
        # Averaging commutes with the linear layer, so project first and average only two columns.
        logits = bags.average(self.embeddings @ self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return self.probabilities(SubwordBags.of(texts, self.vocabulary))[:, 1]


def fit_classifier(
    vocabulary: np.ndarray,
    bags: SubwordBags,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    dimensions: int,
    steps: int,
    l2_penalty: float,
    seed: int,
) -> SubwordClassifier:
    """Jointly train the embeddings and the softmax layer with Adam on weighted cross-entropy.

    Each subword's embedding is scaled by the log ratio of its document frequencies in the two
    classes (Wang and Manning, 2012), so discriminative subwords are regularized less than those
    common to both.

    If either class is missing, training is skipped and the model always predicts the class that is
    present, or class 0 if neither is.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((len(vocabulary), dimensions))
    weights = rng.normal(0, 1, (dimensions, 2))
    class_totals = np.bincount(labels, sample_weights, 2)
    if not class_totals.all():
        constant_bias = [-np.inf, 0] if class_totals[1] else [0, -np.inf]
        return SubwordClassifier(
            vocabulary, embeddings, weights, np.array(constant_bias)
        )
    binary_bags = SubwordBags(bags.subwords, np.ones_like(bags.shares))
    doc_freqs = (
        binary_bags.hand_back(np.eye(2)[labels], len(vocabulary)) + 0.5
    ) / np.bincount(labels)
    scales = np.log(doc_freqs[:, 1] / doc_freqs[:, 0]) / _USUAL_EMPHASIS
    bags = SubwordBags(
        bags.subwords, bags.shares * scales.astype(np.float32)[bags.subwords.values]
    )
    bias = np.log(class_totals / class_totals.sum())
    model = SubwordClassifier(vocabulary, embeddings, weights, bias)
    optimizers = [
        _AdamOptimizer(embeddings),
        _AdamOptimizer(weights),
        _AdamOptimizer(bias),
    ]
    weight_decay = l2_penalty / len(labels)
    for step in range(steps):
        rows = rng.choice(len(labels), min(_ROWS_PER_STEP, len(labels)), replace=False)
        batch = bags.take(rows)
        errors = model.probabilities(batch) - np.eye(2)[labels[rows]]
        errors *= (sample_weights[rows] / sample_weights[rows].sum())[:, None]
        subword_grads = batch.hand_back(errors, len(vocabulary))
        gradients = (
            subword_grads @ weights.T + weight_decay * embeddings,
            embeddings.T @ subword_grads + weight_decay * weights,
            errors.sum(axis=0),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient, rate=_LEARNING_RATE * (1 - step / steps))
    return replace(model, embeddings=embeddings * scales[:, None])


class _AdamOptimizer:
    """In-place Adam with one step size for the whole array, so that rare subwords learn slowly."""

    def __init__(self, params: np.ndarray) -> None:
        self._values = params
        self._mean = np.zeros_like(params)
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self._steps += 1
        mean_square = np.square(gradient).sum() / max(gradient.size, 1)
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _VARIANCE_MOMENTUM) * (mean_square - self._square)
        rms = np.sqrt(self._square / (1 - _VARIANCE_MOMENTUM**self._steps)) + 1e-12
        self._values -= rate / (1 - _MOMENTUM**self._steps) / rms * self._mean
