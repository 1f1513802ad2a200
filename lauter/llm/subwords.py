"""A text classifier over hashed subwords (Joulin, Grave, Bojanowski and Mikolov, *Bag of tricks for efficient text
classification*, 2017).

The subwords of a text are the character n-grams of its lower-cased words, each word padded with a space on both sides.
Their embeddings are averaged, and a linear layer with softmax maps the average to class probabilities.
"""

from __future__ import annotations

from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa

from lauter.llm.memo import WordCache
from lauter.llm.ragged import RaggedArray, lengths_to_bounds, concat_ranges
from lauter.llm.texts import SPACE, CharacterNormalizer, Words, to_code_points

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Train on batches of short snippets so that the model also handles short texts.
_BATCH_SNIPPETS = 64
_SNIPPET_CHARACTERS = 48
_OUTPUT_LEARNING_RATE = 0.002

_CALIBRATION_SNIPPETS = 400
_CALIBRATION_LENGTHS = (6, 12, 24, 48, 96, 384)


class SubwordClassifier:
    def __init__(
        self,
        n_classes: int,
        embedding_dim: int,
        hash_bits: int,
        max_subword_length: int,
        seed: int,
    ) -> None:
        self._random = np.random.default_rng(seed)
        self._fold = CharacterNormalizer("LM")
        self._hash_bits = hash_bits
        self._longest_subword = max_subword_length
        # Initialise embeddings to zero so that subwords unseen in training do not favour any class.
        self._embeddings = np.zeros((embedding_dim, 2**hash_bits), np.float32)
        self._weights = self._random.normal(
            0, embedding_dim**-0.5, (embedding_dim, n_classes)
        ).astype(np.float32)
        self._scale, self._half_trust = 1.0, 0.0

    def train(
        self, texts: list[str], labels: np.ndarray, n_batches: int, learning_rate: float
    ) -> None:
        """Minimise cross-entropy by stochastic gradient descent, decaying the learning rate linearly to zero."""
        code_points = to_code_points(texts, " ", " ")
        for batch in range(n_batches):
            snippets, targets = self._draw_snippets(
                code_points, labels, _BATCH_SNIPPETS, _SNIPPET_CHARACTERS
            )
            subwords = self._subwords(snippets)
            mean_embeddings = (
                self._sum_embeddings(subwords)
                / np.maximum(subwords.lengths, 1)[:, None]
            )
            logit_grads = _softmax(mean_embeddings @ self._weights)
            logit_grads[np.arange(len(targets)), targets] -= 1
            logit_grads *= 1 - batch / n_batches
            updates = (learning_rate * logit_grads @ self._weights.T).astype(np.float32)
            for embedding, update in zip(self._embeddings, updates.T):
                np.subtract.at(
                    embedding, subwords.values, np.repeat(update, subwords.lengths)
                )
            self._weights -= _OUTPUT_LEARNING_RATE * mean_embeddings.T @ logit_grads

    def calibrate(self, texts: list[str], labels: np.ndarray) -> None:
        """Fit the softmax temperature on snippets of held-out texts.

        Mean pooling discards the subword count, so the temperature also increases for shorter texts.
        """
        code_points = to_code_points(texts, " ", " ")
        samples = [
            self._draw_snippets(code_points, labels, _CALIBRATION_SNIPPETS, length)
            for length in _CALIBRATION_LENGTHS
        ]
        totals = np.concatenate([self._totals(snippets) for snippets, _ in samples])
        targets = np.concatenate([targets for _, targets in samples])

        def log_loss(temperature_params: tuple[float, float]) -> float:
            target_probs = self._probabilities(totals, *temperature_params)[
                np.arange(len(targets)), targets
            ]
            return -np.log(target_probs + 1e-4).mean()

        self._scale, self._half_trust = min(
            product(np.geomspace(1 / 16, 16, 17), np.geomspace(1, 1024, 11)),
            key=log_loss,
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of class probabilities for each full text. Each distinct word is embedded only once."""
        words = Words.of(texts)
        cached_totals, word_indices = self._memo.look_up(words.to_arrow())
        word_totals = (
            cached_totals.flatten().to_numpy().reshape(-1, len(self._embeddings) + 1)
        )
        totals = [
            word_totals.take(row, axis=0).sum(axis=0, dtype=float)
            for row in RaggedArray(word_indices, words.bounds).rows()
        ]
        return self._probabilities(
            np.reshape(totals, (-1, word_totals.shape[1])),
            self._scale,
            self._half_trust,
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_memo"}

    @cached_property
    def _memo(self) -> WordCache:
        def embed(words: pa.Array) -> pa.FixedSizeListArray:
            totals = self._totals(
                to_code_points(words.cast(pa.large_string()).to_pylist(), " ", " ")
            )
            return pa.FixedSizeListArray.from_arrays(totals.ravel(), totals.shape[1])

        return WordCache(embed, capacity=2**18)

    def _probabilities(
        self, totals: np.ndarray, scale: float, pseudocount: float
    ) -> np.ndarray:
        sums = totals[:, :-1]
        n_subwords = np.maximum(totals[:, -1:], 1)
        return _softmax(
            (sums / n_subwords)
            @ self._weights
            * (scale * n_subwords / (n_subwords + pseudocount))
        )

    def _totals(self, code_points: RaggedArray) -> np.ndarray:
        """Return the sum of each row's subword embeddings, with the subword count as the last column."""
        subwords = self._subwords(code_points)
        return np.column_stack(
            [self._sum_embeddings(subwords), subwords.lengths.astype(np.float32)]
        )

    def _sum_embeddings(self, subwords: RaggedArray) -> np.ndarray:
        return np.column_stack(
            [
                subwords.sum_by_row(embedding.take(subwords.values))
                for embedding in self._embeddings
            ]
        )

    def _subwords(self, code_points: RaggedArray) -> RaggedArray:
        size = len(code_points.values)
        max_length = self._longest_subword
        normalized = np.append(
            self._fold(code_points.values), np.full(max_length, SPACE, np.uint32)
        )
        is_letter = normalized != SPACE
        remaining_chars = np.repeat(
            code_points.bounds[1:], code_points.lengths
        ) - np.arange(size)
        hashes = np.empty((size, max_length), np.uint32)
        is_subword = np.empty((size, max_length), bool)
        running_hash = np.zeros(size, np.uint32)
        is_interior_alpha = np.ones(size, bool)
        for offset in range(max_length):
            running_hash = (
                (running_hash ^ (running_hash >> np.uint32(15)))
                + normalized[offset : offset + size]
            ) * _HASH_MULTIPLIER
            hashes[:, offset] = running_hash >> np.uint32(32 - self._hash_bits)
            if offset >= 2:
                is_interior_alpha &= is_letter[offset - 1 : offset - 1 + size]
            within_word = (
                is_interior_alpha
                if offset >= 2
                else is_letter[:size] | is_letter[offset : offset + size]
            )
            is_subword[:, offset] = within_word & (remaining_chars > offset)
        indices = np.flatnonzero(is_subword)
        return RaggedArray(
            hashes.take(indices).astype(np.intp),
            np.searchsorted(indices, code_points.bounds * max_length),
        )

    def _draw_snippets(
        self, code_points: RaggedArray, labels: np.ndarray, count: int, length: int
    ) -> tuple[RaggedArray, np.ndarray]:
        """Sample random text snippets and their labels, with equal probability for each class."""
        weights = 1 / np.bincount(labels)[labels]
        rows = self._random.choice(len(labels), count, p=weights / weights.sum())
        lengths = np.minimum(code_points.lengths[rows], length)
        starts = code_points.bounds[rows] + self._random.integers(
            code_points.lengths[rows] - lengths + 1
        )
        return (
            RaggedArray(
                code_points.values[concat_ranges(starts, lengths)],
                lengths_to_bounds(lengths),
            ),
            labels[rows],
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
