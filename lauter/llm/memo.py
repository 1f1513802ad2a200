"""Memoisation of per-word computations, so repeated words are not recomputed."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_WORDS_PER_CALL = 20_000


class WordCache:
    """Caches values for about ``capacity`` words, evicting the least frequently used half when full."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 2**19
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._values = compute(self._words)
        self._uses = np.empty(0, np.int64)

    def look_up(self, words: pa.LargeBinaryArray) -> tuple[pa.Array, np.ndarray]:
        """Return the array of cached values and each word's index into it, computing values for any cache misses."""
        if len(self._words) > self._capacity:
            keep_indices = np.argsort(-self._uses, kind="stable")[: self._capacity // 2]
            self._words, self._values = self._words.take(
                keep_indices
            ), self._values.take(keep_indices)
            self._uses = self._uses[keep_indices] // 2
        n_cached = len(self._words)
        # Dictionary encoding orders words by first occurrence, so cached words keep their indices.
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        vocabulary = encoded.dictionary
        indices = encoded.indices.to_numpy()[n_cached:]
        batch_starts = range(n_cached, len(vocabulary), _WORDS_PER_CALL)
        new_values = [
            self._compute(vocabulary[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        use_counts = np.bincount(indices, minlength=len(vocabulary))
        use_counts[:n_cached] += self._uses
        self._words, self._values, self._uses = (
            vocabulary,
            pa.concat_arrays([self._values, *new_values]),
            use_counts,
        )
        return self._values, indices
