"""A log-frequency Bloom filter (Talbot and Osborne, *Smoothed Bloom filter language models*, 2007).

A count is quantised to the level ``1 + floor(log(count))``, and its key is inserted once for every level up to that.
A lookup probes successive levels until the first miss. It never underestimates the true level, and the probability of
overestimating by ``d`` levels decays as the false positive rate to the power ``d``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from lauter.llm.hashing import GOLDEN_RATIO_64, mix64

_MIN_FILTER_BYTES = 1024


@dataclass(frozen=True)
class LogFrequencyCode:
    """Bloom filter encoding of counts, quantised on a log scale with the given ``base`` and ``n_hashes`` bits per entry.

    Filters are sized so that half their bits are set, giving a false positive rate of ``2 ** -n_hashes`` at any size.
    """

    base: float = 2.0
    n_hashes: int = 6

    def __post_init__(self) -> None:
        if self.base <= 1 or self.n_hashes < 1:
            raise ValueError(
                "the base must exceed 1, and there must be at least one hash"
            )

    def write(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a serialised filter that stores the ``counts`` of distinct ``keys``."""
        levels = np.searchsorted(self._least_counts(), counts, side="right")
        n_bytes = max(
            math.ceil(levels.sum() * self.n_hashes / math.log(2) / 8), _MIN_FILTER_BYTES
        )
        bits = np.zeros(8 * n_bytes, bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            bits[self._places(keys, level, len(bits))] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def read(self, packed: bytes, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the midpoint of its level's range, or 0 if the key is absent."""
        bits = np.frombuffer(packed, np.uint8)
        min_counts = self._least_counts()
        estimates = np.zeros(len(keys))
        present = np.arange(len(keys))
        for level in range(1, len(min_counts)):
            positions = self._places(keys[present], level, 8 * len(bits))
            present = present[
                (bits[positions >> 3] >> (positions.astype(np.uint8) & 7) & 1).all(
                    axis=0
                )
            ]
            if not len(present):
                break
            estimates[present] = (min_counts[level - 1] + min_counts[level] - 1) / 2
        return estimates

    def _least_counts(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        powers = np.ceil(self.base ** np.arange(math.ceil(math.log(2**62, self.base))))
        return powers[np.diff(powers, prepend=0) > 0]

    def _places(self, keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
        """Compute each key's bit positions at ``level`` by double hashing, with one row per hash function."""
        hashes = mix64(keys.astype(np.uint64) * GOLDEN_RATIO_64 + np.uint64(level))
        starts = hashes.astype(np.uint32)
        strides = (hashes >> np.uint64(32)).astype(np.uint32)
        positions = (
            starts + strides * np.arange(self.n_hashes, dtype=np.uint32)[:, None]
        ).astype(np.int64)
        positions *= n_bits
        positions >>= 32
        return positions
