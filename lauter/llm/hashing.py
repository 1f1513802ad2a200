"""Vectorised 64-bit hashing of byte strings and of sliding windows over their hashes."""

from __future__ import annotations

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Strings up to this length use vectorised hashing, eight bytes at a time; longer ones are hashed individually.
_SHORT_BYTES = 24
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice ``data[start:end]``."""
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    uint64_values = sliding_uint64(data)
    short_spans = np.flatnonzero(lengths <= _SHORT_BYTES)
    for offset in range(0, _SHORT_BYTES, 8):
        short_spans = short_spans[lengths[short_spans] > offset]
        chunks = (
            uint64_values[starts[short_spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[short_spans] - offset, 8)]
        )
        hashes[short_spans] = mix64(hashes[short_spans] ^ chunks)
    long_spans = np.flatnonzero(lengths > _SHORT_BYTES)
    view = memoryview(data)
    digest = xxhash.xxh3_64_intdigest
    spans = zip(starts[long_spans].tolist(), ends[long_spans].tolist())
    hashes[long_spans] = np.fromiter(
        (digest(view[start:end]) for start, end in spans), np.uint64, len(long_spans)
    )
    return hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` consecutive ``hashes``, indexed by start position."""
    for step in doubling_steps(length):
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
    return hashes


def doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``length`` by repeatedly combining it with a shifted copy."""
    return [
        min(2**level, length - 2**level) for level in range((length - 1).bit_length())
    ]
