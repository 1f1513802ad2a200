"""Approximate matching of short probes in long texts within a maximum edit distance, using the q-gram lemma.

An edit changes at most ``q`` of a probe's q-grams and shifts the rest by at most one position. If a probe of ``m``
characters matches with ``k`` edits, at least ``m + 1 - q * (k + 1)`` of its q-grams fall on ``k + 1`` adjacent
diagonals. Shared q-grams are counted in half-overlapping bands of twice that width, and only bands that reach this
threshold are aligned. The filter has no false negatives (Rasmussen, Stoye and Myers, *Efficient q-gram filters for
finding all epsilon-matches over a given length*, 2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lauter.llm.hashing import doubling_steps
from lauter.llm.ragged import RaggedArray, lengths_to_bounds, concat_ranges

_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)

# Batch sizes that limit memory usage without affecting the search results.
_HITS_PER_STEP = 2**19
_BANDS_PER_STEP = 2**12


class Occurrences(NamedTuple):
    probes: np.ndarray
    ends: np.ndarray
    edits: np.ndarray


class ProbeIndex:
    """A q-gram index over ``probes`` (rows of code points), with a per-probe edit distance limit in ``max_edits``."""

    def __init__(self, probes: RaggedArray, max_edits: np.ndarray, q: int) -> None:
        self._probes = probes
        self._budgets = max_edits
        self._q = q
        self._lengths = probes.lengths
        self._least_hits = self._lengths + 1 - q * (max_edits + 1)
        if (self._least_hits < 1).any():
            raise ValueError(
                f"so many edits can destroy all {q}-grams of a probe; choose a smaller q"
            )
        self._half_band = int(max_edits.max(initial=0)) + 1

        starts = probes.window_starts(q)
        gram_hashes = _hash_grams(probes.values, q)[starts]
        order = np.argsort(gram_hashes)
        self._grams, first_indices = np.unique(gram_hashes[order], return_index=True)
        self._gram_bounds = np.append(first_indices, len(order))
        self._gram_probes = probes.row_of(starts[order])
        self._gram_offsets = starts[order] - probes.bounds[self._gram_probes]

        # A prefilter keyed on the high bits of the hash rejects most of a text's q-grams with a single lookup.
        bits = min(len(self._grams).bit_length() + 5, 25)
        self._shift = np.uint32(32 - bits)
        self._may_occur = np.zeros(2**bits, bool)
        self._may_occur[self._grams >> self._shift] = True

    def search(self, text: np.ndarray) -> Iterator[Occurrences]:
        """Yield end positions and edit distances of matches in ``text``. Overlapping bands may produce duplicates."""
        for probe_ids, bands in self._promising_bands(text):
            for batch_start in range(0, len(probe_ids), _BANDS_PER_STEP):
                batch = slice(batch_start, batch_start + _BANDS_PER_STEP)
                yield self._align(
                    text, probe_ids[batch], bands[batch] * self._half_band
                )

    def _promising_bands(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        gram_hashes = _hash_grams(text, self._q)
        positions = np.flatnonzero(self._may_occur[gram_hashes >> self._shift])
        gram_ids = np.minimum(
            np.searchsorted(self._grams, gram_hashes[positions]), len(self._grams) - 1
        )
        is_match = self._grams[gram_ids] == gram_hashes[positions]
        positions = positions[is_match]
        gram_ids = gram_ids[is_match]
        n_hits = self._gram_bounds[gram_ids + 1] - self._gram_bounds[gram_ids]

        batch_starts = np.flatnonzero(
            np.diff(lengths_to_bounds(n_hits)[:-1] // _HITS_PER_STEP, prepend=-1)
        )
        for start, end in pairwise([*batch_starts.tolist(), len(positions)]):
            # Overlap with the next batch so that a match starting in this batch has all of its hits counted together.
            end = np.searchsorted(
                positions, positions[end - 1] + self._lengths.max() + self._half_band
            )
            entries = concat_ranges(
                self._gram_bounds[gram_ids[start:end]], n_hits[start:end]
            )
            diagonals = (
                np.repeat(positions[start:end], n_hits[start:end])
                - self._gram_offsets[entries]
            )
            yield self._count_bands(self._gram_probes[entries], diagonals)

    def _count_bands(
        self, probe_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probes and bands that meet the hit threshold. Band ``b`` spans half bands ``b`` and ``b + 1``."""
        half_band_keys, hits = np.unique(
            (probe_ids << 33) + (diagonals // self._half_band + 2**32),
            return_counts=True,
        )
        next_hits = np.append(np.where(np.diff(half_band_keys) == 1, hits[1:], 0), 0)
        min_hits = self._least_hits[half_band_keys >> 33]
        band_keys = np.union1d(
            half_band_keys[hits + next_hits >= min_hits],
            half_band_keys[hits >= min_hits] - 1,
        )
        return band_keys >> 33, (band_keys & (2**33 - 1)) - 2**32

    def _align(
        self, text: np.ndarray, probe_ids: np.ndarray, first_diagonals: np.ndarray
    ) -> Occurrences:
        """Compute banded edit distances, vectorised across bands, one probe character at a time."""
        lengths = self._lengths[probe_ids]
        width = 2 * self._half_band
        offsets = np.arange(lengths.max() + width)[:, None]
        probe_chars = self._probes.values.take(
            self._probes.bounds[probe_ids] + offsets, mode="clip"
        )
        positions = first_diagonals + offsets
        text_chars = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            0,
        )
        costs = np.zeros((width, len(probe_ids)), np.int16)
        for row in range(lengths.max()):
            next_costs = costs + (text_chars[row : row + width] != probe_chars[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for diagonal in range(1, width):
                np.minimum(
                    next_costs[diagonal],
                    next_costs[diagonal - 1] + 1,
                    out=next_costs[diagonal],
                )
            costs = np.where(row < lengths, next_costs, costs)
        edits = costs.min(axis=0)
        is_match = edits <= self._budgets[probe_ids]
        return Occurrences(
            probe_ids[is_match],
            (first_diagonals + costs.argmin(axis=0) + lengths)[is_match],
            edits[is_match],
        )


def _hash_grams(code_points: np.ndarray, q: int) -> np.ndarray:
    hashes = code_points
    for step in doubling_steps(q):
        combined = hashes[:-step] * _GRAM_MULTIPLIER
        combined ^= combined >> np.uint32(15)
        combined += hashes[step:]
        hashes = combined
    return hashes * _GRAM_MULTIPLIER
