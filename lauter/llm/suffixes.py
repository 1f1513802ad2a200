"""Suffix arrays and longest-previous-factor arrays for about a megabyte of text.

The longest previous factor of a position is the longest substring that starts there and also at an earlier position.
Among all earlier suffixes, the best matches are the nearest in suffix order, so that position is the previous or the
next smaller value in the suffix array (Crochemore and Ilie, *Computing longest previous factor in linear time and
applications*, 2008).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lauter.llm.ragged import RaggedArray


class PreviousFactors(NamedTuple):
    """For each start, the length of its longest previous factor and the index of the earlier start that it matches."""

    lengths: np.ndarray
    sources: np.ndarray


def longest_previous_factors(
    texts: RaggedArray, starts: np.ndarray, horizon: int
) -> PreviousFactors:
    """Find the longest match at an earlier start for each of the ascending ``starts``.

    Matches are capped at ``horizon`` bytes and never cross a text boundary.
    """
    rows = texts.row_of(starts)
    # Duplicate texts have identical suffixes, so compute ranks once per distinct text and reuse them.
    encoded = texts.to_arrow().dictionary_encode()
    distinct_texts = RaggedArray.from_arrow(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    # Terminate each text with a zero sentinel, which sorts before every byte.
    ranks = _compute_prefix_ranks(
        np.insert(
            distinct_texts.values.astype(np.int32) + 1, distinct_texts.bounds[1:], 0
        ),
        horizon,
    )
    positions = (
        starts + (distinct_texts.bounds[text_ids] + text_ids - texts.bounds[:-1])[rows]
    )
    max_lengths = np.minimum(texts.bounds[rows + 1] - starts, horizon)
    _, suffix_array = _stable_sort_with_indices(ranks[-1][positions].astype(np.int64))

    factors = PreviousFactors(np.zeros(len(starts), np.int64), np.full(len(starts), -1))
    for order in (suffix_array, suffix_array[::-1]):
        nearest = find_previous_smaller(order)
        later = order[nearest >= 0]
        earlier = order[nearest[nearest >= 0]]
        can_improve = factors.lengths[later] < max_lengths[later]
        later = later[can_improve]
        earlier = earlier[can_improve]
        lengths = np.minimum(
            _common_prefix_lengths(ranks, positions[later], positions[earlier]),
            max_lengths[later],
        )
        is_longer = lengths > factors.lengths[later]
        factors.lengths[later[is_longer]], factors.sources[later[is_longer]] = (
            lengths[is_longer],
            earlier[is_longer],
        )
    return factors


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each of the non-negative ``values``, or -1 if none."""
    padded = np.append(-1, values).astype(np.int32)
    # Sparse table: minima[level][i] is the minimum of the 2 ** level values ending at i.
    minima = [padded]
    while (width := 2 ** (len(minima) - 1)) < len(values):
        previous = minima[-1]
        minima.append(
            np.concatenate(
                [previous[:width], np.minimum(previous[width:], previous[:-width])]
            )
        )
    nearest = np.arange(len(values))
    for level in reversed(range(len(minima))):
        nearest -= (minima[level].take(nearest) >= padded[1:]) * 2**level
    return nearest - 1


def _compute_prefix_ranks(symbols: np.ndarray, horizon: int) -> list[np.ndarray]:
    """Rank suffixes by their first 1, 2, 4, ... symbols, up to ``horizon``, using prefix doubling."""
    ranks = [symbols]
    while (width := 2 ** (len(ranks) - 1)) < horizon:
        pairs = ranks[-1].astype(np.int64) << int(ranks[-1].max(initial=0)).bit_length()
        pairs[:-width] |= ranks[-1][width:]
        ranks.append(_rank_keys(pairs))
    return ranks


def _rank_keys(keys: np.ndarray) -> np.ndarray:
    """Map ``keys`` to small integers that preserve their sort order."""
    if keys.max(initial=0) < max(len(keys), 2**18):
        return keys.astype(np.int32)
    sorted_keys, order = _stable_sort_with_indices(keys)
    ranks = np.zeros(len(keys), np.int32)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32)
    return ranks


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative ``keys`` and return the sorted keys with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting keys with the index packed into the low bits is several times faster than argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (2**index_bits - 1)


def _common_prefix_lengths(
    ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks))):
        is_match = ranks[level].take(left + lengths, mode="clip") == ranks[level].take(
            right + lengths, mode="clip"
        )
        lengths += is_match * 2**level
    return lengths
