"""Content-defined segmentation that gives identical substrings the same grouping key anywhere in a corpus.

Each window of ``length`` bytes selects an *anchor* (a minimizer): the position, among its first ``reach``, whose next
eight bytes have the smallest hash. This depends only on the window's content, so identical windows have identical
anchors. Adjacent windows usually select the same position, and together they form a *segment* (Schleimer, Wilkerson
and Aiken, *Winnowing*, 2003).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lauter.llm.hashing import (
    GOLDEN_RATIO_64,
    doubling_steps,
    sliding_uint64,
    hash_spans,
)
from lauter.llm.ragged import RaggedArray, merge_spans, concat_ranges

MIN_ANCHOR_BYTES = 8

_CORES_PER_LENGTH = 8
_CHUNK_BYTES = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    """The row index, start offset within the row, size, anchor hash and content hash of each segment.

    ``leads`` holds the byte offset of the anchor within each segment.
    """

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray
    leads: np.ndarray


def split_into_segments(texts: RaggedArray, length: int, reach: int) -> Segments:
    """Split texts so each ``length``-byte window is in exactly one segment. Anchors are ``length - reach + 1`` bytes."""
    change_points, anchor_positions = _find_anchor_changes(
        texts.values, len(texts.values) - length + 1, reach
    )
    starts = np.union1d(change_points, texts.bounds[:-1][texts.lengths >= length])
    rows = texts.row_of(starts)
    ends = np.minimum(
        np.append(starts[1:], len(texts.values))[: len(starts)] + length - 1,
        texts.bounds[rows + 1],
    )
    has_full_window = ends - starts >= length
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    rows = rows[has_full_window]
    anchors = anchor_positions[np.searchsorted(change_points, starts, side="right") - 1]
    anchor_hashes = hash_spans(
        texts.values, anchors, anchors + length - reach + 1
    ).view(np.int64)
    content_hashes = hash_spans(texts.values, starts, ends).view(np.int64)
    return Segments(
        rows,
        starts - texts.bounds[rows],
        ends - starts,
        anchor_hashes,
        content_hashes,
        anchors - starts,
    )


def find_candidate_spans(
    segments: RaggedArray, anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and rows of spans covering every ``length``-byte window shared by multiple ``segments``.

    Windows are grouped into short runs by distance from the anchor. A run's *core* is the bytes that all of its windows
    cover. Identical windows are the same distance from their anchors, so they have identical cores.
    """
    step = max(length // _CORES_PER_LENGTH, 1)
    last_starts = segments.lengths - length
    first_runs = (anchor_offsets - last_starts) // step
    n_runs = anchor_offsets // step - first_runs + 1
    rows = np.repeat(np.arange(segments.n_rows), n_runs)
    row_starts = segments.bounds[rows]
    core_starts = (
        row_starts + anchor_offsets[rows] - concat_ranges(first_runs, n_runs) * step
    )
    hashes = hash_spans(segments.values, core_starts, core_starts + length - step + 1)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = np.maximum(core_starts - step + 1, row_starts)
    ends = np.minimum(core_starts, row_starts + last_starts[rows]) + length
    is_duplicate = counts[inverse] > 1
    return merge_spans(starts[is_duplicate], ends[is_duplicate], rows[is_duplicate])


def _find_anchor_changes(
    data: np.ndarray, n_windows: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and anchor positions of windows whose anchor differs from the previous window's."""
    uint64_values = sliding_uint64(data)
    changes = [np.empty((2, 0), np.int64)]
    last_anchor = -1
    for start in range(0, n_windows, _CHUNK_BYTES):
        end = min(start + _CHUNK_BYTES, n_windows) + reach - 1
        # Pack the position into the low bits, so the minimum also gives the argmin and ties go to the leftmost position.
        minima = (
            uint64_values[start:end] * GOLDEN_RATIO_64 & ~_POSITION_MASK
        ) | np.arange(start, end, dtype=np.uint64)
        for step in doubling_steps(reach):
            minima = np.minimum(minima[:-step], minima[step:])
        anchors = (minima & _POSITION_MASK).view(np.int64)
        change_indices = np.flatnonzero(np.diff(anchors, prepend=last_anchor))
        changes.append(np.stack([start + change_indices, anchors[change_indices]]))
        last_anchor = anchors[-1]
    return tuple(np.concatenate(changes, axis=1))
