"""Shingling, min-max hash signatures, and exact pairwise comparison of a few hundred sets.

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity, and
the same holds for the maximum. Keeping both halves the hashing cost of a signature. Since the two cannot be the same
element, the estimate stays unbiased and has slightly lower variance (Ji, Li, Yan, Tian and Zhang, *Min-max hash for
Jaccard similarity*, 2013).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.hashing import GOLDEN_RATIO_64, hash_windows, mix64
from lauter.llm.ragged import RaggedArray, lengths_to_bounds
from lauter.llm.texts import Words

# Maximum number of membership matrix cells held in memory at a time.
_MATRIX_CELLS = 2**22


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> RaggedArray:
    """Return the sorted hashes of each text's distinct shingles of ``shingle_words`` words, after ASCII lower-casing.

    A shorter text produces a single shingle of all its words, and a text without words produces none.
    """
    word_hashes = Words.of(pc.ascii_lower(texts)).hashes()
    window_hashes = hash_windows(word_hashes.values, shingle_words)
    sets = []
    for start, length in zip(word_hashes.bounds.tolist(), word_hashes.lengths.tolist()):
        if length >= shingle_words:
            shingles = np.sort(
                window_hashes[start : start + length - shingle_words + 1]
            )
            sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
        else:
            sets.append(
                hash_windows(word_hashes.values[start : start + length], max(length, 1))
            )
    return RaggedArray(
        np.concatenate([np.empty(0, np.uint64), *sets]),
        lengths_to_bounds([len(shingles) for shingles in sets]),
    )


def compute_minmax_signatures(
    sets: RaggedArray, n_permutations: int, seed: int
) -> np.ndarray:
    """Return one row per set: its minimum under each permutation, then its maximum under each. Empty sets get zeros."""
    random_values = mix64(
        (
            np.arange(2 * n_permutations, dtype=np.uint64)
            + np.uint64(seed << 32)
            + np.uint64(1)
        )
        * GOLDEN_RATIO_64
    )
    # With an odd factor, x -> factor * x + shift permutes the 32-bit integers.
    factors, shifts = random_values.astype(np.uint32).reshape(2, -1)
    nonempty_rows = np.flatnonzero(sets.lengths)
    starts = sets.bounds[nonempty_rows]
    elements = sets.values.astype(np.uint32)
    signatures = np.zeros((2, n_permutations, sets.n_rows), np.uint32)
    permuted = np.empty_like(elements)
    for i, (factor, shift) in enumerate(zip(factors | 1, shifts)):
        np.multiply(elements, factor, out=permuted)
        permuted += shift
        signatures[0, i, nonempty_rows] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, nonempty_rows] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, sets.n_rows).T


def compute_band_keys(
    signatures: np.ndarray, n_bands: int, band_rows: int
) -> np.ndarray:
    """Compute each signature's LSH bucket keys by hashing every band together with its band number."""
    bands = signatures[:, : n_bands * band_rows].reshape(
        len(signatures), n_bands, band_rows
    )
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for row in range(band_rows):
        keys = mix64(keys * GOLDEN_RATIO_64 + bands[:, :, row])
    return keys.view(np.int64)


def cluster_similar_sets(sets: RaggedArray, threshold_percent: int) -> np.ndarray:
    """Label each non-empty set with the lowest set index in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold_percent`` percent.
    """
    _, element_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    is_candidate = 100 * sets.sum_by_row(is_shared) >= threshold_percent * sets.lengths
    candidates = np.flatnonzero(is_candidate)
    labels = np.arange(sets.n_rows)
    if len(candidates) > 1:
        rows = sets.row_numbers()
        keep_mask = is_shared & is_candidate[rows]
        matrix_rows = np.cumsum(is_candidate) - 1
        matrix_columns = np.cumsum(counts > 1) - 1
        intersections = _count_intersections(
            matrix_rows[rows[keep_mask]],
            matrix_columns[element_ids[keep_mask]],
            len(candidates),
        )
        sizes = sets.lengths[candidates]
        labels[candidates] = candidates[
            _connected_components(
                100 * intersections
                >= threshold_percent * (sizes[:, None] + sizes - intersections)
            )
        ]
    return labels


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute pairwise intersection sizes as a binary membership matrix times its transpose, in column chunks."""
    order = np.argsort(columns)
    rows, columns = rows[order], columns[order]
    width = min(_MATRIX_CELLS // n_rows, columns[-1]) + 1
    intersections = np.zeros((n_rows, n_rows), np.int64)
    for start in range(0, columns[-1] + 1, width):
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((n_rows, width), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label the connected components of a symmetric adjacency matrix in which each node has a self-loop or no edges."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            np.where(adjacency, labels, len(labels)).min(axis=1), labels
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
