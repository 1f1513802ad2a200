"""Ragged arrays: variable-length rows in one flat array, so a task can process a batch of texts without a row loop."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each row. Offsets index the flat array, and ends are exclusive."""
    if not len(starts):
        return starts, ends, rows
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    rows = rows[order]
    is_boundary = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    return starts[is_first], max_ends[is_last], rows[is_first]


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Read the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow array with one binary value per row."""
        buffers = [
            self.bounds.astype(np.int64) * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), self.n_rows, [None, *map(pa.py_buffer, buffers)]
        )

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> list[np.ndarray]:
        bounds = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start offsets of all sliding windows of ``length`` values that fit within a single row."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.lengths - length + 1, 0))

    def sum_by_row(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which must align with ``self.values``, by row. Each sum is independent of the other rows."""
        sums = np.zeros(
            self.n_rows, values.dtype if values.dtype.kind == "f" else np.int64
        )
        nonempty_rows = np.flatnonzero(self.lengths)
        sums[nonempty_rows] = np.add.reduceat(
            values, self.bounds[nonempty_rows], dtype=sums.dtype
        )
        return sums

    def without(
        self, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
    ) -> RaggedArray:
        """Return a copy with the given spans removed. Spans must be in the form returned by :func:`merge_spans`."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.values)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        n_removed = np.bincount(rows, ends - starts, self.n_rows).astype(np.int64)
        return RaggedArray(
            self.values[keep_mask], lengths_to_bounds(self.lengths - n_removed)
        )

    def list_spans(
        self, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
    ) -> pa.ListArray:
        """Group spans from :func:`merge_spans` into one list per row, with offsets relative to the row start."""
        row_starts = self.bounds[rows]
        return build_struct_lists(
            rows, self.n_rows, start=starts - row_starts, end=ends - row_starts
        )


def build_struct_lists(
    rows: np.ndarray, n_rows: int, **fields: ArrayLike
) -> pa.ListArray:
    """Build ``n_rows`` lists of structs from ``fields``. ``rows`` holds each struct's row index, in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32),
        build_struct_array(**fields),
    )


def build_struct_array(**fields: ArrayLike) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
