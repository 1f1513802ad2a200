"""Duplicate passage detection by iteratively doubling the window length.

A window of words can only be repeated if both its halves are. Short windows are therefore counted across the corpus
first. Only the repeated ones are extended to twice the length and counted again, until no candidates remain. Each
window length is one *level*, and the only state carried between levels is one bit per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.llm.blocks import Blocks
from lauter.llm.hashing import hash_windows
from lauter.llm.parcels import BucketRouter, lookup_repeated_keys
from lauter.llm.ragged import RaggedArray, merge_spans
from lauter.llm.texts import Words
from lauter.storage import materialize

# One row per block with repeated windows of the given length: their count and a bitmask of their starting words.
_LEVEL_SCHEMA = "block bigint, length bigint, n_repeated bigint, marks binary"


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, min_window: int = 8
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs elsewhere, even in the same text.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. All occurrences are removed,
    and repeats are detected on the original input. The first level uses windows of at least ``min_window`` words.

    Returns one row per input row: ``doc_id``, ``n_words``, the removed ``spans`` (``start`` and exclusive ``end``, in
    words) and the remaining ``text``, with its whitespace preserved. Null text is returned as an empty string, and
    duplicate rows count as repeats of each other.
    """
    if window < 1 or min_window < 1:
        raise ValueError("windows must have at least one word")
    lengths = [window]
    while lengths[0] > (half := -(-lengths[0] // 2)) >= min_window:
        lengths.insert(0, half)
    blocks = Blocks(docs)
    levels = dict(_find_repeats_by_length(blocks, lengths, exact_from=window))
    schema = "doc_id bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, text string"
    return blocks.zip(
        levels.get(window, _create_empty_level(blocks)),
        partial(_remove_windows_from_block, window=window),
        schema,
    )


def find_longest_repeats(docs: DataFrame, min_window: int = 8) -> DataFrame:
    """Return each row's ``doc_id`` and longest repeated window length among ``min_window * 2**k``, or 0 if none."""
    if min_window < 1:
        raise ValueError("windows must have at least one word")
    blocks = Blocks(docs)
    levels = dict(
        _find_repeats_by_length(
            blocks, (min_window * 2**level for level in count()), exact_from=min_window
        )
    )
    all_levels = reduce(
        DataFrame.unionByName, levels.values(), _create_empty_level(blocks)
    )
    return blocks.zip(
        all_levels, _find_longest_in_block, "doc_id bigint, repeat_words bigint"
    )


def _find_repeats_by_length(
    blocks: Blocks, lengths: Iterable[int], exact_from: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(length, level)`` until no window repeats. Each of ``lengths`` must be at most twice the previous one.

    Levels below ``exact_from`` only select candidates, so 32-bit hashes are sufficient for them.
    """
    level = _create_empty_level(blocks)
    previous_length = None
    max_keys = blocks.n_bytes // 2
    for length in lengths:
        router = BucketRouter.for_keys(
            max_keys, np.uint64 if length >= exact_from else np.uint32
        )
        build_candidates = partial(
            _CandidateWindows, length=length, shorter=previous_length
        )
        level = materialize(
            lookup_repeated_keys(blocks, level, build_candidates, _LEVEL_SCHEMA, router)
        )
        previous_length = length
        max_keys = level.agg(F.sum("n_repeated")).first()[0]
        if not max_keys:
            return
        yield length, level


class _CandidateWindows:
    """A block's windows whose prefix and suffix of length ``shorter`` are both repeated, or all of them if it is None."""

    def __init__(
        self, block: pa.Table, level: pa.Table, length: int, shorter: int | None
    ) -> None:
        self._block = block["block"][:1]
        self._length = length
        word_hashes = Words.of(
            block["text"] if shorter is None or len(level) else block["text"][:0]
        ).hashes()
        starts = word_hashes.window_starts(length)
        if len(level):
            repeat_mask = _unpack_bitmask(level["marks"][0])
            starts = starts[
                repeat_mask[starts] & repeat_mask[starts + length - shorter]
            ]
        self._starts = starts
        self._n_words = len(word_hashes.values)
        self.keys = hash_windows(word_hashes.values, length)[starts]

    def conclude(self, is_repeated: np.ndarray) -> Iterator[dict]:
        if is_repeated.any():
            repeat_mask = np.zeros(self._n_words, bool)
            repeat_mask[self._starts[is_repeated]] = True
            yield {
                "block": self._block,
                "length": [self._length],
                "n_repeated": [is_repeated.sum()],
                "marks": [np.packbits(repeat_mask).tobytes()],
            }


def _create_empty_level(blocks: Blocks) -> DataFrame:
    return blocks.rows.sparkSession.createDataFrame([], _LEVEL_SCHEMA).limit(0)


def _unpack_bitmask(packed: pa.BinaryScalar) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed.as_buffer(), np.uint8)).view(bool)


def _remove_windows_from_block(
    block: pa.Table, level: pa.Table, window: int
) -> Iterator[dict]:
    words = Words.of(block["text"])
    starts_by_doc = RaggedArray(words.starts, words.bounds)
    repeat_starts = np.flatnonzero(
        _unpack_bitmask(level["marks"][0]) if len(level) else []
    )
    starts, ends, rows = merge_spans(
        repeat_starts, repeat_starts + window, starts_by_doc.row_of(repeat_starts)
    )
    # Remove each span's trailing whitespace as well.
    byte_ends = np.minimum(
        np.append(words.starts, len(words.texts.values))[ends],
        words.texts.bounds[rows + 1],
    )
    yield {
        "doc_id": block["doc_id"],
        "n_words": starts_by_doc.lengths,
        "spans": starts_by_doc.list_spans(starts, ends, rows),
        "text": words.texts.without(words.starts[starts], byte_ends, rows).to_arrow(),
    }


def _find_longest_in_block(block: pa.Table, levels: pa.Table) -> Iterator[dict]:
    words = Words.of(block["text"])
    starts_by_doc = RaggedArray(words.starts, words.bounds)
    max_lengths = np.zeros(len(block), np.int64)
    for length, bitmask in zip(
        *levels.sort_by("length").select(["length", "marks"]).columns
    ):
        max_lengths[starts_by_doc.row_of(np.flatnonzero(_unpack_bitmask(bitmask)))] = (
            length.as_py()
        )
    yield {"doc_id": block["doc_id"], "repeat_words": max_lengths}
