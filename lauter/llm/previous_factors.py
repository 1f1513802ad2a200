"""Exact deduplication of long substrings using suffix arrays and longest-previous-factor arrays.

A single suffix array would be several times the size of the corpus. However, a suffix can only match those that start
with the same ``length`` bytes, and these all have the same anchor (see :mod:`lauter.llm.segments`). Suffixes are thus
partitioned by anchor, anchors that occur once are dropped, and each partition gets its own suffix array. A suffix whose
longest previous factor is at least ``length`` is a duplicate, and the factor's source is an earlier occurrence.

Suffix sorting is the expensive step, so each partition sorts identical segments once, and skips suffixes that already
differ from all others around the anchor.

A hot anchor can have too many segments for one task. Its segments are then deduplicated, keeping the first occurrence,
and split again around longer anchors until no hot anchors remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct

from lauter.llm.blocks import Blocks, apply_to_groups, get_row_offsets, with_block
from lauter.llm.joins import salted_join
from lauter.llm.ragged import RaggedArray, lengths_to_bounds, merge_spans
from lauter.llm.segments import (
    MIN_ANCHOR_BYTES,
    find_candidate_spans,
    split_into_segments,
)
from lauter.llm.suffixes import longest_previous_factors
from lauter.storage import materialize

# Approximate input size of each suffix array, chosen to keep it in a core's cache.
_PARTITION_BYTES = 2**18

# rank is the doc_id, or the maximum int64 if that is null. With row_id and start, it defines the corpus order.
_SEGMENTS_SCHEMA = "rank bigint, row_id bigint, start bigint, size bigint, anchor bigint, content bigint, lead int"
_CORPUS_ORDER = ("rank", "row_id", "start")
_SPANS_SCHEMA = "row_id bigint, start bigint, size bigint, is_later boolean"


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    keep_first: bool = True,
    whole_characters: bool = True,
    crowd: int = 256,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last, ties broken by read order), then by offset. Substrings never span
    documents. A first occurrence loses only the bytes it shares with an overlapping duplicate, unless ``keep_first``
    is false, in which case it is removed too. With ``whole_characters``, a character that would be split is retained,
    so the result can be cast to a string. ``crowd`` is the maximum number of segments per anchor sent to one task; it
    affects only the execution plan.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the removed ``spans`` (``start`` and exclusive ``end``) and
    the ``kept`` bytes. A null text is treated as empty.
    """
    if length < MIN_ANCHOR_BYTES:
        raise ValueError(f"strings must have at least {MIN_ANCHOR_BYTES} bytes")
    blocks = Blocks(docs)
    candidates, duplicate_spans = _partition_suffixes(blocks, length, crowd)
    spans = reduce(
        DataFrame.union,
        duplicate_spans,
        _find_matching_spans(blocks, candidates, length),
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    remove_spans = partial(_remove_spans_from_block, whole_characters=whole_characters)
    return blocks.zip(
        with_block(spans.filter("is_later") if keep_first else spans),
        remove_spans,
        schema,
    )


def _partition_suffixes(
    blocks: Blocks, length: int, crowd: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return segments whose anchor occurs 2 to ``crowd`` times, and the spans of hot anchors' duplicate segments."""
    reach = length - max(length // 4, MIN_ANCHOR_BYTES) + 1
    segments = materialize(
        blocks.map(
            partial(_segment_texts, length=length, reach=reach), _SEGMENTS_SCHEMA
        )
    )
    candidates, duplicate_spans = [], []
    while True:
        repeated_anchors = materialize(
            segments.groupBy("anchor").count().filter("count > 1")
        )
        matched_segments = materialize(
            salted_join(segments, repeated_anchors, "anchor", size="count")
        )
        candidates.append(matched_segments.filter(col("count") <= crowd))
        skewed_segments = matched_segments.filter(col("count") > crowd)
        if skewed_segments.isEmpty():
            break
        first_occurrences, spans = _deduplicate_segments(skewed_segments)
        duplicate_spans.append(spans)
        # At reach 1 the anchor is the whole substring, so its segments are all identical and need no further matching.
        if reach == 1:
            break
        reach = max(reach // 16, 1)
        resegment = partial(_resegment, length=length, reach=reach)
        segments = materialize(
            blocks.zip(with_block(first_occurrences), resegment, _SEGMENTS_SCHEMA)
        )
    return reduce(DataFrame.union, candidates), duplicate_spans


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct segment, and a span for every segment that has a duplicate."""
    first_occurrence = F.min(struct(*_CORPUS_ORDER, "size")).alias("first")
    distinct = materialize(
        segments.groupBy("anchor", "content").agg(
            first_occurrence, count("*").alias("copies")
        )
    )
    duplicates = salted_join(
        segments, distinct.filter("copies > 1"), ["anchor", "content"], size="copies"
    )
    is_later = expr("row_id != first.row_id OR start != first.start")
    return distinct.select("first.*"), duplicates.select(
        "row_id", "start", "size", is_later.alias("is_later")
    )


def _find_matching_spans(blocks: Blocks, segments: DataFrame, length: int) -> DataFrame:
    """Partition the bytes of ``segments`` by anchor, and find the spans of duplicates and of their sources."""

    def fetch_segment_bytes(block: pa.Table, requested: pa.Table) -> Iterator[dict]:
        metadata = {name: requested[name] for name in ("part", *_CORPUS_ORDER, "lead")}
        yield {**metadata, "data": _extract_segment_bytes(block, requested).to_arrow()}

    n_partitions = (segments.agg(F.sum("size")).first()[0] or 0) // _PARTITION_BYTES + 1
    requested = segments.select(
        pmod("anchor", lit(n_partitions)).alias("part"), *_CORPUS_ORDER, "size", "lead"
    )
    schema = (
        "part bigint, rank bigint, row_id bigint, start bigint, lead int, data binary"
    )
    partitions = blocks.zip(with_block(requested), fetch_segment_bytes, schema).groupBy(
        "part"
    )
    return apply_to_groups(
        partitions, partial(_match_partition, length=length), _SPANS_SCHEMA
    )


def _match_partition(part: pa.Table, length: int) -> Iterator[dict]:
    part = part.sort_by([(name, "ascending") for name in _CORPUS_ORDER])
    row_ids = part["row_id"].to_numpy()
    segment_starts = part["start"].to_numpy()

    def build_spans(
        rows: np.ndarray,
        offsets: np.ndarray | int,
        sizes: np.ndarray,
        is_later: np.ndarray,
    ) -> dict:
        return {
            "row_id": row_ids[rows],
            "start": segment_starts[rows] + offsets,
            "size": sizes,
            "is_later": is_later,
        }

    # If a segment duplicates an earlier one, each suffix's previous factor is the same suffix of the earlier segment.
    encoded = part["data"].combine_chunks().dictionary_encode()
    distinct = RaggedArray.from_arrow(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    duplicate_rows = np.flatnonzero(counts[codes] > 1)
    yield build_spans(
        duplicate_rows,
        0,
        distinct.lengths[codes[duplicate_rows]],
        duplicate_rows != first_rows[codes[duplicate_rows]],
    )

    span_starts, span_ends, segment_indices = find_candidate_spans(
        distinct, part["lead"].to_numpy()[first_rows], length
    )
    data = _gather_slices(distinct.values, span_starts, span_ends - span_starts)
    starts = data.window_starts(length)
    shifts = span_starts - distinct.bounds[segment_indices] - data.bounds[:-1]
    factors = longest_previous_factors(data, starts, length)
    is_duplicate = factors.lengths >= length
    is_source = np.zeros(len(starts), bool)
    is_source[factors.sources[is_duplicate]] = True
    for is_later, match_starts in (
        (True, starts[is_duplicate]),
        (False, starts[is_source & ~is_duplicate]),
    ):
        merged_starts, merged_ends, rows = merge_spans(
            match_starts, match_starts + length, data.row_of(match_starts)
        )
        yield build_spans(
            first_rows[segment_indices[rows]],
            merged_starts + shifts[rows],
            merged_ends - merged_starts,
            np.full(len(rows), is_later),
        )


def _segment_texts(block: pa.Table, length: int, reach: int) -> Iterator[dict]:
    ranks = block["doc_id"].fill_null(np.iinfo(np.int64).max)
    positions = pa.table(
        {
            "rank": ranks,
            "row_id": block["row_id"],
            "start": np.zeros(len(block), np.int64),
        }
    )
    yield _build_segment_columns(
        RaggedArray.from_arrow(block["text"]), positions, length, reach
    )


def _resegment(
    block: pa.Table, segments: pa.Table, length: int, reach: int
) -> Iterator[dict]:
    yield _build_segment_columns(
        _extract_segment_bytes(block, segments), segments, length, reach
    )


def _build_segment_columns(
    texts: RaggedArray, positions: pa.Table, length: int, reach: int
) -> dict:
    segments = split_into_segments(texts, length, reach)
    positions = positions.take(segments.rows)
    return {
        "rank": positions["rank"],
        "row_id": positions["row_id"],
        "start": positions["start"].to_numpy() + segments.starts,
        "size": segments.sizes,
        "anchor": segments.anchors,
        "content": segments.contents,
        "lead": segments.leads,
    }


def _extract_segment_bytes(block: pa.Table, segments: pa.Table) -> RaggedArray:
    texts = RaggedArray.from_arrow(block["text"])
    starts = texts.bounds[get_row_offsets(segments)] + segments["start"].to_numpy()
    return _gather_slices(texts.values, starts, segments["size"].to_numpy())


def _gather_slices(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> RaggedArray:
    view = memoryview(values)
    data = b"".join(
        view[start : start + size]
        for start, size in zip(starts.tolist(), sizes.tolist())
    )
    return RaggedArray(np.frombuffer(data, np.uint8), lengths_to_bounds(sizes))


def _remove_spans_from_block(
    block: pa.Table, spans: pa.Table, whole_characters: bool
) -> Iterator[dict]:
    texts = RaggedArray.from_arrow(block["text"])
    rows = get_row_offsets(spans)
    starts = texts.bounds[rows] + spans["start"].to_numpy()
    starts, ends, rows = merge_spans(starts, starts + spans["size"].to_numpy(), rows)
    if whole_characters:
        is_continuation_byte = np.append(texts.values & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]
    yield {
        "doc_id": block["doc_id"],
        "n_bytes": texts.lengths,
        "spans": texts.list_spans(starts, ends, rows),
        "kept": texts.without(starts, ends, rows).to_arrow(),
    }
