"""Benchmark decontamination with fuzzy matching that tolerates reformatting and small edits.

Corpus and benchmark texts are normalised to lower-case letters and digits, with anything in between collapsed to one
space. Each benchmark item is split into overlapping substrings (*probes*), and a document is contaminated if a probe
matches part of it within a maximum edit distance. The probes' q-gram index is broadcast to avoid shuffling the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, struct

from lauter.llm.qgrams import ProbeIndex
from lauter.llm.ragged import (
    RaggedArray,
    lengths_to_bounds,
    build_struct_lists,
    concat_ranges,
)
from lauter.llm.sharing import share
from lauter.llm.texts import (
    SPACE,
    CharacterNormalizer,
    to_code_points,
    apply_text_udf,
    text_or_empty,
)
from lauter.storage import materialize

_MATCHES_SCHEMA = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint, share: double>>"


@dataclass(frozen=True)
class MatchRule:
    """Fuzzy matching settings. Lengths are measured in normalised characters.

    Probes start every ``stride`` characters, with a final probe aligned to the end of the item, so any passage of
    ``probe_length + stride`` characters contains one. An item shorter than ``probe_length`` is a single probe. Items
    shorter than ``shortest_item`` are skipped because they could match by chance. ``q`` affects only performance.
    """

    probe_length: int = 64
    stride: int = 16
    error_rate: float = 0.08
    shortest_item: int = 32
    q: int = 10

    def budget(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.floor(np.multiply(lengths, self.error_rate) + 1e-9).astype(np.int64)


def add_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    column: str = "matches",
    index_characters: int = 1_000_000,
) -> DataFrame:
    """Add or replace ``column`` with an array of the ``benchmark`` items (``item_id``, ``text``) found in each text.

    Each entry has the ``item_id``, the fraction of its probes that matched (``share``), their minimum edit distance
    (``edits``), and the ``start`` and ``end`` offsets spanning them, accurate to within the allowed edit distance. The
    array is empty for null or empty text. Null benchmark texts are ignored, and benchmark rows are deduplicated.

    At most ``index_characters`` characters of the benchmark, plus one item, are broadcast at a time. A larger benchmark
    is split into chunks, with one pass over the corpus per chunk and the same result.
    """
    annotated = docs.withColumn(column, array().cast(_MATCHES_SCHEMA))
    index = None
    for items in _chunk_benchmark(benchmark, index_characters):
        if index is not None:
            annotated = materialize(annotated)
            index.destroy()
        index = share(docs.sparkSession, BenchmarkIndex(items, rule))
        annotated = annotated.withColumn(
            column, concat(column, _build_matches_column(index))
        )
    return annotated


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows in which :func:`add_benchmark_matches` finds a match, leaving the rest unchanged."""
    annotated = add_benchmark_matches(
        docs.select(struct("*").alias("document"), "text"), benchmark, rule
    )
    return annotated.filter(F.size("matches") == 0).select("document.*")


def _build_matches_column(index: Broadcast) -> Column:
    return apply_text_udf(
        lambda texts: index.value.find(texts.to_pylist()), _MATCHES_SCHEMA
    )


def _chunk_benchmark(
    benchmark: DataFrame, max_characters: int
) -> Iterator[list[tuple[int | None, str]]]:
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).filter("text != ''")
    chunk, size = [], 0
    for item_id, text in items.distinct().orderBy("item_id", "text").toLocalIterator():
        chunk.append((item_id, text))
        size += len(text)
        if size >= max_characters:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class BenchmarkIndex:
    def __init__(self, items: list[tuple[int | None, str]], rule: MatchRule) -> None:
        self._fold = CharacterNormalizer("LMN")
        # Texts are concatenated for searching. The padding exceeds the allowed edit distance, so no match can cross it.
        self._gap = int(rule.budget(rule.probe_length)) + 1
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.int64())

        normalized, _ = self._reduce(text for _, text in items)
        texts = to_code_points(
            row.tobytes().decode("utf-32-le").strip(" \0") for row in normalized.rows()
        )
        max_offsets = np.maximum(texts.lengths - rule.probe_length, 0)
        self._n_probes = np.where(
            texts.lengths >= rule.shortest_item, -(-max_offsets // rule.stride) + 1, 0
        )
        self._items = np.repeat(np.arange(len(items)), self._n_probes)
        offsets = np.minimum(
            concat_ranges(np.zeros_like(max_offsets), self._n_probes) * rule.stride,
            max_offsets[self._items],
        )
        self._lengths = np.minimum(texts.lengths, rule.probe_length)[self._items]
        probes = texts.values[
            concat_ranges(texts.bounds[self._items] + offsets, self._lengths)
        ]
        self._index = ProbeIndex(
            RaggedArray(probes, lengths_to_bounds(self._lengths)),
            rule.budget(self._lengths),
            rule.q,
        )

    def find(self, texts: list[str]) -> pa.ListArray:
        normalized, keep_mask = self._reduce(texts)
        hit_batches = [
            np.stack(batch) for batch in self._index.search(normalized.values)
        ]
        probes, ends, edits = np.concatenate(
            [np.empty((3, 0), np.int64), *hit_batches], axis=1
        )
        rows = normalized.row_of(ends - self._lengths[probes] // 2)
        first_positions = np.maximum(
            ends - self._lengths[probes], normalized.bounds[rows]
        )
        last_positions = np.minimum(ends, normalized.bounds[rows + 1] - self._gap) - 1
        original_positions = np.flatnonzero(keep_mask.values)
        hits = pa.table(
            {
                "row": rows,
                "item": self._items[probes],
                "probe": probes,
                "edits": edits,
                "start": original_positions[first_positions] - keep_mask.bounds[rows],
                "end": original_positions[last_positions] + 1 - keep_mask.bounds[rows],
            }
        )
        aggregations = [
            ("start", "min"),
            ("end", "max"),
            ("edits", "min"),
            ("probe", "count_distinct"),
        ]
        by_item = hits.group_by(["row", "item"]).aggregate(aggregations)
        by_item = by_item.sort_by([("row", "ascending"), ("item", "ascending")])
        rows, items, starts, ends, edits, n_matched = (
            column.to_numpy() for column in by_item.columns
        )
        item_ids = self._item_ids.take(items)
        match_ratios = n_matched / self._n_probes[items]
        return build_struct_lists(
            rows,
            len(texts),
            item_id=item_ids,
            start=starts,
            end=ends,
            edits=edits,
            share=match_ratios,
        )

    def _reduce(self, texts: Iterable[str]) -> tuple[RaggedArray, RaggedArray]:
        """Return the normalised texts, each followed by zero padding, and a mask of the original characters kept."""
        code_points = to_code_points(texts, after=" " * self._gap)
        normalized = self._fold(code_points.values)
        normalized[code_points.bounds[1:, None] - 1 - np.arange(self._gap)] = 0
        keep_mask = normalized != SPACE
        keep_mask[1:] |= normalized[:-1] != SPACE
        return RaggedArray(
            normalized[keep_mask], lengths_to_bounds(code_points.sum_by_row(keep_mask))
        ), RaggedArray(keep_mask, code_points.bounds)
