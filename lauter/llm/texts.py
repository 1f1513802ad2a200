"""Process text columns in size-bounded chunks and split texts into words and code points."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.llm.hashing import hash_spans
from lauter.llm.ragged import RaggedArray, lengths_to_bounds

# Target number of text bytes that a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 2 * 2**20

# Minimum size counted for each row, which caps the number of rows per chunk.
MIN_ROW_BYTES = 512

SPACE = 0x20
BASIC_PLANE_SIZE = 0x10000


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_into_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> list[slice]:
    """Split rows into contiguous slices of about ``chunk_bytes`` each."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), MIN_ROW_BYTES)
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_bounds(sizes)[:-1] // chunk_bytes, prepend=-1)
    )
    return [
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    ]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, one chunk at a time. No other column leaves the JVM."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in split_into_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic, or Spark would inline it into filters on its result and evaluate it twice.
    return arrow_udf(compute, result_type).asNondeterministic()(text_or_empty())


def map_text_chunks(
    docs: DataFrame,
    func: Callable[[pa.Table], Iterable[dict]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map ``func`` over chunks of ``doc_id`` and ``text``. It must yield dicts of column name to values."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_into_chunks(batch["text"], chunk_bytes):
                for columns in func(pa.table(batch[chunk])):
                    yield from pa.table(columns).cast(arrow_schema).to_batches()

    return select_id_and_text(docs).mapInArrow(map_batches, schema)


class Words(NamedTuple):
    """Byte spans of the words in ``texts``, split on ASCII whitespace. ``bounds`` delimits each text's words."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Words:
        texts = RaggedArray.from_arrow(column)
        non_space = _is_non_whitespace(texts.values)
        mid_word = np.zeros(len(non_space) + 1, bool)
        mid_word[1:-1] = non_space[:-1] & non_space[1:]
        mid_word[texts.bounds] = False
        starts = np.flatnonzero(non_space & ~mid_word[:-1])
        ends = np.flatnonzero(non_space & ~mid_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.bounds))

    def hashes(self) -> RaggedArray:
        """Return one row of word hashes per text."""
        return RaggedArray(
            hash_spans(self.texts.values, self.starts, self.ends), self.bounds
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        data = self.texts.values
        return RaggedArray(
            data[_is_non_whitespace(data)], lengths_to_bounds(self.ends - self.starts)
        ).to_arrow()


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != SPACE) & ((data < 0x09) | (data > 0x0D))


def to_code_points(
    texts: Iterable[str], before: str = "", after: str = ""
) -> RaggedArray:
    """Return one row of code points per text, prefixed with ``before`` and suffixed with ``after``."""
    padded = [f"{before}{text}{after}" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return RaggedArray(code_points, lengths_to_bounds([len(text) for text in padded]))


class CharacterNormalizer:
    """Lowercases characters in the given Unicode categories, such as ``"LN"``, and replaces the rest with spaces.

    Characters outside the Basic Multilingual Plane are left unchanged.
    """

    def __init__(self, categories: str) -> None:
        chars = map(chr, range(BASIC_PLANE_SIZE))
        mapping = [
            (
                ord(char.lower()[0])
                if unicodedata.category(char)[0] in categories
                else SPACE
            )
            for char in chars
        ]
        self._table = np.array(mapping, np.uint32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        normalized = self._table.take(code_points, mode="clip")
        np.copyto(normalized, code_points, where=code_points >= BASIC_PLANE_SIZE)
        return normalized
