"""Packing documents into training sequences with the sum-of-squares bin packing algorithm.

Let ``N(g)`` be the number of open sequences with room for exactly ``g`` more tokens. Each piece is placed to minimize
the sum of ``N(g)`` squared, which fills a sequence exactly when it can and otherwise keeps every gap size available
(Csirik, Johnson, Kenyon, Orlin, Shor and Weber, *On the sum-of-squares algorithm for bin packing*, 2006).

The published algorithm is online and may open a sequence in anticipation of future pieces. Here all pieces are known
up front, so they are placed longest first, and a new sequence is opened only when a piece fits in no open one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lauter.llm.blocks import apply_to_groups
from lauter.llm.ragged import RaggedArray, lengths_to_bounds, concat_ranges
from lauter.llm.sharing import share
from lauter.llm.texts import map_text_chunks
from lauter.llm.tokens import ENCODER_CHUNK_BYTES, ID_TYPE, TextEncoder
from lauter.storage import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack it into a sequence of at most ``capacity`` tokens.

    Only longer documents are split: the first piece holds the remainder and the rest are full. Each full piece is its
    own sequence. Shorter pieces are hash-partitioned into shards of about ``pieces_per_shard``, which are packed in
    parallel using only their lengths. Sharding costs about one extra sequence per shard.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (in its document), ``length``, ``ids``
    (binary, one uint32 per token), ``sequence_id`` and ``offset`` (in that sequence). A null or empty text yields a
    piece containing only ``end_id``. Duplicate rows are each packed.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = share(docs.sparkSession, TextEncoder(tokenizer_path))

    def encode_and_split(chunk: pa.Table) -> Iterator[dict]:
        yield _split_into_pieces(
            chunk["doc_id"], encoder.value.encode(chunk["text"], end_id), capacity
        )

    pieces = map_text_chunks(
        docs, encode_and_split, _PIECES_SCHEMA, ENCODER_CHUNK_BYTES
    )
    pieces = materialize(
        pieces.withColumn("piece_id", monotonically_increasing_id()), "zstd"
    )
    full_pieces = pieces.filter(col("length") == capacity)
    short_pieces = pieces.filter(col("length") < capacity)

    shard_id = pmod(
        xxhash64("piece_id"), lit(short_pieces.count() // pieces_per_shard + 1)
    )
    shards = short_pieces.select(shard_id.alias("shard"), "piece_id", "length").groupBy(
        "shard"
    )
    schema = "piece_id bigint, sequence_id bigint, offset bigint"
    assignments = apply_to_groups(
        shards, partial(_pack_shard, capacity=capacity), schema
    )
    full_sequences = full_pieces.withColumns(
        {"sequence_id": col("piece_id"), "offset": lit(0).cast("bigint")}
    )
    return full_sequences.unionByName(short_pieces.join(assignments, "piece_id")).drop(
        "piece_id"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        expr("pieces.length AS lengths"),
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack pieces in order, returning each one's sequence (the index of that sequence's first piece) and offset."""
    # Full sequences are closed, so the count for a gap of 0 stays 0.
    gap_counts = np.zeros(capacity + 1, np.int64)
    open_by_gap: list[list[int]] = [[] for _ in gap_counts]
    sequences, offsets = [], []
    for piece_index, length in enumerate(lengths):
        remainders = np.flatnonzero(gap_counts[length:])
        if len(remainders):
            # Moving a sequence from gap g to gap r changes the sum by (1 - 2 N(g)) + (1 + 2 N(r)), the latter if r > 0.
            deltas = 2 * (gap_counts[remainders] - gap_counts[remainders + length]) + (
                remainders > 0
            )
            gap = int(remainders[deltas.argmin()]) + length
            sequence = open_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, sequence = capacity, piece_index
        if gap > length:
            open_by_gap[gap - length].append(sequence)
            gap_counts[gap - length] += 1
        sequences.append(sequence)
        offsets.append(capacity - gap)
    return sequences, offsets


def _split_into_pieces(
    doc_ids: pa.ChunkedArray, token_ids: RaggedArray, capacity: int
) -> dict:
    n_pieces = (token_ids.lengths - 1) // capacity + 1
    rows = np.repeat(np.arange(token_ids.n_rows), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = token_ids.lengths[rows] - (n_pieces[rows] - 1 - piece_indices) * capacity
    starts = np.maximum(ends - capacity, 0)
    return {
        "doc_id": doc_ids.take(rows),
        "piece": piece_indices,
        "start": starts,
        "length": ends - starts,
        "ids": RaggedArray(
            token_ids.values.astype(ID_TYPE), lengths_to_bounds(ends - starts)
        ).to_arrow(),
    }


def _pack_shard(shard: pa.Table, capacity: int) -> Iterator[dict]:
    shard = shard.sort_by([("length", "descending"), ("piece_id", "ascending")])
    sequences, offsets = pack_by_sum_of_squares(shard["length"].to_pylist(), capacity)
    yield {
        "piece_id": shard["piece_id"],
        "sequence_id": shard["piece_id"].take(sequences),
        "offset": offsets,
    }
