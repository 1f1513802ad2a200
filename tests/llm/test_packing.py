from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lauter.llm.corpus_queries import packed_pieces
from lauter.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_by_sum_of_squares,
)
from tests.llm.corpora import (
    assert_equal_unordered,
    collect_dicts,
    documents,
    edge_case_docs,
    generate_text,
)
from tests.support.frames import assert_rows_equal, stored, collect_tuples


def sum_of_squares(gaps):
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


def split_into_pieces(doc_id, token_ids, capacity):
    ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    for piece_index, end in enumerate(ends):
        start = max(end - capacity, 0)
        yield doc_id, piece_index, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def gapless_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        members = sequences[piece["sequence_id"]]
        assert (
            piece["offset"]
            == sum(member["length"] for member in members)
            <= capacity - piece["length"]
        )
        members.append(piece)
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 10), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    gaps = {}
    for piece_index, (length, sequence_id, offset) in enumerate(
        zip(lengths, *pack_by_sum_of_squares(lengths, 10))
    ):
        costs = {
            key: sum_of_squares({**gaps, key: gap - length}.values())
            for key, gap in gaps.items()
            if gap >= length
        }
        assert (
            costs[sequence_id] == min(costs.values())
            if costs
            else sequence_id == piece_index
        )
        assert offset == 10 - gaps.get(sequence_id, 10)
        gaps[sequence_id] = 10 - offset - length


def test_prefers_common_gap_size_over_best_fit():
    sequence_ids, _ = pack_by_sum_of_squares([8, 6, 6, 6, 1], 10)
    assert sequence_ids[-1] in (1, 2, 3)


def test_splits_packs_and_assembles_edge_case_documents(spark, tokenizer_path, encode):
    text_at_capacity = "a" + " a" * 62
    docs = [
        *((i, generate_text(i, i)) for i in range(40)),
        (40, text_at_capacity),
        *edge_case_docs(2_000),
    ]
    packed_df = pack_documents(
        documents(docs), tokenizer_path, end_id=2, capacity=64, pieces_per_shard=20
    )

    expected = [
        piece
        for doc_id, text in docs
        for piece in split_into_pieces(doc_id, [*encode(text), 2], 64)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    expected_sequences = [
        (
            key,
            b"".join(p["ids"] for p in pieces),
            [p["doc_id"] for p in pieces],
            [p["length"] for p in pieces],
        )
        for key, pieces in gapless_sequences(collect_dicts(packed_df), 64).items()
    ]
    assert_equal_unordered(
        collect_tuples(assemble_sequences(packed_df)), expected_sequences
    )


def test_empty_table(spark, tokenizer_path):
    assert (
        collect_tuples(
            assemble_sequences(pack_documents(documents([]), tokenizer_path, end_id=2))
        )
        == []
    )


def test_query_sequence_count_is_near_optimal(spark, corpus, encode):
    result = packed_pieces(spark, corpus)

    docs = stored(corpus, "documents")
    pieces = [
        piece
        for doc in docs
        for piece in split_into_pieces(doc["doc_id"], [*encode(doc["text"]), 2], 1024)
    ]
    assert_rows_equal(
        result.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        len(gapless_sequences(collect_dicts(result), 1024))
        <= 1.02 * sum(piece[3] for piece in pieces) / 1024
    )
