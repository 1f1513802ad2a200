from __future__ import annotations

import hashlib
import random
from collections import Counter
from os.path import commonprefix
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lauter.llm import previous_factors
from lauter.llm.corpus_queries import repeated_string_removal
from lauter.llm.previous_factors import remove_repeated_strings
from lauter.llm.ragged import RaggedArray
from lauter.llm.segments import split_into_segments
from lauter.llm.suffixes import longest_previous_factors, find_previous_smaller
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    edge_case_docs,
    generate_text,
    find_consecutive_runs,
)
from tests.support.frames import assert_rows_equal, stored, collect_tuples


def brute_force(docs, length, keep_first):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    docs.sort(key=lambda doc: (doc[0] is None, doc[0] or 0))
    counts = Counter(
        data[start : start + length]
        for _, data in docs
        for start in range(len(data) - length + 1)
    )
    seen = set()
    for doc_id, data in docs:
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            substring = data[start : start + length]
            if substring in seen if keep_first else counts[substring] > 1:
                is_duplicate[start : start + length] = True
            seen.add(substring)
        deduplicated = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        yield doc_id, len(data), find_consecutive_runs(
            np.flatnonzero(is_duplicate).tolist()
        ), deduplicated


@settings(deadline=None)
@given(st.integers(0, 40).flatmap(lambda size: st.permutations(range(size))))
def test_find_previous_smaller(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert find_previous_smaller(np.array(values, np.int64)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=25), min_size=1, max_size=4),
    st.sampled_from([3, 8, 100]),
)
def test_longest_previous_factors(texts, max_length):
    suffixes = [
        text[start : start + max_length] for text in texts for start in range(len(text))
    ]

    factors = longest_previous_factors(
        RaggedArray.from_arrow(pa.array(texts)), np.arange(len(suffixes)), max_length
    )

    for pos, suffix in enumerate(suffixes):
        match_lengths = [
            len(commonprefix([suffix, previous])) for previous in suffixes[:pos]
        ]
        assert factors.lengths[pos] == max(match_lengths, default=0)
        assert (
            not factors.lengths[pos]
            or match_lengths[factors.sources[pos]] == factors.lengths[pos]
        )


@pytest.mark.parametrize("reach", [1, 4, 9])
def test_each_substring_is_in_one_segment_and_duplicates_share_an_anchor(reach):
    rng = random.Random(reach)
    texts = [
        "".join(rng.choices("ab", k=size)) for size in (0, 15, 16, 17, 40_000, 3, 300)
    ]

    segments = split_into_segments(RaggedArray.from_arrow(pa.array(texts)), 16, reach)

    anchored_starts = [
        (row, pos, anchor)
        for row, start, size, anchor in zip(*(field.tolist() for field in segments[:4]))
        for pos in range(start, start + size - 15)
    ]
    substring_anchors = {
        (texts[row][pos : pos + 16], anchor) for row, pos, anchor in anchored_starts
    }
    expected_starts = [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 15)
    ]
    assert [entry[:2] for entry in anchored_starts] == expected_starts
    assert len(substring_anchors) == len(dict(substring_anchors))


@pytest.mark.parametrize("keep_first, crowd", [(True, 256), (True, 3), (False, 3)])
def test_matches_brute_force(spark, keep_first, crowd):
    rng = random.Random(crowd)
    passage = generate_text(1, 40)
    texts = [
        f"{generate_text(seed, seed % 7)}{passage[seed % 5 :]}{generate_text(seed + 1, seed % 4)}"
        for seed in range(100, 130)
    ]
    texts += [
        f"{padding}{generate_text(size, 30, 'q w z')[:size]}{padding}"
        for size in (59, 60, 61)
        for padding in "12"
    ]
    texts += [
        "".join(rng.choices(["abcdefghij", "klmnopqrst"], k=30)) for _ in range(5)
    ] + ["ab" * 31, "c" * 60]
    rng.shuffle(texts)
    docs = [*enumerate(texts), *edge_case_docs(5_000)]

    result = remove_repeated_strings(
        documents(docs), 60, keep_first, whole_characters=False, crowd=crowd
    )

    assert_equal_unordered(collect_tuples(result), brute_force(docs, 60, keep_first))


def match_in_single_partition(texts, length, reach):
    segments = split_into_segments(
        RaggedArray.from_arrow(pa.array(texts)), length, reach
    )
    data = [
        texts[row].encode()[start : start + size]
        for row, start, size in zip(*segments[:3])
    ]
    partition = pa.table(
        {
            "rank": segments.rows,
            "row_id": segments.rows,
            "start": segments.starts,
            "lead": segments.leads,
        }
    )
    matches = previous_factors._match_partition(
        partition.append_column("data", pa.array(data, pa.binary())), length
    )
    return [span for spans in matches for span in zip(*spans.values())]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "bcdefghijklmnopq", "rstuvwxyz"]), max_size=16
        ).map("".join),
        min_size=1,
    ),
    st.sampled_from([1, 5, 25]),
    st.booleans(),
)
def test_finds_all_repeats_within_a_partition(texts, reach, keep_first):
    duplicate_positions = [set() for _ in texts]
    for row, start, size, is_later_occurrence in match_in_single_partition(
        texts, 32, reach
    ):
        if is_later_occurrence or not keep_first:
            duplicate_positions[row].update(range(start, start + size))
    expected = [
        spans for _, _, spans, _ in brute_force(enumerate(texts), 32, keep_first)
    ]
    assert [
        find_consecutive_runs(sorted(positions)) for positions in duplicate_positions
    ] == expected


def test_suffix_sort_skips_exact_duplicates_and_short_shared_phrases():
    rng = random.Random(0)
    phrase = rng.randbytes(100).hex()
    passage = rng.randbytes(200).hex()
    texts = [
        rng.randbytes(300).hex() + phrase + rng.randbytes(300).hex() for _ in range(20)
    ] * 5
    texts += [f"{padding * 300}{passage}{padding * 300}" for padding in "xy"]

    with mock.patch.object(
        previous_factors, "longest_previous_factors", wraps=longest_previous_factors
    ) as spy:
        spans = match_in_single_partition(texts, 400, 301)

    assert 2 <= len(spy.call_args.args[1]) <= 100
    assert sorted(span for span in spans if span[0] >= 100) == [
        (100, 300, 400, False),
        (101, 300, 400, True),
    ]


def test_preserves_utf8_character_boundaries(spark):
    docs = [(1, "éabcdefghé"), (2, "ũabcdefghè")]
    result = remove_repeated_strings(documents(docs), 8).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_rows_equal(result, [(1, "éabcdefghé"), (2, "ũè")])


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_table_or_null_text(spark, docs):
    assert collect_tuples(remove_repeated_strings(documents(docs))) == [
        (doc_id, 0, [], b"") for doc_id, _ in docs
    ]


def test_query_matches_brute_force(spark, corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in stored(corpus, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            docs, 400, keep_first=False
        )
    ]
    assert_rows_equal(repeated_string_removal(spark, corpus), expected)
