from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from lauter.llm.blocks import BLOCK_BYTES, Blocks, apply_to_groups, with_block
from lauter.llm.hashing import hash_windows
from lauter.llm.joins import salted_join
from lauter.llm.memo import WordCache
from lauter.llm.parcels import group_by_bucket
from lauter.llm.texts import Words, split_into_chunks
from lauter.llm.tokens import (
    PIECE_MODEL_FILE,
    SentencePieceEncoder,
    TextEncoder,
    vocabulary_path,
)
from tests.llm.corpora import documents, edge_case_docs, split_words
from tests.support.frames import get_physical_plan, collect_tuples
from tests.support.frames import settings as session_settings

FRAGMENTS = [
    *" \n\t\r.,!?'aZ9é日🍺\x00\x1c\x85  　",
    "'s",
    "'re",
    "<|endoftext|>",
    "long" * 7,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
)

get_encoder = cache(TextEncoder)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    hashes = words.hashes()

    assert [word.decode() for word in words.to_arrow().to_pylist()] == expected
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes.values.tolist())))
        == len(set(expected))
        == len(set(hashes.values.tolist()))
    )


@pytest.mark.parametrize("length", [1, 2, 3, 7, 12, 400])
def test_window_hashes_match_iff_windows_are_equal(length):
    words = np.random.default_rng(0).choice(["a", "b"], 300).tolist()
    hashes = hash_windows(
        Words.of(pa.array([" ".join(words)])).hashes().values, length
    ).tolist()
    windows = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@settings(deadline=None, max_examples=500)
@given(texts=TEXTS)
def test_chunked_encoding_matches_full_text_encoding(texts, tokenizer_path, encode):
    token_ids = get_encoder(tokenizer_path).encode(
        pa.array(texts, pa.string()), end_id=7
    )
    assert [row.tolist() for row in token_ids.rows()] == [
        [*encode(text), 7] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    texts = [text or "" for _, text in edge_case_docs(50)]
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        row.tolist() for row in TextEncoder(path).encode(pa.array(texts)).rows()
    ] == expected


def test_sentencepiece_encoder_matches_per_word_encoding():
    path = vocabulary_path(PIECE_MODEL_FILE)
    texts = [text for _, text in edge_case_docs(50)]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = [
        [piece for word in split_words(text) for piece in model.encode(word)]
        for text in texts
    ]
    assert [
        row.tolist()
        for row in SentencePieceEncoder(path).encode(Words.of(pa.array(texts))).rows()
    ] == expected


def test_full_cache_evicts_rare_words_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_length(words)

    word_cache = WordCache(compute_lengths, capacity=4)
    for size in range(4, 12):
        values, indices = word_cache.look_up(
            pa.array(
                [b"the", b"x" * size, b"the", b"y" * size, b"the"], pa.large_binary()
            )
        )
        assert values.take(indices).to_pylist() == [3, size, 3, size, 3]
        assert len(values) <= 6
    assert cache_misses.count(b"the") == 1


def test_chunks_cover_all_rows_and_end_after_a_long_text():
    assert split_into_chunks(
        pa.array(["a" * 600, "b" * 5_000, "", "c", "d"]), 2_048
    ) == [slice(0, 2), slice(2, 4), slice(4, 5)]


def test_blocks_are_bounded_and_zip_with_metadata_without_extra_shuffle(spark):
    blocks = Blocks(
        documents([(doc_id, "x" * (BLOCK_BYTES // 3)) for doc_id in range(9)], splits=1)
    )
    metadata_df = with_block(
        spark.createDataFrame(blocks.rows.select("row_id").toArrow())
    )

    sizes_df = blocks.zip(
        metadata_df,
        lambda block, metadata: [{"a": [len(block)], "b": [len(metadata)]}],
        "a int, b int",
    )

    assert get_physical_plan(sizes_df).count("Exchange") == 1
    assert sorted(collect_tuples(sizes_df)) == [(2, 2), (3, 3), (4, 4)]
    assert not [table for table in spark.catalog.listTables() if "blocks" in table.name]


def test_buckets_are_evenly_partitioned_in_one_shuffle(spark):
    buckets = group_by_bucket(
        spark.range(100).selectExpr("int(id % 10) AS bucket"), "bucket"
    )
    tasks_df = apply_to_groups(
        buckets, lambda _: [{"task": [TaskContext.get().partitionId()]}], "task int"
    )
    assert get_physical_plan(tasks_df).count("Exchange") == 1
    assert sorted(collect_tuples(tasks_df)) == [(0,)] * 5 + [(1,)] * 5


@pytest.mark.parametrize("size", [None, "size"])
def test_salted_join_spreads_skewed_key_across_partitions(spark, size):
    skewed_df = spark.range(3_000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    counts_df = (
        skewed_df.groupBy("key").count().toDF("key", "size").filter("key < 2500")
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        {**shuffle_settings, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result = salted_join(skewed_df, counts_df, "key", "left", size)
        joined_rows = collect_tuples(
            result.selectExpr("id", "size", "spark_partition_id()")
        )
    assert [size for _, size, _ in sorted(joined_rows)] == [2_000] * 2_000 + [
        1
    ] * 500 + [None] * 500
    assert max(Counter(partition_id for *_, partition_id in joined_rows).values()) < 600
