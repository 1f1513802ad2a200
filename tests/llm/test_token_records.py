from __future__ import annotations

import io
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PySparkException

from lauter.llm.corpus_queries import token_record_round_trip
from lauter.llm.token_records import (
    CorruptRecordError,
    Record,
    serialize_record,
    read_index,
    read_record,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.corpora import (
    assert_equal_unordered,
    collect_dicts,
    documents,
    edge_case_docs,
    generate_text,
)
from tests.support.frames import assert_rows_equal, stored, collect_tuples

DOCS = [
    *((doc_id, generate_text(doc_id, 40)) for doc_id in range(30)),
    *edge_case_docs(),
]


def pack_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def data_set(spark, tmp_path_factory, tokenizer_path):
    output_dir = tmp_path_factory.mktemp("token records")
    write_token_records(
        documents(DOCS), str(output_dir), tokenizer_path, end_id=0, file_bytes=2_000
    )
    return output_dir


def test_serialized_record_matches_documented_layout():
    frame = serialize_record(Record(5, np.array([1, 258])))
    checksum = zlib.crc32(frame[:8])
    assert frame[:8] == (14).to_bytes(8, "little")
    assert (
        int.from_bytes(frame[8:12], "little")
        == ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
    )
    assert frame[12:-4] == (5).to_bytes(8, "little") + bytes([1, 2, 1, 0, 2, 1])


def test_large_token_ids_round_trip():
    record = read_record(
        io.BytesIO(serialize_record(Record(None, np.array([70_000, 1]))))
    )
    assert (record.doc_id, record.ids.tolist()) == (None, [70_000, 1])


def test_detects_corruption_or_truncation_at_any_byte():
    frame = serialize_record(Record(5, np.array([1, 2, 3])))
    for offset in range(len(frame)):
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_round_trip_orders_records_by_doc_id(spark, data_set, encode):
    records = sorted(
        collect_dicts(read_token_records(spark, str(data_set))),
        key=lambda record: record["start"],
    )

    expected = [(doc_id, pack_token_ids([*encode(text), 0])) for doc_id, text in DOCS]
    assert_equal_unordered(
        [(record["doc_id"], record["ids"]) for record in records], expected
    )
    assert [record["doc_id"] for record in records] == [
        None,
        None,
        *sorted(key for key, _ in DOCS if key is not None),
    ]
    assert [record["start"] for record in records] == [
        0,
        *accumulate(len(record["ids"]) // 4 for record in records),
    ][:-1]


def test_index_locates_each_record(spark, data_set):
    index = collect_dicts(read_index(spark, str(data_set)))
    assert len(index) == len(DOCS)
    assert len({entry["file"] for entry in index}) > 2
    for entry in index:
        frame = (data_set / "records" / entry["file"]).read_bytes()[entry["offset"] :][
            : entry["size"]
        ]
        record = read_record(io.BytesIO(frame))
        assert (record.doc_id, len(record.ids)) == (entry["doc_id"], entry["n_tokens"])


def test_shuffled_reads_are_deterministic_per_seed(spark, data_set):
    first, same_seed, other_seed = (
        collect_tuples(read_shuffled(spark, str(data_set), seed)) for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert_rows_equal(
        read_token_records(spark, str(data_set)).drop("start"), other_seed
    )


def test_read_ignores_orphan_files_and_fails_on_corruption(
    spark, tmp_path, tokenizer_path
):
    write_token_records(documents(DOCS[:3]), str(tmp_path), tokenizer_path, end_id=0)
    file = next((tmp_path / "records").iterdir())
    (tmp_path / "records" / "00000000-00000000-lostattempt.rec").write_bytes(
        file.read_bytes()[:30]
    )
    assert len(collect_tuples(read_token_records(spark, str(tmp_path)))) == 3

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_records(
            documents(DOCS[:3]), str(tmp_path), tokenizer_path, end_id=0
        )
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PySparkException, match="checksum"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path, tokenizer_path):
    write_token_records(documents([]), str(tmp_path), tokenizer_path, end_id=0)
    assert (
        collect_tuples(read_token_records(spark, str(tmp_path)))
        == collect_tuples(read_shuffled(spark, str(tmp_path), 1))
        == []
    )


def test_query_matches_reference_encoding(spark, corpus, encode):
    expected, start = [], 0
    for doc in sorted(stored(corpus, "documents"), key=lambda doc: doc["doc_id"]):
        token_ids = [*encode(doc["text"]), 0]
        expected.append(
            (
                doc["doc_id"],
                start,
                len(token_ids),
                zlib.crc32(pack_token_ids(token_ids)),
            )
        )
        start += len(token_ids)
    assert_rows_equal(token_record_round_trip(spark, corpus), expected)
