"""Store token ids in files of length-delimited, checksummed records, with a separate index for random access.

Dataset folder layout::

    records/*.rec   records, sorted by ascending doc_id
    index/          Parquet, one row per record: doc_id, file, offset, size, n_tokens
    manifest/       Parquet, one row per file: file, n_records, n_tokens, start (token count of all preceding files)

All numbers are little-endian. Record format::

    uint64 payload length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload

Payload format::

    int64 doc_id | uint8 1 if doc_id is not null | uint8 bytes per id, 2 or 4 | token ids

Each task attempt writes to unique file names, and only files from the attempt that Spark commits are indexed. Orphan
files left by a lost executor are therefore never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64

from lauter.llm.sharing import share
from lauter.llm.texts import (
    MIN_ROW_BYTES,
    CHUNK_BYTES,
    ddl_to_arrow_schema,
    select_id_and_text,
    split_into_chunks,
)
from lauter.llm.tokens import ENCODER_CHUNK_BYTES, ID_TYPE, TextEncoder
from lauter.storage import full_uri, make_folder

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEADER_FORMAT = "<q?B"

# Standard CRC masking constant, added to the rotated checksum so it stays reliable on data with embedded checksums.
_MASK_DELTA = 0xA282EAD8

_BUFFER_BYTES = 2**20
_INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, size bigint, n_tokens bigint"
)


class CorruptRecordError(OSError):
    """Raised when a record is truncated or fails checksum verification."""


class Record(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return (((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def serialize_record(record: Record) -> bytes:
    bytes_per_id = 2 if record.ids.max(initial=0) < 2**16 else 4
    header = struct.pack(
        _PAYLOAD_HEADER_FORMAT,
        record.doc_id or 0,
        record.doc_id is not None,
        bytes_per_id,
    )
    payload = header + record.ids.astype(f"<u{bytes_per_id}").tobytes()
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(stream: BinaryIO) -> Record:
    """Read the next record from ``stream``, verifying the length prefix before using it."""
    length = int.from_bytes(_read_and_verify(stream, _LENGTH_BYTES), "little")
    payload = _read_and_verify(stream, length)
    doc_id, has_id, bytes_per_id = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return Record(doc_id if has_id else None, ids.astype(ID_TYPE))


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size + _CHECKSUM_BYTES)
    if masked_checksum(content[:size]) != content[size:]:
        raise CorruptRecordError("a record is cut short or does not match its checksum")
    return content[:size]


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 256 * 2**20,
) -> None:
    """Tokenize each text, append ``end_id`` and write a dataset to ``folder``, which must not already contain one.

    A null or empty text produces a record with only ``end_id``, and a text is never split across records. Rows with a
    null ``doc_id`` sort first, and rows with a duplicate ``doc_id`` each get a record, ordered by a hash of the text.
    Empty input produces a dataset with no record files.
    """
    spark = docs.sparkSession
    encoder = share(spark, TextEncoder(tokenizer_path))
    make_folder(spark, f"{folder}/records")
    records_uri = _records_uri(spark, folder)
    arrow_schema = ddl_to_arrow_schema(_INDEX_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for batch in batches:
            for chunk in split_into_chunks(batch["text"], ENCODER_CHUNK_BYTES):
                ids = encoder.value.encode(batch["text"][chunk], end_id)
                yield from map(Record, batch["doc_id"][chunk].to_pylist(), ids.rows())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _write_files(encode(batches), records_uri, file_bytes), arrow_schema
        )

    # The text hash and input partition id spread the rows of a heavily skewed doc_id across partitions.
    sort_keys = ["doc_id", xxhash64("text"), "split"]
    ranged = select_id_and_text(
        docs, spark_partition_id().alias("split")
    ).repartitionByRange(*sort_keys)
    ranged.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")

    by_file = read_index(spark, folder).groupBy("file")
    file_stats = by_file.agg(
        count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    # The unpartitioned window is cheap because it has one row per file, not per record.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    file_stats.withColumn("start", start).write.parquet(f"{folder}/manifest")


def _write_files(
    records: Iterable[Record], records_uri: str, file_bytes: int
) -> Iterator[dict]:
    """Write a task's records to files whose names sort in dataset order, and yield their index rows."""
    file_system, folder = FileSystem.from_uri(records_uri)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]

    def assign_file_numbers() -> Iterator[tuple[int, Record, bytes]]:
        bytes_written = 0
        for record in records:
            frame = serialize_record(record)
            yield bytes_written // file_bytes, record, frame
            bytes_written += len(frame)

    for file_number, file_records in groupby(assign_file_numbers(), itemgetter(0)):
        file_name = f"{partition_id:08d}-{file_number:08d}-{attempt_id}.rec"
        offset = 0
        with file_system.open_output_stream(
            f"{folder}/{file_name}", buffer_size=_BUFFER_BYTES
        ) as stream:
            for _, (doc_id, ids), frame in file_records:
                stream.write(frame)
                yield {
                    "doc_id": doc_id,
                    "file": file_name,
                    "offset": offset,
                    "size": len(frame),
                    "n_tokens": len(ids),
                }
                offset += len(frame)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each file sequentially and return ``doc_id``, ``start`` (the global token offset) and ``ids``.

    ``ids`` is a binary column with one uint32 per token. A corrupt or truncated file fails the job.
    """
    schema = "doc_id bigint, start bigint, ids binary"
    records_uri = _records_uri(spark, folder)
    arrow_schema = ddl_to_arrow_schema(schema)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system, root = FileSystem.from_uri(records_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            with file_system.open_input_stream(
                f"{root}/{entry['file']}", buffer_size=_BUFFER_BYTES
            ) as stream:
                for _ in range(entry["n_records"]):
                    doc_id, ids = read_record(stream)
                    yield {"doc_id": doc_id, "start": start, "ids": ids.tobytes()}
                    start += len(ids)

    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        lambda batches: _to_record_batches(scan_files(batches), arrow_schema), schema
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read each record's ``doc_id`` and ``ids`` in a random order determined by ``seed``. Only the index is sorted."""
    schema = "doc_id bigint, ids binary"
    records_uri = _records_uri(spark, folder)
    arrow_schema = ddl_to_arrow_schema(schema)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system, root = FileSystem.from_uri(records_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                doc_id, ids = read_record(
                    pa.BufferReader(file.read_at(entry["size"], entry["offset"]))
                )
            yield {"doc_id": doc_id, "ids": ids.tobytes()}

    index = read_index(spark, folder)
    shuffle_key = xxhash64(lit(seed), "file", "offset")
    n_files = spark.read.parquet(f"{folder}/manifest").count()
    shuffled = index.repartitionByRange(
        max(n_files, 1), shuffle_key
    ).sortWithinPartitions(shuffle_key)
    return shuffled.mapInArrow(
        lambda batches: _to_record_batches(fetch_records(batches), arrow_schema), schema
    )


def _records_uri(spark: SparkSession, folder: str) -> str:
    return full_uri(spark, f"{folder}/records").replace("s3a://", "s3://", 1)


def _to_record_batches(
    rows: Iterable[dict], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += max(len(row.get("ids", b"")), MIN_ROW_BYTES)
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
