"""Recursively list and read files on the executors.

Spark's file sources keep the status of every file on the driver, which does not scale to millions of small files.
Here the listing is a DataFrame, built one folder level at a time, and the driver collects only totals.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from lauter.session import FILE_OPEN_BYTES
from lauter.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TASK_BYTES = 256 * 2**20
_BATCH_BYTES = 4 * 2**20

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
# The size is null for folders.
_ENTRY_SCHEMA = "path string, modified_at timestamp, size bigint"
_ARROW_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": _TIMESTAMP_TYPE, "size": pa.int64()}
)
_FILE_SCHEMA = "path string, modified_at timestamp, content binary"
_ARROW_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": _TIMESTAMP_TYPE, "content": pa.binary()}
)


def read_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read the ``path``, ``modified_at`` and ``content`` of each file under a :func:`lauter.storage.task_uri`.

    ``path`` is the file's URI without the ``uri`` prefix. Names that Spark's readers skip are also skipped here.
    """
    cores = spark.sparkContext.defaultParallelism
    folders = spark.range(0, 1, 1, 1).select(lit("").alias("path"))
    n_folders = 1
    files_by_level, total_bytes = [], 0
    while n_folders:
        repartitioned = folders.repartition(min(n_folders, cores))
        entries = materialize(
            repartitioned.mapInArrow(partial(_list_folders, uri), _ENTRY_SCHEMA)
        )
        n_folders, n_bytes = entries.agg(
            count_if(isnull("size")), F.sum(col("size") + FILE_OPEN_BYTES)
        ).first()
        total_bytes += n_bytes or 0
        files_by_level.append(entries.filter("size IS NOT NULL"))
        folders = entries.filter("size IS NULL").select("path")
    files = reduce(DataFrame.union, files_by_level).repartition(
        max(cores, total_bytes // _TASK_BYTES)
    )
    return files.mapInArrow(partial(_read_contents, uri), _FILE_SCHEMA)


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        entries = [
            {
                "path": f"{folder}/{entry.base_name}",
                "modified_at": entry.mtime_ns // 10**6 * 10**3,
                "size": entry.size if entry.is_file else None,
            }
            for entry in file_system.get_file_info(FileSelector(root + folder))
            if entry.type in (FileType.File, FileType.Directory)
            and not _is_hidden(entry.base_name)
        ]
        yield pa.RecordBatch.from_pylist(entries, _ARROW_ENTRY_SCHEMA)


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _read_contents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    buffer, n_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        with file_system.open_input_file(root + file["path"]) as stream:
            buffer.append(
                {
                    **file,
                    "path": quote(file["path"], safe="/="),
                    "content": stream.read(),
                }
            )
        n_bytes += file["size"]
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _ARROW_FILE_SCHEMA)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ARROW_FILE_SCHEMA)
