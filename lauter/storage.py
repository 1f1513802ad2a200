"""Utilities for shared scratch space and small JSON documents on any file system that Spark can access."""

from __future__ import annotations

import json
import secrets
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from typing import Any
from urllib.parse import quote, urlsplit

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from lauter.session import is_local_mode, using_settings

_COMMIT_FOLDER_SETTING = "mapreduce.job.application.attempt.id"

# The file systems on which Arrow can rename a folder.
_TASK_SCHEMES = ("file", "hdfs")


def unique_name(prefix: str) -> str:
    """Generate a unique name that is valid as both a folder name and a SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file. Return False if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.createNewFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI, matching how Spark reports input files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, qualified_path = _resolve_hadoop_path(
        spark, file_system.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString().rstrip("/")


def task_uri(spark: SparkSession, path: str) -> str | None:
    """Return a URI for tasks to list, write and rename under ``path`` via Arrow, or None if Spark must do so."""
    uri = quote(full_uri(spark, path), safe="%/:@")
    if urlsplit(uri).scheme not in _TASK_SCHEMES:
        return None
    try:
        FileSystem.from_uri(uri)
    except (OSError, ArrowException):
        return None
    return uri


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a small JSON file, such as a schema or a job definition."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def load_document(spark: SparkSession, name: str, resource_folder: str) -> Any:
    """Load JSON from the path ``name`` if it ends in ``.json``, otherwise from the package resource of that name."""
    if name.endswith(".json"):
        return read_json(spark, name)
    return json.loads(
        resources.files("lauter").joinpath(resource_folder, f"{name}.json").read_bytes()
    )


class Folder:
    """File system operations on paths relative to a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._file_system, self._root = _resolve_hadoop_path(spark, root)
        self.task_uri = task_uri(spark, root)

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._path(name))

    def make(self, name: str) -> None:
        self._file_system.mkdirs(self._path(name))

    def move_if_present(self, name: str, new_name: str) -> None:
        """Rename a file or folder if it exists. Raise ``OSError`` rather than overwrite an existing target."""
        source = self._path(name)
        if self._file_system.exists(source):
            target = self._path(new_name)
            self._file_system.mkdirs(target.getParent())
            if self._file_system.exists(target) or not self._file_system.rename(
                source, target
            ):
                raise OSError(
                    f"could not move {source} to {target}; is another job writing there?"
                )

    def _path(self, name: str) -> Any:
        return self._root.suffix(f"/{name}")


class VersionedJsonStore:
    """Versioned JSON documents in one folder, where the highest version is current.

    Writes are atomic and never overwrite a document, so a crash cannot corrupt the previous version.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest version number, or 0 if there is none. Versions are contiguous, allowing binary search."""
        low, high = 0, 1
        while is_file(self._spark, self._path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if is_file(self._spark, self._path(mid)) else (low, mid)
            )
        return low

    def latest(self) -> dict | None:
        version = self.last_number()
        return read_json(self._spark, self._path(version)) if version else None

    def add(self, document: dict) -> int:
        """Commit ``document`` as the latest version and return its version number."""
        version = self.last_number() + 1
        file_system, temp_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{unique_name('_draft')}"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        if not file_system.rename(
            temp_path, _resolve_hadoop_path(self._spark, self._path(version))[1]
        ):
            raise OSError(
                f"could not write {self._path(version)}; is another job writing there?"
            )
        return version

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, where it outlives any executor.

    That new folder, and nothing else, is removed when the application ends. Only a single-machine session may
    leave the setting out.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = f"{base_dir.rstrip('/')}/{unique_name('lauter')}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage once and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    A stronger ``compression`` than the session default is worthwhile when the data is as large as the job's input.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def own_commit_folder(spark: SparkSession) -> AbstractContextManager[None]:
    """Stage the appends within a ``with`` block in a folder that no earlier job has used.

    By default every job stages in ``_temporary/0`` and would also commit any files left there by a killed job.
    """
    return using_settings(
        spark, {_COMMIT_FOLDER_SETTING: str(1 + secrets.randbelow(2**30))}
    )
