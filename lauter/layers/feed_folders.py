"""Write and swap partition folders, one per feed and day, on the executors.

Spark's writer commits each folder sequentially on the driver. With many feeds, that takes far longer than the write
itself. These tasks use Arrow instead, with a :func:`lauter.storage.task_uri`, and are safe to retry.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 2**16


def write_incoming(lines_df: DataFrame, uri: str, landing: str) -> None:
    """Stage each ``line`` in its ``folder`` under ``_incoming``. Rows for the same folder must be contiguous."""
    _run_on_executors(
        lines_df.selectExpr("folder", "CAST(line AS binary)"),
        partial(_write, uri, landing),
    )


def exchange_folders(folders_df: DataFrame, uri: str, landing: str) -> None:
    """Move each ``folder`` to ``_replaced`` and swap in its staged replacement, if any."""
    _run_on_executors(folders_df.select("folder"), partial(_swap_folders, uri, landing))


def _run_on_executors(rows: DataFrame, func: Callable[[Iterator[tuple]], None]) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(row for batch in batches for row in zip(*batch.to_pydict().values()))
        yield from ()

    rows.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _write(uri: str, landing: str, rows: Iterator[tuple[str, bytes]]) -> None:
    file_system, root = FileSystem.from_uri(uri)
    task = TaskContext.get()
    staging_dir = f"{root}/_incoming/{landing}"
    temp_path = f"{staging_dir}/_draft_{task.taskAttemptId()}"
    for folder, lines in groupby(rows, itemgetter(0)):
        file_system.create_dir(f"{staging_dir}/{folder}")
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for _, line in lines:
                stream.write(line + b"\n")
        # Streaming sources track files by path, so a rerun must not reuse the name of the file it replaces.
        file_system.move(
            temp_path,
            f"{staging_dir}/{folder}/part-{task.partitionId():05d}-{landing}.txt",
        )


def _swap_folders(uri: str, landing: str, rows: Iterator[tuple[str]]) -> None:
    file_system, root = FileSystem.from_uri(uri)
    for (folder,) in rows:
        target_dir = f"{root}/{folder}"
        files = file_system.get_file_info(
            FileSelector(target_dir, allow_not_found=True)
        )
        # A previous task attempt may have already swapped this folder.
        if not any(landing in file.base_name for file in files):
            _move_if_present(
                file_system, target_dir, f"{root}/_replaced/{landing}/{folder}"
            )
            _move_if_present(
                file_system, f"{root}/_incoming/{landing}/{folder}", target_dir
            )


def _move_if_present(file_system: FileSystem, source: str, target: str) -> None:
    source_exists, target_exists = (
        entry.type != FileType.NotFound
        for entry in file_system.get_file_info([source, target])
    )
    if source_exists:
        if target_exists:
            raise OSError(
                f"could not move {source} to {target}; is another job writing there?"
            )
        file_system.create_dir(posixpath.dirname(target))
        file_system.move(source, target)
