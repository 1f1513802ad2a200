"""Read an archive of the feed and replay it as it originally arrived.

An archive is a folder with one ``<name>.parquet`` per table; the README lists them. A replay passes the archived
rows, unchanged, to the same jobs that process live data, for backfills and test runs.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, percentile_approx, when

from lauter.feed import DATE_PARTITION_COLUMNS
from lauter.operators.skew import repartition_for_write, join_dimension
from lauter.sources.json_files import multipart_partition_columns
from lauter.sources.streams import BATCH_LIMIT_OPTIONS, read_stream
from lauter.storage import full_uri, materialize, create_scratch_folder, size_in_bytes

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_GROUP_BYTES = 64 * 2**20


class Archive:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, spread: bool = False) -> DataFrame:
        """Read a table. Set ``spread`` to repartition a small table before expensive per-row work, such as parsing."""
        df = self.spark.read.parquet(self.path(table))
        return self._spread(df, table) if spread else df

    def stream(self, table: str, spread: bool = False) -> DataFrame:
        """Read a table in place as a stream, with all data available from the start."""
        df = read_stream(self.spark, self.path(table), options=BATCH_LIMIT_OPTIONS)
        return self._spread(df, table) if spread else df

    def restore_bronze(self) -> str:
        """Restore ``bronze_lines`` as landed files in a scratch folder and return its path."""
        return restore_line_files(
            self.read("bronze_lines"), create_scratch_folder(self.spark)
        )

    def bronze_deliveries(self, in_first_batch: Column) -> Iterator[str]:
        """Like :meth:`restore_bronze`, but in two batches. Each iteration adds files and yields the same root."""
        root = create_scratch_folder(self.spark)
        for batch_df in split(self.read("bronze_lines"), in_first_batch):
            yield restore_line_files(batch_df, root)

    def _spread(self, df: DataFrame, table: str) -> DataFrame:
        """Repartition a table that may have fewer row groups than there are cores. Large tables are unchanged."""
        cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            size_in_bytes(self.spark, self.path(table)) < cores * _ROW_GROUP_BYTES
        )
        return df.repartition(cores) if is_small else df


def replay_in_stages(df: DataFrame, in_first_batch: Column) -> Iterator[DataFrame]:
    """Replay ``df`` as a stream in two batches, so that a job can run, stop and resume.

    Each iteration appends a batch and yields the stream.
    """
    source_folder = create_scratch_folder(df.sparkSession)
    for batch_df in split(df, in_first_batch):
        batch_df.write.mode("append").parquet(source_folder)
        yield read_stream(df.sparkSession, source_folder, schema=df.schema)


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``condition`` is true and rows where it is false or null."""
    condition = condition.eqNullSafe(True)
    return df.filter(condition), df.filter(~condition)


def first_half(df: DataFrame, order_by: str) -> Column:
    """Return a predicate for about the first half of ``df`` by a numeric or timestamp column. Ties stay together."""
    sort_key = col(order_by).cast("bigint")
    return sort_key <= df.agg(percentile_approx(sort_key, 0.5, 100)).first()[0]


def assign_run_numbers(
    snapshots: Iterable[DataFrame], file_paths: Callable[[], DataFrame] | None = None
) -> DataFrame:
    """Add a 1-based ``run_no`` to the rows of an append-only table, given a snapshot after each run.

    A row belongs to the first run whose snapshot contains its file. Pass the table's ``file_paths`` to list its
    files after each run; otherwise they are found with a full scan.
    """
    files_by_run = []
    for run_no, snapshot in enumerate(snapshots, 1):
        df = snapshot.withColumn("_file", col("_metadata.file_path"))
        snapshot_files = (
            file_paths().toDF("_file")
            if file_paths
            else materialize(df.select("_file").distinct())
        )
        files_by_run.append(snapshot_files.withColumn("run_no", lit(run_no)))
    first_seen = materialize(
        reduce(DataFrame.union, files_by_run)
        .groupBy("_file")
        .agg(F.min("run_no").alias("_run_no"))
    )
    return (
        join_dimension(df, first_seen, "_file")
        .withColumn("run_no", col("_run_no"))
        .drop("_file", "_run_no")
    )


def restore_line_files(lines: DataFrame, root: str) -> str:
    """Restore archived lines to their date-partitioned source files, splitting each into parts according to size."""
    max_name_length = lines.agg(F.max(length("source_file"))).first()[0] or 1
    name_partitions = multipart_partition_columns("source_file", max_name_length)
    partition_cols = [*DATE_PARTITION_COLUMNS, *name_partitions]
    # Readers strip a byte order mark at the start of a file, so a line that has one must never come first in a part.
    line = concat(
        when(col("payload").startswith("\ufeff"), "\n").otherwise(""), "payload"
    )
    output_df = lines.withColumns(name_partitions).select(line, *partition_cols)
    repartition_for_write(output_df, partition_cols).write.mode("append").partitionBy(
        *partition_cols
    ).text(root)
    return root


def restore_body_files(files: DataFrame, root: str) -> str:
    """Write each non-null ``body`` to its own file, at its unique ``path`` under ``root``.

    Spark's writers cannot set file names, so tasks write through Arrow. A retried task overwrites the same files.
    """
    target_uri = full_uri(files.sparkSession, root).replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(target_uri)
        for batch in batches:
            paths = [f"{folder}/{path}" for path in batch["path"].to_pylist()]
            for parent in {posixpath.dirname(path) for path in paths}:
                file_system.create_dir(parent)
            for path, body in zip(paths, batch["body"]):
                with file_system.open_output_stream(path) as stream:
                    stream.write(body.as_buffer())
            yield batch.select(["path"])

    files.filter("body IS NOT NULL").mapInArrow(
        write_files, "path string"
    ).write.format("noop").mode("append").save()
    return root
