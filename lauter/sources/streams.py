"""Streaming readers for paths and catalog tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lauter.storage import is_file
from lauter.tables.catalog import followed_folders

# Reader options that split a backlog into micro-batches, so only the current batch is reprocessed after a failure.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}


def read_stream(
    spark: SparkSession,
    path: str | None = None,
    table: str | None = None,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream from ``path`` (a folder or a single file) or, if no path is given, from appends to the catalog ``table``.

    ``options`` are passed to Spark's reader. If ``schema`` is omitted, it is inferred from the existing files. A stream
    over a lake table keeps its progress when the table is compacted.
    """
    if not path and not table:
        raise ValueError("a stream needs a path or a table")
    options = dict(options or {})
    if not path:
        if pattern := followed_folders(spark, table):
            partition_columns = [
                column.name
                for column in spark.catalog.listColumns(table)
                if column.isPartition
            ]
            return stream_appended_files(
                spark,
                pattern,
                spark.table(table).drop(*partition_columns).schema,
                options,
            )
        return spark.readStream.options(**options).table(table)
    schema = schema or spark.read.load(path, file_format, **options).schema
    if is_file(spark, path):
        # The file source only accepts folders and globs, so express a single file as a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return spark.readStream.load(path, file_format, schema, **options)


def stream_appended_files(
    spark: SparkSession, pattern: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Stream the Parquet files written by appends under the folders matching ``pattern``."""
    file_filter_options = {"recursiveFileLookup": "true", "pathGlobFilter": "part-*"}
    return spark.readStream.load(
        pattern, "parquet", schema, **{**options, **file_filter_options}
    )
