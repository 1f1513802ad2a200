"""Read landed JSON files as text, so that no line is dropped or altered before parsing.

A *lines* DataFrame has ``payload``, ``source_file`` (relative to the root), ``landed_at`` and the ``year``, ``month``
and ``day`` partition values as written. A file written in parallel is a ``file=<name>`` folder of part files, and is
treated as a single file with that name.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from lauter.feed import DATE_PARTITION_COLUMNS
from lauter.session import LISTING_TASKS, file_task_count, using_defaults
from lauter.sources.file_tree import read_files
from lauter.sources.records import parse_array_objects, parse_lines, apply_schema
from lauter.sources.schemas import infer_line_schema, infer_schema, widen_schema
from lauter.storage import full_uri, is_folder, task_uri

# Folder names are limited to 255 bytes, and a character can take up to four bytes.
_NAME_CHARACTERS_PER_FOLDER = 60

_LINE_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# Spark's folder name placeholder for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all lines from all files under ``root``."""
    with _limit_listing_parallelism(spark):
        raw_df = spark.read.load(root, "text", **_LINE_OPTIONS)
    # Coalesce because Spark's file open cost of several megabytes would create a task for every few small files.
    return _with_file_metadata(raw_df, root, col("value").alias("payload")).coalesce(
        file_task_count(spark)
    )


def stream_lines(
    spark: SparkSession, root: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream lines from unprocessed files under ``root``. Use ``maxBytesPerTrigger`` to limit the micro-batch size."""
    with _limit_listing_parallelism(spark):
        raw_df = spark.readStream.load(
            root, "text", **{**_LINE_OPTIONS, **(options or {})}
        )
    return _with_file_metadata(raw_df, root, col("value").alias("payload"))


def read_json_lines(
    spark: SparkSession,
    root: str,
    schema: StructType | None = None,
    expected: Iterable[str] = (),
    rescue: bool = True,
) -> DataFrame:
    """Read one row per JSON object line. With ``rescue``, data that does not fit the schema goes to ``_rescued_data``.

    If no schema is given, it is inferred from all files. The ``expected`` keys get a column even if no line has them.
    """
    lines = read_lines(spark, root)
    if schema is None:
        schema = infer_line_schema(lines, widen_schema(StructType(), expected))
    return parse_lines(lines, schema, rescue)


def read_json_arrays(
    spark: SparkSession,
    root: str,
    schema: StructType | None = None,
    expected: Iterable[str] = (),
) -> DataFrame:
    """Like :func:`read_json_lines`, for files that each contain one JSON array. Other files produce no rows."""
    body = col("content").cast("string").alias("body")
    if (uri := task_uri(spark, root)) and is_folder(spark, root):
        bodies = _with_source_columns(
            read_files(spark, uri), body, col("modified_at"), col("path")
        )
    else:
        # The binaryFile source has much lower per-file overhead than the text source.
        bodies = _with_file_metadata(
            spark.read.load(root, "binaryFile", recursiveFileLookup=True), root, body
        )
    objects = parse_array_objects(bodies)
    if schema is None:
        schema = infer_schema(objects, widen_schema(StructType(), expected))
    return apply_schema(objects, schema, rescue=True)


def multipart_partition_columns(
    file_name_col: str, max_name_length: int
) -> dict[str, Column]:
    """Return the partition columns for writing rows as parts of the file named in ``file_name_col``.

    Long names are split across nested folders: ``file=<start>/file_60=<more>``.
    """
    return {
        f"file_{start}" if start else "file": substring(
            file_name_col, start + 1, _NAME_CHARACTERS_PER_FOLDER
        )
        for start in range(0, max_name_length, _NAME_CHARACTERS_PER_FOLDER)
    }


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing tasks. By default, Spark launches one per folder, up to 10,000 under each parent."""
    return using_defaults(spark, {LISTING_TASKS: str(file_task_count(spark))})


def _with_file_metadata(df: DataFrame, root: str, content: Column) -> DataFrame:
    root_length = len(full_uri(df.sparkSession, root))
    relative_path = substr("_metadata.file_path", lit(root_length + 1))
    return _with_source_columns(
        df, content, col("_metadata.file_modification_time"), relative_path
    )


def _with_source_columns(
    df: DataFrame, content: Column, modified_at: Column, relative_path: Column
) -> DataFrame:
    """Derive source columns from the file path. This runs for every line, so each component is extracted only once."""
    with_path = df.select(
        content, modified_at.alias("landed_at"), relative_path.alias("source_file")
    )
    path = col("source_file")
    escaped = with_path.withColumns(
        {
            name: regexp_extract(path, f"/{name}=([^/]+)", 1)
            for name in DATE_PARTITION_COLUMNS
        }
    )
    partition_values = {
        name: _decode_partition_value(col(name)) for name in DATE_PARTITION_COLUMNS
    }
    return escaped.withColumns({"source_file": _file_name(path), **partition_values})


def _file_name(path: Column) -> Column:
    name_segments = regexp_extract(path, "/file=(.*)/", 1)
    multipart_name = replace(
        regexp_replace(name_segments, "/file_[0-9]+=", ""), lit(_HIVE_DEFAULT_PARTITION)
    )
    return _unescape(
        when(path.contains("/file="), _unescape(multipart_name)).otherwise(
            substr(path, lit(2))
        )
    )


def _decode_partition_value(escaped: Column) -> Column:
    """Decode a value escaped once as a folder name and again in the URI. Return null if the partition is absent."""
    return (
        when(escaped.contains("%"), _unescape(_unescape(escaped)))
        .when(escaped == _HIVE_DEFAULT_PARTITION, "")
        .when(escaped != "", escaped)
    )


def _unescape(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs, which are literal in paths."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
