"""Built-in operations for declarative jobs.

Transforms are the library's own DataFrame functions. Reads and writes are thin adapters that take the name of a
table in the job's lake, with or without a namespace. Writes accept both batch and streaming DataFrames. ``progress``
is a stream's checkpoint location, given as a path or as a name under the table. Streams that write to the same table
need separate checkpoints.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lauter.functions.columns import Names, as_name_list
from lauter.layers import bronze, quarantine, versions
from lauter.operators import aggregation, cleaning, dedup, filters, lineage
from lauter.sources import records, streams
from lauter.sources.schemas import StoredSchema, widen_schema
from lauter.sources.streams import BATCH_LIMIT_OPTIONS
from lauter.streaming import ingest, metrics, sinks
from lauter.tables import merge
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout

Options = Mapping[str, str] | None


def read_files(
    lake: Lake, path: str, file_format: str = "parquet", options: Options = None
) -> DataFrame:
    """Read the files at ``path`` as a batch DataFrame."""
    return lake.spark.read.load(path, file_format, **(options or {}))


def read_table(lake: Lake, table: str) -> DataFrame:
    """Read a lake table, or ``namespace.table`` from the catalog, as a batch DataFrame."""
    return lake.read(table) if lake.holds(table) else lake.spark.table(table)


def read_stream(
    lake: Lake,
    path: str | None = None,
    table: str | None = None,
    file_format: str = "parquet",
    schema: str | None = None,
    options: Options = None,
) -> DataFrame:
    """Stream new files from ``path`` or, if no path is given, rows appended to a lake or catalog table."""
    if table and not path and lake.holds(table):
        return lake.table(table).read_stream(options)
    return streams.read_stream(lake.spark, path, table, file_format, schema, options)


def follow_bronze(lake: Lake, root: str, options: Options = None) -> DataFrame:
    """Stream raw lines from new files in a bronze directory."""
    return bronze.read_bronze_stream(lake.spark, root, options)


def follow_json(
    lake: Lake,
    root: str,
    schema_location: str,
    expected: Sequence[str] = (),
    options: Options = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Stream records from new JSON Lines files. The first run infers the schema and saves it to ``schema_location``."""
    return ingest.stream_with_inferred_schema(
        lake.spark, root, StoredSchema(lake.spark, schema_location), expected, options
    )


def parse_lines(
    lake: Lake, rows: DataFrame, schema: str, stored_with: str
) -> DataFrame:
    """Parse the lines that are JSON objects into string columns and ``_rescued_data``.

    The first run stores the fields of ``schema`` with the ``stored_with`` table. Later runs reuse them, because
    parsing the same record with different fields would change its hash.
    """
    stored_schema = ingest.get_stored_schema(lake.table(stored_with))
    record_schema = stored_schema.get_or_put(
        lambda: widen_schema(StructType(), Layout.load(lake.spark, schema).schema.names)
    )
    return records.parse_lines(rows, record_schema)


def select(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns or SQL expressions."""
    return rows.selectExpr(*columns)


def create_table(
    lake: Lake,
    table: str,
    schema: str,
    partition_by: Names = (),
    keys: Names = (),
    follows: str | None = None,
) -> None:
    """Create a table from a schema file or DDL string if it does not exist. Passing ``keys`` enables upserts."""
    layout = Layout.load(lake.spark, schema)
    layout = replace(
        layout, partition_by=as_name_list(partition_by) or layout.partition_by
    )
    source = lake.table(follows) if follows else None
    if keys:
        lake.keyed_table(table).create(layout, keys, follows=source)
    else:
        lake.table(table).create(layout, source)


def append(lake: Lake, rows: DataFrame, table: str, progress: str = "append") -> None:
    """Append all rows to the table."""
    if rows.isStreaming:
        sinks.append_stream(rows, lake.table(table), progress)
    else:
        lake.table(table).create(Layout.of(rows)).append(rows)


def replace_table(
    lake: Lake, rows: DataFrame, table: str, not_null: Sequence[str] = ()
) -> None:
    """Overwrite the table with a batch DataFrame."""
    lake.table(table).replace(rows, Layout.of(rows, not_null=not_null))


def merge_insert(
    lake: Lake, rows: DataFrame, table: str, keys: Names, progress: str = "merge"
) -> None:
    """Insert every row whose key is not already in the table."""
    if rows.isStreaming:
        sinks.merge_stream(rows, lake.table(table), keys, progress)
    else:
        merge.merge_insert(lake.table(table).create(Layout.of(rows)), rows, keys)


def insert_unseen(
    lake: Lake,
    rows: DataFrame,
    table: str,
    keys: Names,
    first_by: Names = (),
    progress: str = "insert_unseen",
) -> None:
    """Insert one row for each key that is not already in the table."""
    if rows.isStreaming:
        sinks.insert_new_keys_stream(rows, lake.table(table), keys, first_by, progress)
    else:
        merge.insert_unseen(
            lake.table(table).create(Layout.of(rows, bucket_by=as_name_list(keys))),
            rows,
            keys,
            first_by,
        )


def upsert(
    lake: Lake, rows: DataFrame, table: str, keys: Names, progress: str = "upsert"
) -> None:
    """Insert or update one row per key, such as the output of a grouped aggregation."""
    if rows.isStreaming:
        sinks.upsert_stream(rows, lake.keyed_table(table), keys, progress)
    else:
        target = lake.keyed_table(table).create(Layout.of(rows), keys)
        target.upsert(rows)
        target.compact()


def ingest_json(
    lake: Lake,
    root: str,
    table: str,
    evolve: bool = False,
    options: Options = None,
    progress: str = "ingest",
) -> None:
    """Append new JSON Lines files with an inferred schema. New fields are rescued, or added if ``evolve`` is set."""
    (ingest.ingest_evolving if evolve else ingest.ingest_frozen)(
        root, lake.table(table), options, progress
    )


def quarantine_unparsable(
    lake: Lake, rows: DataFrame, table: str, progress: str = "quarantine"
) -> None:
    """Append a stream's malformed lines to a quarantine table."""
    quarantine.quarantine_stream(rows, lake.table(table), progress)


def record_load_metrics(
    lake: Lake,
    rows: DataFrame,
    table: str,
    by: Names,
    table_name: str,
    progress: str | None = None,
) -> None:
    """Append the row counts of each micro-batch to a control table."""
    metrics.record_load_metrics(rows, lake.table(table), by, table_name, progress)


OPERATIONS: dict[str, Callable] = {
    function.__name__: function
    for function in (
        read_files,
        read_table,
        read_stream,
        follow_bronze,
        follow_json,
        parse_lines,
        select,
        lineage.add_audit_columns,
        lineage.add_row_hash,
        versions.add_version_hash,
        cleaning.add_clean_phone,
        cleaning.add_clean_url,
        cleaning.add_event_time,
        cleaning.add_folder_date,
        filters.require_columns,
        filters.drop_late,
        filters.preview,
        dedup.deduplicate,
        dedup.latest_per_key,
        aggregation.aggregate,
        quarantine.as_quarantined,
        create_table,
        append,
        replace_table,
        merge_insert,
        insert_unseen,
        upsert,
        ingest_json,
        quarantine_unparsable,
        record_load_metrics,
    )
}
