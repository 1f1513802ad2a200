"""Ingest JSON feeds with schema inference and schema drift handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_keys,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lauter.feed import RESCUED_DATA_COLUMN
from lauter.operators.lineage import add_audit_columns
from lauter.sources.json_files import stream_lines, read_lines
from lauter.sources.records import member_key, parse_lines, parse_rescued_fields
from lauter.sources.schemas import StoredSchema, infer_line_schema, widen_schema
from lauter.streaming.sinks import append_stream, run_available_now, append_only_layout
from lauter.tables.merge import append_idempotent
from lauter.tables.table import Table


def get_stored_schema(table: Table) -> StoredSchema:
    """Return the stored schema of the source feed for ``table``. It persists even if the table is replaced."""
    return StoredSchema(table.spark, f"{table.root}/feed_schema")


def stream_with_inferred_schema(
    spark: SparkSession,
    root: str,
    stored_schema: StoredSchema,
    expected_keys: Iterable[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream JSON records from new files under ``root``, inferring the schema once and saving it to ``stored_schema``.

    Each of ``expected_keys`` gets a column even if it is absent from the data. Columns are sorted by JSON key and
    followed by ``_rescued_data``, so a hash over them does not depend on which keys were expected.
    """
    schema = stored_schema.get_or_put(
        lambda: infer_line_schema(
            read_lines(spark, root), widen_schema(StructType(), expected_keys)
        )
    )
    return parse_lines(
        stream_lines(spark, root, options), StructType(sorted(schema, key=member_key))
    )


def ingest_frozen(
    root: str,
    table: Table,
    options: Mapping[str, str] | None = None,
    progress: str = "ingest",
) -> None:
    """Ingest new files under ``root`` using the schema inferred on the first run.

    The table schema never changes; fields that appear later go to ``_rescued_data``.
    """
    records = stream_with_inferred_schema(
        table.spark, root, get_stored_schema(table), options=options
    )
    append_stream(add_audit_columns(records), table, progress)


def ingest_evolving(
    root: str,
    table: Table,
    options: Mapping[str, str] | None = None,
    progress: str = "ingest",
) -> None:
    """Ingest new files under ``root`` with schema evolution, adding a string column for each new field.

    Only new files are scanned. Existing rows are not rewritten and return null for the new columns.
    """
    stored_schema = get_stored_schema(table)
    lines = add_audit_columns(stream_lines(table.spark, root, options))
    initial_schema = stored_schema.get_or_put(StructType)
    table.create(
        append_only_layout(lines.drop("payload")).with_fields(
            [StructField(RESCUED_DATA_COLUMN, StringType()), *initial_schema]
        )
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        schema = stored_schema.put(infer_line_schema(batch_df, stored_schema.get()))
        table.add_columns(schema.fields)
        append_idempotent(table, parse_lines(batch_df, schema), load_id)

    run_available_now(lines, table, progress, write_batch)


def get_field_columns(table: Table, keys: Iterable[str]) -> list[Column]:
    """Return the table column for each JSON key, aliased to that key. Unknown keys yield a null column."""
    key_to_column = {
        member_key(field): field.name for field in get_stored_schema(table).get()
    }
    return [
        (
            col(key_to_column[key])
            if key in key_to_column
            else lit(None).cast("string")
        ).alias(key)
        for key in keys
    ]


def compute_field_coverage(table: Table) -> DataFrame:
    """Report whether each ingested JSON key is in the schema and how many rows have a value for it."""
    schema = get_stored_schema(table).get()
    keys = [member_key(field) for field in schema]
    populated_keys = array(
        *[when(col(field.name).isNotNull(), member_key(field)) for field in schema]
    )
    present_keys = concat(
        array_compact(populated_keys),
        coalesce(map_keys(parse_rescued_fields()), array()),
    )
    occurrences = table.read().select(
        explode(present_keys).alias("field_name"), lit(1).alias("weight")
    )
    zero_counts = table.spark.range(1).select(
        explode(lit(keys).cast("array<string>")), lit(0)
    )
    counts = (
        occurrences.union(zero_counts)
        .groupBy("field_name")
        .agg(F.sum("weight").alias("value_count"))
    )
    return counts.select(
        "field_name", col("field_name").isin(keys).alias("in_schema"), "value_count"
    )
