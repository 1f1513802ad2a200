"""Record per-load row counts in a control table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit

from lauter.functions.columns import Names, as_name_list
from lauter.streaming.sinks import run_available_now, append_only_layout
from lauter.tables.merge import append_idempotent
from lauter.tables.table import Table


def count_rows(df: DataFrame, group_by: Names, table_name: str) -> DataFrame:
    """Compute ``record_count`` per group for one batch. ``df`` must have an ``ingestion_time`` column."""
    return df.groupBy(*as_name_list(group_by)).agg(
        count("*").alias("record_count"),
        lit(table_name).alias("table_name"),
        F.max("ingestion_time").alias("ingestion_time"),
    )


def record_load_metrics(
    stream: DataFrame,
    metrics_table: Table,
    group_by: Names,
    table_name: str,
    checkpoint: str | None = None,
) -> None:
    """Append per-batch row counts for the stream that loads ``table_name``. Loads can share ``metrics_table``."""
    stream = stream.select(
        *as_name_list(group_by), current_timestamp().alias("ingestion_time")
    )
    metrics_table.create(append_only_layout(count_rows(stream, group_by, table_name)))

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        append_idempotent(
            metrics_table, count_rows(batch_df, group_by, table_name), load_id
        )

    run_available_now(
        stream, metrics_table, checkpoint or f"metrics_of_{table_name}", write_batch
    )
