"""Idempotent streaming table sinks: replaying a batch after a failure produces the same table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lauter.functions.columns import Names, as_name_list
from lauter.session import (
    FILE_OPEN_BYTES,
    LISTING_TASKS,
    SHUFFLE_PARTITIONS,
    file_task_count,
    shuffle_partitions,
    using_defaults,
)
from lauter.tables.keyed import KeyedTable
from lauter.tables.layout import Layout
from lauter.tables.merge import LOAD_ID, append_idempotent, insert_unseen, merge_insert
from lauter.tables.table import Table


def run_available_now(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Process all available input with ``write_batch(batch_df, load_id)``. Block until done and raise on failure.

    ``checkpoint`` is either a path or the name of a checkpoint stored with ``table``. Streams that write to the same
    table need separate checkpoints. Each ``load_id`` is unique to its batch and stable across replays.
    """
    load_id_prefix = f"{checkpoint}/{table.epoch}"
    writer = (
        stream.writeStream.queryName(f"{checkpoint} into {table.name}")
        .outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, f"{load_id_prefix}/{batch_id}"
            )
        )
        .option("checkpointLocation", table.progress_folder(checkpoint))
        .trigger(availableNow=True)
    )
    spark = stream.sparkSession
    # File sources list and split each batch using their original session's config, so keep it set until the query ends.
    small_file_conf = {
        LISTING_TASKS: str(file_task_count(spark)),
        "spark.sql.files.openCostInBytes": str(FILE_OPEN_BYTES),
    }
    with using_defaults(spark, small_file_conf):
        with using_defaults(
            spark, {SHUFFLE_PARTITIONS: str(shuffle_partitions(spark))}
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_only_layout(df: DataFrame, not_null: Names = ()) -> Layout:
    """Return the layout for an append-only sink table: the columns of ``df`` plus ``load_id``."""
    return Layout.of(df, not_null=as_name_list(not_null)).with_fields([LOAD_ID])


def append_stream(
    stream: DataFrame,
    table: Table,
    checkpoint: str = "append",
    follows: Table | None = None,
) -> None:
    """Append every row exactly once, creating the table if it does not exist.

    ``follows`` is the upstream table, if any. If its existing rows have changed, the target table is rebuilt.
    """
    table.create(append_only_layout(stream), follows)
    run_available_now(
        stream,
        table,
        checkpoint,
        lambda batch_df, load_id: append_idempotent(table, batch_df, load_id),
    )


def merge_stream(
    stream: DataFrame, table: Table, keys: Names, checkpoint: str = "merge"
) -> None:
    """Apply :func:`lauter.tables.merge.merge_insert` to each batch. A replay duplicates only rows with a null key."""
    table.create(Layout.of(stream))
    run_available_now(
        stream,
        table,
        checkpoint,
        lambda batch_df, _: merge_insert(table, batch_df, keys),
        "update",
    )


def insert_new_keys_stream(
    stream: DataFrame,
    table: Table,
    keys: Names,
    first_by: Names = (),
    checkpoint: str = "insert_unseen",
) -> None:
    """Insert each non-null key once, no matter how late its duplicates arrive.

    Batches are deduplicated against the target table, which avoids unbounded streaming state.
    """
    table.create(Layout.of(stream, bucket_by=as_name_list(keys)))
    run_available_now(
        stream,
        table,
        checkpoint,
        lambda batch_df, _: insert_unseen(table, batch_df, keys, first_by),
    )


def upsert_stream(
    stream: DataFrame, table: KeyedTable, keys: Names, checkpoint: str = "upsert"
) -> None:
    """Upsert a running aggregate over ``keys`` into a table. Each batch writes only the updated groups."""
    table.create(Layout.of(stream), keys)
    upsert_stream_changes(
        stream, table, checkpoint, lambda batch_df, _: batch_df, "update"
    )


def upsert_stream_changes(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
    output_mode: str = "append",
) -> None:
    """Upsert the result of ``compute_changes(batch_df, snapshot_df)`` for each batch.

    ``snapshot_df`` is the table before the batch. A replay sees the same snapshot, so changes can safely depend on it.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        revision = table.begin_revision(load_id)
        table.upsert(
            compute_changes(batch_df, table.read(as_of=revision - 1)), revision
        )

    run_available_now(stream, table.changes, checkpoint, write_batch, output_mode)
    table.compact()
