"""Merge operations implemented with joins and appends. They are safe to retry after a failure."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from lauter.functions.columns import Names, as_name_list
from lauter.operators.dedup import deduplicate, earliest_per_key
from lauter.operators.filters import all_not_null
from lauter.operators.skew import (
    IS_HOT,
    KEY_HASH,
    ROW_COUNT,
    TASK,
    deal_by_counts,
    find_hot_keys,
    join_lookup,
    count_rows_with_hot_keys,
)
from lauter.session import shuffle_partitions
from lauter.storage import cached, materialize
from lauter.tables.keyed import DELETED, KeyedTable
from lauter.tables.table import Transform, Table

LOAD_ID = StructField("load_id", StringType())

# Up to this table size, sorting the existing keys is faster than caching and counting the batch.
_SORT_UP_TO_BYTES = 2**30

# Number of incoming keys that fit in a single task's hash table.
_KEYS_PER_TASK = 1_000_000


def merge_insert(table: Table, rows: DataFrame, keys: Names) -> None:
    """Insert rows whose key is not in the table, like a SQL ``MERGE`` with only ``WHEN NOT MATCHED``.

    As in SQL, rows that share a new key are all inserted, and null keys never match.
    """
    keys = as_name_list(keys)
    with _stored_keys(table, _cast_keys(table, rows, keys), keys) as (
        rows,
        existing_keys,
    ):
        table.append(join_lookup(rows, existing_keys.distinct(), keys, "left_anti"))


def count_incoming_rows(
    table: Table, rows: DataFrame, keys: Names, by: Names = ()
) -> DataFrame:
    """Return partial counts in ``_row_count`` that sum to the number of ``rows`` per partition and ``by`` group.

    When the merge key determines the partition, the counts are materialized so :func:`insert_unseen` can reuse them.
    """
    keys, by = as_name_list(keys), list(
        dict.fromkeys([*table.layout.partition_by, *as_name_list(by)])
    )
    if not _merges_by_partition(table, keys):
        return rows.select(*by, lit(1).alias(ROW_COUNT))
    typed_keys = [col(key).cast(table.layout.schema[key].dataType) for key in keys]
    # The result is small (a few rows per partition, one per hot key), so coalesce to avoid a shuffle on each use.
    return materialize(count_rows_with_hot_keys(rows, typed_keys, by)).coalesce(1)


def insert_unseen(
    table: Table,
    rows: DataFrame,
    keys: Names,
    first_by: Names = (),
    derive: Transform | None = None,
    tally: DataFrame | None = None,
) -> None:
    """Insert one row per new non-null key: the first in ``first_by`` order, or an arbitrary one if unset.

    If the table is bucketed by ``keys``, incoming rows are shuffled once and the table is not shuffled. Large tables
    also avoid a full sort: their keys are prefiltered with a hash semi-join against the incoming keys. Rows are also
    shuffled only once if the merge key determines the partition. In that case, passing ``tally`` from
    :func:`count_incoming_rows` avoids rescanning them for partitions, hot keys and range boundaries.
    See :meth:`Table.append_derived` for ``derive``.
    """
    keys = as_name_list(keys)
    required_columns = {
        name.lower() for name in [*table.layout.schema.names, *as_name_list(first_by)]
    }
    rows = _cast_keys(table, rows, keys).drop(
        *[name for name in rows.columns if name.lower() not in required_columns]
    )
    if _merges_by_partition(table, keys):
        table.append_arranged(
            _find_new_rows_by_partition(table, rows, keys, first_by, tally), derive
        )
        return
    rows = _deduplicate_by_key(rows, keys, first_by)
    append = partial(table.append_derived, derive=derive) if derive else table.append
    with _stored_keys(table, rows, keys) as (rows, existing_keys):
        if set(table.layout.bucket_by) != set(keys):
            append(rows.join(existing_keys.distinct(), keys, "left_anti"))
        elif table.size_in_bytes() <= _SORT_UP_TO_BYTES:
            append(rows.join(existing_keys, keys, "left_anti"))
        else:
            with cached(
                rows.repartition(table.bucket_count, *table.layout.bucket_by)
            ) as incoming_df:
                if incoming_df.count() <= _KEYS_PER_TASK * table.bucket_count:
                    existing_keys = existing_keys.join(
                        incoming_df.select(*keys).hint("shuffle_hash"),
                        keys,
                        "left_semi",
                    )
                append(incoming_df.join(existing_keys, keys, "left_anti"))


def append_idempotent(table: Table, rows: DataFrame, load_id: str) -> None:
    """Append ``rows`` tagged with ``load_id``. A replay appends only the rows that earlier attempts did not write.

    The table is read only on replay, so the cost of a normal load is independent of table size.
    """
    table.add_columns([LOAD_ID])
    rows = rows.withColumn(LOAD_ID.name, lit(load_id))
    if not table.begin_load(load_id):
        existing_df = table.read().filter(col(LOAD_ID.name) == load_id)
        rows = (
            rows
            if existing_df.isEmpty()
            else table.layout.conform(rows).exceptAll(existing_df)
        )
    table.append(rows)


def sync_snapshot(
    table: KeyedTable, snapshot_df: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Sync the table to contain exactly the keys of ``snapshot_df``, which must have one row per non-null key.

    Return one row per key on either side, with ``change_kind`` set to insert, update, delete or keep. Values come from
    the snapshot, or from the table for deletes. An update is written only if one of ``compare_columns`` differs.
    """
    value_columns = [name for name in table.columns if name not in table.key]
    target_df = table.read().select(*table.key, struct(*value_columns).alias("old"))
    source_df = snapshot_df.select(*table.key, struct(*value_columns).alias("new"))
    is_unchanged = struct(*[f"old.{name}" for name in compare_columns]) == struct(
        *[f"new.{name}" for name in compare_columns]
    )
    change_kind = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(is_unchanged, "keep")
        .otherwise("update")
    )
    actions_df = materialize(
        target_df.join(source_df, table.key, "full")
        .select(
            *table.key,
            change_kind.alias("change_kind"),
            coalesce("new", "old").alias("row"),
        )
        .select(*table.key, "change_kind", "row.*")
    )
    table.upsert(
        actions_df.filter("change_kind != 'keep'").withColumn(
            DELETED, col("change_kind") == "delete"
        )
    )
    return actions_df


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], first_by: Names
) -> DataFrame:
    return (
        earliest_per_key(rows, keys, first_by) if first_by else deduplicate(rows, keys)
    )


def _find_new_rows_by_partition(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    first_by: Names,
    tally: DataFrame | None,
) -> DataFrame:
    """Return the rows to insert, repartitioned for writing. One shuffle co-locates them by both partition and key."""
    if tally is None:
        candidate_keys = _read_keys_in_matching_partitions(table, rows, keys)
        is_hot = find_hot_keys(rows, keys)
    else:
        tally = _cast_keys(table, tally, table.layout.partition_by)
        rows = rows.withColumn(KEY_HASH, xxhash64(*keys))
        candidate_keys = _read_keys_in_matching_partitions(table, tally, keys)
        is_hot = find_hot_keys(tally.filter(IS_HOT), KEY_HASH, size=ROW_COUNT)
    existing_keys = candidate_keys.filter(all_not_null(keys)).distinct()
    if is_hot is not None:
        rows = rows.filter(~is_hot).unionByName(
            _deduplicate_by_key(rows.filter(is_hot), keys, first_by)
        )
    combined_df = rows.drop(KEY_HASH).unionByName(
        existing_keys.withColumn("_is_stored", lit(True)), allowMissingColumns=True
    )
    partition_columns = [*table.layout.partition_keys, *keys]
    if tally is None:
        repartitioned_df = table.layout.with_partition_keys(
            combined_df
        ).repartitionByRange(shuffle_partitions(table.spark), *partition_columns)
    else:
        # Hot keys have already been deduplicated to one row each.
        incoming_counts = tally.withColumn(
            ROW_COUNT, when(col(IS_HOT), 1).otherwise(col(ROW_COUNT))
        )
        counts = incoming_counts.unionByName(
            candidate_keys.withColumn(ROW_COUNT, lit(1)), allowMissingColumns=True
        )
        repartitioned_df = table.layout.with_partition_keys(
            deal_by_counts(combined_df, table.layout.partition_by, keys, counts)
        )
        partition_columns.append(TASK)
    existing_first_window = Window.partitionBy(*partition_columns).orderBy(
        desc_nulls_last("_is_stored"), *as_name_list(first_by)
    )
    ranked_df = repartitioned_df.withColumn(
        "_number", row_number().over(existing_first_window)
    )
    return ranked_df.filter("_number = 1 AND _is_stored IS NULL").drop(
        "_number", "_is_stored", TASK
    )


def _merges_by_partition(table: Table, keys: Sequence[str]) -> bool:
    return _keys_determine_partition(table, keys) and not table.layout.bucket_by


def _keys_determine_partition(table: Table, keys: Sequence[str]) -> bool:
    return bool(table.layout.partition_by) and set(table.layout.partition_by) <= set(
        keys
    )


def _read_keys_in_matching_partitions(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    partitions = table.partitions_of(rows)
    return (
        table.read() if partitions is None else table.read_partitions(partitions)
    ).select(*keys)


def _cast_keys(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumns(
        {key: col(key).cast(table.layout.schema[key].dataType) for key in keys}
    )


@contextmanager
def _stored_keys(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``rows`` and the existing keys they could match.

    Partitions are pruned only if the merge key determines the partition. Otherwise any partition could contain a match.
    """
    if _keys_determine_partition(table, keys):
        with cached(rows):
            yield rows, _read_keys_in_matching_partitions(table, rows, keys)
    else:
        yield rows, table.read().select(*keys)
