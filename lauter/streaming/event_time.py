"""Daily aggregations with watermark-bounded state, over a record stream that arrives in ``landed_at`` order.

Lateness is determined by a record's own ``fetched_at`` and ``landed_at`` rather than by the watermark, so results
do not depend on micro-batch boundaries. The watermark only controls state eviction.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    struct,
    unix_micros,
    when,
    window,
)

from lauter.feed import LATE_AFTER_DAYS
from lauter.functions.columns import Names, as_name_list
from lauter.functions.times import utc_date
from lauter.session import using_defaults
from lauter.storage import cached
from lauter.streaming.sinks import run_available_now, append_only_layout
from lauter.tables.keyed import KeyedTable
from lauter.tables.layout import Layout
from lauter.tables.merge import append_idempotent
from lauter.tables.table import Table

ALLOWED_DELAY = timedelta(days=LATE_AFTER_DAYS)

# Use RocksDB because per-brewery state outgrows the executor heap used by Spark's default state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def count_per_day(
    records: DataFrame,
    group_columns: Names,
    counts_table: KeyedTable,
    late_table: Table,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> None:
    """Maintain a ``record_count`` per UTC fetch date and ``group_columns``, routing late records to ``late_table``.

    One query does both. A late record passes through the aggregation as its own group, on the day it landed.
    """
    group_columns = as_name_list(group_columns)
    key_columns = ["window_start", *group_columns]
    groups = _apply_watermark(records, allowed_delay, keep_late=True).groupBy(
        _fetch_day_window(), *group_columns, "late"
    )
    groups = groups.agg(count("*").alias("record_count")).withColumn(
        "window_start", col("window.start")
    )
    counts_table.create(
        Layout.of(groups.select(*key_columns, "record_count")), key_columns
    )
    late_table.create(append_only_layout(records))

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            counts_table.upsert(
                batch_df.filter("late IS NULL"), counts_table.begin_revision(load_id)
            )
            late_df = batch_df.filter("late IS NOT NULL").withColumn(
                "copy", expr("explode(sequence(1, record_count))")
            )
            append_idempotent(late_table, late_df.select("late.record.*"), load_id)

    run_available_now(
        groups, counts_table.changes, "count_per_day", write_batch, "update"
    )
    counts_table.compact()


def first_per_day(
    records: DataFrame,
    keys: Names,
    table: Table,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> None:
    """Append each key once per UTC ``fetch_date``, with a ``record_id``, as soon as it is first seen.

    Streaming ``dropDuplicates`` would shuffle every row of a hot key to one task. Partial aggregation reduces rows
    before the shuffle, and a group is new exactly when its earliest and latest batch timestamps are equal.
    """
    keys = as_name_list(keys)
    daily_keys_df = (
        _apply_watermark(records, allowed_delay)
        .withColumn("batch_time", current_timestamp())
        .groupBy(_fetch_day_window(), *keys)
        .agg(
            F.min("record_id").alias("record_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    new_keys_df = daily_keys_df.filter("is_new").select(
        *keys, utc_date("window.start").alias("fetch_date"), "record_id"
    )
    table.create(append_only_layout(new_keys_df))
    with using_defaults(records.sparkSession, _ROCKSDB_STATE_SETTINGS):
        run_available_now(
            new_keys_df,
            table,
            "first_per_day",
            lambda batch_df, load_id: append_idempotent(table, batch_df, load_id),
            "update",
        )


def _fetch_day_window() -> Column:
    return window("fetched_at", "1 day")


def _is_late(allowed_delay: timedelta) -> Column:
    return unix_micros("landed_at") - unix_micros(
        "fetched_at"
    ) > allowed_delay // timedelta(microseconds=1)


def _apply_watermark(
    records: DataFrame, allowed_delay: timedelta, keep_late: bool = False
) -> DataFrame:
    """Return the on-time records, with a watermark that never drops any of them.

    One future-dated record would advance a plain watermark past records that are still on time. Spark uses the
    minimum of a query's watermarks, so a second branch caps it by arrival time. With ``keep_late``, that branch
    also emits each late record in the ``late`` column, along with its batch timestamp.
    """
    watermark_delay = f"{int(allowed_delay.total_seconds()) + 1} seconds"
    on_time_df = records.filter(~_is_late(allowed_delay)).withWatermark(
        "fetched_at", watermark_delay
    )
    late_struct = struct(
        struct(*records.columns).alias("record"),
        current_timestamp().alias("batch_time"),
    )
    late_column = when(lit(keep_late) & _is_late(allowed_delay), late_struct).alias(
        "late"
    )
    arrivals_df = records.select(
        col("landed_at").alias("fetched_at"), late_column
    ).withWatermark("fetched_at", watermark_delay)
    # Referencing the event-time column prevents predicate pushdown below the watermark, so it sees every arrival.
    return on_time_df.unionByName(
        arrivals_df.filter("late IS NOT NULL OR fetched_at IS NULL"),
        allowMissingColumns=True,
    )
