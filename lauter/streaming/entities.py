"""Maintain per-brewery tables from a record stream, regardless of arrival order.

Per-brewery state lives in tables bucketed by ``id``, not in the streaming state store. Every micro-batch is
pre-aggregated to a few rows per id, so a hot key costs no more than any other.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from lauter.feed import FETCH_ORDER
from lauter.operators.dedup import latest_per_key
from lauter.operators.filters import require_columns
from lauter.storage import materialize
from lauter.streaming.sinks import (
    run_available_now,
    insert_new_keys_stream,
    upsert_stream_changes,
)
from lauter.tables.keyed import DELETED, KeyedTable
from lauter.tables.layout import Layout
from lauter.tables.table import Table

# Every brewery is fetched at least weekly, so one that is absent for longer than this has left the feed.
SESSION_GAP = timedelta(days=8)


def emit_new_versions(versions: DataFrame, table: Table) -> None:
    """Append each (``id``, ``row_hash``) once, deduplicating against all history. Null ids compare equal."""
    # Hashes contain no colon and concat_ws skips nulls, so null and empty ids produce different keys.
    keyed_df = versions.withColumn("version_key", concat_ws(":", "row_hash", "id"))
    insert_new_keys_stream(keyed_df, table, "version_key")


def keep_newest(df: DataFrame, table: KeyedTable) -> None:
    """Upsert a stream into a table that has an ``order_by``. A late-arriving older row never overwrites a newer one."""
    df = require_columns(df, table.key)
    upsert_stream_changes(
        df,
        table,
        "keep_newest",
        lambda batch_df, _: latest_per_key(batch_df, table.key, table.order_by),
    )


def count_current(
    records: DataFrame,
    group_column: str,
    latest_table: KeyedTable,
    counts_table: KeyedTable,
) -> None:
    """Maintain the number of ids per ``group_column`` value, based on each id's latest record.

    ``latest_table`` stores that record. When an id changes group, the old count is decremented and deleted at zero.
    """
    records = require_columns(records, "id").select("id", group_column, *FETCH_ORDER)
    latest_table.create(Layout.of(records), "id")
    counts_table.create(
        Layout.of(
            records.select(group_column, lit(0).cast("bigint").alias("breweries"))
        ),
        group_column,
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        records_revision = latest_table.begin_revision(load_id)
        counts_revision = counts_table.begin_revision(load_id)
        newer_df = materialize(
            _get_newer_records(
                batch_df, latest_table.read(as_of=records_revision - 1), group_column
            )
        )
        latest_table.upsert(newer_df, records_revision)
        counts_table.upsert(
            _compute_count_updates(
                newer_df, counts_table.read(as_of=counts_revision - 1), group_column
            ),
            counts_revision,
        )

    run_available_now(records, latest_table.changes, "count_current", write_batch)
    latest_table.compact()
    counts_table.compact()


def track_spells(
    records: DataFrame, sessions_table: KeyedTable, gap: timedelta = SESSION_GAP
) -> None:
    """Sessionize records by id, maintaining ``first_seen``, ``last_seen`` and ``sightings`` for each session.

    A session ends when the next event is more than ``gap`` later. A late record may merge two sessions, so this
    does not use Spark's session windows, which can only emit a session once it is final.
    """
    event_time = col("fetched_at")
    events_df = require_columns(records, "id").select(
        "id",
        event_time.alias("first_seen"),
        event_time.alias("last_seen"),
        lit(1).cast("bigint").alias("sightings"),
    )
    sessions_table.create(Layout.of(events_df, bucket_by=["id"]), ["id", "first_seen"])
    upsert_stream_changes(
        events_df,
        sessions_table,
        "track_spells",
        lambda batch_df, stored_df: _compute_session_updates(batch_df, stored_df, gap),
    )


def _get_newer_records(
    batch_df: DataFrame, stored_df: DataFrame, group_column: str
) -> DataFrame:
    """Return the batch's latest record per id if it is new or newer than the stored one, attached as ``old``."""
    previous_df = stored_df.select(
        "id", struct(struct(*FETCH_ORDER).alias("order"), group_column).alias("old")
    )
    joined_df = latest_per_key(batch_df, "id", FETCH_ORDER).join(
        previous_df, "id", "left"
    )
    return joined_df.filter(
        col("old").isNull() | (struct(*FETCH_ORDER) > col("old.order"))
    )


def _compute_count_updates(
    newer_df: DataFrame, counts_df: DataFrame, group_column: str
) -> DataFrame:
    increments_df = newer_df.select(
        group_column, lit(0).alias("before"), lit(1).alias("change")
    )
    decrements_df = newer_df.filter(col("old").isNotNull()).select(
        col("old")[group_column], lit(0), lit(-1)
    )
    totals_df = (
        increments_df.union(decrements_df)
        .union(counts_df.select(group_column, "breweries", lit(0)))
        .groupBy(group_column)
        .agg(
            F.sum(col("before") + col("change")).alias("breweries"),
            F.sum("change").alias("change"),
        )
    )
    return totals_df.filter("change != 0").withColumn(DELETED, col("breweries") == 0)


def _compute_session_updates(
    events_df: DataFrame, stored_df: DataFrame, gap: timedelta
) -> DataFrame:
    gap_micros = gap // timedelta(microseconds=1)
    start = unix_micros("first_seen")
    end = unix_micros("last_seen")
    session_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    ]
    # Events in the same gap-sized time bucket always share a session. Pre-aggregating them bounds each id's
    # window partition by the time range rather than the event count.
    incoming_df = (
        events_df.groupBy("id", floor(start / gap_micros).alias("slot"))
        .agg(*session_aggs)
        .drop("slot")
    )
    intervals_df = incoming_df.withColumn("is_stored", lit(False)).unionByName(
        stored_df.join(incoming_df, "id", "left_semi").withColumn(
            "is_stored", lit(True)
        )
    )
    id_window = Window.partitionBy("id").orderBy("first_seen", "is_stored")
    max_previous_end = F.max(end).over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        intervals_df.withColumn("starts_spell", start - max_previous_end > gap_micros)
        .withColumn("spell", count_if("starts_spell").over(id_window))
        .groupBy("id", "spell")
        .agg(
            *session_aggs,
            collect_list(when(col("is_stored"), col("first_seen"))).alias(
                "stored_starts"
            ),
            bool_and("is_stored").alias("is_unchanged"),
        )
        .filter("NOT is_unchanged")
    )
    # Upsert each merged session under its own start time and delete the stored sessions it supersedes.
    session_starts = array_union("stored_starts", array("first_seen"))
    return merged_df.withColumn("start", explode(session_starts)).withColumns(
        {DELETED: col("start") != col("first_seen"), "first_seen": col("start")}
    )
