"""Change detection between consecutive silver versions and between consecutive bronze fetches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    stack,
    unhex,
)

from lauter.feed import FEED_FIELDS, FETCH_ORDER, VERSION_ORDER
from lauter.functions.hashing import strict_hash
from lauter.functions.times import utc_date
from lauter.history.versions import select_with_version_order
from lauter.operators.dedup import earliest_per_key, latest_per_key
from lauter.operators.filters import require_columns
from lauter.operators.sequence import add_sequence_columns
from lauter.operators.skew import join_lookup
from lauter.storage import materialize


def get_field_changes(history: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per version and string field that differs from the previous version (null-safe comparison)."""
    with_previous = add_sequence_columns(
        select_with_version_order(history, fields), "id", VERSION_ORDER, fields
    ).filter(col("previous").isNotNull())
    stack_args = [
        column for name in fields for column in (lit(name), f"previous.{name}", name)
    ]
    unpivoted = with_previous.select(
        "id",
        "row_hash",
        stack(lit(len(fields)), *stack_args).alias(
            "field_name", "old_value", "new_value"
        ),
        col("ingestion_time").alias("changed_at"),
    )
    return unpivoted.filter("old_value IS DISTINCT FROM new_value")


def moves(history: DataFrame, field: str) -> DataFrame:
    """Count the transitions and distinct ids for each ``old_value`` and ``new_value`` pair of a field."""
    return (
        get_field_changes(history, [field])
        .groupBy("old_value", "new_value")
        .agg(count("*").alias("moves"), count_distinct("id").alias("breweries"))
    )


def count_daily_changes(records: DataFrame) -> DataFrame:
    """Count the ids per UTC ``fetch_date`` that are new, changed or unchanged since they were last seen."""
    daily_latest = latest_per_key(
        _hash_record_contents(records).withColumn("fetch_date", utc_date("fetched_at")),
        ["id", "fetch_date"],
        FETCH_ORDER,
    )
    # Each id has one row per day here, so window partitions stay small.
    previous_hash = lag("content").over(Window.partitionBy("id").orderBy("fetch_date"))
    is_same = col("is_same")
    return (
        daily_latest.withColumn("is_same", col("content") == previous_hash)
        .groupBy("fetch_date")
        .agg(
            count_if(is_same.isNull()).alias("first_seen"),
            count_if(~is_same).alias("changed"),
            count_if(is_same).alias("unchanged"),
        )
    )


def find_reverted_records(records: DataFrame) -> DataFrame:
    """Return records that revert to earlier content. Silver already has that version, so it shows no change."""
    ordered = add_sequence_columns(
        _hash_record_contents(records).distinct(),
        "id",
        FETCH_ORDER,
        ["record_id", "content"],
        sized_by=records,
    )
    changes = materialize(
        ordered.filter("content IS DISTINCT FROM previous.content").select(
            "record_id",
            "id",
            "fetched_at",
            "content",
            col("previous.record_id").alias("previous_record_id"),
        )
    )
    originals = earliest_per_key(
        changes.drop("previous_record_id"), ["id", "content"], FETCH_ORDER
    ).select("id", "content", col("record_id").alias("original_record_id"))
    return (
        join_lookup(changes, originals, ["id", "content"])
        .filter("record_id != original_record_id")
        .select(
            "record_id", "id", "fetched_at", "previous_record_id", "original_record_id"
        )
    )


def _hash_record_contents(records: DataFrame) -> DataFrame:
    """Keep records that have an id and replace their feed fields with a hash to reduce shuffle size."""
    return require_columns(records, "id").select(
        "id", *FETCH_ORDER, unhex(strict_hash(FEED_FIELDS)).alias("content")
    )
