"""Approximate distinct brewery counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    unix_date,
    when,
    xxhash64,
)

from lauter.functions.times import utc_date
from lauter.operators.filters import require_columns
from lauter.streaming.sinks import append_only_layout, upsert_stream
from lauter.tables.keyed import KeyedTable
from lauter.tables.merge import append_idempotent
from lauter.tables.table import Table

# 2^14 registers take at most 16 KiB and give a standard error of 0.8%.
_REGISTER_BITS = 14


def track_distinct_ids(records: DataFrame, group_col: str, table: KeyedTable) -> None:
    """Upsert each group's ``approx_breweries`` and exact ``record_count``. Streaming state is one sketch per group."""
    running_counts = records.groupBy(group_col).agg(
        count("*").alias("record_count"),
        hll_sketch_estimate(_id_sketch()).alias("approx_breweries"),
    )
    upsert_stream(running_counts, table, group_col)


def store_daily_sketches(
    records: DataFrame, group_col: str, table: Table, load_id: str
) -> None:
    """Store one sketch of ids per group and UTC fetch date. A later load may add late records to the same dates."""
    sketches = (
        require_columns(records, "id")
        .groupBy(group_col, utc_date("fetched_at").alias("fetch_date"))
        .agg(count("*").alias("day_records"), _id_sketch().alias("ids"))
    )
    append_idempotent(table.create(append_only_layout(sketches)), sketches, load_id)


def estimate_rolling_distinct(
    sketches: DataFrame, group_col: str, days: int, into: str
) -> DataFrame:
    """Estimate distinct ids per group and date over a trailing window of ``days``, using only stored sketches."""
    daily = sketches.groupBy(group_col, "fetch_date").agg(
        F.sum("day_records").alias("day_records"), hll_union_agg("ids").alias("ids")
    )
    trailing_window = (
        Window.partitionBy(group_col)
        .orderBy(unix_date("fetch_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily.withColumn(
        into, hll_sketch_estimate(hll_union_agg("ids").over(trailing_window))
    ).drop("ids")


def _id_sketch() -> Column:
    # Hash the ids first, because HLL sketches ignore empty strings.
    return hll_sketch_agg(when(isnotnull("id"), xxhash64("id")), _REGISTER_BITS)
