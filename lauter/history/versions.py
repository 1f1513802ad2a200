"""Current and point-in-time views of the silver table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
)

from lauter.feed import VERSION_ORDER
from lauter.functions.times import utc_date
from lauter.operators.dedup import latest_per_key
from lauter.operators.sequence import add_sequence_columns


def get_current_versions(
    history: DataFrame, columns: Sequence[str], aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Return ``id`` and ``columns`` of each id's latest version, with ``aggregates`` computed over all its versions."""
    current = latest_per_key(
        select_with_version_order(history, columns), "id", VERSION_ORDER, aggregates
    )
    return current.drop(*[name for name in VERSION_ORDER if name not in columns])


def build_validity_ranges(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 view of the history, where each version is valid until the next one was ingested."""
    return add_sequence_columns(
        select_with_version_order(history, columns),
        "id",
        VERSION_ORDER,
        ["ingestion_time"],
    ).select(
        "id",
        "row_hash",
        col("position").cast("int").alias("version_no"),
        *columns,
        col("ingestion_time").alias("valid_from"),
        col("next.ingestion_time").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def count_at_month_ends(
    history: DataFrame, group_column: str, first_month: date, last_month: date
) -> DataFrame:
    """Count ids per ``group_column`` value at the end of each UTC month from ``first_month`` to ``last_month``.

    The history is scanned once. An id's last version in a month stays valid until the next month in which it has a
    version. These validity ranges are aggregated first, so only their counts are exploded into months.
    """
    start_month = trunc(lit(first_month), "month")
    end_month = trunc(lit(last_month), "month")
    month = greatest(trunc(utc_date("ingestion_time"), "month"), start_month)
    with_month = (
        select_with_version_order(history, [group_column])
        .withColumn("month", month)
        .filter(col("month") <= end_month)
    )
    # Each id has at most one row per month here, so window partitions stay small.
    next_month = lead("month").over(Window.partitionBy("id").orderBy("month"))
    range_counts = (
        latest_per_key(with_month, ["id", "month"], VERSION_ORDER)
        .withColumn("until", coalesce(add_months(next_month, -1), end_month))
        .groupBy(group_column, "month", "until")
        .count()
    )
    month_offset = explode(
        sequence(lit(0), months_between("until", "month").cast("int"))
    )
    return (
        range_counts.withColumn("months_on", month_offset)
        .groupBy(
            last_day(add_months("month", "months_on")).alias("month_end"), group_column
        )
        .agg(F.sum("count").alias("breweries"))
    )


def select_with_version_order(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select only ``id``, ``columns`` and the version ordering columns, so nothing else is read or shuffled."""
    return history.select(*dict.fromkeys(["id", *columns, *VERSION_ORDER]))
