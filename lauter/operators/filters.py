"""Filters that exclude invalid or late rows from a load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from lauter.feed import LATE_AFTER_DAYS
from lauter.functions.columns import Names, as_name_list, quoted
from lauter.functions.times import days_between


def all_not_null(columns: Names) -> Column:
    """Return a predicate that checks all ``columns`` are non-null. Empty strings and NaN count as non-null."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in as_name_list(columns))
        or "true"
    )


def require_columns(rows: DataFrame, columns: Names) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Empty strings and NaN count as non-null."""
    return rows.filter(all_not_null(columns)) if as_name_list(columns) else rows


def drop_late(
    rows: DataFrame,
    event_time: str = "fetched_at",
    arrival_time: str = "landed_at",
    allowed_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Add ``days_late`` and keep rows that arrived at most ``allowed_days`` UTC calendar days after their event time.

    Lateness is based on each row's own arrival time, so a backfill keeps the same rows as the original load. To use
    the load time instead, pass ``ingestion_time`` as ``arrival_time``.
    """
    days_late = days_between(event_time, arrival_time)
    return rows.withColumn("days_late", days_late).filter(
        col("days_late") <= allowed_days
    )


def before_day(timestamp_col: str, day: date) -> Column:
    """Return a predicate for timestamps before 00:00 UTC on ``day``, as a plain comparison that can be pushed down."""
    return col(timestamp_col) < lit(f"{day.isoformat()}T00:00:00Z").cast(
        "timestamp_ltz"
    )


def preview(rows: DataFrame, order_by: Names, count: int = 20) -> DataFrame:
    """Return the first ``count`` rows in a repeatable order, using a per-partition top-N instead of a full sort."""
    return rows.orderBy(*as_name_list(order_by)).limit(count)
