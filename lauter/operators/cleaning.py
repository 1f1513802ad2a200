"""Transforms that add cleaned columns alongside the originals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lauter.feed import FEED_TIME_ZONE
from lauter.functions.text import parse_phone_number, sanitize_url
from lauter.functions.times import (
    date_partition_values,
    local_date,
    parse_timestamp,
    utc_date,
)


def add_clean_phone(
    rows: DataFrame, column: str = "phone", into: str = "phone_clean"
) -> DataFrame:
    """Add a numeric column with the digits of a phone number. Leading zeros are lost."""
    return rows.withColumn(into, parse_phone_number(column))


def add_clean_url(
    rows: DataFrame, column: str = "website_url", into: str = "url_clean"
) -> DataFrame:
    """Add a lowercased URL with unsafe characters removed."""
    return rows.withColumn(into, sanitize_url(column))


def add_event_time(
    rows: DataFrame,
    column: str | None = None,
    into: str = "event_time",
    date_into: str = "event_date",
) -> DataFrame:
    """Add the timestamp parsed from ``column`` and its UTC date for partitioning. No-op if ``column`` is None."""
    if column is None:
        return rows
    return rows.withColumn(into, parse_timestamp(column)).withColumn(
        date_into, utc_date(into)
    )


def add_folder_date(
    rows: DataFrame, column: str, zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` partition columns from the timestamp ``column`` in time zone ``zone``."""
    return rows.withColumns(date_partition_values(local_date(column, zone)))
