"""Date and timestamp helpers that are independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    datediff,
    floor,
    from_utc_timestamp,
    length,
    lit,
    regexp_extract,
    regexp_substr,
    split,
    timestamp_micros,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

from lauter.feed import FEED_TIME_ZONE, DATE_PARTITION_COLUMNS
from lauter.functions.columns import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400
_MICROS_PER_MINUTE = 60_000_000

# Accepted change timestamp formats: an ISO 8601 date with an optional time, which may include a UTC offset.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_OFFSET = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"


def utc_date(instant: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def local_date(instant: ColumnOrName, time_zone: str = FEED_TIME_ZONE) -> Column:
    """Return the calendar date of ``instant`` in ``time_zone``, using the zone rules in effect at that time."""
    return utc_date(from_utc_timestamp(instant, time_zone))


def date_partition_values(date: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition values for ``date``."""
    parts = split(date.cast("string"), "-")
    return {name: parts[index] for index, name in enumerate(DATE_PARTITION_COLUMNS)}


def date_partition_label() -> Column:
    """Concatenate a row's raw ``year``, ``month`` and ``day`` values with hyphens."""
    return concat_ws("-", *DATE_PARTITION_COLUMNS)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date. Return null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE}\z"), text).try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input."""
    text = trim(text)
    is_valid = text.rlike(rf"\A{_DATE}(?:{_TIME}(?:Z|{_OFFSET})?)?\z")
    # Spark does not support offsets beyond 18 hours, so parse the local time as UTC and then subtract the offset.
    local_datetime = when(
        length(text) == len("yyyy-MM-dd"), concat(text, lit("T00:00:00"))
    ).otherwise(regexp_extract(text, rf"\A{_DATE}{_TIME}", 0))
    offset = regexp_substr(text, lit(_OFFSET)).cast("interval hour to minute")
    as_utc = when(is_valid, concat(local_datetime, lit("Z"))).try_cast("timestamp_ltz")
    return timestamp_micros(
        unix_micros(as_utc)
        - coalesce(offset.cast("bigint"), lit(0)) * _MICROS_PER_MINUTE
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of UTC calendar days from ``start`` to ``end``."""
    return datediff(utc_date(end), utc_date(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)
