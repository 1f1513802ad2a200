"""Deduplication by key.

All of these operators use partial aggregation before the shuffle, so even a heavily skewed key shuffles only one row
per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from lauter.functions.columns import Names, as_name_list


def deduplicate(rows: DataFrame, keys: Names) -> DataFrame:
    """Keep one arbitrary row per key, treating null keys as equal.

    On a stream, this keeps state for every key indefinitely. ``streaming.sinks.insert_new_keys_stream`` and
    ``streaming.event_time.first_per_day`` avoid unbounded state.
    """
    return rows.dropDuplicates(as_name_list(keys))


def latest_per_key(
    rows: DataFrame, keys: Names, order_by: Names, totals: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with ``totals`` aggregated over all rows for that key."""
    return _select_row_per_key(rows, keys, order_by, max_by, totals)


def earliest_per_key(
    rows: DataFrame, keys: Names, order_by: Names, totals: Sequence[Column] = ()
) -> DataFrame:
    """Return the earliest row per key by ``order_by``, with ``totals`` aggregated over all rows for that key."""
    return _select_row_per_key(rows, keys, order_by, min_by, totals)


def _select_row_per_key(
    rows: DataFrame,
    keys: Names,
    order_by: Names,
    agg_fn: Callable[[Column, Column], Column],
    totals: Sequence[Column],
) -> DataFrame:
    keys = as_name_list(keys)
    value_cols = [name for name in rows.columns if name not in keys]
    aggregated = rows.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*as_name_list(order_by))).alias("_row"),
        *totals,
    )
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])
