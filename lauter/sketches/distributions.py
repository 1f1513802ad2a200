"""Percentiles and frequent values in bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    percentile_approx,
    struct,
    when,
)

from lauter.functions.times import seconds_between

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def summarize_landing_delays(
    records: DataFrame, group_col: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles and the exact maximum of the fetch-to-landing delay per group, in seconds."""
    delay = seconds_between("fetched_at", "landed_at")
    estimates = percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return records.groupBy(group_col).agg(
        count("*").alias("record_count"),
        *[
            estimates[index].alias(f"p{percentile}_delay")
            for index, percentile in enumerate(percentiles)
        ],
        F.max(delay).alias("max_delay"),
    )


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the ``value`` and ``count`` of every value that accounts for at least ``share`` of non-null values.

    A Misra-Gries summary yields a small superset of the frequent values, and a second scan counts only those
    candidates. No task holds more than ``2 / share`` counters, and the long tail is never shuffled.
    """
    values = df.select(col(column).alias("value")).filter("value IS NOT NULL")
    candidates = values.freqItems(["value"], share / 2).first()[0]
    counts = values.groupBy(
        when(col("value").isin(candidates), col("value")).alias("value")
    ).count()
    with_total = counts.agg(
        F.sum("count").alias("total"),
        collect_list(struct("value", "count")).alias("counts"),
    )
    return (
        with_total.select("total", inline("counts"))
        .filter(isnotnull("value") & (col("count") / col("total") >= share))
        .drop("total")
    )
