"""Skew-aware ``row_number``, ``lag`` and ``lead`` per key, with hot keys split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from lauter.operators.skew import HOT_KEY_ROWS, find_hot_keys
from lauter.session import shuffle_partitions
from lauter.storage import materialize

# Use more slices than tasks so that hash partitioning distributes them evenly.
_SLICES_PER_TASK = 4


def add_sequence_columns(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    sized_by: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and its ``previous`` and ``next`` rows.

    ``previous`` and ``next`` are structs of ``value_cols``, or null if there is no such row. ``order_by`` must be
    unique within a key. Non-skewed keys use a regular window; hot keys are range-partitioned into slices, numbered in
    parallel and then combined. Pass ``sized_by`` to detect hot keys from a DataFrame that is cheaper to scan.
    """
    is_hot = find_hot_keys(rows if sized_by is None else sized_by, key, hot_key_rows)
    if is_hot is None:
        return _sequence_within_groups(rows, [key], order_by, value_cols)
    hot_rows = _sequence_across_slices(rows.filter(is_hot), key, order_by, value_cols)
    return _sequence_within_groups(
        rows.filter(~is_hot), [key], order_by, value_cols
    ).unionByName(hot_rows)


def _sequence_within_groups(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    values = struct(*value_cols)
    return rows.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "previous": lag(values).over(window),
            "next": lead(values).over(window),
        }
    )


def _sequence_across_slices(
    rows: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    num_slices = _SLICES_PER_TASK * shuffle_partitions(rows.sparkSession)
    # Range bounds are sampled, so materialize the result to give both reads below the same slices.
    sliced = materialize(
        rows.repartitionByRange(num_slices, key, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    values = struct(*value_cols)
    sort_key = struct(*order_by)
    slice_window = Window.partitionBy(key).orderBy("_slice")
    boundaries = (
        sliced.groupBy(key, "_slice")
        .agg(
            count("*").alias("size"),
            min_by(values, sort_key).alias("head"),
            max_by(values, sort_key).alias("tail"),
        )
        .select(
            struct(key, "_slice").alias("_seam"),
            (F.sum("size").over(slice_window) - col("size")).alias("_rows_before"),
            lag("tail").over(slice_window).alias("_row_before"),
            lead("head").over(slice_window).alias("_row_after"),
        )
    )
    # Keys and slices are both contiguous in the same sort order, so there are fewer boundary rows than slices plus
    # hot keys, which is small enough to broadcast.
    numbered = _sequence_within_groups(
        sliced, [key, "_slice"], order_by, value_cols
    ).withColumn("_seam", struct(key, "_slice"))
    return numbered.join(broadcast(boundaries), "_seam").select(
        *rows.columns,
        (col("_rows_before") + col("position")).alias("position"),
        coalesce("previous", "_row_before").alias("previous"),
        coalesce("next", "_row_after").alias("next"),
    )
