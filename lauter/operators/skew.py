"""Skew-aware joins and write partitioning.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which excludes the
common case of joining rows to an aggregate. Hot keys are therefore detected up front and salted. The salt comes from
the input partition ID: it can separate even identical rows and, unlike a random salt, is deterministic across task
retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lauter.functions.columns import ColumnOrName, Names, as_name_list
from lauter.session import shuffle_partitions

# Minimum row count for a hot key. A single task can easily handle anything smaller.
HOT_KEY_ROWS = 20_000

# A key outside the top 1,000 cannot account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

MAX_BROADCAST_ROWS = 100_000

ROW_COUNT = "_row_count"
IS_HOT = "_is_hot"
KEY_HASH = "_key_hash"
TASK = "_task"


def count_rows_with_hot_keys(
    rows: DataFrame, keys: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Compute ``_row_count`` per ``by`` group, counting each hot key separately with ``_is_hot`` and ``_key_hash``.

    Hot keys are detected in a separate pass because grouping by every key along with ``by`` would use more memory.
    """
    hashed = rows.withColumn(KEY_HASH, xxhash64(*keys))
    if (is_hot := find_hot_keys(hashed, KEY_HASH)) is None:
        is_hot = lit(False)
    flagged = hashed.withColumns(
        {IS_HOT: is_hot, KEY_HASH: when(is_hot, col(KEY_HASH)).otherwise(0)}
    )
    return flagged.groupBy(*by, IS_HOT, KEY_HASH).agg(count("*").alias(ROW_COUNT))


def find_hot_keys(
    rows: DataFrame,
    keys: Names,
    hot_key_rows: int = HOT_KEY_ROWS,
    size: str | None = None,
) -> Column | None:
    """Return a predicate matching the most frequent keys, or None if no key has at least ``hot_key_rows`` rows.

    Runs one partially aggregated pass over the key columns and collects at most ``MAX_HOT_KEYS`` hashes. If ``rows``
    already contains per-key counts, pass the count column as ``size``.
    """
    key_hash = xxhash64(*as_name_list(keys))
    counts = (
        rows.select(key_hash, size) if size else rows.groupBy(key_hash).count()
    ).toDF("key_hash", "size")
    hot_keys = (
        counts.filter(col("size") >= hot_key_rows)
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Names,
    how: str = "inner",
    size: str | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table of any size, salting hot keys.

    ``lookup`` must have one row per key, and the join key types must match. ``how`` is inner, left, left_semi or
    left_anti. A hot key's rows are spread across all tasks, and its lookup row is replicated for each salt value. If
    ``lookup`` has a column with each key's count in ``rows``, pass it as ``size`` to avoid recounting. Otherwise keys
    are counted in ``rows``, or in ``sized_by`` if given as a cheaper DataFrame to scan.
    """
    keys = as_name_list(keys)
    count_source = rows if sized_by is None else sized_by
    is_hot = find_hot_keys(lookup if size else count_source, keys, hot_key_rows, size)
    if is_hot is None:
        return rows.join(lookup, keys, how)
    num_salts = when(is_hot, shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Names,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast-join ``dimension`` if it has at most ``max_rows`` rows, otherwise fall back to :func:`join_lookup`.

    This triggers a count of ``dimension``. Hot keys cannot be detected on a stream, so streams fall back to a regular
    join instead.
    """
    if dimension.count() <= max_rows:
        return rows.join(broadcast(dimension), as_name_list(keys), how)
    return (
        rows.join(dimension, as_name_list(keys), how)
        if rows.isStreaming
        else join_lookup(rows, dimension, keys, how)
    )


def repartition_for_write(rows: DataFrame, keys: Names) -> DataFrame:
    """Repartition for a partitioned write, sending a small key to one task and file and a hot key to many."""
    salted = rows.withColumn("_salt", spark_partition_id())
    return salted.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *as_name_list(keys), "_salt"
    ).drop("_salt")


def deal_by_counts(
    rows: DataFrame, groups: Names, keys: Names, counts: DataFrame
) -> DataFrame:
    """Repartition ``rows`` evenly using precomputed counts, adding the partition ID as ``_task``.

    Each group spans as few partitions as it needs, and each key within a group stays in one partition.

    Range partitioning would scan the input twice. Instead, each group's ``_row_count`` is summed from ``counts``, the
    groups are assigned consecutive ranges, and a key's hash determines its offset within its group's range. Groups
    outside the largest ``MAX_BROADCAST_ROWS`` are too small to cause skew, so each goes to a single partition.
    """
    spark = rows.sparkSession
    group_hash = xxhash64(*as_name_list(groups))
    num_partitions = shuffle_partitions(spark)
    group_sizes = counts.groupBy(group_hash.alias("_group")).agg(
        F.sum(ROW_COUNT).alias("_group_size")
    )
    top_groups = dict(
        group_sizes.orderBy(desc("_group_size"), "_group")
        .limit(MAX_BROADCAST_ROWS)
        .collect()
    )
    *start_offsets, num_rows = accumulate(top_groups.values(), initial=0)
    group_ranges = spark.createDataFrame(
        pa.table(
            {
                "_group": list(top_groups),
                "_group_start": start_offsets,
                "_group_size": list(top_groups.values()),
            }
        ),
        "_group long, _group_start long, _group_size long",
    )
    offset = col("_group_start") + pmod(xxhash64(*as_name_list(keys)), "_group_size")
    partition_id = coalesce(
        floor(offset * num_partitions / max(num_rows, 1)),
        pmod("_group", lit(num_partitions)),
    )
    joined = rows.withColumn("_group", group_hash).join(
        broadcast(group_ranges), "_group", "left"
    )
    return (
        joined.withColumn(TASK, partition_id.cast("int"))
        .drop(*group_ranges.columns)
        .repartitionById(num_partitions, TASK)
    )
