"""Salted join of distinct rows to per-group data, for skewed groups ranging from two rows to a third of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lauter.functions.columns import Names, as_name_list
from lauter.session import shuffle_partitions

_ROWS_PER_SALT = 64

# Salt only the N largest groups to bound the broadcast size. No other group can hold more than 1/N of the rows.
_SALTED_GROUPS = 10_000


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Names,
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per key, salting each key by its row count to mitigate skew.

    ``how`` is inner, left or left_semi. If ``groups`` already has a row count per key, pass that column's name as
    ``size`` to skip counting. The salt is a hash of the row, so a retried task partitions its rows deterministically.
    """
    keys = as_name_list(keys)
    group_sizes = (
        groups.select(*keys, size) if size else df.groupBy(*keys).count()
    ).toDF(*keys, "_size")
    hot_keys = (
        group_sizes.filter(col("_size") > _ROWS_PER_SALT)
        .orderBy(desc("_size"), *keys)
        .limit(_SALTED_GROUPS)
    )
    target_salts = least(
        ceil(col("_size") / _ROWS_PER_SALT),
        lit(4 * shuffle_partitions(df.sparkSession)),
    )
    salt_counts = broadcast(hot_keys.select(*keys, target_salts.alias("_n_salts")))

    n_salts = coalesce("_n_salts", lit(1))
    salted = df.join(salt_counts, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*df.columns), n_salts)
    )
    replicated = groups.join(salt_counts, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_n_salts")
        .join(replicated.drop("_n_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
