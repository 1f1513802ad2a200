"""Reconciliation checks between layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from lauter.feed import HASHED_FIELDS, VERSION_KEY, VERSION_ORDER
from lauter.functions.hashing import strict_hash
from lauter.functions.text import is_blank
from lauter.layers.versions import add_version_hash, with_version_columns
from lauter.operators.dedup import latest_per_key
from lauter.operators.filters import require_columns


def extract_line_ids(lines: DataFrame) -> DataFrame:
    """Extract the ``id`` of each non-blank line, or null if the line has no id or is not a JSON object."""
    return with_version_columns(lines.filter(~is_blank("payload"))).select("id")


def count_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, non-null ids and distinct ids in each layer."""
    counts = [
        df.agg(
            lit(name).alias("layer"),
            count("*").alias("row_count"),
            count("id").alias("with_id"),
            count_distinct("id").alias("distinct_ids"),
        )
        for name, df in layers.items()
    ]
    return reduce(DataFrame.union, counts)


def backlog_by_file(records: DataFrame, history: DataFrame) -> DataFrame:
    """Count the records per ``source_file`` that would be rejected, are already in silver, or are still pending."""
    versions = add_version_hash(records).groupBy("source_file", *VERSION_KEY).count()
    # After aggregation, each version has at most one row per file, regardless of duplicates.
    joined = versions.join(
        history.select(*VERSION_KEY, lit(True).alias("is_stored")),
        list(VERSION_KEY),
        "left",
    )
    is_pending = isnotnull("id") & isnull("is_stored")

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return joined.groupBy("source_file").agg(
        F.sum("count").alias("record_count"),
        count_records_if(isnull("id")).alias("rejected"),
        count_records_if(col("is_stored")).alias("stored"),
        count_records_if(is_pending).alias("pending"),
        count_if(is_pending).alias("pending_versions"),
    )


def find_hash_collisions(records: DataFrame) -> DataFrame:
    """Find distinct record variants that share an ``id`` and ``row_hash``. Silver would store only one of them."""
    variants = (
        add_version_hash(require_columns(records, "id"))
        .groupBy(*VERSION_KEY, strict_hash(HASHED_FIELDS).alias("strict_hash"))
        .agg(
            F.min("record_id").alias("first_record_id"),
            count("*").alias("record_count"),
        )
    )
    # Colliding variants hold the same values in different columns, so window partitions are small at any row count.
    with_variant_count = variants.withColumn(
        "variants", count("*").over(Window.partitionBy(*VERSION_KEY))
    )
    return with_variant_count.filter("variants > 1").select(
        *VERSION_KEY, "first_record_id", "variants", "record_count", "strict_hash"
    )


def overcount(history: DataFrame, group_col: str) -> DataFrame:
    """Return the gold version count, all-time and current id counts, and the overcount per ``group_col`` value."""
    version_counts = (
        history.groupBy("id", group_col)
        .agg(count("*").alias("versions"))
        .select(group_col, "versions")
    )
    current = latest_per_key(
        history.select("id", group_col, *VERSION_ORDER), "id", VERSION_ORDER
    ).select(group_col)
    totals = (
        version_counts.unionByName(current, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(
            F.sum("versions").alias("version_count"),
            count("versions").alias("ever_listed"),
            count_if(isnull("versions")).alias("now_listed"),
        )
    )
    return totals.withColumn("overcount", col("version_count") - col("now_listed"))
