"""Compaction, retention and migrations. Each writes to a new folder first, so an interruption causes no data loss."""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    map_filter,
    when,
)
from pyspark.sql.types import StructField

from lauter.feed import RESCUED_DATA_COLUMN, VERSION_KEY
from lauter.functions.json_text import get_member_text, members_as_json
from lauter.history.versions import get_current_versions
from lauter.operators.filters import before_day
from lauter.sources.records import JSON_FIELDS, with_json_fields
from lauter.storage import materialize
from lauter.tables.table import Table

TARGET_FILE_BYTES = 128 * 2**20

# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000

# Maximum number of partitions that compaction lists and rewrites per batch.
_PARTITIONS_PER_PASS = 10_000


def compact(table: Table, file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact the partitions that would fit in half as many files of size ``file_bytes`` and return their paths.

    An unpartitioned bucketed table whose buckets have grown too large is also rewritten, with about one bucket per
    target-size file, so that merge parallelism scales with table size. Compaction never increases the file count.
    """
    layout = table.layout
    min_files = table.bucket_count if layout.bucket_by else 1
    target_files = greatest(ceil(F.sum("bytes") / file_bytes), lit(min_files))
    file_stats = materialize(
        table.files()
        .groupBy("partition")
        .agg(count("*").alias("files"), target_files.alias("needed"))
    )

    if (
        layout.bucket_by
        and not layout.buckets
        and not layout.partition_by
        and (table_stats := file_stats.first())
    ):
        bucket_count = min(table_stats.needed, table_stats.files, _MAX_BUCKETS)
        if (
            bucket_count >= 2 * table.bucket_count
            or table_stats.files >= 2 * table_stats.needed
        ):
            table.rewrite_files(
                {"": min(table_stats.needed, table_stats.files)}, bucket_count
            )
            return [""]

    rewritten = []
    fragmented_df = file_stats.filter("files >= 2 * needed").select(
        "partition", "needed"
    )
    for file_counts in map(
        dict, batched(fragmented_df.toLocalIterator(), _PARTITIONS_PER_PASS)
    ):
        table.rewrite_files(file_counts)
        rewritten += file_counts
    return sorted(rewritten)


def expire_versions(history: Table, cutoff: date) -> None:
    """Remove the versions superseded before ``cutoff`` (UTC). The latest version of each id is always retained.

    Retains all versions loaded since the cutoff, plus the version that was current at the cutoff. Only keys are
    shuffled to find that version; the full rows stay in their buckets.
    """
    versions = history.read()
    is_before_cutoff = before_day("ingestion_time", cutoff)
    current_at_cutoff = get_current_versions(
        versions.filter(is_before_cutoff), ["row_hash"]
    ).withColumn("_was_current", lit(True))
    history.rewrite(
        versions.join(current_at_cutoff, list(VERSION_KEY), "left").filter(
            ~is_before_cutoff | col("_was_current")
        )
    )


def promote_rescued(table: Table, field: StructField, pattern: str) -> None:
    """Promote the rescued field named ``field.name`` to a column where its text fully matches ``pattern``.

    Other values remain in the rescued data, and stored hashes are unchanged. Rerunning migrates newly loaded rows.
    """
    df = with_json_fields(table.read(), RESCUED_DATA_COLUMN)
    text = get_member_text(JSON_FIELDS, field.name)
    value = when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(field.dataType))
    remaining_json = members_as_json(
        map_filter(JSON_FIELDS, lambda key, _: key != field.name)
    )
    migrated_columns = {
        field.name: coalesce(value, field.name) if field.name in df.columns else value,
        RESCUED_DATA_COLUMN: when(value.isNull(), col(RESCUED_DATA_COLUMN)).otherwise(
            remaining_json
        ),
    }
    table.rewrite(df.withColumns(migrated_columns), table.layout.with_fields([field]))
