"""Audit columns for lineage and row hashes for change detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from lauter.feed import DATE_PARTITION_COLUMNS
from lauter.functions.hashing import change_hash, strict_hash

# Ingestion metadata columns, which are not part of a record's business data.
DELIVERY_COLUMNS = (
    "_metadata",
    "ingestion_time",
    "source_file",
    "landed_at",
    *DATE_PARTITION_COLUMNS,
)


def add_audit_columns(rows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add ``ingestion_time`` and, unless the reader already provides it, ``source_file``.

    The timestamp is constant within a batch. Streams use the micro-batch timestamp, which is stable across replays.
    """
    if "source_file" not in rows.columns:
        rows = rows.withColumn(
            "source_file", rows.metadataColumn("_metadata")["file_path"]
        )
    return rows.withColumn(
        "ingestion_time", lit(loaded_at) if loaded_at else current_timestamp()
    )


def add_row_hash(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    into: str = "row_hash",
    strict: bool = False,
) -> DataFrame:
    """Add a hash of ``columns`` (default: non-metadata columns in schema order). ``strict`` makes it null-sensitive."""
    if columns is None:
        columns = [
            name for name in rows.columns if name not in (*DELIVERY_COLUMNS, into)
        ]
    hash_fn = strict_hash if strict else change_hash
    return rows.withColumn(into, hash_fn(columns))
