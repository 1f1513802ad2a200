"""Transform raw feed lines into silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from lauter.feed import FEED_FIELDS, HASHED_FIELDS
from lauter.operators.lineage import add_audit_columns, add_row_hash
from lauter.sources.records import with_fields

# Silver stores every field as a string, including coordinates, so values are hashed and stored exactly as received.
_FEED_STRING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in FEED_FIELDS]
)


def add_version_hash(rows: DataFrame) -> DataFrame:
    """Add the ``row_hash`` that identifies a version in silver. Columns outside ``HASHED_FIELDS`` are ignored."""
    return add_row_hash(rows, HASHED_FIELDS)


def with_version_columns(lines_df: DataFrame, column: str = "payload") -> DataFrame:
    """Parse the JSON in ``column`` and add the silver columns and ``_is_object``. No rows are dropped."""
    return add_audit_columns(
        add_version_hash(with_fields(lines_df, _FEED_STRING_SCHEMA, column))
    )
