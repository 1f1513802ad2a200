"""Version history queries over the archive in ``sf_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lauter.feed import FEED_FIELDS
from lauter.history.changes import (
    count_daily_changes,
    get_field_changes,
    moves,
    find_reverted_records,
)
from lauter.history.versions import (
    get_current_versions,
    count_at_month_ends,
    build_validity_ranges,
)
from lauter.sources.archive import Archive


def current_breweries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each brewery, with its version count and first ingestion time."""
    return get_current_versions(
        Archive(spark, sf_dir).read("silver_history"),
        [
            "row_hash",
            "name",
            "brewery_type",
            "city",
            "state",
            "country",
            "phone",
            "website_url",
            "ingestion_time",
        ],
        [
            count("*").alias("version_count"),
            F.min("ingestion_time").alias("first_ingested_at"),
        ],
    )


def version_validity_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each version with its version number and validity range."""
    return build_validity_ranges(
        Archive(spark, sf_dir).read("silver_history"), ["name", "state"]
    )


def field_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the field-level changes between consecutive versions of each brewery."""
    return get_field_changes(
        Archive(spark, sf_dir).read("silver_history"),
        [name for name in FEED_FIELDS if name != "id"],
    )


def state_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count brewery moves between states. Each move causes gold to count the brewery in both states."""
    transitions = moves(Archive(spark, sf_dir).read("silver_history"), "state")
    return transitions.withColumnsRenamed(
        {"old_value": "from_state", "new_value": "to_state"}
    )


def daily_change_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the new, changed and unchanged breweries fetched each day."""
    return count_daily_changes(Archive(spark, sf_dir).read("bronze_records"))


def reverted_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records that revert to earlier content, which an insert-only history does not show."""
    return find_reverted_records(Archive(spark, sf_dir).read("bronze_records"))


def month_end_state_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the breweries per state at the end of each month of 2025."""
    return count_at_month_ends(
        Archive(spark, sf_dir).read("silver_history"),
        "state",
        date(2025, 1, 1),
        date(2025, 12, 1),
    )
