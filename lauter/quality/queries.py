"""Data quality reports on the archive in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.feed import FEED_FIELDS
from lauter.quality.monitoring import (
    check_runs,
    landing_coverage,
    compute_late_data_loss,
    volume_alerts,
)
from lauter.quality.profiles import (
    profile_json_field_types,
    profile_columns,
    count_rule_failures,
)
from lauter.quality.reconciliation import (
    backlog_by_file,
    count_layers,
    find_hash_collisions,
    extract_line_ids,
    overcount,
)
from lauter.sources.archive import Archive
from lauter.sources.paged import RecordedService


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values, greatest length and most frequent value of every feed field in bronze."""
    return profile_columns(Archive(spark, sf_dir).read("bronze_records"), FEED_FIELDS)


def quality_rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the listings per country that fail the null, phone, website and coordinate checks."""
    archive = Archive(spark, sf_dir)
    return count_rule_failures(
        archive.read("brewery_listings"), archive.read("state_areas")
    )


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in landed files, with their first and last arrival times."""
    return profile_json_field_types(
        Archive(spark, sf_dir).read("bronze_lines", spread=True), FEED_FIELDS
    )


def layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare row and id counts across the raw, parsed and silver layers."""
    archive = Archive(spark, sf_dir)
    return count_layers(
        {
            "bronze_lines": extract_line_ids(archive.read("bronze_lines", spread=True)),
            "bronze_records": archive.read("bronze_records"),
            "silver_history": archive.read("silver_history"),
        }
    )


def unmerged_backlog_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records per bronze file that are already in silver, would be rejected, or are still pending."""
    archive = Archive(spark, sf_dir)
    return backlog_by_file(
        archive.read("bronze_records"), archive.read("silver_history")
    )


def hash_collision_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find changes that ``row_hash`` misses because it skips nulls, and distinguish them with a null-safe hash."""
    return find_hash_collisions(Archive(spark, sf_dir).read("bronze_records"))


def gold_overcount_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how far the gold version count exceeds the brewery count in each state."""
    return overcount(Archive(spark, sf_dir).read("silver_history"), "state")


def fetch_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report failed pages, missing pages and duplicates caused by pagination drift for each fetch run."""
    archive = Archive(spark, sf_dir)
    return check_runs(
        RecordedService(archive.read("api_pages")), archive.read("api_runs")
    )


def load_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days with no records, or with a volume far below or above the prior week's median."""
    return volume_alerts(Archive(spark, sf_dir).read("bronze_records"))


def feed_day_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the run landed in bronze per feed and local date. Null means all failed and the day needs refetching."""
    archive = Archive(spark, sf_dir)
    return landing_coverage(
        RecordedService(archive.read("api_pages")), archive.read("api_runs")
    )


def late_allowance_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count dropped records and lost versions for each allowed lateness of up to two weeks."""
    return compute_late_data_loss(
        Archive(spark, sf_dir).read("bronze_records"), most_days=14
    )
