"""Queries that apply each basic transform to a table from the archive in ``sf_dir``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, isnotnull, lit, when

from lauter.feed import DATE_PARTITION_COLUMNS, HASHED_FIELDS
from lauter.operators.aggregation import aggregate
from lauter.operators.cleaning import (
    add_clean_phone,
    add_clean_url,
    add_event_time,
    add_folder_date,
)
from lauter.operators.dedup import deduplicate
from lauter.operators.filters import drop_late, require_columns
from lauter.operators.lineage import add_row_hash
from lauter.sources.archive import Archive


def row_change_hash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash each record's business columns. The hash is stable across days while the record is unchanged."""
    records = Archive(spark, sf_dir).read("bronze_records")
    return add_row_hash(records, HASHED_FIELDS).select("record_id", "id", "row_hash")


def required_fields_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listings with a non-null id, name, state and coordinates."""
    listings = Archive(spark, sf_dir).read("brewery_listings")
    valid_listings = require_columns(
        listings, ["id", "name", "state", "longitude", "latitude"]
    )
    return valid_listings.select("listing_id", "id", "name", "state")


def standardize_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the mixed-format ``updated_at`` column into a timestamp and a UTC date."""
    records = Archive(spark, sf_dir).read("bronze_records")
    return add_event_time(records.select("record_id", "updated_at"), "updated_at")


def late_data_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records that landed at most three days after they were fetched."""
    records = Archive(spark, sf_dir).read("bronze_records")
    return drop_late(records).select("record_id", "id", "fetched_at", "days_late")


def clean_phone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's raw phone number and its digits as a numeric value."""
    return add_clean_phone(
        Archive(spark, sf_dir).read("bronze_records").select("record_id", "phone")
    )


def clean_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's raw URL and its lowercased, sanitized form."""
    return add_clean_url(
        Archive(spark, sf_dir).read("bronze_records").select("record_id", "website_url")
    )


def local_date_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the local date parts and bronze partition path from each response's fetch time."""
    responses = add_folder_date(Archive(spark, sf_dir).read("api_pages"), "fetched_at")
    partition_path = concat_ws(
        "/", *[concat(lit(f"{name}="), name) for name in DATE_PARTITION_COLUMNS]
    )
    return responses.select(
        "response_id", *DATE_PARTITION_COLUMNS, partition_path.alias("folder")
    )


def dedup_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate records by brewery id."""
    records = Archive(spark, sf_dir).read("bronze_records")
    return deduplicate(
        records.select("id", "record_id", "name", "state", "fetched_at"), "id"
    )


def dedup_by_key_pair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate records by brewery id and ``updated_at``, keeping one row per revision."""
    records = Archive(spark, sf_dir).read("bronze_records")
    return deduplicate(
        records.select("id", "updated_at", "record_id", "name", "state"),
        ["id", "updated_at"],
    )


def grouped_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute listing counts, mean coordinates and min/max values by country and state, ignoring NaN and infinity."""
    finite_coords = {
        name: when(F.abs(name) < math.inf, col(name))
        for name in ("longitude", "latitude")
    }
    listings = Archive(spark, sf_dir).read("brewery_listings")
    metrics = [
        ("id_count", "id", "count"),
        ("with_website", "has_website", "sum"),
        ("avg_longitude", "longitude", "avg"),
        ("avg_latitude", "latitude", "avg"),
        ("min_latitude", "latitude", "min"),
        ("max_latitude", "latitude", "max"),
        ("min_name", "name", "min"),
    ]
    prepared = listings.withColumns(
        {**finite_coords, "has_website": isnotnull("website_url").cast("int")}
    )
    return aggregate(prepared, ["country", "state"], metrics)
