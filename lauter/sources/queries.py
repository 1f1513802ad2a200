"""Queries that run each reader against the recorded pages or restored files of the archive in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    format_string,
    regexp_extract,
    when,
)

from lauter.feed import FEED_FIELDS, DATE_PARTITION_COLUMNS
from lauter.operators.cleaning import add_clean_url
from lauter.operators.dedup import deduplicate
from lauter.operators.filters import preview
from lauter.operators.lineage import add_audit_columns
from lauter.sources.archive import Archive, restore_body_files
from lauter.sources.json_files import read_json_arrays, read_json_lines
from lauter.sources.paged import RecordedService, read_feed
from lauter.sources.records import (
    explode_objects,
    parse_item_objects,
    parse_lines,
    parse_rescued_fields,
    apply_schema,
    with_json_items,
)
from lauter.storage import create_scratch_folder
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout

# Spark parallelizes file listing across folders, but lists each folder in a single task.
_FILES_PER_FOLDER = 2_000


def paged_source_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the recorded feed as typed rows, with each record's run, page and position."""
    archive = Archive(spark, sf_dir)
    schema = Layout.load(spark, "feed").schema
    records_df = read_feed(
        RecordedService(archive.read("api_pages")), archive.read("api_runs"), schema
    )
    return records_df.select(
        "run_id",
        "page",
        "item_no",
        "id",
        "name",
        "brewery_type",
        "state",
        "longitude",
        "latitude",
    )


def json_lines_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all landed JSON lines in one batch, with an inferred schema and the date partition columns."""
    fields = ["id", "name", "postal_code", "state", "website_url", "county", "taproom"]
    records_df = read_json_lines(
        spark, Archive(spark, sf_dir).restore_bronze(), expected=fields
    )
    return records_df.select(*DATE_PARTITION_COLUMNS, *fields)


def declared_schema_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all landed JSON lines using the bronze schema file."""
    schema = Layout.load(spark, "bronze").schema
    return read_json_lines(
        spark, Archive(spark, sf_dir).restore_bronze(), schema, rescue=False
    ).select(*schema.names)


def audit_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each landed record with its source file and ingestion time."""
    records_df = read_json_lines(
        spark,
        Archive(spark, sf_dir).restore_bronze(),
        Layout.load(spark, "feed").schema,
    )
    return add_audit_columns(records_df).select(
        "id", "name", "source_file", "ingestion_time"
    )


def json_array_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read typed records from files that each hold one response as a single-line or multiline JSON array."""
    path = format_string(
        "%d/%d.json", floor(col("response_id") / _FILES_PER_FOLDER), "response_id"
    )
    root = restore_body_files(
        _get_successful_bodies(Archive(spark, sf_dir)).withColumn("path", path),
        create_scratch_folder(spark),
    )
    records_df = read_json_arrays(spark, root, Layout.load(spark, "feed").schema)
    response_id = regexp_extract("source_file", r"([^/]+)\.json$", 1).cast("bigint")
    return records_df.select(response_id.alias("response_id"), *FEED_FIELDS)


def url_check_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 records with their raw and cleaned website URLs, for manual inspection."""
    order_columns = ["response_id", "item_no"]
    items_df = explode_objects(
        with_json_items(_get_successful_bodies(Archive(spark, sf_dir))).drop("body")
    )
    records_df = apply_schema(
        parse_item_objects(preview(items_df, order_columns)),
        Layout.load(spark, "feed").schema,
    )
    return add_clean_url(records_df.select(*order_columns, "name", "website_url"))


def rescue_unfit_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the lines as typed rows with ``_rescued_data``, and return each rescued field with the reason."""
    lines_df = (
        Archive(spark, sf_dir)
        .read("bronze_lines", spread=True)
        .select("line_id", "payload")
    )
    typed_df = parse_lines(
        lines_df, Layout.load(spark, "feed").schema, nested_as_text=False
    )
    stored_df = (
        Lake.scratch(spark)
        .table("typed_records")
        .replace(typed_df, Layout.of(typed_df))
        .read()
    )
    rescued_df = stored_df.select(
        "line_id", explode(parse_rescued_fields()).alias("field_name", "field_value")
    )
    is_declared = col("field_name").isin(*FEED_FIELDS)
    return rescued_df.withColumn(
        "reason", when(is_declared, "type_mismatch").otherwise("unknown_field")
    )


def _get_successful_bodies(archive: Archive) -> DataFrame:
    responses_df = archive.read("api_pages")
    return deduplicate(
        responses_df.filter("http_status = 200").select("response_id", "body"),
        "response_id",
    )
