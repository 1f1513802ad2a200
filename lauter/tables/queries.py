"""Table operation queries, each run in a scratch lake populated from the archive in ``sf_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    count_distinct,
    lit,
    map_keys,
    width_bucket,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from lauter.feed import FETCH_ORDER, DATE_PARTITION_COLUMNS, RESCUED_DATA_COLUMN
from lauter.functions.json_text import parse_json_object
from lauter.history.versions import get_current_versions
from lauter.layers.silver import restore_silver
from lauter.operators.dedup import latest_per_key
from lauter.operators.filters import require_columns
from lauter.sources.archive import Archive
from lauter.storage import materialize
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout
from lauter.tables.merge import insert_unseen, merge_insert, sync_snapshot
from lauter.tables.table import NotNullViolation, Table
from lauter.tables.upkeep import compact, expire_versions, promote_rescued


def create_partitioned_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the history into a table partitioned by state and return its rows after a second, no-op create."""
    layout = Layout(
        StructType.fromDDL("id string, row_hash string, name string, state string"),
        ["state"],
    )
    table = Lake.scratch(spark).table("versions_by_state").create(layout)
    table.append(Archive(spark, sf_dir).read("silver_history"))
    return table.create(Layout(StructType.fromDDL("id string"))).read()


def replace_table_checked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return table statistics after each of two replace attempts with a NOT NULL constraint on ``id``.

    The first attempt writes all listings; the second writes only those with a non-null id.
    """
    archive = Archive(spark, sf_dir)
    table = restore_silver(Lake.scratch(spark), archive.read("silver_history"))
    listings = archive.read("brewery_listings").select(
        "listing_id", "id", "name", "state"
    )
    layout = Layout.of(listings, not_null=["id"])

    def try_replace(attempt: int, df: DataFrame) -> DataFrame:
        try:
            table.replace(df, layout)
            accepted = True
        except NotNullViolation:
            accepted = False
        table_df = table.read()
        return table_df.agg(
            lit(attempt).alias("attempt"),
            lit(accepted).alias("accepted"),
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            lit(len(table_df.columns)).alias("column_count"),
        )

    return try_replace(1, listings).union(
        try_replace(2, require_columns(listings, "id"))
    )


def merge_insert_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the export into the history on ``id`` twice. ``merge_no`` records which merge inserted each row."""
    archive = Archive(spark, sf_dir)
    initial_df = archive.read("silver_history").select(
        "id", "name", "state", lit(0).alias("merge_no")
    )
    table = (
        Lake.scratch(spark).table("merged").replace(initial_df, Layout.of(initial_df))
    )
    listings = archive.read("brewery_listings")
    for merge_no in (1, 2):
        merge_insert(table, listings.withColumn("merge_no", lit(merge_no)), "id")
    return table.read()


def merge_insert_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge records with new ``(state, id)`` keys into a history partitioned by state and return the inserted rows."""
    archive = Archive(spark, sf_dir)
    merge_keys = ["state", "id"]
    initial_df = archive.read("silver_history").withColumn(
        "record_id", lit(None).cast("bigint")
    )
    table = (
        Lake.scratch(spark)
        .table("history_by_state")
        .create(Layout.of(initial_df, partition_by=["state"]))
    )
    table.append(initial_df)
    insert_unseen(
        table,
        require_columns(archive.read("bronze_records"), merge_keys),
        merge_keys,
        first_by=FETCH_ORDER,
    )
    return require_columns(table.read(), "record_id").select(
        *merge_keys, "record_id", "name"
    )


def sync_full_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the current breweries table with the full export and return the inserts, updates and deletes."""
    archive = Archive(spark, sf_dir)
    compare_columns = ["name", "brewery_type", "city", "state", "phone", "website_url"]
    current_df = get_current_versions(archive.read("silver_history"), compare_columns)
    table = (
        Lake.scratch(spark)
        .keyed_table("current_breweries")
        .create(Layout.of(current_df), "id")
    )
    table.upsert(current_df)
    listings = require_columns(archive.read("brewery_listings"), "id").select(
        "id", "listing_id", *compare_columns
    )
    changes = sync_snapshot(
        table, latest_per_key(listings, "id", "listing_id"), compare_columns
    )
    return changes.select("id", "change_kind", "name", "state")


def promote_rescued_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the silver table after promoting four-digit values of the rescued field ``founded`` to a column."""
    silver = restore_silver(
        Lake.scratch(spark), Archive(spark, sf_dir).read("silver_history")
    )
    promote_rescued(silver, StructField("founded", IntegerType()), "[0-9]{4}")
    n_remaining_fields = coalesce(
        array_size(map_keys(parse_json_object(RESCUED_DATA_COLUMN))), lit(0)
    )
    return silver.read().select(
        "id", "row_hash", "founded", n_remaining_fields.alias("members_left")
    )


def expire_old_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the silver table after removing the versions superseded before October 2025."""
    silver = restore_silver(
        Lake.scratch(spark), Archive(spark, sf_dir).read("silver_history")
    )
    expire_versions(silver, date(2025, 10, 1))
    return silver.read().select("id", "row_hash", "state", "ingestion_time")


def compact_bronze_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact a table after several appends and return each day's row statistics and before/after file counts."""
    records = Archive(spark, sf_dir).read("bronze_records")
    table = (
        Lake.scratch(spark)
        .table("records_by_day")
        .create(Layout.of(records, partition_by=DATE_PARTITION_COLUMNS))
    )
    # Hash the records into three batches so that each append writes a file to every daily partition.
    record_batch_id = width_bucket(F.hash("record_id"), lit(-(2**31)), lit(2**31), 3)
    for batch_id in (1, 2, 3):
        table.append(records.filter(record_batch_id == batch_id))
    counts_before = materialize(_file_counts(table, "files_before"))
    compact(table)
    daily_stats = (
        table.read()
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_id").alias("distinct_records"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return daily_stats.join(counts_before, list(DATE_PARTITION_COLUMNS)).join(
        _file_counts(table, "files_after"), list(DATE_PARTITION_COLUMNS)
    )


def _file_counts(table: Table, output_column: str) -> DataFrame:
    return (
        table.files()
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(count("*").alias(output_column))
    )
