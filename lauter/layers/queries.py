"""Queries that replay the bronze, silver and gold loads from the archive in ``sf_dir`` into a scratch lake."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, when
from pyspark.sql.types import StructType

from lauter.feed import (
    FEED_FIELDS,
    DATE_PARTITION_COLUMNS,
    RESCUED_DATA_COLUMN,
    VERSION_KEY,
)
from lauter.layers.bronze import land_feed, read_bronze
from lauter.layers.configured import load_configured_table, get_load_totals
from lauter.layers.daily import run_backlog, run_daily_load
from lauter.layers.gold import (
    GOLD_TABLE,
    LOCATION_ROLLUP_TABLE,
    count_by_official_state,
    publish_location_rollup,
    refresh_gold,
    with_state_total,
)
from lauter.layers.quarantine import quarantine_stream, replay_quarantine
from lauter.layers.silver import (
    QUARANTINE_TABLE,
    SILVER_TABLE,
    load_silver,
    load_silver_with_validation,
    count_outcomes_by_partition,
    reload_silver,
    restore_silver,
    get_or_create_silver,
)
from lauter.layers.withdrawal import source_file_matches, withdraw_files
from lauter.operators.filters import before_day
from lauter.sources.archive import Archive, assign_run_numbers, split
from lauter.sources.paged import RecordedService
from lauter.sources.records import (
    JSON_FIELDS,
    parse_line_objects,
    parse_lines,
    apply_schema,
)
from lauter.storage import materialize, create_scratch_folder
from lauter.streaming.sinks import append_stream
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout
from lauter.tables.upkeep import compact


def land_daily_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the latest successful run per feed and local day, and return the bronze records."""
    archive = Archive(spark, sf_dir)
    root = create_scratch_folder(spark)
    land_feed(
        RecordedService(archive.read("api_pages")), archive.read("api_runs"), root
    )
    bronze_df = parse_lines(
        read_bronze(spark, root), Layout.load(spark, "feed").schema, rescue=False
    )
    return bronze_df.select(*DATE_PARTITION_COLUMNS, "feed_id", "id", "name", "state")


def land_feed_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return snapshots of bronze after landing the scheduled runs and after landing the remaining runs over them."""
    archive = Archive(spark, sf_dir)
    root = create_scratch_folder(spark)
    schema = StructType.fromDDL("id string, name string, state string")

    def land_and_read(call_no: int, runs_df: DataFrame) -> DataFrame:
        land_feed(RecordedService(archive.read("api_pages")), runs_df, root)
        parsed_df = parse_line_objects(read_bronze(spark, root)).withColumn(
            "member_count", size(JSON_FIELDS)
        )
        columns = [
            lit(call_no).alias("call_no"),
            *DATE_PARTITION_COLUMNS,
            "feed_id",
            *schema.names,
            "member_count",
        ]
        return apply_schema(parsed_df, schema).select(*columns)

    scheduled_df, unscheduled_df = split(
        archive.read("api_runs"), col("trigger_kind") == "schedule"
    )
    return materialize(land_and_read(1, scheduled_df)).union(
        land_and_read(2, unscheduled_df)
    )


def bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver after loading the bronze files on top of its history. ``inserted`` flags the new versions."""
    archive = Archive(spark, sf_dir)
    lake = Lake.scratch(spark)
    silver = restore_silver(lake, archive.read("silver_history"))
    # The history is stored as one file per bucket, and loads only append files.
    history_files = [posixpath.basename(path) for path in silver.read().inputFiles()]
    load_silver(lake, archive.restore_bronze())
    is_inserted = ~col("_metadata.file_name").isin(history_files)
    return silver.read().select(
        *FEED_FIELDS,
        RESCUED_DATA_COLUMN,
        "source_file",
        "row_hash",
        is_inserted.alias("inserted"),
    )


def silver_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh gold from silver and return the version counts per state."""
    lake = Lake.scratch(spark)
    restore_silver(lake, Archive(spark, sf_dir).read("silver_history"))
    refresh_gold(lake)
    return lake.read(GOLD_TABLE)


def silver_then_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gold after merging the backlog of parsed records into silver."""
    archive = Archive(spark, sf_dir)
    lake = Lake.scratch(spark)
    restore_silver(lake, archive.read("silver_history"))
    run_backlog(lake, archive.path("bronze_records"))
    return lake.read(GOLD_TABLE)


def daily_load_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily load from the paginated feed through bronze and silver, and return gold."""
    archive = Archive(spark, sf_dir)
    lake = Lake.scratch(spark)
    run_daily_load(
        lake,
        RecordedService(archive.read("api_pages")),
        archive.read("api_runs"),
        create_scratch_folder(spark),
    )
    return lake.read(GOLD_TABLE)


def silver_full_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver after replacing its history with a full reload from bronze."""
    archive = Archive(spark, sf_dir)
    lake = Lake.scratch(spark)
    restore_silver(lake, archive.read("silver_history"))
    reload_silver(lake, archive.restore_bronze())
    return lake.read(SILVER_TABLE).select(
        *VERSION_KEY, "name", "state", RESCUED_DATA_COLUMN, "source_file"
    )


def guarded_silver_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load silver with validation and count blank, quarantined, missing-id, late and accepted lines per partition."""
    lake = Lake.scratch(spark)
    load_silver_with_validation(
        lake, Archive(spark, sf_dir).stream("bronze_lines", spread=True)
    )
    return count_outcomes_by_partition(lake)


def silver_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the silver load on 2 February 2026, resume it, and return each version with the run that inserted it."""
    lake = Lake.scratch(spark)

    def load_and_read(root: str) -> DataFrame:
        load_silver(lake, root)
        return lake.read(SILVER_TABLE)

    roots = Archive(spark, sf_dir).bronze_deliveries(
        before_day("landed_at", date(2026, 2, 2))
    )
    return assign_run_numbers(map(load_and_read, roots)).select(*VERSION_KEY, "run_no")


def gold_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the gold counts after the first half of 2025 with those after resuming with the rest of silver."""
    lake = Lake.scratch(spark)
    history_df = Archive(spark, sf_dir).read("silver_history")
    revisions = []
    for batch_df in split(history_df, before_day("ingestion_time", date(2025, 7, 1))):
        get_or_create_silver(lake).append(batch_df)
        refresh_gold(lake)
        revisions.append(lake.keyed_table(GOLD_TABLE).last_revision)
    gold = lake.keyed_table(GOLD_TABLE)
    first_snapshot_df = gold.read(as_of=revisions[0]).toDF("first_state", "first_total")
    comparison_df = gold.read().join(
        first_snapshot_df, col("state").eqNullSafe(col("first_state")), "left"
    )
    return comparison_df.select("state", "first_total", "total_number_of_breweries")


def compact_followed_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-state row counts for two consumers of silver across a compaction, and file counts before and after."""
    lake = Lake.scratch(spark)
    history_df = Archive(spark, sf_dir).read("silver_history")
    silver = get_or_create_silver(lake)
    sink = lake.table("delivered")
    first_half_df, second_half_df = split(
        history_df, before_day("ingestion_time", date(2025, 7, 1))
    )
    third_quarter_df, fourth_quarter_df = split(
        second_half_df, before_day("ingestion_time", date(2025, 10, 1))
    )

    def run_consumers(run_no: int) -> None:
        refresh_gold(lake)
        append_stream(
            silver.read_stream().withColumn("run_no", lit(run_no)), sink, follows=silver
        )

    for quarter_df in split(
        first_half_df, before_day("ingestion_time", date(2025, 4, 1))
    ):
        silver.append(quarter_df)
    run_consumers(1)
    silver.append(third_quarter_df)
    files_before = silver.files().count()
    compact(silver)
    files_after = silver.files().count()
    silver.append(fourth_quarter_df)
    run_consumers(2)

    combined_df = (
        silver.read()
        .select("state", "row_hash")
        .unionByName(lake.read(GOLD_TABLE), allowMissingColumns=True)
        .unionByName(sink.read().select("state", "run_no"), allowMissingColumns=True)
    )
    return combined_df.groupBy("state").agg(
        count("row_hash").alias("silver_rows"),
        F.sum("total_number_of_breweries").alias("total_number_of_breweries"),
        count_if(col("run_no") == 1).alias("first_delivered"),
        count_if(col("run_no") == 2).alias("later_delivered"),
        lit(files_before).cast("bigint").alias("files_before"),
        lit(files_after).cast("bigint").alias("files_after"),
    )


def withdraw_bad_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the files from 10 to 19 January 2026 and return the outcome for each silver version."""
    archive = Archive(spark, sf_dir)
    lake = Lake.scratch(spark)
    bad_path_prefix = "year=2026/month=01/day=1"
    silver = restore_silver(lake, archive.read("silver_history"))
    run_backlog(lake, archive.path("bronze_records"))
    # This acts as a snapshot: the DataFrame keeps reading its original folder, which a rewrite does not modify.
    before_df = silver.read().select(
        *VERSION_KEY, source_file_matches(bad_path_prefix).alias("was_withdrawn")
    )
    withdraw_files(lake, archive.read("bronze_records"), bad_path_prefix)

    comparison_df = with_state_total(
        before_df.join(silver.read(), list(VERSION_KEY), "left"), lake.read(GOLD_TABLE)
    )
    is_retained = col("source_file").isNotNull()
    outcome = (
        when(~col("was_withdrawn"), "kept")
        .when(is_retained, "reloaded")
        .otherwise("removed")
    )
    state_total = when(is_retained, col("state_total")).alias("state_total")
    return comparison_df.select(
        *VERSION_KEY, outcome.alias("outcome"), "state", "source_file", state_total
    )


def configured_tables_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the config-driven load for three tables and count the rows read, rejected and stored per partition."""
    lake = Lake.scratch(spark)
    names = ["bronze_records", "events", "orders"]
    for name in names:
        load_configured_table(lake, name, sf_dir)
    return get_load_totals(lake, names)


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the quarantined lines with invalid prefixes stripped and return the outcome for each line."""
    lake = Lake.scratch(spark)
    quarantine_stream(
        Archive(spark, sf_dir).stream("bronze_lines"), lake.table(QUARANTINE_TABLE)
    )
    classified_df = replay_quarantine(
        lake.table(QUARANTINE_TABLE), get_or_create_silver(lake)
    )
    fields = [
        when(col("outcome") == "recovered", col(name)).alias(name)
        for name in ("id", "name", "state")
    ]
    return classified_df.select("line_id", "outcome", *fields)


def gold_location_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gold rollup of current breweries by country, state and type, with subtotals."""
    lake = Lake.scratch(spark)
    publish_location_rollup(lake, Archive(spark, sf_dir).read("silver_history"))
    return lake.read(LOCATION_ROLLUP_TABLE)


def conformed_state_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count current breweries per official state, normalizing case, surrounding whitespace and state codes."""
    archive = Archive(spark, sf_dir)
    return count_by_official_state(
        archive.read("silver_history"), archive.read("state_areas")
    )
