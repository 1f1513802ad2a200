"""Streaming jobs that replay the archive in ``sf_dir`` into a scratch lake.

Jobs that must survive a restart receive their input in two stages: they stop after the first and resume from their
checkpoint for the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lauter.feed import DATE_PARTITION_COLUMNS, HASHED_FIELDS, VERSION_KEY
from lauter.functions.times import date_partition_label, seconds_between
from lauter.history.versions import get_current_versions
from lauter.layers.quarantine import quarantine_stream
from lauter.layers.silver import QUARANTINE_TABLE, get_or_create_silver
from lauter.layers.versions import add_version_hash
from lauter.operators.aggregation import aggregate
from lauter.operators.cleaning import add_clean_phone, add_clean_url
from lauter.operators.filters import before_day, require_columns
from lauter.sources.archive import (
    Archive,
    replay_in_stages,
    first_half,
    assign_run_numbers,
    split,
)
from lauter.sources.streams import read_stream
from lauter.streaming.entities import (
    count_current,
    emit_new_versions,
    keep_newest,
    track_spells,
)
from lauter.streaming.event_time import count_per_day, first_per_day
from lauter.streaming.ingest import (
    ingest_evolving,
    ingest_frozen,
    get_field_columns,
    compute_field_coverage,
)
from lauter.streaming.metrics import record_load_metrics
from lauter.streaming.sinks import append_stream, insert_new_keys_stream, upsert_stream
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout

# The schema ingestion jobs load files that landed before this date in their first run.
_SECOND_INGEST_DAY = date(2026, 1, 29)


def frozen_schema_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each feed field's value count and whether it was in the initial schema or rescued in a later run."""
    table = Lake.scratch(spark).table("records")
    for root in Archive(spark, sf_dir).bronze_deliveries(
        before_day("landed_at", _SECOND_INGEST_DAY)
    ):
        ingest_frozen(root, table)
    return compute_field_coverage(table)


def evolving_schema_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the feed in two runs with schema evolution and tag each row with the run that loaded it."""
    table = Lake.scratch(spark).table("records")
    fields = ["id", "county", "founded", "taproom", "rating", "tags"]

    def ingest(root: str) -> DataFrame:
        ingest_evolving(root, table)
        return table.read()

    roots = Archive(spark, sf_dir).bronze_deliveries(
        before_day("landed_at", _SECOND_INGEST_DAY)
    )
    return assign_run_numbers(map(ingest, roots), table.file_paths).select(
        "run_no", *get_field_columns(table, fields)
    )


def stream_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all bronze lines and return the quarantined rows."""
    quarantine_table = Lake.scratch(spark).table(QUARANTINE_TABLE)
    lines = Archive(spark, sf_dir).read("bronze_lines")
    for stream in replay_in_stages(lines, first_half(lines, "line_id")):
        quarantine_stream(stream, quarantine_table)
    return quarantine_table.read().select(
        "line_id", "source_file", "payload", "error_reason", "ingestion_time"
    )


def stream_load_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record row counts per load and partition date in a control table and return the totals per date."""
    metrics_table = Lake.scratch(spark).table("load_metrics")
    for stream in _replay_records(spark, sf_dir, "record_id", *DATE_PARTITION_COLUMNS):
        record_load_metrics(
            stream.withColumn("load_date", date_partition_label()),
            metrics_table,
            "load_date",
            "bronze_records",
        )
    aggregations = [
        ("record_count", "record_count", "sum"),
        ("ingestion_time", "ingestion_time", "max"),
    ]
    daily_totals = aggregate(
        metrics_table.read(), ["load_date", "table_name"], aggregations
    )
    return daily_totals.select(
        "load_date", "record_count", "table_name", "ingestion_time"
    )


def stream_merge_insert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an insert-only merge and return the first record of each brewery that is not already in silver."""
    columns = ["id", "record_id", "name", "state", "fetched_at"]
    archive = Archive(spark, sf_dir)
    layout = Layout.of(
        archive.read("bronze_records").select(*columns), bucket_by=["id"]
    )
    registry_table = Lake.scratch(spark).table("register").create(layout)
    registry_table.append(archive.read("silver_history").select("id").distinct())
    for stream in _replay_records(spark, sf_dir, "record_id", *columns):
        insert_new_keys_stream(
            require_columns(stream, "id"), registry_table, "id", first_by="record_id"
        )
    return require_columns(registry_table.read(), "record_id")


def stream_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the record stream by version across batches and restarts."""
    columns = [*VERSION_KEY, "record_id", "fetched_at"]
    output_table = Lake.scratch(spark).table("versions")
    for stream in _replay_records(
        spark, sf_dir, "record_id", "fetched_at", *HASHED_FIELDS
    ):
        emit_new_versions(add_version_hash(stream).select(*columns), output_table)
    return output_table.read().select(*columns)


def stream_dedup_bounded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by brewery and fetch date, evicting state for dates that can no longer receive records."""
    output_table = Lake.scratch(spark).table("daily_sightings")
    for stream in _replay_records(
        spark, sf_dir, "landed_at", "id", "record_id", "fetched_at"
    ):
        first_per_day(require_columns(stream, "id"), "id", output_table)
    return output_table.read().select("id", "fetch_date", "record_id")


def stream_running_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running counts, landing delays and fetch times per state and brewery type."""
    keys = ["state", "brewery_type"]
    metrics = [
        ("id_count", "id", "count"),
        ("total_delay", "delay", "sum"),
        ("avg_delay", "delay", "avg"),
        ("first_fetched_at", "fetched_at", "min"),
        ("last_fetched_at", "fetched_at", "max"),
    ]
    table = Lake.scratch(spark).keyed_table("running_metrics")
    for stream in _replay_records(
        spark, sf_dir, "landed_at", "id", "fetched_at", *keys
    ):
        stream_with_delay = stream.withColumn(
            "delay", seconds_between("fetched_at", "landed_at")
        )
        upsert_stream(aggregate(stream_with_delay, keys, metrics), table, keys)
    return table.read()


def stream_clean_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream rows appended to silver into a table of cleaned phone numbers and URLs."""
    columns = [*VERSION_KEY, "name", "phone_clean", "url_clean"]
    lake = Lake.scratch(spark)
    silver = get_or_create_silver(lake)
    contacts = lake.table("contacts")
    history = Archive(spark, sf_dir).read("silver_history")
    for batch_df in split(history, first_half(history, "ingestion_time")):
        silver.append(batch_df)
        valid_df = require_columns(read_stream(spark, table=silver.name), "name")
        append_stream(
            add_clean_url(add_clean_phone(valid_df)).select(*columns),
            contacts,
            follows=silver,
        )
    return contacts.read().select(*columns)


def stream_daily_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records per state and UTC fetch date, excluding those that landed over 72 hours after the fetch."""
    lake = Lake.scratch(spark)
    counts_table = lake.keyed_table("daily_counts")
    for stream in _replay_records(
        spark, sf_dir, "landed_at", "record_id", "id", "state", "fetched_at"
    ):
        count_per_day(stream, "state", counts_table, lake.table("late_records"))
    return counts_table.read()


def stream_current_state_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct breweries per state, using each brewery's latest record."""
    lake = Lake.scratch(spark)
    counts_table = lake.keyed_table("breweries_per_state")
    for stream in _replay_records(
        spark, sf_dir, "record_id", "id", "state", "fetched_at"
    ):
        count_current(
            stream, "state", lake.keyed_table("state_per_brewery"), counts_table
        )
    return counts_table.read()


def stream_presence_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each brewery's records into periods of continuous presence in the feed."""
    sessions_table = Lake.scratch(spark).keyed_table("spells")
    for stream in _replay_records(spark, sf_dir, "record_id", "id", "fetched_at"):
        track_spells(stream, sessions_table)
    return sessions_table.read()


def upsert_current_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest row per brewery, seeded from silver and upserted from the record stream."""
    fields = ["name", "brewery_type", "state", "phone"]
    current_df = get_current_versions(
        Archive(spark, sf_dir).read("silver_history"), [*fields, "ingestion_time"]
    )
    seed_df = current_df.withColumnRenamed("ingestion_time", "as_of").withColumn(
        "record_id", lit(None).cast("bigint")
    )
    table = Lake.scratch(spark).keyed_table("current_breweries")
    table.create(Layout.of(seed_df), "id", order_by=["as_of", "record_id"]).upsert(
        seed_df
    )
    for stream in _replay_records(
        spark, sf_dir, "record_id", "id", "fetched_at", *fields
    ):
        keep_newest(stream.withColumnRenamed("fetched_at", "as_of"), table)
    return table.read()


def _replay_records(
    spark: SparkSession, sf_dir: str, order_by: str, *columns: str
) -> Iterator[DataFrame]:
    """Replay bronze records as a stream ordered by ``order_by``, selecting only the columns the job needs."""
    records = (
        Archive(spark, sf_dir)
        .read("bronze_records")
        .select(*dict.fromkeys([order_by, *columns]))
    )
    return replay_in_stages(records, first_half(records, order_by))
