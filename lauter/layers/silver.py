"""Silver layer: an insert-only table with one row per distinct version of each brewery."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, when

from lauter.feed import DATE_PARTITION_COLUMNS, LATE_AFTER_DAYS, VERSION_KEY
from lauter.functions.text import is_blank
from lauter.functions.times import date_partition_label, parse_date, utc_date
from lauter.layers.bronze import read_bronze
from lauter.layers.quarantine import as_quarantined
from lauter.layers.versions import with_version_columns
from lauter.plans.job import run_job
from lauter.sources.records import IS_OBJECT
from lauter.sources.streams import BATCH_LIMIT_OPTIONS
from lauter.storage import cached
from lauter.streaming.metrics import count_rows
from lauter.streaming.sinks import run_available_now, append_only_layout
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout
from lauter.tables.merge import append_idempotent, insert_unseen
from lauter.tables.table import Table

SILVER_TABLE = "silver"
QUARANTINE_TABLE = "quarantine"
LOAD_OUTCOMES_TABLE = "load_outcomes"

# Validation outcomes for a bronze line, in order of precedence.
OUTCOMES = ("blank", "quarantined", "missing_id", "late", "accepted")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReloadCounts:
    """Row counts for a full reload: non-blank bronze lines and the resulting silver versions."""

    raw_rows: int
    silver_rows: int


def get_or_create_silver(lake: Lake) -> Table:
    """Return the silver table, creating it if it does not exist."""
    return lake.table(SILVER_TABLE).create(Layout.load(lake.spark, "silver"))


def restore_silver(lake: Lake, history_df: DataFrame) -> Table:
    """Overwrite silver with ``history_df``, such as an export of an earlier silver table."""
    return lake.table(SILVER_TABLE).replace(
        history_df, Layout.load(lake.spark, "silver")
    )


def load_silver(
    lake: Lake, bronze_root: str, options: Mapping[str, str] = BATCH_LIMIT_OPTIONS
) -> None:
    """Insert new versions from unprocessed bronze files.

    ``options`` are passed to the reader. By default, a large backlog is loaded in batches of bounded size, oldest
    files first, so that only the current batch has to be reprocessed after a failure.
    """
    run_job(
        lake,
        "bronze_to_silver",
        {"bronze_root": bronze_root, "reader_options": options},
    )


def load_parsed_records(lake: Lake, records_path: str) -> None:
    """Insert new versions from new Parquet files of parsed records, keeping the lowest ``record_id`` per version."""
    run_job(lake, "records_to_silver", {"records_path": records_path})


def reload_silver(
    lake: Lake, bronze_root: str, options: Mapping[str, str] = BATCH_LIMIT_OPTIONS
) -> ReloadCounts:
    """Replace silver with an empty table and reload all bronze files.

    If interrupted, :func:`load_silver` resumes from the checkpoint. Gold is rebuilt automatically on its next run.
    """
    lines_df = read_bronze(lake.spark, bronze_root)
    lake.table(QUARANTINE_TABLE).create(append_only_layout(as_quarantined(lines_df)))
    silver = lake.table(SILVER_TABLE).replace(None, Layout.load(lake.spark, "silver"))
    load_silver(lake, bronze_root, options)
    counts = ReloadCounts(
        lines_df.filter(~is_blank("payload")).count(), silver.read().count()
    )
    _log.info("reloaded %s: %s", silver.name, counts)
    return counts


def load_silver_with_validation(
    lake: Lake, lines_df: DataFrame, max_days_late: int = LATE_AFTER_DAYS
) -> None:
    """Validate a stream of lines, load the accepted ones into silver and record counts per outcome.

    Malformed lines are quarantined. Lines without an id, and those that landed more than ``max_days_late`` days
    after their partition date, are dropped. All lines are counted in ``load_outcomes``. Each line is parsed once for
    all three tables, and every write is idempotent when a batch is replayed.
    """
    line_columns = lines_df.columns
    classified_df = with_version_columns(lines_df).withColumn(
        "outcome", _classify_outcome(max_days_late)
    )
    # Only quarantined lines need the raw payload, so null it out for the rest to keep the cache small.
    classified_df = classified_df.withColumn(
        "payload", when(col("outcome") == "quarantined", col("payload"))
    )

    def select_quarantined(df: DataFrame) -> DataFrame:
        return as_quarantined(
            df.filter("outcome = 'quarantined'").select(*line_columns, "ingestion_time")
        )

    def count_outcomes(df: DataFrame) -> DataFrame:
        return count_rows(df, [*DATE_PARTITION_COLUMNS, "outcome"], SILVER_TABLE)

    silver = get_or_create_silver(lake)
    quarantine = lake.table(QUARANTINE_TABLE).create(
        append_only_layout(select_quarantined(classified_df))
    )
    outcomes = lake.table(LOAD_OUTCOMES_TABLE).create(
        append_only_layout(count_outcomes(classified_df))
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            append_idempotent(quarantine, select_quarantined(batch_df), load_id)
            insert_unseen(silver, batch_df.filter("outcome = 'accepted'"), VERSION_KEY)
            append_idempotent(outcomes, count_outcomes(batch_df), load_id)

    run_available_now(classified_df, silver, "guarded", write_batch)


def count_outcomes_by_partition(lake: Lake) -> DataFrame:
    """Return validation counts per date partition: ``line_count`` and one column per outcome."""
    totals = [
        F.sum(when(col("outcome") == name, col("record_count")).otherwise(0)).alias(
            name
        )
        for name in OUTCOMES
    ]
    return (
        lake.read(LOAD_OUTCOMES_TABLE)
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(F.sum("record_count").alias("line_count"), *totals)
    )


def _classify_outcome(max_days_late: int) -> Column:
    days_late = datediff(utc_date("landed_at"), parse_date(date_partition_label()))
    return (
        when(is_blank("payload"), "blank")
        .when(~col(IS_OBJECT), "quarantined")
        .when(isnull("id"), "missing_id")
        .when(days_late > max_days_late, "late")
        .otherwise("accepted")
    )
