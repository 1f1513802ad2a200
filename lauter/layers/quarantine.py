"""Quarantine malformed lines and replay those that can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    instr,
    isnull,
    lit,
    struct,
    substr,
    when,
)

from lauter.feed import VERSION_KEY
from lauter.functions.json_text import is_json_object
from lauter.functions.text import is_blank
from lauter.layers.versions import with_version_columns
from lauter.sources.records import IS_OBJECT
from lauter.storage import materialize
from lauter.streaming.sinks import append_stream
from lauter.tables.merge import insert_unseen
from lauter.tables.table import Table

PARSE_ERROR = "json_parse_error"


def as_quarantined(rows: DataFrame) -> DataFrame:
    """Add the quarantine columns to ``rows``: ``error_reason`` and, if missing, ``ingestion_time``."""
    timestamp_columns = (
        {}
        if "ingestion_time" in rows.columns
        else {"ingestion_time": current_timestamp()}
    )
    return rows.withColumns({"error_reason": lit(PARSE_ERROR), **timestamp_columns})


def filter_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return non-blank lines that are not a single JSON object. An object's fields are not validated."""
    return lines_df.filter(~is_blank("payload") & ~is_json_object("payload"))


def quarantine_stream(
    lines_df: DataFrame, quarantine: Table, checkpoint: str = "quarantine"
) -> None:
    """Append a stream's malformed lines to the quarantine table, in full and exactly once."""
    append_stream(
        as_quarantined(filter_malformed_lines(lines_df)), quarantine, checkpoint
    )


def replay_quarantine(quarantine: Table, silver: Table) -> DataFrame:
    """Move lines that parse after stripping an invalid prefix into silver. Truncated lines are never repaired.

    Returns every line with its ``outcome`` (recovered, missing_id or still_bad) and its parsed fields.
    Silver is written first, so a failure between the writes loses no data: the lines remain for the next replay.
    """
    payload = col("payload")
    quarantined_df = quarantine.read().withColumn("line", struct("*"))
    repaired_df = quarantined_df.withColumn(
        "repaired", when(payload.contains("{"), substr(payload, instr(payload, "{")))
    )
    outcome = (
        when(~col(IS_OBJECT), "still_bad")
        .when(isnull("id"), "missing_id")
        .otherwise("recovered")
    )
    classified_df = with_version_columns(repaired_df, "repaired").withColumn(
        "outcome", outcome
    )
    classified_df = materialize(classified_df.drop("payload", "repaired", IS_OBJECT))
    is_recovered = col("outcome") == "recovered"
    if not classified_df.filter(is_recovered).isEmpty():
        insert_unseen(silver, classified_df.filter(is_recovered), VERSION_KEY)
        quarantine.rewrite(classified_df.filter(~is_recovered).select("line.*"))
    return classified_df.drop("line")
