"""Gold layer: aggregated counts for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    lit,
    struct,
)

from lauter.functions.text import normalize_text
from lauter.history.versions import get_current_versions
from lauter.operators.skew import join_dimension
from lauter.plans.job import run_job
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout

GOLD_TABLE = "gold"
LOCATION_ROLLUP_TABLE = "location_rollup"

_LOCATION_LEVELS = ("country", "state", "brewery_type")


def refresh_gold(lake: Lake) -> None:
    """Update the per-state counts with rows appended to silver since the last run. All versions are counted."""
    run_job(lake, "silver_to_gold")


def with_state_total(df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Add ``state_total``, the gold count for each row's ``state``, using a null-safe join."""
    join_key = struct("state").alias("_state")
    totals_df = gold_df.select(
        join_key, col("total_number_of_breweries").alias("state_total")
    )
    return join_dimension(df.select("*", join_key), totals_df, "_state", "left").drop(
        "_state"
    )


def publish_location_rollup(lake: Lake, history_df: DataFrame) -> None:
    """Overwrite the rollup table of current brewery counts by country, state and type, with subtotals.

    ``depth`` is the number of grouping columns for a row, which distinguishes a subtotal from a null value.
    """
    flagged_df = history_df.withColumn("has_website", col("website_url").isNotNull())
    base_counts_df = (
        get_current_versions(flagged_df, [*_LOCATION_LEVELS, "has_website"])
        .groupBy(*_LOCATION_LEVELS)
        .agg(
            count("*").alias("breweries"), count_if("has_website").alias("with_website")
        )
    )
    rollup_df = base_counts_df.rollup(*_LOCATION_LEVELS).agg(
        (len(_LOCATION_LEVELS) - bit_count(grouping_id())).alias("depth"),
        F.sum("breweries").alias("breweries"),
        F.sum("with_website").alias("with_website"),
    )
    rollup_df = rollup_df.select(
        "depth", *_LOCATION_LEVELS, "breweries", "with_website"
    )
    lake.table(LOCATION_ROLLUP_TABLE).replace(
        rollup_df, Layout.of(rollup_df, not_null=["depth", "breweries", "with_website"])
    )


def count_by_official_state(history_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Count current breweries per state in ``states_df``, plus one row with a null code for unmatched breweries.

    Breweries are matched to a state name or code on ``state``, falling back to ``state_province``, ignoring case and
    surrounding whitespace. If several states match, the lowest code is used.
    """
    lookup_df = (
        states_df.select(
            explode(
                array(normalize_text("state_name"), normalize_text("state_code"))
            ).alias("spelling"),
            "state_code",
        )
        .groupBy("spelling")
        .agg(F.min("state_code"))
    )
    counts_df = (
        get_current_versions(history_df, ["state", "state_province"])
        .groupBy(
            normalize_text("state").alias("state"),
            normalize_text("state_province").alias("state_province"),
        )
        .count()
    )
    joined_df = join_dimension(
        counts_df, lookup_df.toDF("state", "by_state"), "state", "left"
    )
    joined_df = join_dimension(
        joined_df,
        lookup_df.toDF("state_province", "by_province"),
        "state_province",
        "left",
    )
    resolved_df = joined_df.select(
        coalesce("by_state", "by_province").alias("state_code"), "count"
    )
    unmatched_row_df = states_df.sparkSession.range(1).select(lit(0).alias("count"))
    return (
        states_df.select("state_code", "state_name", lit(0).alias("count"))
        .unionByName(unmatched_row_df, allowMissingColumns=True)
        .unionByName(resolved_df, allowMissingColumns=True)
        .groupBy("state_code")
        .agg(F.max("state_name").alias("state_name"), F.sum("count").alias("breweries"))
    )
