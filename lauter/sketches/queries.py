"""Approximate queries over the archive in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.functions.text import extract_url_host
from lauter.operators.barrier import with_pushdown_barrier
from lauter.operators.filters import require_columns
from lauter.sketches.bloom import probe_bloom_filter, write_bloom_filter
from lauter.sketches.distinct import (
    store_daily_sketches,
    track_distinct_ids,
    estimate_rolling_distinct,
)
from lauter.sketches.distributions import find_frequent_values, summarize_landing_delays
from lauter.sources.archive import Archive
from lauter.tables.lake import Lake


def approx_distinct_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct breweries per state from the record stream without storing individual ids."""
    table = Lake.scratch(spark).keyed_table("distinct_by_state")
    track_distinct_ids(Archive(spark, sf_dir).stream("bronze_records"), "state", table)
    return table.read()


def approx_rolling_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct breweries per country over each trailing week from stored daily sketches."""
    table = Lake.scratch(spark).table("daily_sketches")
    store_daily_sketches(
        Archive(spark, sf_dir).read("bronze_records"),
        "country",
        table,
        load_id="archive",
    )
    return estimate_rolling_distinct(
        table.read(), "country", days=7, into="approx_week_breweries"
    )


def approx_landing_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate fetch-to-landing delay percentiles per country, to help choose the allowed lateness."""
    return summarize_landing_delays(
        Archive(spark, sf_dir).read("bronze_records"), "country"
    )


def approx_frequent_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find website hosts, such as platforms and chains, that appear in at least 1% of records with a host."""
    hosts = with_pushdown_barrier(
        Archive(spark, sf_dir).read("bronze_records"),
        "host",
        extract_url_host("website_url"),
    )
    return find_frequent_values(hosts.filter("host != ''"), "host", share=0.01).toDF(
        "host", "approx_records"
    )


def approx_merge_prefilter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag listings whose id might be in silver. A merge can skip the lookup for ids that are definitely absent."""
    archive = Archive(spark, sf_dir)
    bloom_table = Lake.scratch(spark).table("silver_id_filter")
    write_bloom_filter(archive.read("silver_history"), "id", bloom_table)
    listings = require_columns(archive.read("brewery_listings"), "id").select(
        "listing_id", "id"
    )
    return probe_bloom_filter(listings, "id", bloom_table, into="maybe_stored")
