"""End-to-end pipeline entry points for a scheduler. A failed stage raises, so downstream stages do not run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lauter.feed import FEED_PAGES
from lauter.layers.bronze import land_feed
from lauter.layers.gold import refresh_gold
from lauter.layers.silver import load_parsed_records, load_silver
from lauter.sources.paged import PageService
from lauter.tables.lake import Lake


def run_daily_load(
    lake: Lake,
    service: PageService,
    runs_df: DataFrame,
    bronze_root: str,
    pages: range = FEED_PAGES,
) -> DataFrame:
    """Land ``runs_df`` in bronze, load silver and refresh gold. Rerunning a day is idempotent.

    A run with a failed page writes nothing but does not block the other feeds. Returns the failed pages.
    """
    failed_pages_df = land_feed(service, runs_df, bronze_root, pages)
    # Load the landed files in a single batch, so that deduplication by hash does not depend on file timestamps.
    load_silver(lake, bronze_root, options={})
    refresh_gold(lake)
    return failed_pages_df


def run_backlog(lake: Lake, records_path: str) -> None:
    """Merge parsed records into silver and refresh gold. Each stage has its own checkpoint."""
    load_parsed_records(lake, records_path)
    refresh_gold(lake)
