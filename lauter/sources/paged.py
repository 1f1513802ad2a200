"""Read a paginated feed into a DataFrame.

A *run* is one fetch of one feed: a row with ``run_id``, ``feed_id`` and ``started_at``. A service returns the pages
of all runs as a single DataFrame, so the work is distributed across the cluster regardless of the implementation.
"""

from __future__ import annotations

from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, when
from pyspark.sql.types import StructType

from lauter.feed import FEED_PAGES
from lauter.operators.dedup import latest_per_key
from lauter.session import shuffle_partitions
from lauter.sources.records import parse_array_objects, apply_schema, with_json_items


class PageService(Protocol):
    def responses(self, runs: DataFrame, pages: range) -> DataFrame:
        """Return at most one row per run and page, with ``run_id``, ``page``, ``http_status`` and ``body``."""


@dataclass(frozen=True)
class RecordedService:
    """Page service that replays recorded responses, using the latest one if a page was requested more than once."""

    recorded: DataFrame

    def responses(self, runs: DataFrame, pages: range) -> DataFrame:
        page = col("page")
        in_range = (
            (page >= pages.start)
            & (page < pages.stop)
            & ((page - pages.start) % pages.step == 0)
        )
        responses_df = self.recorded.filter(in_range).select(
            "run_id", "page", "http_status", "body", "response_id"
        )
        latest_df = latest_per_key(
            responses_df, ["run_id", "page"], "response_id"
        ).drop("response_id")
        # Explode each run into pages so the join key matches the partitioning from the deduplication shuffle.
        requests_df = runs.select(
            "run_id",
            explode(expr(f"array({', '.join(map(str, pages))})")).alias("page"),
        )
        # Bodies compress so well that sizing partitions by shuffle bytes would leave too few tasks for parsing.
        requests_df = requests_df.repartition(
            shuffle_partitions(runs.sparkSession), "run_id", "page"
        )
        return latest_df.join(
            requests_df.hint("merge"), ["run_id", "page"], "left_semi"
        )


def fetch_pages(
    service: PageService, runs: DataFrame, pages: range = FEED_PAGES
) -> DataFrame:
    """Return ``run_id``, ``page`` and ``_items`` for each response. ``_items`` is null if the page failed.

    A page fails if its status is not 200 or its body is not a JSON array.
    """
    return with_json_items(
        service.responses(runs, pages), when(_is_http_ok(), col("body"))
    ).drop("http_status", "body")


def read_feed(
    service: PageService, runs: DataFrame, schema: StructType, pages: range = FEED_PAGES
) -> DataFrame:
    """Return one typed row per record, with ``run_id``, ``page`` and ``item_no``. Failed pages are skipped."""
    bodies_df = service.responses(runs, pages).filter(_is_http_ok()).drop("http_status")
    return apply_schema(parse_array_objects(bodies_df), schema)


def _is_http_ok() -> Column:
    return col("http_status") == HTTPStatus.OK.value
