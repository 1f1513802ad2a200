"""Monitoring checks for fetch runs, late data and ingestion volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    median,
    posexplode_outer,
    sequence,
    struct,
    unix_date,
    when,
)

from lauter.feed import FEED_PAGES, VERSION_KEY
from lauter.functions.json_text import (
    item_is_object,
    parse_item_members,
    get_member_text,
)
from lauter.functions.times import days_between, local_date, utc_date
from lauter.layers.versions import add_version_hash
from lauter.operators.filters import require_columns
from lauter.sources.paged import PageService, fetch_pages
from lauter.sources.records import ITEMS
from lauter.storage import materialize

BASELINE_DAYS = 7


def check_runs(
    service: PageService, runs: DataFrame, pages: range = FEED_PAGES
) -> DataFrame:
    """Count good, failed and missing pages, records and duplicate ids per run, and flag runs that hit an empty page.

    A page is missing if it has no response while a later page does. Duplicate ids occur when the listing shifts
    during pagination, which means that other records were skipped.
    """
    items = fetch_pages(service, runs, pages).select(
        "run_id",
        "page",
        array_size(ITEMS).alias("size"),
        posexplode_outer(ITEMS).alias("place", "item"),
    )
    is_record = item_is_object("item")
    items = items.withColumn(
        "id", when(is_record, get_member_text(parse_item_members("item"), "id"))
    )
    is_first_in_page = coalesce("place", lit(0)) == 0
    expected_page_count = floor((F.max("page") - pages.start) / pages.step) + 1
    counts = {
        "good_pages": count_if(is_first_in_page & isnotnull("size")),
        "failed_pages": count_if(is_first_in_page & isnull("size")),
        "missing_pages": expected_page_count - count_if(is_first_in_page),
        "record_count": count_if(is_record),
        "repeated_ids": F.count("id") - count_distinct("id"),
    }
    run_stats = items.groupBy("run_id").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.min("size").alias("smallest_page"),
    )
    return runs.join(run_stats, "run_id", "left").select(
        "run_id",
        *[coalesce(name, lit(0)).alias(name) for name in counts],
        col("smallest_page").eqNullSafe(0).alias("reached_end"),
    )


def landing_coverage(
    service: PageService, runs: DataFrame, pages: range = FEED_PAGES
) -> DataFrame:
    """Count total and failed runs per feed and local date, and select the latest successful run (null if none)."""
    failed_page_counts = (
        fetch_pages(service, runs, pages)
        .filter(isnull(ITEMS))
        .groupBy("run_id")
        .count()
    )
    succeeded = isnull("count")
    return (
        runs.join(failed_page_counts, "run_id", "left")
        .groupBy("feed_id", local_date("started_at").alias("local_date"))
        .agg(
            F.count("*").alias("runs"),
            count_if(~succeeded).alias("failed_runs"),
            F.max(when(succeeded, struct("started_at", "run_id")))["run_id"].alias(
                "landed_run_id"
            ),
        )
    )


def compute_late_data_loss(records: DataFrame, most_days: int) -> DataFrame:
    """Count dropped records and lost silver versions for each allowed lateness from 0 to ``most_days`` days.

    Most late records duplicate a version that also arrived on time, so choose the threshold by lost versions.
    """
    versions = add_version_hash(require_columns(records, "id"))
    # Each version has at most one row per day of delay here, so every window partition is small.
    is_min_delay = col("days_late") == F.min("days_late").over(
        Window.partitionBy(*VERSION_KEY)
    )
    delays = (
        versions.groupBy(
            *VERSION_KEY, days_between("fetched_at", "landed_at").alias("days_late")
        )
        .count()
        .withColumn("is_soonest", is_min_delay)
        .groupBy("days_late")
        .agg(F.sum("count").alias("records"), count_if("is_soonest").alias("versions"))
    )
    is_dropped = (col("days_late") > col("allowed_days")).cast("int")
    return (
        delays.withColumn("allowed_days", explode(sequence(lit(0), lit(most_days))))
        .groupBy("allowed_days")
        .agg(
            F.sum(is_dropped * col("records")).alias("records_dropped"),
            F.sum(is_dropped * col("versions")).alias("versions_lost"),
        )
    )


def volume_alerts(records: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return the record count, prior-week median and alert for every UTC day from the first fetch to the last.

    The alert is missing, unknown (no full prior week), low or high (off the median by more than ``factor``), or ok.
    """
    daily_counts = materialize(
        records.groupBy(utc_date("fetched_at").alias("day")).count()
    )
    date_range = daily_counts.agg(
        F.min(unix_date("day")).alias("first"), F.max(unix_date("day")).alias("last")
    )
    calendar = date_range.select(explode(sequence("first", "last")).alias("number"))
    days = (
        calendar.select(date_from_unix_date("number").alias("day"))
        .join(daily_counts, "day", "left")
        .fillna(0)
    )
    # Replicate each count to its own day and to every later day whose baseline includes it.
    exploded = days.withColumn("age", explode(sequence(lit(0), lit(BASELINE_DAYS))))
    current, prior = (
        when(condition, col("count")) for condition in (col("age") == 0, col("age") > 0)
    )
    with_baseline = exploded.groupBy(date_add("day", "age").alias("fetch_date")).agg(
        F.max(current).alias("record_count"),
        when(F.count(prior) == BASELINE_DAYS, median(prior).cast("bigint")).alias(
            "baseline"
        ),
    )
    count = col("record_count")
    baseline = col("baseline")
    alert = (
        when(count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .otherwise("ok")
    )
    return with_baseline.filter(count.isNotNull()).withColumn("alert", alert)
