"""Bronze layer: raw feed records exactly as received, one JSON object per line.

    year=/month=/day=/feed_id=/   the latest successful run for that feed and local date
    _runs/                        a table of landed runs, which prevents an older run from replacing a newer one
    _incoming/                    the staging area for partitions before they are moved into place
    _replaced/                    partitions superseded by a rerun, retained for auditing

Spark's readers skip folders that start with an underscore, so ``spark.read.json(root)`` reads only the current data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, nullif, regexp_extract

from lauter.feed import FEED_PAGES, FEED_TIME_ZONE, DATE_PARTITION_COLUMNS
from lauter.functions.json_text import item_to_json
from lauter.layers.feed_folders import exchange_folders, write_incoming
from lauter.operators.cleaning import add_folder_date
from lauter.operators.dedup import latest_per_key
from lauter.session import shuffle_partitions
from lauter.sources.json_files import stream_lines, read_lines
from lauter.sources.paged import PageService, fetch_pages
from lauter.sources.records import ITEMS, explode_objects
from lauter.storage import Folder, materialize, own_commit_folder, unique_name

_FEED_DAY_KEY = (*DATE_PARTITION_COLUMNS, "feed_id")
_RUNS_SCHEMA = "year string, month string, day string, feed_id bigint, started_at timestamp, run_id bigint"


def land_feed(
    service: PageService,
    runs: DataFrame,
    root: str,
    pages: range = FEED_PAGES,
    time_zone: str = FEED_TIME_ZONE,
) -> DataFrame:
    """Fetch the pages of ``runs`` and land the latest run with no failed pages for each feed and local date.

    Returns the ``run_id`` and ``page`` of each failed page. Runs can be resubmitted in any order: a run that is not
    newer than the landed one writes nothing, and a newer run replaces it even if it has no records. An interrupted
    landing never exposes a partial run and can be completed by retrying.
    """
    spark = runs.sparkSession
    landing = unique_name("landing")
    bronze = Folder(spark, root)
    bronze.make("_runs")
    fetched_pages = materialize(
        fetch_pages(service, runs, pages).withColumn("failed", col(ITEMS).isNull())
    )
    failed_pages = fetched_pages.filter("failed").select("run_id", "page")
    successful_runs = runs.select("feed_id", "started_at", "run_id").join(
        failed_pages, "run_id", "left_anti"
    )
    landed_runs = spark.read.schema(_RUNS_SCHEMA).parquet(f"{root}/_runs")
    newer_runs = materialize(
        _filter_newer_runs(
            add_folder_date(successful_runs, "started_at", time_zone), landed_runs
        )
    )
    if newer_runs.isEmpty():
        return failed_pages

    # A run has a bounded number of pages, so one task writes it as a single file.
    pages_by_run = fetched_pages.repartition(shuffle_partitions(spark), "run_id").join(
        newer_runs, "run_id"
    )
    objects = explode_objects(pages_by_run.sortWithinPartitions("run_id", "page"))
    line = item_to_json("item").alias("line")
    if bronze.task_uri:
        write_incoming(
            objects.select(_folder(*_FEED_DAY_KEY), line), bronze.task_uri, landing
        )
    else:
        objects.select(line, *_FEED_DAY_KEY).write.partitionBy(*_FEED_DAY_KEY).text(
            f"{root}/_incoming/{landing}"
        )
    _move_into_place(bronze, landing, newer_runs)
    with own_commit_folder(spark):
        newer_runs.write.mode("append").parquet(f"{root}/_runs")
    return failed_pages


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Read the bronze lines with their ``feed_id``, which is null for files that were landed by other means."""
    return _with_feed_id(read_lines(spark, root))


def read_bronze_stream(
    spark: SparkSession, root: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read unprocessed bronze files as a stream. This is the streaming equivalent of :func:`read_bronze`.

    Safe to run concurrently with a landing. A file that is replaced between listing and reading is skipped, and the
    next load picks up its replacement.
    """
    return _with_feed_id(
        stream_lines(spark, root, {"ignoreMissingFiles": "true", **(options or {})})
    )


def _with_feed_id(lines: DataFrame) -> DataFrame:
    feed_id = regexp_extract("source_file", "/feed_id=(-?[0-9]+)/", 1)
    return lines.withColumn("feed_id", nullif(feed_id, lit("")).try_cast("bigint"))


def _filter_newer_runs(incoming_runs: DataFrame, landed_runs: DataFrame) -> DataFrame:
    """Return the incoming runs that are the latest for their feed and day, excluding any that are already landed."""
    all_runs = landed_runs.withColumn("is_landed", lit(True)).unionByName(
        incoming_runs.withColumn("is_landed", lit(False))
    )
    latest_runs = latest_per_key(
        all_runs, _FEED_DAY_KEY, ["started_at", "run_id", "is_landed"]
    )
    return latest_runs.filter("NOT is_landed").drop("is_landed")


def _move_into_place(bronze: Folder, landing: str, winners: DataFrame) -> None:
    """Publish staged partitions with one rename for a new day (the usual case) or a swap per feed for an existing day."""
    day_folder = _folder(*DATE_PARTITION_COLUMNS)
    existing_days = []
    for (day,) in winners.select(day_folder).distinct().toLocalIterator():
        if bronze.has(day):
            existing_days.append(day)
        else:
            bronze.move_if_present(f"_incoming/{landing}/{day}", day)
    if not existing_days:
        return
    folders = winners.filter(day_folder.isin(existing_days)).select(
        _folder(*_FEED_DAY_KEY)
    )
    if bronze.task_uri:
        parallelism = winners.sparkSession.sparkContext.defaultParallelism
        exchange_folders(
            folders.repartition(parallelism, "folder"), bronze.task_uri, landing
        )
        return
    for (folder,) in folders.toLocalIterator():
        bronze.move_if_present(folder, f"_replaced/{landing}/{folder}")
        bronze.move_if_present(f"_incoming/{landing}/{folder}", folder)


def _folder(*columns: str) -> Column:
    return format_string("/".join(f"{name}=%s" for name in columns), *columns).alias(
        "folder"
    )
