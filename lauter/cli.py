"""Command-line interface with one subcommand per scheduled job. A failed job exits with a non-zero status."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, explode, lit, xxhash64

from lauter.discovery import find_queries
from lauter.feed import FEED_PAGES
from lauter.layers.bronze import read_bronze_stream
from lauter.layers.configured import load_configured_table
from lauter.layers.daily import run_daily_load
from lauter.layers.gold import refresh_gold
from lauter.layers.quarantine import replay_quarantine
from lauter.layers.silver import (
    QUARANTINE_TABLE,
    SILVER_TABLE,
    load_silver,
    load_silver_with_validation,
    reload_silver,
    get_or_create_silver,
)
from lauter.layers.withdrawal import withdraw_files
from lauter.operators.cleaning import add_clean_url
from lauter.operators.filters import preview
from lauter.plans.job import run_job
from lauter.session import build_session
from lauter.sources.json_files import read_json_arrays
from lauter.sources.rest import Endpoint, RestService
from lauter.sources.streams import BATCH_LIMIT_OPTIONS
from lauter.storage import materialize
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout
from lauter.tables.upkeep import compact, expire_versions

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.run is _list_queries:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lauter").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    arguments.run(spark, arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lauter", description="Load a JSON feed into bronze, silver and gold."
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, uses_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if uses_lake:
            subparser.add_argument(
                "--lake", required=True, help="the root folder of the tables"
            )
            subparser.add_argument(
                "--namespace",
                default="breweries",
                help="their namespace in the catalog",
            )
        return subparser

    daily = add_command("daily", _run_daily)
    daily.add_argument(
        "--bronze", required=True, help="the root folder of the landed files"
    )
    daily.add_argument(
        "--url",
        required=True,
        help="the address of a page, with {page} and optionally {feed_id}",
    )
    daily.add_argument(
        "--feeds", type=int, nargs="+", default=[1], help="the values for {feed_id}"
    )
    daily.add_argument("--last-page", type=int, default=FEED_PAGES[-1])

    silver = add_command("silver", _run_silver)
    silver.add_argument(
        "--bronze", required=True, help="the root folder of the landed files"
    )
    silver.add_argument(
        "--batch-bytes",
        type=int,
        help="save progress after about so many bytes of files",
    )
    mode = silver.add_mutually_exclusive_group()
    mode.add_argument(
        "--guarded",
        action="store_true",
        help="with quarantine, late-data cutoff and load metrics",
    )
    mode.add_argument(
        "--reload", action="store_true", help="replace silver and read all files again"
    )

    table = add_command("table", _table)
    table.add_argument(
        "name", help="a table with bundled settings, or a path that ends in .json"
    )
    table.add_argument(
        "--sources",
        required=True,
        help="the folder that the source in the settings is under",
    )

    withdraw = add_command("withdraw", _run_withdraw)
    withdraw.add_argument(
        "path_parts",
        nargs="+",
        help="a file is withdrawn if its path contains one of these",
    )
    withdraw.add_argument(
        "--records",
        required=True,
        help="the parsed records, to reload what good files brought too",
    )

    add_command("gold", _run_gold)
    add_command("replay-quarantine", _run_replay_quarantine)
    add_command("compact", _run_compact).add_argument("table")
    add_command("unused", _list_unused_folders).add_argument("table")
    add_command("expire", _run_expire).add_argument(
        "cutoff", type=date.fromisoformat, help="a UTC date, yyyy-mm-dd"
    )
    add_command("check-urls", _run_check_urls, uses_lake=False).add_argument(
        "path", help="files that each hold a JSON array"
    )

    job = add_command("job", _run_job)
    job.add_argument("name", help="a bundled job, or a path that ends in .json")
    job.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="fills ${NAME}",
    )

    add_command("queries", _list_queries, uses_lake=False)
    query = add_command("query", _run_query, uses_lake=False)
    query.add_argument(
        "name",
        choices=find_queries(),
        metavar="name",
        help="such as quality.column_profile",
    )
    query.add_argument("archive", help="the folder of the archived tables")
    query.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; without it, show the first rows",
    )
    return parser


def _create_lake(spark: SparkSession, arguments: Arguments) -> Lake:
    return Lake(spark, arguments.lake, arguments.namespace)


def _run_daily(spark: SparkSession, arguments: Arguments) -> None:
    """Fetch the feeds, land them in bronze, load silver and refresh gold."""
    pages = range(FEED_PAGES.start, arguments.last_page + 1)
    runs = _create_feed_runs(spark, arguments.feeds)
    service = RestService(Endpoint(arguments.url))
    failed_pages = run_daily_load(
        _create_lake(spark, arguments), service, runs, arguments.bronze, pages
    )
    if failed_feeds := [
        run.feed_id for run in runs.join(failed_pages, "run_id", "left_semi").collect()
    ]:
        raise SystemExit(
            f"nothing was landed for the feeds {sorted(failed_feeds)}, as some of their pages failed"
        )


def _create_feed_runs(spark: SparkSession, feed_ids: Sequence[int]) -> DataFrame:
    runs = spark.range(1).select(
        explode(lit(sorted(set(feed_ids))).cast("array<bigint>")).alias("feed_id"),
        current_timestamp().alias("started_at"),
    )
    return materialize(runs.withColumn("run_id", xxhash64("feed_id", "started_at")))


def _run_silver(spark: SparkSession, arguments: Arguments) -> None:
    """Load the new bronze files into silver."""
    lake = _create_lake(spark, arguments)
    options = (
        {"maxBytesPerTrigger": str(arguments.batch_bytes)}
        if arguments.batch_bytes
        else BATCH_LIMIT_OPTIONS
    )
    if arguments.guarded:
        load_silver_with_validation(
            lake, read_bronze_stream(spark, arguments.bronze, options)
        )
    elif arguments.reload:
        reload_silver(lake, arguments.bronze, options)
    else:
        load_silver(lake, arguments.bronze, options)


def _table(spark: SparkSession, arguments: Arguments) -> None:
    """Load new source files into a table according to its configuration."""
    load_configured_table(
        _create_lake(spark, arguments), arguments.name, arguments.sources
    )


def _run_withdraw(spark: SparkSession, arguments: Arguments) -> None:
    """Remove versions originating in bad files from silver and gold."""
    withdraw_files(
        _create_lake(spark, arguments),
        spark.read.parquet(arguments.records),
        arguments.path_parts,
    )


def _run_gold(spark: SparkSession, arguments: Arguments) -> None:
    """Refresh the per-state counts in gold."""
    refresh_gold(_create_lake(spark, arguments))


def _run_replay_quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Replay repairable quarantined lines into silver."""
    lake = _create_lake(spark, arguments)
    replay_quarantine(lake.table(QUARANTINE_TABLE), get_or_create_silver(lake)).groupBy(
        "outcome"
    ).count().show()


def _run_compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact a table's small files into larger ones."""
    compact(_create_lake(spark, arguments).table(arguments.table))


def _list_unused_folders(spark: SparkSession, arguments: Arguments) -> None:
    """List the folders that a table no longer references, so they can be cleaned up."""
    for folder in (
        _create_lake(spark, arguments).table(arguments.table).unused_folders()
    ):
        print(folder)


def _run_expire(spark: SparkSession, arguments: Arguments) -> None:
    """Remove silver versions that were superseded before the cutoff date."""
    expire_versions(
        _create_lake(spark, arguments).table(SILVER_TABLE), arguments.cutoff
    )


def _run_check_urls(spark: SparkSession, arguments: Arguments) -> None:
    """Show twenty website URLs before and after cleaning."""
    records = read_json_arrays(spark, arguments.path, Layout.load(spark, "feed").schema)
    order_columns = ["source_file", "item_no"]
    preview(
        add_clean_url(records.select(*order_columns, "name", "website_url")),
        order_columns,
    ).show(truncate=False)


def _run_job(spark: SparkSession, arguments: Arguments) -> None:
    """Run a job that is declared as a JSON list of steps."""
    run_job(_create_lake(spark, arguments), arguments.name, dict(arguments.set))


def _list_queries() -> None:
    """List the available archive queries with their descriptions."""
    for name, query in find_queries().items():
        print(f"{name}\n    {query.__doc__}")


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a report or replay a load against an archive."""
    result = find_queries()[arguments.name](spark, arguments.archive)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
