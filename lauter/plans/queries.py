"""Queries that run declarative jobs on the archive in ``sf_dir`` and write to a scratch lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lauter.feed import RESCUED_DATA_COLUMN, VERSION_KEY
from lauter.layers.gold import with_state_total
from lauter.operators.filters import before_day
from lauter.plans.job import run_job
from lauter.sources.archive import Archive, assign_run_numbers
from lauter.storage import create_scratch_folder
from lauter.tables.lake import Lake


def declared_steps_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute phone coverage by country and type with a streaming job: read, validate, clean, aggregate, upsert."""
    lake = Lake.scratch(spark)
    run_job(
        lake,
        "phone_coverage",
        {"records_path": Archive(spark, sf_dir).path("bronze_records")},
    )
    return lake.read("phone_coverage")


def declared_steps_branches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count breweries ever listed by state and by type, using a job that fans one DataFrame out to two tables."""
    lake = Lake.scratch(spark)
    run_job(
        lake,
        "breweries_ever_listed",
        {"history_path": Archive(spark, sf_dir).path("silver_history")},
    )

    def read_branch(column: str) -> DataFrame:
        counts = lake.read(f"ever_listed_by_{column}")
        return counts.select(
            lit(column).alias("branch"), col(column).alias("group_value"), "breweries"
        )

    return read_branch("state").union(read_branch("brewery_type"))


def declared_custom_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count breweries by country and contact channel, using a job with a custom operation."""
    lake = Lake.scratch(spark)
    run_job(
        lake,
        "contact_channels",
        {"records_path": Archive(spark, sf_dir).path("bronze_records")},
    )
    return lake.read("contact_channels")


def declared_ingest_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver rows with gold counts after two runs of a job that uses schema inference and two namespaces."""
    lake = Lake.scratch(spark)
    job_state_dir = create_scratch_folder(spark)
    silver, gold = (
        f"{lake.namespace}_{layer}.breweries" for layer in ("silver", "gold")
    )
    locations = {
        name: f"{job_state_dir}/{name}"
        for name in ("schema_location", "silver_progress", "gold_progress")
    }

    def run_pipeline(bronze_root: str) -> DataFrame:
        run_job(
            lake,
            "ingest_to_gold",
            {"bronze_root": bronze_root, "silver": silver, "gold": gold, **locations},
        )
        return lake.read(silver)

    bronze_roots = Archive(spark, sf_dir).bronze_deliveries(
        before_day("landed_at", date(2026, 1, 29))
    )
    versions = assign_run_numbers(map(run_pipeline, bronze_roots)).select(
        *VERSION_KEY, "run_no", "state", RESCUED_DATA_COLUMN
    )
    return with_state_total(versions, lake.read(gold))
