"""Merge manually confirmed duplicate listings into one master record per brewery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    max_by,
    min_by,
    when,
)

from lauter.functions.text import is_blank
from lauter.operators.components import find_connected_components
from lauter.operators.skew import join_lookup
from lauter.storage import materialize
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout

MASTER_RECORDS = "master_records"
LISTING_MASTERS = "listing_masters"

MASTER_FIELDS = ("name", "brewery_type", "state", "phone", "website_url")


def publish_masters(
    lake: Lake,
    listings: DataFrame,
    reviews: DataFrame,
    fields: Sequence[str] = MASTER_FIELDS,
) -> None:
    """Overwrite the master records table and the table that maps each listing to its ``master_id``.

    A brewery is a connected component of confirmed duplicates, identified by its lowest listing id. Each field takes
    the first non-blank value in listing id order. ``conflicts`` counts the component's pairs labeled as non-duplicates.
    """
    ids = listings.select(col("listing_id").alias("node"))
    pairs = materialize(_get_latest_verdicts(reviews, ids))
    mapping = find_connected_components(ids, pairs.filter("is_duplicate")).selectExpr(
        "node AS listing_id", "group_id AS master_id"
    )
    mapping = (
        lake.table(LISTING_MASTERS)
        .replace(mapping, Layout.of(mapping, bucket_by=["listing_id"]))
        .read()
    )

    non_duplicates = pairs.filter("NOT is_duplicate")
    for side in ("a", "b"):
        non_duplicates = join_lookup(
            non_duplicates, mapping.toDF(side, f"{side}_master"), side, sized_by=pairs
        )
    conflicts = non_duplicates.filter("a_master = b_master").select(
        col("a_master").alias("master_id")
    )
    members = listings.select("listing_id", *fields).join(mapping, "listing_id")
    master_records = (
        members.unionByName(conflicts, allowMissingColumns=True)
        .groupBy("master_id")
        .agg(
            count("listing_id").alias("listings"),
            *[
                min_by(name, when(~is_blank(name), col("listing_id"))).alias(name)
                for name in fields
            ],
            count_if(isnull("listing_id")).alias("conflicts"),
        )
    )
    lake.table(MASTER_RECORDS).replace(
        master_records, Layout.of(master_records, not_null=["master_id"])
    )


def _get_latest_verdicts(reviews: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_duplicate`` label for each pair (``a``, ``b``) of distinct listings in ``ids``."""
    labeled = reviews.filter("is_duplicate IS NOT NULL AND listing_a != listing_b")
    pair_keys = [
        least("listing_a", "listing_b").alias("a"),
        greatest("listing_a", "listing_b").alias("b"),
    ]
    pairs = labeled.groupBy(*pair_keys).agg(
        max_by("is_duplicate", "review_id").alias("is_duplicate")
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            ids.toDF(side),
            side,
            "left_semi",
            sized_by=labeled.select(*pair_keys),
        )
    return pairs
