"""Matching queries over the listings in the archive at ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lauter.matching.contacts import group_by_shared_contacts
from lauter.matching.duplicate_model import (
    add_pair_features,
    score_pairs,
    train_duplicate_model,
)
from lauter.matching.masters import MASTER_RECORDS, publish_masters
from lauter.matching.names import find_similar_names
from lauter.matching.places import cluster_sites
from lauter.matching.type_model import known_type, predict_types, train_type_model
from lauter.sources.archive import Archive
from lauter.storage import materialize
from lauter.tables.lake import Lake

# One in this many examples is held out of training but still scored, so that model accuracy can be measured.
_HOLDOUT_MODULUS = 5


def similar_name_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find listing pairs in the same city with similar names, to catch duplicates that deduplication by id misses."""
    return find_similar_names(Archive(spark, sf_dir).read("brewery_listings"))


def linked_listing_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group listings that are transitively connected by shared phone numbers or websites."""
    return group_by_shared_contacts(Archive(spark, sf_dir).read("brewery_listings"))


def colocated_listing_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster listings within 50 metres of each other, so that physical sites can be counted instead of listings."""
    return cluster_sites(Archive(spark, sf_dir).read("brewery_listings"))


def learned_brewery_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's declared brewery type and the type predicted from its other fields."""
    listings = Archive(spark, sf_dir).read("brewery_listings")
    listings = listings.withColumn(
        "held_out", col("listing_id") % _HOLDOUT_MODULUS == 0
    )
    predictions = predict_types(
        listings, train_type_model(listings.filter("NOT held_out"))
    )
    return predictions.select(
        "listing_id", known_type().alias("known_type"), "held_out", "predicted_type"
    )


def learned_duplicate_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each review pair, labeled or unlabeled, is to be a duplicate."""
    archive = Archive(spark, sf_dir)
    split_key = (
        col("listing_a") % _HOLDOUT_MODULUS + col("listing_b") % _HOLDOUT_MODULUS
    )
    pairs = archive.read("duplicate_reviews").withColumn(
        "held_out", split_key % _HOLDOUT_MODULUS == 0
    )
    features_df = materialize(
        add_pair_features(pairs, archive.read("brewery_listings"))
    )
    scored = score_pairs(
        features_df, train_duplicate_model(features_df.filter("NOT held_out"))
    )
    return scored.select("review_id", "held_out", "match_score", "predicted_duplicate")


def merge_confirmed_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge manually confirmed duplicates into master records, each with a count of conflicting reviews."""
    archive = Archive(spark, sf_dir)
    lake = Lake.scratch(spark)
    publish_masters(
        lake, archive.read("brewery_listings"), archive.read("duplicate_reviews")
    )
    return lake.read(MASTER_RECORDS)
