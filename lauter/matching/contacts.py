"""Group listings that share a phone number or website."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from lauter.functions.text import parse_phone_number, sanitize_url
from lauter.operators.components import find_connected_components
from lauter.operators.skew import join_lookup

# Smaller values are placeholders or partial numbers and are excluded from matching.
_MIN_PHONE_NUMBER = 1_000_000


def group_by_shared_contacts(listings: DataFrame) -> DataFrame:
    """Return each listing's ``group_id`` and ``group_size``, grouping transitively by shared contacts.

    Each listing is linked only to the lowest listing id with the same contact, avoiding a quadratic number of edges.
    """
    nodes = listings.select(
        col("listing_id").alias("node"),
        parse_phone_number("phone").alias("phone"),
        sanitize_url("website_url").alias("url"),
    )
    phone, url = col("phone"), col("url")
    # Valid URLs contain a dot and phone numbers do not, so they can share a join key without collisions.
    keys = array(
        when(phone >= _MIN_PHONE_NUMBER, phone.cast("string")),
        when(url.contains("."), url),
    )
    contacts = nodes.select(
        col("node").alias("a"), explode(keys).alias("contact")
    ).filter("contact IS NOT NULL")
    shared = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), count("*").alias("users"))
        .filter("users > 1")
    )
    edges = join_lookup(contacts, shared, "contact").select("a", "b")
    return find_connected_components(nodes.select("node"), edges).withColumnRenamed(
        "node", "listing_id"
    )
