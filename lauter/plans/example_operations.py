"""Example of a custom operation: a plain function that a job references as ``module:function``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from lauter.functions.text import parse_phone_number, sanitize_url


def add_contact_channel(rows: DataFrame) -> DataFrame:
    """Add a ``channel`` column with each brewery's available contact method: phone, website, both or none."""
    has_phone = parse_phone_number("phone") > 0
    has_website = sanitize_url("website_url").contains(".")
    channel = (
        when(has_phone & has_website, "both")
        .when(has_phone, "phone")
        .when(has_website, "website")
    )
    return rows.withColumn("channel", channel.otherwise("none"))
