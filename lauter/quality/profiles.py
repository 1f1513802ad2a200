"""Data profiling and quality rule failure counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    exists,
    explode,
    isnan,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    struct,
    when,
)

from lauter.functions.json_text import value_type
from lauter.functions.text import (
    is_blank,
    parse_phone_number,
    has_unsafe_url_characters,
)
from lauter.operators.skew import join_dimension
from lauter.sources.records import JSON_FIELDS, parse_line_objects


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per text column: nulls, blanks, exact distinct values, greatest length and the most frequent value.

    All columns are profiled in one scan. Ties for the most frequent value go to the least.
    """
    values = df.unpivot([], list(columns), "field_name", "value").withColumn(
        "rows", lit(1)
    )
    placeholders = df.sparkSession.range(1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    frequencies = (
        values.union(placeholders)
        .groupBy("field_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    value, count = col("value"), col("rows")
    return frequencies.groupBy("field_name").agg(
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(when(is_blank(value), count).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
    )


def profile_json_field_types(
    lines: DataFrame, declared_fields: Sequence[str]
) -> DataFrame:
    """Return the occurrence count and the first and last landing time for each top-level key and JSON type."""
    fields = parse_line_objects(lines).select(
        "landed_at", explode(JSON_FIELDS).alias("field_name", "value")
    )
    return (
        fields.groupBy("field_name", value_type(col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("declared", col("field_name").isin(list(declared_fields)))
    )


def count_rule_failures(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Count listings and failures of each check per country. A listing may fail several checks."""
    bbox = struct("min_longitude", "max_longitude", "min_latitude", "max_latitude")
    # Several official states may share a name, so collect the bounding box of each.
    state_bboxes = states.groupBy(col("state_name").alias("state")).agg(
        collect_set(bbox).alias("boxes")
    )

    def contains_point(bounds: Column) -> Column:
        in_longitude_range = col("longitude").between(
            bounds["min_longitude"], bounds["max_longitude"]
        )
        return in_longitude_range & col("latitude").between(
            bounds["min_latitude"], bounds["max_latitude"]
        )

    missing_coordinates = (
        isnull("longitude")
        | isnull("latitude")
        | isnan("longitude")
        | isnan("latitude")
    )
    checks = {
        "missing_required": isnull("id") | isnull("name") | isnull("state"),
        "bad_phone": isnotnull("phone") & parse_phone_number("phone").isNull(),
        "lossy_url": has_unsafe_url_characters("website_url"),
        "no_point": missing_coordinates,
        "outside_state": ~missing_coordinates & ~exists("boxes", contains_point),
    }
    return (
        join_dimension(listings, state_bboxes, "state", "left")
        .groupBy("country")
        .agg(
            F.count("*").alias("listings"),
            *[count_if(failed).alias(name) for name, failed in checks.items()],
        )
    )
