"""Find all listings in the same city whose names are within edit distance 2, without comparing every pair.

If a name is split into three segments, two edits leave at least one segment intact and near its original position
(Li, Deng, Wang and Feng, "Pass-Join", 2011). Only names that share a segment at such a position are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    xxhash64,
)

from lauter.functions.text import normalize_text_or_null
from lauter.operators.filters import require_columns
from lauter.operators.skew import join_dimension, join_lookup
from lauter.session import shuffle_partitions
from lauter.storage import materialize

MAX_EDITS = 2

_NAME_KEY = ("state", "city", "name")

# Positions to probe for the segments of a name that is 0, 1 or 2 characters shorter, as (length difference, segment,
# shift). If only the middle segment is intact, there is one edit on each side of it.
_PROBES = [
    (shorter_by, segment, shift)
    for shorter_by in range(MAX_EDITS + 1)
    for segment, shifts in enumerate([[0], range(shorter_by - 1, 2), [shorter_by]])
    for shift in shifts
]

# Skewed segments and names are salted into tiles of about this many rows to spread the join across tasks.
_TILE_ROWS = 256


def find_similar_names(listings: DataFrame) -> DataFrame:
    """Return ``listing_a``, ``listing_b`` and ``edit_distance`` for each similar pair, ignoring case and padding."""
    normalized = listings.select(
        "listing_id",
        *[normalize_text_or_null(column).alias(column) for column in _NAME_KEY],
    )
    normalized = require_columns(normalized, _NAME_KEY)
    # Deduplicate names so that each is compared only once, using its lowest listing id as the name id.
    names = materialize(
        normalized.groupBy(*_NAME_KEY).agg(
            F.min("listing_id").alias("id"), count("*").alias("size")
        )
    )
    duplicates = names.filter("size > 1")
    name_struct = struct("id", "size")
    exact_matches = duplicates.select(
        name_struct.alias("a"), name_struct.alias("b"), lit(0).alias("edit_distance")
    )
    return _expand_to_listing_pairs(
        exact_matches.union(_find_similar_name_pairs(names)),
        join_lookup(normalized, duplicates, _NAME_KEY, size="size"),
    )


def _find_similar_name_pairs(names: DataFrame) -> DataFrame:
    """Return pairs of similar but unequal names as (id, size) structs ``a`` and ``b``, with their ``edit_distance``."""
    sides = {
        "a": _explode_segments(names, [(0, segment, 0) for segment in range(3)]),
        "b": _explode_segments(names, _PROBES),
    }
    all_segments = (
        sides["a"]
        .withColumn("is_a", lit(True))
        .union(sides["b"].withColumn("is_a", lit(False)))
    )
    tile_counts = all_segments.groupBy("segment").agg(
        _tiles(count_if("is_a")).alias("a_tiles"),
        _tiles(count_if(~col("is_a"))).alias("b_tiles"),
    )
    skewed_segments = materialize(tile_counts.filter("a_tiles * b_tiles > 1"))

    def add_salt(side: str, other_side: str) -> DataFrame:
        """Hash each row into one tile of its own side and replicate it for every tile of the other side."""
        with_counts = join_dimension(
            sides[side], skewed_segments, "segment", "left"
        ).fillna(1, ["a_tiles", "b_tiles"])
        return with_counts.select(
            "segment",
            pmod(xxhash64("id"), f"{side}_tiles").alias(f"{side}_tile"),
            explode(sequence(lit(0), col(f"{other_side}_tiles") - 1)).alias(
                f"{other_side}_tile"
            ),
            struct("id", "size", *_NAME_KEY, F.length("name").alias("length")).alias(
                side
            ),
        )

    pairs = add_salt("a", "b").join(
        add_salt("b", "a").hint("merge"), ["segment", "a_tile", "b_tile"]
    )
    distance = levenshtein("a.name", "b.name", MAX_EDITS)
    is_candidate = expr(
        "a.state = b.state AND a.city = b.city AND (a.length < b.length OR a.id < b.id)"
    )
    pair_cols = [
        struct(f"{side}.id", f"{side}.size").alias(side) for side in ("a", "b")
    ]
    return (
        pairs.filter(is_candidate & (distance > 0))
        .select(*pair_cols, distance.alias("edit_distance"))
        .distinct()
    )


def _explode_segments(
    names: DataFrame, probes: list[tuple[int, int, int]]
) -> DataFrame:
    """Return one row per name and probe, with a ``segment`` join key hashed from the substring at that position."""
    probes_sql = ", ".join(f"struct{probe}" for probe in probes)
    exploded = names.selectExpr(
        "*", f"inline(array({probes_sql})) AS (shorter_by, number, shift)"
    )
    length = F.length("name") - col("shorter_by")
    segment_index = col("number")
    start, end = (
        floor(length * boundary / 3).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    substring = substr("name", start + col("shift") + 1, end - start)
    segment_hash = xxhash64("state", "city", length, segment_index, substring)
    return exploded.filter(length > 0).select(
        *names.columns, segment_hash.alias("segment")
    )


def _tiles(row_count: Column) -> Column:
    return ceil(row_count / _TILE_ROWS)


def _expand_to_listing_pairs(
    name_pairs: DataFrame, same_name_listings: DataFrame
) -> DataFrame:
    """Expand name pairs into listing pairs. For a name not in ``same_name_listings``, its id is its only listing."""
    salted = same_name_listings.select(
        "id", pmod(xxhash64("listing_id"), _tiles(col("size"))), "listing_id"
    )
    pairs = name_pairs
    for side in ("a", "b"):
        pairs = (
            pairs.withColumn(
                "tile", explode(sequence(lit(0), _tiles(col(f"{side}.size")) - 1))
            )
            .withColumn("name_id", col(f"{side}.id"))
            .repartition(shuffle_partitions(pairs.sparkSession), "name_id", "tile")
            .join(
                salted.toDF("name_id", "tile", f"{side}_id"),
                ["name_id", "tile"],
                "left",
            )
            .withColumn(f"{side}_id", coalesce(f"{side}_id", "name_id"))
        )
    return pairs.filter("edit_distance > 0 OR a_id < b_id").select(
        least("a_id", "b_id").alias("listing_a"),
        greatest("a_id", "b_id").alias("listing_b"),
        "edit_distance",
    )
