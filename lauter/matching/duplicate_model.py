"""Train and apply a duplicate classifier using manually reviewed listing pairs."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    col,
    exp,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    nullifzero,
    regexp_substr,
    split,
    struct,
    when,
)

from lauter.functions.geo import has_valid_coordinates, position, euclidean_distance
from lauter.functions.text import (
    normalize_text_or_null,
    parse_phone_number,
    sanitize_url,
)
from lauter.operators.skew import join_lookup

MATCH_THRESHOLD = 0.5

_TEXT_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "city",
    "postal_code",
    "state",
)
_FEATURE_PREFIX = "feature_"

# Distance scales in metres for building-, street- and city-level proximity.
_PROXIMITY_SCALES = (100, 1_000, 30_000)


def add_pair_features(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Add feature columns to each (``listing_a``, ``listing_b``) pair, dropping pairs with an unknown listing.

    All features are symmetric in the two listings.
    """
    longitude = col("longitude")
    latitude = col("latitude")
    normalized_fields = struct(
        *[normalize_text_or_null(name).alias(name) for name in _TEXT_FIELDS],
        nullifzero(parse_phone_number("phone")).alias("phone"),
        regexp_substr(sanitize_url("website_url"), lit(r"[^:]*\..*")).alias("site"),
        when(
            has_valid_coordinates(longitude, latitude), position(longitude, latitude)
        ).alias("point"),
    )
    profiles = listings.select("listing_id", normalized_fields)
    joined = pairs
    for side in ("a", "b"):
        joined = join_lookup(
            joined,
            profiles.toDF(f"listing_{side}", side),
            f"listing_{side}",
            sized_by=pairs,
        )
    features = [
        coalesce(value.cast("double"), lit(0.0)).alias(_FEATURE_PREFIX + name)
        for name, value in _build_pair_features(col("a"), col("b")).items()
    ]
    return joined.select(*pairs.columns, *features)


def train_duplicate_model(features_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the pairs with an ``is_duplicate`` label. Return None if there are none."""
    train_df = features_df.filter("is_duplicate IS NOT NULL").withColumn(
        "label", col("is_duplicate").cast("double")
    )
    if train_df.isEmpty():
        return None
    features = [
        name for name in features_df.columns if name.startswith(_FEATURE_PREFIX)
    ]
    # Some labels are wrong, so regularize to avoid overfitting to them.
    stages = [
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=15),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score_pairs(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace the feature columns with ``match_score`` (0 to 1) and ``predicted_duplicate``.

    Without a model, the score falls back to name similarity, halved unless the cities match.
    """
    passthrough_cols = [
        name for name in features_df.columns if not name.startswith(_FEATURE_PREFIX)
    ]
    if model is None:
        score = (
            col(f"{_FEATURE_PREFIX}name_likeness")
            * (1 + col(f"{_FEATURE_PREFIX}same_city"))
            / 2
        )
    else:
        features_df, score = (
            model.transform(features_df),
            1 - vector_to_array("probability")[0],
        )
    scored = features_df.select(*passthrough_cols, score.alias("match_score"))
    return scored.withColumn(
        "predicted_duplicate", col("match_score") >= MATCH_THRESHOLD
    )


def _build_pair_features(a: Column, b: Column) -> dict[str, Column]:
    def edit_similarity(field: str) -> Column:
        return 1 - levenshtein(a[field], b[field]) / greatest(
            length(a[field]), length(b[field])
        )

    a_words, b_words = (array_distinct(split(side["name"], " +")) for side in (a, b))
    shared_words = array_size(array_intersect(a_words, b_words))
    word_overlap = shared_words / least(array_size(a_words), array_size(b_words))
    distance_metres = euclidean_distance(a["point"], b["point"])
    same_locality = (a["city"] == b["city"]) | (distance_metres < _PROXIMITY_SCALES[1])
    return {
        **{
            f"same_{field}": a[field] == b[field]
            for field in (*_TEXT_FIELDS, "phone", "site")
        },
        **{
            f"other_{field}": a[field] != b[field]
            for field in ("city", "phone", "site", "address_1")
        },
        **{
            f"near_{scale}": exp(-distance_metres / scale)
            for scale in _PROXIMITY_SCALES
        },
        "name_likeness": edit_similarity("name"),
        "address_likeness": edit_similarity("address_1"),
        "word_overlap": word_overlap,
        # Interaction features: branches share a name but not a city, and affiliates share a phone but not a name.
        "name_and_town": when(same_locality, word_overlap),
        "name_and_phone": when(a["phone"] == b["phone"], word_overlap),
    }
