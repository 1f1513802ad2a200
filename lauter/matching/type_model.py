"""Predict a brewery's type from the words in its name and from which optional fields are populated."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from lauter.functions.text import normalize_text_or_null

# Feature hashing uses every token while fixing the number of weights per class, regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**14

_OPTIONAL_FIELDS = ("address_1", "latitude", "phone", "website_url")


def known_type() -> Column:
    """Return ``brewery_type`` trimmed and case-normalized, or null if it is missing."""
    return normalize_text_or_null("brewery_type")


def train_type_model(listings: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes, which is non-iterative, on the listings with a known type. Return None if there are none.

    Complement naive Bayes handles class imbalance by weighting each feature by its rarity in all other classes.
    """
    train_df = listings.select(
        known_type().alias("type"), _feature_tokens().alias("clues")
    ).filter("type IS NOT NULL")
    if train_df.isEmpty():
        return None
    label_indexer = StringIndexer(
        inputCol="type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(
            inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(modelType="complement", smoothing=0.5),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def predict_types(listings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_type``, which is null without a model. Neither ``brewery_type`` nor ``id`` is a feature."""
    if model is None:
        return listings.withColumn("predicted_type", lit(None).cast("string"))
    return model.transform(listings.withColumn("clues", _feature_tokens())).select(
        *listings.columns, "predicted_type"
    )


def _feature_tokens() -> Column:
    words = regexp_extract_all(
        lower(coalesce("name", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    presence_tokens = [
        when(isnull(name), f"no {name}").otherwise(f"has {name}")
        for name in _OPTIONAL_FIELDS
    ]
    return array_union(words, array(*presence_tokens))
