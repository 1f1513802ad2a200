"""Language identification, with rejection of low-confidence predictions.

A :class:`~lauter.llm.subwords.SubwordClassifier` is trained on a bounded sample of labelled rows. The model size is
fixed by its settings, so it is broadcast and each text is classified in full without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, struct, xxhash64

from lauter.llm.ragged import build_struct_array
from lauter.llm.sharing import share
from lauter.llm.subwords import SubwordClassifier
from lauter.llm.texts import MIN_ROW_BYTES, apply_text_udf, text_or_empty
from lauter.operators.skew import join_dimension
from lauter.storage import materialize

UNDETERMINED = "und"

# Every Nth sampled text per language is held out from training for calibration.
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class LanguageSettings:
    """Training and rejection settings for language identification.

    ``sample_bytes`` limits the labelled text collected to the driver and is split equally between languages.

    A text is rejected if its calibrated score is below the ``false_reject_rate`` quantile of the scores of correctly
    classified held-out texts. That threshold is clipped to ``threshold_range``.
    """

    sample_bytes: int = 8 * 2**20
    dimension: int = 16
    hash_bits: int = 18
    longest_subword: int = 4
    batches_per_language: int = 100
    learning_rate: float = 0.1
    false_reject_rate: float = 0.001
    threshold_range: tuple[float, float] = (0.55, 0.7)
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    classifier: SubwordClassifier | None
    threshold: float

    def identify(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probabilities = (
            self.classifier.predict(texts)
            if self.classifier
            else np.zeros((len(texts), 1))
        )
        predicted_labels = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        scores = np.where(has_letter, probabilities.max(axis=1), 0.0)
        lang_codes = pa.array([*self.languages, UNDETERMINED]).take(predicted_labels)
        return build_struct_array(
            lang=lang_codes,
            score=scores,
            accepted=has_letter & (scores >= self.threshold),
        )


def train_language_identifier(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Train an identifier on ``text`` and ``lang``. Rows without a label or letters are ignored; duplicates count once.

    With no usable training data, the identifier labels every text ``und`` and rejects only those without letters.
    """
    lang_codes, texts = _sample_training_texts(labelled, settings)
    if not texts:
        return LanguageIdentifier([], None, 0.0)
    languages, labels = np.unique(np.array(lang_codes, object), return_inverse=True)
    texts = np.array(texts, object)
    held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        held_out[
            np.flatnonzero(labels == label)[
                _CALIBRATION_INTERVAL - 1 :: _CALIBRATION_INTERVAL
            ]
        ] = True

    model_params = settings.dimension, settings.hash_bits, settings.longest_subword
    classifier = SubwordClassifier(len(languages), *model_params, settings.seed)
    n_batches = settings.batches_per_language * len(languages)
    classifier.train(
        list(texts[~held_out]), labels[~held_out], n_batches, settings.learning_rate
    )
    threshold = 0.0
    if held_out.any():
        classifier.calibrate(list(texts[held_out]), labels[held_out])
        probabilities = classifier.predict(pa.array(texts[held_out], pa.string()))
        correct_scores = probabilities.max(axis=1)[
            probabilities.argmax(axis=1) == labels[held_out]
        ]
        threshold = (
            np.quantile(correct_scores, settings.false_reject_rate, method="lower")
            if len(correct_scores)
            else 1.0
        )
    return LanguageIdentifier(
        languages.tolist(),
        classifier,
        float(np.clip(threshold, *settings.threshold_range)),
    )


def add_language(
    docs: DataFrame, identifier: LanguageIdentifier, column: str = "language"
) -> DataFrame:
    """Add or replace ``column`` with a struct of the predicted ``lang``, its ``score`` and an ``accepted`` flag.

    Text that is null or has no letters is labelled ``und`` with score 0 and rejected. Ties between languages are
    broken alphabetically.
    """
    broadcast_model = share(docs.sparkSession, identifier)
    result_type = "struct<lang: string, score: double, accepted: boolean>"
    return docs.withColumn(
        column,
        apply_text_udf(
            lambda texts: broadcast_model.value.identify(texts), result_type
        ),
    )


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop rows that :func:`add_language` rejects, leaving the rest unchanged."""
    annotated = add_language(
        docs.select(struct("*").alias("document"), "text"), identifier
    )
    return annotated.filter("language.accepted").select("document.*")


def _sample_training_texts(
    labelled: DataFrame, settings: LanguageSettings
) -> tuple[list[str], list[str]]:
    """Return the languages and texts of a stratified sample, selected by text hash to be independent of row order."""
    examples = labelled.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    examples = examples.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).withColumns(
        {
            "size": greatest(octet_length("text"), lit(MIN_ROW_BYTES)),
            "draw": xxhash64("text", lit(settings.seed)) / 2.0**64 + 0.5,
        }
    )
    lang_stats = materialize(
        examples.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("draw").alias("least_draw")
        )
    )
    sample_rate = settings.sample_bytes / max(lang_stats.count(), 1) / col("total")
    sampled = join_dimension(examples, lang_stats, "lang").filter(
        col("draw") <= greatest(sample_rate, "least_draw")
    )
    ranked = sampled.select(
        ((col("draw") - col("least_draw")) / sample_rate).alias("rank"),
        "lang",
        "text",
        "size",
    )

    languages = []
    texts = []
    remaining_bytes = settings.sample_bytes
    for _, language, text, size in (
        materialize(ranked.distinct()).orderBy("rank", "lang").toLocalIterator(True)
    ):
        if size <= remaining_bytes:
            languages.append(language)
            texts.append(text)
            remaining_bytes -= size
        if remaining_bytes < MIN_ROW_BYTES:
            break
    return languages, texts
