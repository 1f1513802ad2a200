"""Quality filtering based on tokeniser fertility.

Prose in a given language has consistent token statistics. Markup, all-caps text and garbled encodings need more tokens
per character or trigger byte fallback, and degenerate text has few distinct tokens. Normal values depend on language
and length, so the tolerance bands used to reject outliers are computed per *peer group* across the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    percentile,
    shiftright,
    size,
    struct,
    when,
)

from lauter.llm.sharing import share
from lauter.llm.text_measures import MEASURES_SCHEMA, TextProfiler
from lauter.llm.texts import apply_text_udf
from lauter.operators.skew import join_dimension
from lauter.storage import materialize

# Round values before computing exact quartiles, so the aggregation state is a histogram of bounded size.
_DECIMAL_PLACES = 3


class ToleranceBand(NamedTuple):
    """Minimum tolerance below and above the peer median of ``measure``: a fraction of that median plus ``margin``.

    A fraction of None leaves that side unbounded.
    """

    measure: str
    share_below: float | None
    share_above: float | None
    margin: float = 0.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection.

    A text fails the base rules if it has fewer than ``least_words`` words or more than ``most_repeat_percent`` percent
    repeated words.

    Each band extends ``spread`` times the peer group's interquartile range from its median, and at least as far as its
    :class:`ToleranceBand` specifies, so many near-duplicates cannot collapse it. Peers are documents that pass the base
    rules and have the same language, script and size class (each spans a factor of four in word count). With fewer than
    ``least_peers`` peers, the language is ignored. If there are still too few, no band applies.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    spread: float = 2.5
    least_peers: int = 20
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand("chars_per_piece", 0.06, 0.3),
        ToleranceBand("chars_per_token", 0.06, 0.3),
        ToleranceBand("fallback_share", None, 0.5, margin=0.05),
        ToleranceBand("token_entropy", 0.06, 0.25),
    )


def evaluate_quality(
    docs: DataFrame,
    piece_model_path: str,
    tokenizer_path: str,
    rules: QualityRules = QualityRules(),
    language: str | None = "lang",
) -> DataFrame:
    """Return each input row's ``doc_id``, metrics, ``base_failed``, ``out_of_band`` metric names and ``kept`` flag.

    Metrics come from :class:`~lauter.llm.text_measures.TextProfiler`. A row is kept if it passes the base rules and
    falls within all bands (bounds inclusive). Null or empty text scores 0 on every metric and fails. Rows are compared
    by script if their ``language`` is null or no language column is given. Duplicates are each evaluated but count as
    one peer. Texts are read once, and only their metrics are stored and shuffled.
    """
    profiler = share(docs.sparkSession, TextProfiler(piece_model_path, tokenizer_path))
    metrics = apply_text_udf(
        lambda texts: profiler.value.measure(texts), MEASURES_SCHEMA
    )
    lang = col(language) if language else lit(None)
    profiled = docs.select(
        "doc_id", lang.cast("string").alias("lang"), metrics.alias("measures")
    )
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.most_repeat_percent * n_words
    doc_metrics = materialize(
        profiled.select("doc_id", "lang", "measures.*").withColumns(
            {
                "base_failed": (n_words < rules.least_words) | too_repetitive,
                "size_class": shiftright(length(F.bin(n_words)), 1),
            }
        )
    )

    evaluated = doc_metrics
    for name, group_keys in {
        "by_language": ["lang", "script", "size_class"],
        "by_script": ["script", "size_class"],
    }.items():
        evaluated = join_dimension(
            evaluated,
            _compute_peer_quartiles(doc_metrics, group_keys, rules).toDF(
                *group_keys, name
            ),
            group_keys,
            "left",
        )
    quartiles = coalesce("by_language", "by_script")
    violations = [
        when(_is_outlier(band, quartiles[band.measure], rules.spread), band.measure)
        for band in rules.bands
    ]
    evaluated = evaluated.withColumn("out_of_band", array_compact(array(*violations)))
    passes_checks = ~col("base_failed") & (size("out_of_band") == 0)
    return evaluated.select(
        *doc_metrics.drop("lang", "size_class").columns,
        "out_of_band",
        passes_checks.alias("kept"),
    )


def _compute_peer_quartiles(
    doc_metrics: DataFrame, group_keys: list[str], rules: QualityRules
) -> DataFrame:
    quartiles = [
        percentile(F.round(band.measure, _DECIMAL_PLACES), [0.25, 0.5, 0.75]).alias(
            band.measure
        )
        for band in rules.bands
    ]
    metric_cols = [band.measure for band in rules.bands]
    groups = (
        doc_metrics.filter("NOT base_failed")
        .select(*group_keys, "word_chars", *metric_cols)
        .distinct()
        .groupBy(*group_keys)
    )
    summary = groups.agg(
        count("*").alias("n_peers"), struct(*quartiles).alias("quartiles")
    )
    return materialize(
        summary.filter(col("n_peers") >= rules.least_peers).drop("n_peers")
    )


def _is_outlier(
    band: ToleranceBand, quartiles: Column, iqr_multiplier: float
) -> Column:
    value, median = col(band.measure), quartiles[1]

    def exceeds_tolerance(deviation: Column, fraction: float | None) -> Column:
        if fraction is None:
            return lit(False)
        return deviation > greatest(
            iqr_multiplier * (quartiles[2] - quartiles[0]),
            fraction * median + band.margin,
        )

    return exceeds_tolerance(median - value, band.share_below) | exceeds_tolerance(
        value - median, band.share_above
    )
