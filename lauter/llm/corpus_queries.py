"""Queries that run each operator on a full corpus, replacing output texts and token IDs with checksums.

A corpus is a directory containing ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and
``benchmark.parquet`` (``item_id``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from lauter.llm.decontamination import add_benchmark_matches
from lauter.llm.doubling import remove_repeated_windows
from lauter.llm.fertility import evaluate_quality
from lauter.llm.language import add_language, train_language_identifier
from lauter.llm.near_duplicates import SimilaritySettings, group_near_duplicates
from lauter.llm.ngram_scoring import score_documents, train_ngram_model
from lauter.llm.packing import pack_documents
from lauter.llm.previous_factors import remove_repeated_strings
from lauter.llm.secret_scan import SECRET_RULES, scan_secrets
from lauter.llm.token_records import read_token_records, write_token_records
from lauter.llm.tokens import BYTE_BPE_FILE, ID_TYPE, PIECE_MODEL_FILE, vocabulary_path
from lauter.sources.archive import Archive
from lauter.storage import create_scratch_folder


def token_record_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records, and give the place, length and checksum of each as it is read back."""
    output_dir = create_scratch_folder(spark)
    write_token_records(
        _documents(spark, sf_dir), output_dir, vocabulary_path(BYTE_BPE_FILE), end_id=0
    )
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("bigint")
    records = read_token_records(spark, output_dir)
    return records.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and list each matched item as ``item:start:end:edits``."""
    annotated = add_benchmark_matches(
        _documents(spark, sf_dir), Archive(spark, sf_dir).read("benchmark")
    )
    return annotated.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        _format_entries(col("matches"), "item_id", "start", "end", "edits").alias(
            "matches"
        ),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document piece."""
    pieces = pack_documents(
        _documents(spark, sf_dir),
        vocabulary_path(BYTE_BPE_FILE),
        end_id=2,
        capacity=1024,
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def repeated_window_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a hash of its remaining text."""
    deduplicated = remove_repeated_windows(_documents(spark, sf_dir), window=35)
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        _total_removed_length(),
        sha2(single_spaced, 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = _documents(spark, sf_dir)
    held_out = _fold(4) == 2
    identified = add_language(docs, train_language_identifier(docs.filter(~held_out)))
    predicted = col("language.lang").alias("lang_pred")
    return identified.select(
        "doc_id",
        held_out.alias("held_out"),
        predicted,
        "language.score",
        "language.accepted",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model, holding out a tenth of them from training."""
    docs = _documents(spark, sf_dir)
    held_out = _fold(10) == 0
    model = train_ngram_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by word-bigram similarity (threshold 0.8) and flag the ones that are kept."""
    components = group_near_duplicates(
        _documents(spark, sf_dir), SimilaritySettings(shingle_words=2, percent=80)
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", "kept", "component_size"
    )


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, including first occurrences, and summarise the result per document."""
    deduplicated = remove_repeated_strings(
        _documents(spark, sf_dir), length=400, keep_first=False, whole_characters=False
    )
    n_spans = size("spans").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        _total_removed_length(),
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, treating its source as the owner and the document itself as the repository."""
    base_kinds = [rule.name for rule in SECRET_RULES if rule.base]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, value)).cast("bigint").alias(f"n_{value}")

    return scan_secrets(_documents(spark, sf_dir)).select(
        "doc_id",
        *(count_spans("kind", name) for name in base_kinds),
        sha2(
            _format_entries(filter_spans("kind", *base_kinds), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_entries(col("spans"), "kind", "start", "end").alias("spans"),
        *(count_spans("verdict", verdict) for verdict in ("live", "example")),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its peer group's fertility bands."""
    evaluated = evaluate_quality(
        _documents(spark, sf_dir),
        vocabulary_path(PIECE_MODEL_FILE),
        vocabulary_path(BYTE_BPE_FILE),
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Archive(spark, sf_dir).read("documents")


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _total_removed_length() -> Column:
    return expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
    )


def _format_entries(entries: Column, *fields: str) -> Column:
    return array_join(
        transform(
            entries, lambda entry: concat_ws(":", *(entry[name] for name in fields))
        ),
        ",",
    )
