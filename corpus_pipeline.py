"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. Its result is materialized to
shared storage before the next stage starts, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from lauter.llm.decontamination import drop_contaminated
from lauter.llm.language import drop_unidentified, train_language_identifier
from lauter.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from lauter.llm.packing import pack_documents
from lauter.llm.secret_scan import redact_secrets
from lauter.llm.tokens import BYTE_BPE_FILE, vocabulary_path
from lauter.sources.archive import Archive
from lauter.storage import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents it cannot classify."""
    return drop_unidentified(docs, train_language_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs, SimilaritySettings(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, Archive(spark, sf_dir).read("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied example values, and update ``n_chars``."""
    return redact_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    chunks = pack_documents(
        docs, vocabulary_path(BYTE_BPE_FILE), end_id=2, capacity=1024
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus."""
    docs = Archive(spark, sf_dir).read("documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
