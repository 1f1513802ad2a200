"""Config-driven table loads. Each table is defined by a settings file and a schema file."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when
from pyspark.sql.types import TimestampType

from lauter.functions.times import utc_date
from lauter.operators.filters import all_not_null
from lauter.operators.lineage import DELIVERY_COLUMNS, add_audit_columns, add_row_hash
from lauter.operators.skew import ROW_COUNT
from lauter.sources.streams import BATCH_LIMIT_OPTIONS, read_stream
from lauter.storage import load_document
from lauter.streaming.sinks import run_available_now, append_only_layout
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout
from lauter.tables.merge import append_idempotent, insert_unseen, count_incoming_rows

LOAD_METRICS_TABLE = "table_load_metrics"


@dataclass(frozen=True)
class TableSettings:
    """Load configuration for one table.

    ``source`` is relative to the source root, and ``schema`` is passed to :meth:`lauter.Layout.load`. The target is
    partitioned by ``partition_column``, which is a source column or, if ``event_time`` is set, is derived as its date:
    in UTC for a timestamp, and as written for one without a time zone. ``progress`` is a checkpoint name or path.
    """

    source: str
    schema: str
    target: str
    keys: Sequence[str]
    partition_column: str
    progress: str
    event_time: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=lambda: BATCH_LIMIT_OPTIONS)

    @classmethod
    def load(cls, spark: SparkSession, name: str) -> TableSettings:
        """Load settings from a path ending in ``.json``, or by name from ``lauter/settings``."""
        return cls(**load_document(spark, name, "settings"))


def load_configured_table(lake: Lake, name: str, source_root: str) -> None:
    """Merge new files for table ``name`` into its target and record row counts in the shared metrics table.

    Rows with a null in a key column are rejected; every other key is inserted once.
    """
    settings = TableSettings.load(lake.spark, name)
    table_name = posixpath.basename(name).removesuffix(".json")
    source_df = _read_source(lake.spark, settings, source_root)
    is_valid = all_not_null(settings.keys)
    stream_df = _with_event_date(source_df, settings)
    # Hashes do not compress and can be larger than the rest of the row, so defer hashing until write time.
    hash_columns = [
        column
        for column in source_df.columns
        if column not in (*DELIVERY_COLUMNS, "row_hash")
    ]
    add_hash = partial(add_row_hash, columns=hash_columns, strict=True)
    hashed_df = _with_event_date(add_hash(source_df), settings)
    overwrites_hash_input = (
        settings.event_time
        and settings.partition_column.lower() in map(str.lower, hash_columns)
    )
    if overwrites_hash_input or "row_hash" in (
        *settings.keys,
        settings.partition_column,
    ):
        stream_df, add_hash = hashed_df, None
    # A date derived from the key can safely be added to the merge keys, which enables partition pruning.
    merge_keys = (
        [*settings.keys, settings.partition_column]
        if settings.event_time in settings.keys
        else settings.keys
    )
    stream_df = stream_df.withColumn("_is_valid", is_valid)

    def build_metrics(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(
            col(settings.partition_column).cast("string").alias("partition_value")
        ).agg(
            F.sum(ROW_COUNT).alias("record_count"),
            F.sum(when(col("_is_valid"), 0).otherwise(col(ROW_COUNT))).alias(
                "rejected"
            ),
            lit(table_name).alias("table_name"),
            F.max("ingestion_time").alias("ingestion_time"),
        )

    target = lake.table(settings.target).create(
        Layout.of(hashed_df, partition_by=[settings.partition_column])
    )
    metrics = lake.table(LOAD_METRICS_TABLE).create(
        append_only_layout(build_metrics(stream_df.withColumn(ROW_COUNT, lit(1))))
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        # Each scan of a batch reads all of its columns, so compute the counts once for both the merge and the metrics.
        counts_df = count_incoming_rows(
            target,
            batch_df,
            merge_keys,
            [settings.partition_column, "_is_valid", "ingestion_time"],
        )
        insert_unseen(
            target,
            batch_df.filter("_is_valid"),
            merge_keys,
            derive=add_hash,
            tally=counts_df.filter("_is_valid"),
        )
        append_idempotent(metrics, build_metrics(counts_df), load_id)

    run_available_now(stream_df, target, settings.progress, write_batch)


def get_load_totals(lake: Lake, names: Sequence[str]) -> DataFrame:
    """Return the input, rejected and ``stored`` row counts per table and partition."""
    counts_df = lake.read(LOAD_METRICS_TABLE).filter(
        col("table_name").isin(list(names))
    )
    for name in names:
        settings = TableSettings.load(lake.spark, name)
        partition = (
            col(settings.partition_column).cast("string").alias("partition_value")
        )
        stored_df = (
            lake.read(settings.target)
            .groupBy(partition)
            .agg(count("*").alias("stored"))
        )
        counts_df = counts_df.unionByName(
            stored_df.withColumn("table_name", lit(name)), allowMissingColumns=True
        )
    totals = [
        coalesce(F.sum(column), lit(0)).alias(column)
        for column in ("record_count", "rejected", "stored")
    ]
    return counts_df.groupBy("table_name", "partition_value").agg(*totals)


def _read_source(
    spark: SparkSession, settings: TableSettings, source_root: str
) -> DataFrame:
    path = posixpath.join(source_root, settings.source)
    schema = Layout.load(spark, settings.schema).schema
    source_df = read_stream(
        spark,
        path,
        file_format=settings.file_format,
        schema=schema,
        options=settings.options,
    )
    return add_audit_columns(source_df)


def _with_event_date(rows: DataFrame, settings: TableSettings) -> DataFrame:
    if settings.event_time is None:
        return rows
    is_tz_aware = rows.schema[settings.event_time].dataType == TimestampType()
    return rows.withColumn(
        settings.partition_column,
        (utc_date if is_tz_aware else to_date)(settings.event_time),
    )
