"""An external Parquet table that is replaced by switching its data folder.

Appends go into the table's current folder. All other writes are staged in a new folder, and the table location is
updated only after the write succeeds, so a failed or interrupted job leaves the table unchanged. Nothing is deleted.

    <table>/definition/   the layout and the current folder; restores the catalog entry in a new session
    <table>/data_<id>/    Parquet files
    <table>/*.data_<id>/  the same rows after a compaction, plus later appends
    <table>/progress/     checkpoints of the streams that write to the table

Appended files are named ``part-*`` and compacted files ``compacted-*``. Streaming readers consume the appended files
in all of these folders, so compaction causes neither missed nor duplicate rows.

A table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    regexp_replace,
    str_to_map,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructField

from lauter.operators.skew import repartition_for_write
from lauter.session import file_task_count, shuffle_partitions, using_settings
from lauter.sources.streams import stream_appended_files
from lauter.storage import (
    VersionedJsonStore,
    create_marker_file,
    list_folder,
    own_commit_folder,
    size_in_bytes,
    unique_name,
)
from lauter.tables import catalog
from lauter.tables.layout import NOT_NULL_MESSAGE, Layout

# Spark skips the shuffle when the input is already bucketed correctly, so it must then use a bucketed scan.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}

# Matches partition paths with literal values: no dot (which marks a null or a digest) and no escape sequences.
_PLAIN_PARTITION = re.compile("[A-Za-z0-9_=/-]+")

# Adds columns derived from a row's other values. They must not be partition or bucket columns.
Transform = Callable[[DataFrame], DataFrame]


class NotNullViolation(ValueError):
    """Raised when a write contains a null in a NOT NULL column. The entire write is rejected."""


@dataclass(frozen=True)
class _TableDefinition:
    layout: Layout
    folder: str
    bucket_count: int
    # Changes when the table is replaced, which resets the checkpoints of its loads.
    epoch: str
    properties: dict = field(default_factory=dict)
    # Maps each individually rewritten partition to its current data folder.
    moved: dict[str, str] = field(default_factory=dict)


class Table:
    """A handle to a table that may not exist yet. Get one from :meth:`lauter.Lake.table`."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark = spark
        self.name = name
        self.root = root
        self._definitions = VersionedJsonStore(spark, f"{root}/definition")
        self._stored: _TableDefinition | None = None
        if metadata := self._definitions.latest():
            self._stored = _TableDefinition(
                **{**metadata, "layout": Layout.from_json(metadata["layout"])}
            )
            self._register(self.name, self._stored)

    @property
    def exists(self) -> bool:
        return self._stored is not None

    @property
    def layout(self) -> Layout:
        return self._definition.layout

    @property
    def bucket_count(self) -> int:
        return self._definition.bucket_count

    @property
    def properties(self) -> dict:
        return self._definition.properties

    @property
    def generation(self) -> str:
        """An identifier that changes when existing rows may have changed: on replace or rewrite, but not compaction."""
        return catalog.get_generation(self._definition.folder)

    @property
    def epoch(self) -> str:
        """The identifier assigned when the table was created or last replaced."""
        return self._definition.epoch

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint folder of the load ``name``: under the table root, or under ``name`` if it is a path.

        Replacing the table results in a new, empty folder.
        """
        return (
            f"{name.rstrip('/')}/{self.epoch}"
            if "/" in name
            else f"{self.root}/progress/{self.epoch}/{name}"
        )

    def begin_load(self, load_id: str) -> bool:
        """Mark a load as started. Return False if it was started before and so may already have written rows."""
        marker = hashlib.sha256(load_id.encode()).hexdigest()
        return create_marker_file(
            self.spark, f"{self.progress_folder('_begun')}/{marker}"
        )

    def create(
        self,
        layout: Layout,
        follows: Table | None = None,
        properties: Mapping | None = None,
    ) -> Table:
        """Create the table if it does not exist. An existing table keeps its schema and data.

        ``follows`` is an upstream table whose appends this table consumes. If the upstream table has been replaced
        or rewritten, this table is reset, because all upstream rows are then replayed.
        """
        upstream_generation = follows.generation if follows else None
        if not self.exists or (
            follows and self.properties.get("follows") != upstream_generation
        ):
            self._publish(
                self._draft(
                    layout,
                    unique_name("epoch"),
                    {**(properties or {}), "follows": upstream_generation},
                )
            )
        return self

    def read(self) -> DataFrame:
        partition_keys = self.layout.partition_keys
        return self.spark.table(self.name).drop(*partition_keys)

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Return a streaming DataFrame of the table's existing rows and later appends."""
        pattern = catalog.generation_glob(self.root, self.generation)
        return stream_appended_files(
            self.spark, pattern, self.layout.schema, options or {}
        )

    def partitions_of(self, rows: DataFrame, most: int = 1_000) -> list[str] | None:
        """The partitions that ``rows`` belong in, such as ``year_key=2026/month_key=01``; None if over ``most``."""
        keyed_df = rows.withColumns(self.layout.partition_key_values())
        partitions = [
            path
            for (path,) in keyed_df.select(self._partition_path())
            .distinct()
            .take(most + 1)
        ]
        return partitions if len(partitions) <= most else None

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions. All others are pruned without being listed or opened."""
        df = self.spark.table(self.name)
        # Predicates on individual keys can be pushed down to the metastore; the exact filter on the full path cannot.
        for key in self.layout.partition_keys:
            values = {catalog.parse_partition_values(path)[key] for path in partitions}
            df = df.filter(col(key).isin(sorted(values)))
        if len(self.layout.partition_keys) > 1:
            df = df.filter(self._partition_path().isin(list(partitions)))
        return df.drop(*self.layout.partition_keys)

    def files(self) -> DataFrame:
        """Return one row per non-empty data file: the partition columns, ``partition`` and the file size in ``bytes``.

        For partitions whose paths contain literal values, such as dates, files are listed instead of scanned.
        """
        partitions = (
            catalog.list_partitions(self.spark, self.name)
            if self.layout.partition_by
            else []
        )
        plain_paths = [path for path in partitions if _PLAIN_PARTITION.fullmatch(path)]
        scanned_df = (
            self.spark.table(self.name)
            .filter("_metadata.row_index = 0")
            .select(
                *self.layout.partition_by,
                self._partition_path().alias("partition"),
                "_metadata.file_size",
            )
            .withColumnRenamed("file_size", "bytes")
        )
        if not plain_paths:
            return scanned_df
        listed_df = self._list_files(plain_paths)
        return (
            listed_df
            if plain_paths == partitions
            else listed_df.union(scanned_df.filter(~col("partition").isin(plain_paths)))
        )

    def file_paths(self) -> DataFrame:
        """Return the ``_metadata.file_path`` of each file currently in the table's folders, excluding later appends."""
        files = self._listing(
            [self._definition.folder, *self._definition.moved.values()]
        )
        return files.select("_metadata.file_path").coalesce(file_task_count(self.spark))

    def size_in_bytes(self) -> int:
        folders = {self._definition.folder, *self._definition.moved.values()}
        return sum(
            size_in_bytes(self.spark, f"{self.root}/{folder}") for folder in folders
        )

    def unused_folders(self) -> list[str]:
        """Return the data folders that the table no longer references.

        They are safe to delete once all downstream streams have caught up and no job is using the table.
        """
        current = self._definition
        in_use = {current.folder, *current.moved.values()}
        orphan_folders = [
            name
            for name in list_folder(self.spark, self.root)
            if name.startswith("data_") and name not in in_use
        ]
        stale_partitions = [
            f"{current.folder}/{partition}" for partition in current.moved
        ]
        return [f"{self.root}/{folder}" for folder in orphan_folders + stale_partitions]

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name."""
        _insert(self.name, self.layout, _distribute_for_write(rows, self._definition))
        self.spark.catalog.refreshTable(self.name)

    def append_derived(self, rows: DataFrame, derive: Transform) -> None:
        """Append ``derive(rows)`` without shuffling the derived columns."""
        self.append_arranged(
            self.layout.with_partition_keys(
                _distribute_for_write(rows, self._definition)
            ),
            derive,
        )

    def append_arranged(self, rows: DataFrame, derive: Transform | None = None) -> None:
        """Like :meth:`append`, for rows that already have their partition keys and are repartitioned for writing."""
        keys = self.layout.partition_keys
        # Sort first; otherwise the writer would add its own sort, which would include the derived columns.
        rows = rows.sortWithinPartitions(*keys) if keys else rows
        _write(self.name, self.layout.conform(derive(rows) if derive else rows, keys))
        self.spark.catalog.refreshTable(self.name)

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add any missing ``fields`` to the schema. Existing rows are not rewritten and return null for them."""
        new_layout = self.layout.with_fields(fields)
        if new_layout != self.layout:
            self._publish(replace(self._definition, layout=new_layout))

    def replace(
        self,
        rows: DataFrame | None,
        layout: Layout | None = None,
        properties: Mapping | None = None,
    ) -> Table:
        """Replace the table's schema and data and reset its load checkpoints. ``rows=None`` leaves the table empty."""
        definition = self._draft(
            layout or self.layout, unique_name("epoch"), dict(properties or {})
        )
        if rows is not None:
            self._stage(definition, rows)
        self._publish(definition)
        return self

    def rewrite(
        self,
        rows: DataFrame,
        layout: Layout | None = None,
        properties: Mapping | None = None,
    ) -> None:
        """Overwrite the table with ``rows`` derived from its own data, preserving its load checkpoints."""
        definition = self._draft(
            layout or self.layout, self.epoch, {**self.properties, **(properties or {})}
        )
        definition = replace(
            definition, bucket_count=definition.layout.buckets or self.bucket_count
        )
        self._stage(definition, rows)
        self._publish(definition)

    def rewrite_files(
        self, file_counts: Mapping[str, int], bucket_count: int | None = None
    ) -> None:
        """Rewrite each partition in ``file_counts`` to roughly its target file count, leaving the others untouched.

        An unpartitioned table is treated as one partition with an empty name, and only unpartitioned tables can
        change ``bucket_count``. The table's loads and downstream streams resume from their checkpoints.
        """
        current = self._definition
        settings = {"mapreduce.output.basename": "compacted"}
        draft = replace(
            current, folder=f"{unique_name('data')}.{self.generation}", moved={}
        )
        df = self.spark.table(self.name).withColumns(
            {
                "_partition": self._partition_path(),
                "_row": xxhash64("_metadata.file_path", "_metadata.row_index"),
            }
        )
        df = df.filter(col("_partition").isin(list(file_counts)))
        if current.layout.bucket_by:
            draft = replace(draft, bucket_count=bucket_count or current.bucket_count)
            if large_partitions := {
                path: n_files
                for path, n_files in file_counts.items()
                if n_files > draft.bucket_count
            }:
                n_rows = df.filter(
                    col("_partition").isin(list(large_partitions))
                ).count()
                settings["spark.sql.files.maxRecordsPerFile"] = str(
                    n_rows // sum(large_partitions.values()) + 1
                )
        else:
            df = _repartition_by_file(df, file_counts)
        with using_settings(self.spark, settings):
            self._stage(draft, df, is_arranged=not current.layout.bucket_by)
        moved = {**current.moved, **dict.fromkeys(file_counts, draft.folder)}
        self._publish(
            replace(current, moved=moved) if current.layout.partition_by else draft
        )

    @property
    def _definition(self) -> _TableDefinition:
        if self._stored is None:
            raise LookupError(f"the table {self.name} does not exist")
        return self._stored

    def _partition_path(self) -> Column:
        return concat_ws(
            "/", *[concat(lit(f"{key}="), key) for key in self.layout.partition_keys]
        )

    def _listing(self, folders: Iterable[str]) -> DataFrame:
        """Return one row per file in ``folders``. The ``binaryFile`` source opens files only if content is selected."""
        paths = [
            catalog.escape_glob(f"{self.root}/{folder}") for folder in set(folders)
        ]
        return self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)

    def _list_files(self, partitions: Sequence[str]) -> DataFrame:
        """Like :meth:`files`, for partitions with literal paths. Excludes stale files left by moved partitions."""
        current, layout = self._definition, self.layout
        folders = {path: current.moved.get(path, current.folder) for path in partitions}
        parent = regexp_replace("_metadata.file_path", "/[^/]*$", "")
        depth = len(layout.partition_by)
        in_use = [f"{folder}/{path}" for path, folder in folders.items()]
        files = self._listing(folders.values()).filter(
            substring_index(parent, "/", -depth - 1).isin(in_use)
        )
        partition = substring_index(parent, "/", -depth)
        partition_columns = [
            str_to_map(partition, lit("/"), lit("="))[key]
            .cast(layout.schema[name].dataType)
            .alias(name)
            for name, key in zip(layout.partition_by, layout.partition_keys)
        ]
        listed_df = files.select(
            *partition_columns,
            partition.alias("partition"),
            col("length").alias("bytes"),
        )
        return listed_df.coalesce(file_task_count(self.spark))

    def _draft(self, layout: Layout, epoch: str, properties: dict) -> _TableDefinition:
        bucket_count = layout.buckets or shuffle_partitions(self.spark)
        return _TableDefinition(
            layout, unique_name("data"), bucket_count, epoch, properties
        )

    def _stage(
        self, definition: _TableDefinition, rows: DataFrame, is_arranged: bool = False
    ) -> None:
        """Write to an unpublished definition's folder via a staging table, since bucketed writes require a table."""
        staging_table = unique_name(self.name)
        self._register(staging_table, definition)
        try:
            _insert(
                staging_table,
                definition.layout,
                rows if is_arranged else _distribute_for_write(rows, definition),
            )
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")

    def _publish(self, definition: _TableDefinition) -> None:
        catalog.check_owner(self.spark, self.name, self.root)
        self._definitions.add(
            {**vars(definition), "layout": definition.layout.to_json()}
        )
        self._stored = definition
        self._register(self.name, definition)

    def _register(self, name: str, definition: _TableDefinition) -> None:
        layout = definition.layout
        catalog.register_table(
            self.spark,
            name,
            self.root,
            definition.folder,
            layout,
            definition.bucket_count,
        )
        if layout.partition_by:
            moved_locations = {
                path: f"{self.root}/{folder}/{path}"
                for path, folder in definition.moved.items()
            }
            catalog.register_partitions(self.spark, name, moved_locations)


def _distribute_for_write(rows: DataFrame, definition: _TableDefinition) -> DataFrame:
    """Repartition ``rows`` to limit the number of output files without skewing the write tasks."""
    layout = definition.layout
    if layout.bucket_by:
        # One file per bucket. Spark skips this shuffle when the rows come from a join on the same key.
        return rows.repartition(definition.bucket_count, *layout.bucket_by)
    return (
        repartition_for_write(rows, layout.partition_by)
        if layout.partition_by
        else rows
    )


def _repartition_by_file(rows: DataFrame, file_counts: Mapping[str, int]) -> DataFrame:
    """Assign one task per output file of each ``_partition``. Hash partitioning would give some tasks several files."""
    *offsets, n_files = accumulate(file_counts.values(), initial=0)
    # Safe to broadcast: one row per partition, and no larger than file_counts.
    counts = pa.table(
        {
            "_partition": list(file_counts),
            "_first": offsets,
            "_files": list(file_counts.values()),
        }
    )
    rows = rows.join(broadcast(rows.sparkSession.createDataFrame(counts)), "_partition")
    rows = rows.withColumn(
        "_file", (col("_first") + pmod("_row", "_files")).cast("int")
    )
    return rows.repartitionById(n_files, "_file")


def _insert(name: str, layout: Layout, rows: DataFrame) -> None:
    _write(name, layout.conform(rows).withColumns(layout.partition_key_values()))


def _write(name: str, rows: DataFrame) -> None:
    try:
        with own_commit_folder(rows.sparkSession), using_settings(
            rows.sparkSession, _BUCKETED_SCAN_SETTINGS
        ):
            rows.write.insertInto(name)
    except PySparkException as error:
        if violation := re.search(f"{NOT_NULL_MESSAGE} <(.*?)>", str(error)):
            raise NotNullViolation(f"{NOT_NULL_MESSAGE} {violation[1]}") from error
        raise
