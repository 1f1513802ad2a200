"""Bucketed corpus storage that supports repeated reads without reshuffling.

Deduplication repeatedly joins intermediate results back to the texts. The corpus is therefore written once, as a
table bucketed by *block*, a few megabytes of consecutive rows. Only the intermediate results are shuffled, to
colocate them with their block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_set, expr, octet_length, shiftright

from lauter.llm.ragged import lengths_to_bounds
from lauter.llm.texts import MIN_ROW_BYTES, ddl_to_arrow_schema, select_id_and_text
from lauter.session import shuffle_partitions
from lauter.storage import materialize, create_scratch_folder, unique_name

BLOCK_BYTES = 4 * 2**20

# row_id bit layout, from high to low: input partition, block within the partition, row offset within the block.
_BLOCK_BITS = 22
_ROW_OFFSET_BITS = 14

# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000

# Without repartitioning, each block is written to its own file. A session with this many shuffle partitions is sized
# for millions of blocks, so shuffle once to write one file per bucket instead.
_GATHER_FROM_BUCKETS = 10_000


class Blocks:
    """A bucketed corpus. ``rows`` has ``doc_id``, ``text``, ``extra_columns``, a unique ``row_id`` and ``block``."""

    def __init__(self, docs_df: DataFrame, *extra_columns: Column) -> None:
        spark = docs_df.sparkSession
        row_id_udf = arrow_udf(_assign_row_ids, "bigint").asNondeterministic()
        sized_df = select_id_and_text(docs_df, *extra_columns).withColumn(
            "n_bytes", octet_length("text").cast("bigint")
        )
        indexed_df = with_block(sized_df.withColumn("row_id", row_id_udf("n_bytes")))
        table_name = unique_name("lauter_blocks")
        n_buckets = min(shuffle_partitions(spark), _MAX_BUCKETS)
        if n_buckets >= _GATHER_FROM_BUCKETS:
            # Row IDs depend on row order, so materialize them to keep them stable across task retries.
            indexed_df = materialize(indexed_df, "zstd").repartition(n_buckets, "block")
        writer = indexed_df.write.bucketBy(n_buckets, "block")
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=create_scratch_folder(spark),
            compression="zstd",
        )
        self.rows = spark.table(table_name)
        # The DataFrame has resolved its files and buckets. Dropping an external table only removes the catalog entry.
        spark.sql(f"DROP TABLE {table_name}")

    @cached_property
    def n_bytes(self) -> int:
        return self.rows.agg(F.sum("n_bytes")).first()[0] or 0

    def map(self, func: Callable[[pa.Table], Iterable[dict]], schema: str) -> DataFrame:
        """Apply ``func`` to each block's rows, sorted by ``row_id``, and concatenate the column dicts it yields."""
        return apply_to_groups(
            self._grouped(), lambda block: func(block.sort_by("row_id")), schema
        )

    def zip(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass ``func`` the rows of ``other_df``, if any, with the same ``block``."""
        return apply_to_cogroups(
            self._grouped(),
            other_df.groupBy("block"),
            lambda block, other: func(block.sort_by("row_id"), other),
            schema,
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return rows whose ``row_id`` is not in ``excluded_df``. Using only the block as join key avoids shuffling them."""
        excluded_ids_df = (
            with_block(excluded_df)
            .groupBy("block")
            .agg(collect_set("row_id"))
            .toDF("listed_block", "row_ids")
        )
        return self.rows.join(
            excluded_ids_df,
            expr("block = listed_block AND array_contains(row_ids, row_id)"),
            "left_anti",
        )

    def _grouped(self) -> GroupedData:
        return self.rows.select("block", "row_id", "doc_id", "text").groupBy("block")


def with_block(df: DataFrame) -> DataFrame:
    """Add the ``block`` column, derived from ``row_id``."""
    return df.withColumn("block", shiftright("row_id", _ROW_OFFSET_BITS))


def get_row_offsets(table: pa.Table) -> np.ndarray:
    """Return the offset within its block for each ``row_id`` in ``table``."""
    return table["row_id"].to_numpy() & (2**_ROW_OFFSET_BITS - 1)


def apply_to_groups(
    groups: GroupedData, func: Callable[[pa.Table], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each group and concatenate the column dicts it yields. The caller must bound group sizes."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return groups.applyInArrow(
        lambda group: _concat_to_table(func(group), arrow_schema), schema
    )


def apply_to_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like :func:`apply_to_groups`, but for two DataFrames cogrouped by key."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: _concat_to_table(
            func(left_group, right_group), arrow_schema
        ),
        schema,
    )


def _concat_to_table(chunks: Iterable[dict], schema: pa.Schema) -> pa.Table:
    return pa.concat_tables(
        [pa.table(columns).cast(schema) for columns in chunks] or [schema.empty_table()]
    )


def _assign_row_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Assign a ``row_id`` to each text in a partition, given the text sizes. Every batch starts a new block."""
    next_block = TaskContext.get().partitionId() << _BLOCK_BITS
    for sizes in batches:
        byte_range_ids = (
            lengths_to_bounds(np.maximum(sizes.to_numpy(), MIN_ROW_BYTES))[:-1]
            // BLOCK_BYTES
        )
        _, block_starts, block_indices = np.unique(
            byte_range_ids, return_index=True, return_inverse=True
        )
        yield pa.array(
            ((next_block + block_indices) << _ROW_OFFSET_BITS)
            + np.arange(len(block_indices))
            - block_starts[block_indices]
        )
        next_block += len(block_starts)
