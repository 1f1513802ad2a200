"""A table with one row per key that supports upserts and deletes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField

from lauter.functions.columns import Names, as_name_list, quoted
from lauter.storage import VersionedJsonStore
from lauter.tables.layout import Layout
from lauter.tables.table import Table

DELETED = "_deleted"
_REVISION = "_revision"
_COMPACT_AFTER_REVISIONS = 32


class KeyedTable:
    """A merge-on-read view of the latest row per key over an append-only changelog.

    An upsert writes only the changed rows, regardless of table size. The changelog is bucketed by key, so reading the
    view needs no shuffle. Null is a valid key. Use :meth:`lauter.Lake.keyed_table` to get an instance.
    """

    def __init__(self, name: str, changes: Table) -> None:
        self.name = name
        self.changes = changes
        if changes.exists:
            self._register_view()

    def create(
        self,
        layout: Layout,
        key: Names,
        order_by: Names = (),
        follows: Table | None = None,
    ) -> KeyedTable:
        """Create the table if it does not exist.

        The current row for a key has the highest ``order_by`` values (nulls sort lowest), regardless of write order.
        Without ``order_by``, it is the most recently upserted row.
        """
        layout = layout.with_fields(
            [StructField(_REVISION, LongType()), StructField(DELETED, BooleanType())]
        )
        layout = replace(layout, bucket_by=layout.bucket_by or as_name_list(key))
        self.changes.create(
            layout,
            follows,
            {"key": as_name_list(key), "order_by": as_name_list(order_by)},
        )
        self._register_view()
        return self

    @property
    def key(self) -> list[str]:
        return self.changes.properties["key"]

    @property
    def order_by(self) -> list[str]:
        return self.changes.properties["order_by"]

    @property
    def columns(self) -> list[str]:
        return [
            name
            for name in self.changes.layout.schema.names
            if name not in (_REVISION, DELETED)
        ]

    @property
    def last_revision(self) -> int:
        return self._revisions.last_number()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the current rows, or a snapshot at revision ``as_of``, which must not predate the last compaction."""
        return self._standing(as_of).select(*self.columns)

    def begin_revision(self, load_id: str | None = None) -> int:
        """Allocate the revision number for the next upsert. A replay of the latest load reuses its number."""
        if load_id is not None and self._revisions.latest() == {"load_id": load_id}:
            return self.last_revision
        return self._revisions.add({"load_id": load_id})

    def upsert(self, df: DataFrame, revision: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key. A row with ``_deleted`` set to true deletes its key."""
        metadata_columns = {_REVISION: lit(revision or self.begin_revision())}
        if DELETED not in df.columns:
            metadata_columns[DELETED] = lit(False)
        self.changes.append(df.withColumns(metadata_columns))

    def compact(self, after_revisions: int = _COMPACT_AFTER_REVISIONS) -> None:
        """Drop superseded changes once ``after_revisions`` revisions accumulate. Call only when all loads are done."""
        last_revision = self.last_revision
        if (
            last_revision - self.changes.properties.get("compacted_at", 0)
            >= after_revisions
        ):
            self.changes.rewrite(
                self._standing(None), properties={"compacted_at": last_revision}
            )

    @property
    def _revisions(self) -> VersionedJsonStore:
        return VersionedJsonStore(
            self.changes.spark, self.changes.progress_folder("_revisions")
        )

    @property
    def _rank(self) -> str:
        sort_order = ", ".join(
            f"{quoted(name)} DESC" for name in [*self.order_by, _REVISION]
        )
        return f"row_number() OVER (PARTITION BY {', '.join(map(quoted, self.key))} ORDER BY {sort_order}) AS _rank"

    def _standing(self, as_of: int | None) -> DataFrame:
        changes_df = self.changes.read()
        if as_of is not None:
            changes_df = changes_df.filter(col(_REVISION) <= as_of)
        # Each key has at most one row per revision, so window partitions stay small.
        return changes_df.selectExpr("*", self._rank).filter(
            f"_rank = 1 AND NOT {DELETED}"
        )

    def _register_view(self) -> None:
        self.changes.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {', '.join(map(quoted, self.columns))}"
            f" FROM (SELECT *, {self._rank} FROM {self.changes.name}) WHERE _rank = 1 AND NOT {DELETED}"
        )
