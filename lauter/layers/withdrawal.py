"""Roll back data from bad bronze files in silver and gold. Bronze itself is not modified."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lauter.feed import VERSION_KEY
from lauter.functions.columns import Names, as_name_list
from lauter.layers.gold import refresh_gold
from lauter.layers.silver import SILVER_TABLE
from lauter.layers.versions import add_version_hash
from lauter.operators.dedup import earliest_per_key
from lauter.operators.filters import require_columns
from lauter.operators.lineage import add_audit_columns
from lauter.tables.lake import Lake


def source_file_matches(path_parts: Names) -> Column:
    """Check whether ``source_file`` contains any of ``path_parts``: full paths, or folders to match all their files."""
    return reduce(
        or_,
        [col("source_file").contains(part) for part in as_name_list(path_parts)],
        lit(False),
    )


def withdraw_files(lake: Lake, records_df: DataFrame, path_parts: Names) -> None:
    """Delete the silver versions loaded from files matching ``path_parts``, then refresh gold.

    A version that also appears in another file in the parsed ``records_df`` is reloaded from the earliest such record.
    Silver's checkpoints are preserved, so the files are not reprocessed. This operation is idempotent.
    """
    silver = lake.table(SILVER_TABLE)
    is_withdrawn = source_file_matches(path_parts)
    key_columns = list(VERSION_KEY)
    withdrawn_keys_df = silver.read().filter(is_withdrawn).select(*key_columns)
    if not withdrawn_keys_df.isEmpty():
        valid_df = add_version_hash(
            require_columns(records_df, "id").filter(~is_withdrawn)
        )
        reloaded_df = earliest_per_key(valid_df, key_columns, "record_id").join(
            withdrawn_keys_df, key_columns, "left_semi"
        )
        silver.rewrite(
            silver.read()
            .filter(~is_withdrawn)
            .union(silver.layout.conform(add_audit_columns(reloaded_df)))
        )
    refresh_gold(lake)
