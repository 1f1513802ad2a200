"""Near-duplicate detection using LSH over min-max signatures, verified by exact Jaccard similarity of shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match in a band share a bucket. Similar documents collide in most bands, so their buckets are
   merged into a *neighbourhood*, and each set is shuffled about once instead of once per band.
3. Each neighbourhood is compared exactly in bounded-size *tiles*. A tile emits one edge per document, never all pairs.
4. Members of a multi-tile neighbourhood are randomly assigned to tiles twice, which connects a cluster of any size.
   Only documents still outside the neighbourhood's largest component are then compared against all its tiles.

Every pair that shares a bucket is therefore either compared or already connected, with no cap on candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lauter.llm.blocks import Blocks, apply_to_groups, get_row_offsets, with_block
from lauter.llm.joins import salted_join
from lauter.llm.minmax import (
    compute_band_keys,
    compute_minmax_signatures,
    compute_shingle_sets,
    cluster_similar_sets,
)
from lauter.llm.parcels import BucketRouter, lookup_repeated_keys
from lauter.llm.ragged import RaggedArray
from lauter.operators.components import label_components
from lauter.storage import materialize


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** n_bands``: with the defaults,
    5 in a million at 0.8 and 6 in a billion at 0.85. A tile holds about ``tile_shingles`` shingles, in at most
    ``tile_documents`` sets.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 40
    band_rows: int = 6
    seed: int = 0
    tile_shingles: int = 2**18
    tile_documents: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Exactly one row per component is ``kept``:
    the one with that id, with ties broken by read order. A null ``doc_id`` sorts last. A text that is null or has no
    words matches nothing.
    """
    return _find_duplicate_components(Blocks(docs), similarity).drop("row_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the input rows that :func:`group_near_duplicates` marks as ``kept``, unchanged."""
    # Blank the text in the struct so that it is stored only once, and restore it after filtering.
    document = struct("*").withField("text", col("text").substr(0, 0))
    blocks = Blocks(docs, document.alias("document"))
    deduplicated = blocks.without(
        _find_duplicate_components(blocks, similarity)
        .filter("NOT kept")
        .select("row_id")
    )
    restored = col("document").withField("text", concat("document.text", "text"))
    return deduplicated.select(restored.alias("document")).select("document.*")


def _find_duplicate_components(
    blocks: Blocks, similarity: SimilaritySettings
) -> DataFrame:
    schema = "row_id bigint, doc_id bigint, n_shingles bigint, fingerprint binary, bands array<bigint>"
    signatures = materialize(
        blocks.map(partial(_compute_signatures, similarity=similarity), schema)
    )
    non_empty = signatures.filter("n_shingles > 0")
    distinct_sets = non_empty.groupBy("fingerprint").agg(
        F.min("row_id").alias("original"), count("*").alias("size")
    )
    repeated_sets = materialize(distinct_sets.filter("size > 1"))
    duplicates = salted_join(
        non_empty.select("fingerprint", "row_id"),
        repeated_sets,
        "fingerprint",
        size="size",
    )
    duplicates = materialize(duplicates.select("row_id", "original"))

    representatives = non_empty.join(
        duplicates.filter("row_id != original"), "row_id", "left_anti"
    )
    members = _members(
        _find_similarity_edges(
            blocks, _assign_neighbourhoods(representatives), similarity
        ),
        duplicates,
    )
    grouped = materialize(
        signatures.select("row_id", "doc_id", "n_shingles").join(
            members, "row_id", "left"
        )
    )

    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    singletons = grouped.filter("group_id IS NULL").withColumns(
        {"keeper": sort_key, "group_size": lit(1)}
    )
    matched = grouped.filter("group_id IS NOT NULL")
    canonical = materialize(
        matched.groupBy("group_id").agg(
            F.min(sort_key).alias("keeper"), count("*").alias("group_size")
        )
    )
    return singletons.unionByName(
        salted_join(matched, canonical, "group_id", size="group_size")
    ).selectExpr(
        "row_id",
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "group_size AS component_size",
        "row_id = keeper.row_id AS kept",
    )


def _members(edges: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``group_id`` for every row that has an edge or a duplicate shingle set.

    Duplicates inherit the component of their ``original`` after labelling. Adding them to the graph would create
    vertices of unbounded degree.
    """
    components = _connected_components(edges)
    labelled_duplicates = salted_join(
        duplicates,
        components.withColumnRenamed("row_id", "original"),
        "original",
        "left",
    )
    non_duplicates = components.join(duplicates, "row_id", "left_anti")
    return non_duplicates.union(
        labelled_duplicates.select("row_id", coalesce("group_id", "original"))
    )


def _compute_signatures(
    block: pa.Table, similarity: SimilaritySettings
) -> Iterator[dict]:
    shingle_sets = compute_shingle_sets(block["text"], similarity.shingle_words)
    n_permutations = -(-similarity.n_bands * similarity.band_rows // 2)
    band_keys = compute_band_keys(
        compute_minmax_signatures(shingle_sets, n_permutations, similarity.seed),
        similarity.n_bands,
        similarity.band_rows,
    )
    yield {
        "row_id": block["row_id"],
        "doc_id": block["doc_id"],
        "n_shingles": shingle_sets.lengths,
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.rows()
        ],
        "bands": pa.FixedSizeListArray.from_arrays(
            band_keys.ravel(), similarity.n_bands
        ),
    }


def _assign_neighbourhoods(representatives: DataFrame) -> DataFrame:
    """Merge whole LSH buckets into neighbourhoods, returning ``hood``, ``row_id`` and ``n_shingles``.

    A bucket's *pivot* is its smallest ``row_id``. Its ``hood`` is the smallest pivot of any bucket containing that row.
    """
    banded = representatives.select(
        explode("bands").alias("bucket"), "row_id", "n_shingles"
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("row_id").alias("pivot"), count("*").alias("size")
    )
    collisions = salted_join(
        banded, materialize(buckets.filter("size > 1")), "bucket", size="size"
    )
    members = materialize(collisions.select("pivot", "row_id", "n_shingles").distinct())
    neighbourhoods = members.groupBy("row_id").agg(F.min("pivot")).toDF("pivot", "hood")
    return materialize(
        salted_join(members, neighbourhoods, "pivot")
        .select("hood", "row_id", "n_shingles")
        .distinct()
    )


def _find_similarity_edges(
    blocks: Blocks, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all similar rows within each neighbourhood."""
    tile_counts = members.groupBy("hood").agg(_count_tiles(similarity).alias("n_tiles"))
    members = materialize(salted_join(members, tile_counts, "hood"))
    tile_ids = [pmod(xxhash64("row_id", lit(salt)), "n_tiles") for salt in range(2)]
    assignments = members.select(
        "hood", "row_id", array_distinct(array(*tile_ids)).alias("tiles")
    )
    edges = _compare_within_tiles(blocks, assignments, similarity)

    multi_tile = members.filter("n_tiles > 1").drop("n_tiles")
    if multi_tile.isEmpty():
        return edges
    labelled = multi_tile.join(_connected_components(edges), "row_id", "left")
    labelled = materialize(
        labelled.withColumn("group_id", coalesce("group_id", "row_id"))
    )
    disconnected = (
        labelled.groupBy("hood")
        .agg((F.min("group_id") < F.max("group_id")).alias("divided"))
        .filter("divided")
    )
    unresolved = materialize(salted_join(labelled, disconnected, "hood", "left_semi"))
    if unresolved.isEmpty():
        return edges
    candidates = materialize(
        unresolved.join(
            _filter_candidates(blocks, unresolved, similarity), "row_id", "left_semi"
        )
    )
    return edges.union(
        _compare_within_tiles(
            blocks, _assign_outsider_tiles(candidates, similarity), similarity
        )
    )


def _filter_candidates(
    blocks: Blocks, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``row_id`` of ``members`` that share enough shingles with the rest to possibly match one of them.

    This avoids comparing documents that share a bucket only because of common boilerplate.
    """
    distinct_members = members.select("row_id", "n_shingles").distinct()
    router = BucketRouter.for_keys(
        distinct_members.agg(F.sum("n_shingles")).first()[0], np.uint32
    )
    lookup_factory = partial(_SharedShingles, similarity=similarity)
    return lookup_repeated_keys(
        blocks, with_block(distinct_members), lookup_factory, "row_id bigint", router
    )


class _SharedShingles:
    def __init__(
        self, block: pa.Table, requested: pa.Table, similarity: SimilaritySettings
    ) -> None:
        self._rows = block.take(np.sort(get_row_offsets(requested)))
        self._percent = similarity.percent
        self._sets = compute_shingle_sets(self._rows["text"], similarity.shingle_words)
        self.keys = self._sets.values

    def conclude(self, is_repeated: np.ndarray) -> Iterator[dict]:
        meets_threshold = (
            100 * self._sets.sum_by_row(is_repeated)
            >= self._percent * self._sets.lengths
        )
        yield {"row_id": self._rows["row_id"].filter(meets_threshold)}


def _assign_outsider_tiles(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Assign tiles so each member outside its neighbourhood's largest component is compared with every other member.

    Rows outside and inside that component are partitioned separately, with the outside partitions numbered first.
    Each tile is a pair of partitions.
    """
    component_sizes = members.groupBy("hood", "group_id").count()
    largest = component_sizes.groupBy("hood").agg(
        F.max(struct("count", "group_id"))["group_id"].alias("largest")
    )
    flagged = materialize(
        salted_join(members, largest, "hood").withColumn(
            "outside", expr("group_id != largest")
        )
    )
    partition_counts = flagged.groupBy("hood").agg(
        _count_tiles(similarity, col("outside")).alias("n_outside"),
        _count_tiles(similarity, ~col("outside")).alias("n_inside"),
    )
    partition_expr = "if(outside, pmod(xxhash64(row_id), n_outside), n_outside + pmod(xxhash64(row_id), n_inside))"
    partners_expr = "sequence(0, n_outside - 1 + if(outside, n_inside, 0))"
    tiles_expr = f"transform({partners_expr}, partner -> shiftleft(least(part, partner), 32) + greatest(part, partner))"
    partitioned = salted_join(
        flagged, partition_counts.filter("n_outside > 0"), "hood"
    ).withColumn("part", expr(partition_expr))
    return partitioned.select("hood", "row_id", expr(tiles_expr).alias("tiles"))


def _count_tiles(
    similarity: SimilaritySettings, condition: Column | None = None
) -> Column:
    """Build an aggregate for the number of tiles the rows need, optionally filtered by ``condition``."""
    tile_fraction = greatest(
        col("n_shingles") / similarity.tile_shingles, lit(1 / similarity.tile_documents)
    )
    # Integer sums are order-independent, so a retried task computes the same number of tiles.
    millionths = ceil(least(tile_fraction, lit(1)) * 1e6)
    return ceil(
        F.sum(millionths if condition is None else millionths * condition.cast("int"))
        / 1e6
    )


def _compare_within_tiles(
    blocks: Blocks, assignments: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Shuffle each row's shingle set to its ``tiles`` in a ``hood``, and return the similarity edges of each tile."""

    def fetch_shingles(block: pa.Table, requested: pa.Table) -> Iterator[dict]:
        shingle_sets = compute_shingle_sets(
            block["text"].take(get_row_offsets(requested)), similarity.shingle_words
        )
        yield {
            **{name: requested[name] for name in ("hood", "tiles", "row_id")},
            "shingles": shingle_sets.to_arrow(),
        }

    def build_edges(tile: pa.Table) -> Iterator[dict]:
        row_ids = tile["row_id"].to_numpy()
        root_ids = row_ids[
            cluster_similar_sets(
                RaggedArray.from_arrow(tile["shingles"], np.uint64), similarity.percent
            )
        ]
        yield {"a": row_ids[row_ids != root_ids], "b": root_ids[row_ids != root_ids]}

    shingle_sets = blocks.zip(
        with_block(assignments),
        fetch_shingles,
        "hood bigint, tiles array<bigint>, row_id bigint, shingles binary",
    )
    tiles = shingle_sets.select(
        "hood", explode("tiles").alias("tile"), "row_id", "shingles"
    ).groupBy("hood", "tile")
    return materialize(apply_to_groups(tiles, build_edges, "a bigint, b bigint"))


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``group_id`` for every vertex. A ``group_id`` is the ``row_id`` of one of its members."""
    return label_components(edges).toDF("row_id", "group_id")
