"""Connected components by iterative graph contraction.

Each task contracts its local components into single nodes. When tasks assign different roots to a node, the conflict
becomes an edge in the next iteration. The first iteration uses the existing partitioning, so a high-degree node is
reduced to one row per chunk before any shuffle. Later iterations repartition the edges by node. Contracting onto a
random node then shrinks even a long chain by a constant factor per iteration. Once the remaining edges fit in one
chunk, a single task resolves them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, xxhash64

from lauter.operators.skew import join_lookup
from lauter.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task holds in memory at once, regardless of partition size.
EDGES_PER_CHUNK = 1_000_000


def find_connected_components(
    nodes: DataFrame, edges: DataFrame, links_per_slab: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` in ``nodes`` with its component's smallest node (``group_id``) and size (``group_size``).

    Nodes are unique 64-bit integers. Each row of ``edges`` connects two nodes, ``a`` and ``b``.
    """
    labels = label_components(edges, links_per_slab)
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return nodes.join(join_lookup(labels, components, "label"), "node", "left").select(
        "node",
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def label_components(
    edges: DataFrame, links_per_slab: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` connected to another, with an arbitrary representative of its component as ``label``."""
    return _compute_labels(
        edges.select("a", "b").filter("a != b"), links_per_slab, seed=0
    )


def _compute_labels(edges: DataFrame, links_per_slab: int, seed: int) -> DataFrame:
    roots = _find_local_roots(edges, links_per_slab, seed)
    # A node has one row per chunk it appears in, regardless of its degree.
    roots = materialize(
        roots.repartition("node")
        .distinct()
        .withColumn("label", F.min("root").over(Window.partitionBy("node")))
    )
    labels = roots.filter("root = label").select("node", "label")
    conflicts = roots.filter("root != label").select(
        col("root").alias("a"), col("label").alias("b")
    )
    num_conflicts = conflicts.count()
    if not num_conflicts:
        return labels
    if num_conflicts <= links_per_slab:
        resolved_labels = _find_local_roots(conflicts.coalesce(1), links_per_slab, seed)
    else:
        symmetric_edges = conflicts.distinct().select(
            stack(lit(2), "a", "b", "b", "a").alias("a", "b")
        )
        resolved_labels = _compute_labels(
            symmetric_edges.hint("rebalance", "a"), links_per_slab, seed + 1
        )
    relabelled = join_lookup(
        labels, resolved_labels.toDF("label", "settled"), "label", "left"
    )
    return materialize(
        relabelled.select("node", coalesce("settled", "label").alias("label"))
    )


def _find_local_roots(edges: DataFrame, links_per_slab: int, seed: int) -> DataFrame:
    """Return the local ``root`` of each ``node`` for every edge chunk it appears in."""
    # Sorting on both columns ensures that a retried task produces the same chunks and roots.
    ranked_edges = edges.sortWithinPartitions("a", "b").withColumns(
        {f"{endpoint}_rank": xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b")}
    )
    return ranked_edges.mapInArrow(
        partial(_contract_edges, links_per_slab=links_per_slab),
        "node bigint, root bigint",
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], links_per_slab: int
) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= links_per_slab:
            yield _find_chunk_roots(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _find_chunk_roots(pa.Table.from_batches(chunk))


def _find_chunk_roots(chunk: pa.Table) -> pa.RecordBatch:
    """Map each node in an edge chunk to its root, the lowest-ranked node in its local component."""
    endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
    ranks = np.concatenate([chunk["a_rank"].to_numpy(), chunk["b_rank"].to_numpy()])
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    left, right = np.split(np.argsort(rank_order)[node_indices], 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return pa.record_batch(
        {"node": nodes[rank_order], "root": nodes[rank_order][parent]}
    )
