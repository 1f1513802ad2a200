"""Cluster co-located listings into sites.

Points are assigned to a 3D grid whose cells are small enough that all points in a cell are within the distance
threshold (``reach``), so no pairwise comparison is needed inside a cell. Neighbouring cells are connected if *any*
pair of their points is within the threshold. Bounding boxes and one representative point per cell resolve most cases.
Otherwise, sparse cells are compared by brute force and dense cells are subdivided recursively.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
)

from lauter.functions.geo import (
    AXES,
    chord_length,
    has_valid_coordinates,
    length,
    position,
    euclidean_distance,
)
from lauter.operators.components import find_connected_components
from lauter.operators.skew import join_lookup
from lauter.session import shuffle_partitions
from lauter.storage import materialize

SITE_RADIUS_METRES = 50.0

# Slightly below 1/sqrt(3), so that a cell's diagonal is shorter than the distance threshold.
_CELL_SIDE_RATIO = 0.577

# Cells are joined in blocks of 2^3 cells per axis, which bounds the candidates per cell regardless of the data.
_BLOCK_BITS = 3

MAX_BRUTE_FORCE_POINTS = 64

# Precision limit of positions on Earth in 64-bit floating point.
_RESOLUTION_METRES = 1e-9


def cluster_sites(
    listings: DataFrame,
    radius_metres: float = SITE_RADIUS_METRES,
    brute_force_limit: int = MAX_BRUTE_FORCE_POINTS,
) -> DataFrame:
    """Return ``site_id`` and ``site_size`` per geocoded listing, clustering transitively within ``radius_metres``."""
    reach = chord_length(radius_metres)
    cell_size = reach * _CELL_SIDE_RATIO
    longitude = col("longitude")
    latitude = col("latitude")
    points = (
        listings.filter(has_valid_coordinates(longitude, latitude))
        .select(
            col("listing_id").alias("node"),
            position(longitude, latitude).alias("point"),
        )
        .withColumn("cube", _grid_cell(col("point"), cell_size))
    )
    cells = materialize(_summarize_cells(points))
    multi_point_cells = cells.filter("size > 1").select(
        "cube", "size", col("node").alias("b")
    )
    cell_members = join_lookup(points, multi_point_cells, "cube", size="size")
    edges = [
        cell_members.select(col("node").alias("a"), "b"),
        *_find_cell_edges(
            _find_neighbour_cells(cells, cell_size, reach),
            points,
            cell_size,
            reach,
            brute_force_limit,
        ),
    ]
    components = find_connected_components(
        points.select("node"), reduce(DataFrame.union, edges)
    )
    return components.toDF("listing_id", "site_id", "site_size")


def _grid_cell(point: Column, cell_size: float) -> Column:
    return struct(*[floor(point[axis] / cell_size).alias(axis) for axis in AXES])


def _summarize_cells(points: DataFrame) -> DataFrame:
    """Return each cell's ``size``, lowest ``node`` and its ``point``, and bounding box (``low``, ``high``)."""
    return points.groupBy("cube").agg(
        count("*").alias("size"),
        F.min("node").alias("node"),
        struct(*[min_by(f"point.{axis}", "node").alias(axis) for axis in AXES]).alias(
            "point"
        ),
        struct(*[F.min(f"point.{axis}").alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(f"point.{axis}").alias(axis) for axis in AXES]).alias("high"),
    )


def _find_neighbour_cells(
    cells: DataFrame, cell_size: float, reach: float
) -> DataFrame:
    """Return cell pairs where the bounding box of ``b``, expanded by ``reach``, overlaps the block of ``a``."""

    def block_index(coordinate: Column) -> Column:
        return shiftright(floor(coordinate / cell_size), _BLOCK_BITS)

    a_cells = cells.select(
        struct("*").alias("a"),
        *[block_index(col("point")[axis]).alias(axis) for axis in AXES],
    )
    b_cells = cells.select(struct("*").alias("b"))
    for axis in AXES:
        blocks = sequence(
            block_index(col("b.low")[axis] - reach),
            block_index(col("b.high")[axis] + reach),
        )
        b_cells = b_cells.withColumn(axis, explode(blocks))
    pairs = a_cells.hint("merge").join(b_cells, list(AXES)).filter("a.node < b.node")
    return pairs.select(array("a.node", "b.node").alias("pair"), "a", "b")


def _find_cell_edges(
    pairs: DataFrame,
    points: DataFrame,
    cell_size: float,
    reach: float,
    brute_force_limit: int,
) -> Iterator[DataFrame]:
    """Yield DataFrames with at least one edge for each cell pair whose closest points are within ``reach``."""
    a, b = col("a"), col("b")
    bbox_gap = length(
        [
            greatest(a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], lit(0.0))
            for axis in AXES
        ]
    )
    status = (
        when(
            (euclidean_distance(a.point, b.point) <= reach)
            | lit(cell_size < _RESOLUTION_METRES),
            "linked",
        )
        .when(greatest(a.size, b.size) <= brute_force_limit, "few")
        .otherwise("crowded")
    )
    pairs = materialize(pairs.filter(bbox_gap <= reach).withColumn("verdict", status))
    statuses = {row.verdict for row in pairs.select("verdict").distinct().collect()}
    linked = pairs.filter("verdict = 'linked'")
    yield linked.select(a.node, b.node)
    if "few" in statuses:
        yield _filter_pairs_within_radius(
            pairs.filter("verdict = 'few'"), points, reach
        ).select(a.node, b.node)
    if "crowded" in statuses:
        unresolved = pairs.filter("verdict = 'crowded'").join(
            linked, "pair", "left_anti"
        )
        points = materialize(
            _filter_points_in_cells(unresolved, points).withColumn(
                "cube", _grid_cell(col("point"), cell_size / 2)
            )
        )
        yield from _find_cell_edges(
            _subdivide_cell_pairs(unresolved, points, cell_size),
            points,
            cell_size / 2,
            reach,
            brute_force_limit,
        )


def _filter_points_in_cells(pairs: DataFrame, points: DataFrame) -> DataFrame:
    cells = pairs.select(explode(array("a.cube", "b.cube")).alias("cube")).distinct()
    return join_lookup(points, cells, "cube", "left_semi")


def _filter_pairs_within_radius(
    pairs: DataFrame, points: DataFrame, reach: float
) -> DataFrame:
    """Compare pairs of sparse cells by brute force and keep those whose closest points are within ``reach``."""
    points_by_cell = (
        _filter_points_in_cells(pairs, points)
        .groupBy("cube")
        .agg(collect_list("point"))
    )
    for side in ("a", "b"):
        # Pairs are small but expensive to compare, so set the partition count explicitly rather than by data size.
        pairs = pairs.withColumn("cube", col(side).cube).repartition(
            shuffle_partitions(pairs.sparkSession), "cube"
        )
        pairs = pairs.join(points_by_cell.toDF("cube", f"{side}_points"), "cube")
    return pairs.filter(
        exists(
            "a_points",
            lambda a: exists("b_points", lambda b: euclidean_distance(a, b) <= reach),
        )
    )


def _subdivide_cell_pairs(
    pairs: DataFrame, subcell_points: DataFrame, cell_size: float
) -> DataFrame:
    """Replace both cells of each pair with their non-empty octants."""
    subcells = _summarize_cells(subcell_points).select(
        _grid_cell(col("point"), cell_size), struct("*")
    )
    for side in ("a", "b"):
        pairs = (
            pairs.withColumn("whole", col(side).cube)
            .drop(side)
            .join(subcells.toDF("whole", side), "whole")
        )
    return pairs.select("pair", "a", "b")
