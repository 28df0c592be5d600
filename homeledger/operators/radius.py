"""Fixed-radius neighbor search that avoids an all-pairs join in dense areas.

Points are deduplicated by location, then partitioned into tiles many times wider than the radius.
Oversized tiles are split recursively into tree nodes (``part``) until each leaf fits in a task. Each
leaf is then compared with nodes by bounding box: a compact node entirely within the radius counts as
one weighted point, a node entirely outside it is pruned, and the remaining leaves contribute only
their points near the leaf's bounding box. Each point is therefore shuffled only to its own leaf and
a few adjacent ones, regardless of how many neighbors it has.
"""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions import geo
from homeledger.operators.columns import union_by_name
from homeledger.operators.joins import join_lookup, lookup_table
from homeledger.runtime import (
    Checkpoint,
    checkpoint,
    checkpoint_as_table,
    get_max_task_rows,
)

MAX_SPLITS = 4
CELLS_PER_TILE_SIDE = 64
COORDINATES = ("latitude", "longitude")


class TileTree(NamedTuple):
    """Spatial index holding each level's nodes (``part``) with their ``parent``, and the points with their ``leaf``."""

    levels: list[DataFrame]
    points: DataFrame


class NeighborCandidates(NamedTuple):
    """Neighbor candidates for each ``batch`` of a ``leaf``.

    ``rim`` lists the boundary leaves (``other``) that need point-level distance checks.
    ``stand_ins`` holds one weighted representative point per collapsed node.
    """

    batches: Checkpoint
    rim: Checkpoint
    stand_ins: DataFrame


def _extent_aggregates(*axes: str) -> list[Column]:
    return [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in axes
        for bound in ("min", "max")
    ]


def _within_radius_sql(axis_distance: str, radius_m: float) -> str:
    """Return a SQL predicate for whether a Euclidean distance is within the radius.

    ``axis_distance`` is a SQL template for the distance along axis ``{0}``.
    """
    squared_distance = " + ".join(
        f"({axis_distance}) * ({axis_distance})".format(axis) for axis in "xyz"
    )
    return f"{squared_distance} <= {geo.chord_m(radius_m) ** 2}D"


def aggregate_distinct_points(sales: DataFrame, radius_m: float) -> DataFrame:
    """Return one row per location, with its sale count (``weight``), minimum key (``point``) and grid cell (``square``).

    All points in a grid cell are within the radius of each other.
    """
    lat_step, lon_step = geo.metres_to_degree_spans(radius_m / 2)
    geocoded_sales = sales.dropna(subset=COORDINATES)
    points = geocoded_sales.groupBy(*COORDINATES).agg(
        F.min("listingkey").alias("point"), F.count("*").alias("weight")
    )
    cell_id_sql = f"shiftleft(floor((latitude + 90) / {lat_step}D), 32) + floor((longitude + 180) / {lon_step}D)"
    return points.withColumns({**geo.to_cartesian(), "square": F.expr(cell_id_sql)})


def _child_cell_id(max_leaf_size: int) -> Column:
    """Return a point's child cell ID in a grid scaled to its oversized node's bounding box, however small that is."""
    num_splits = f"least(ceil(sqrt(2 * size / {max_leaf_size})), {MAX_SPLITS})"
    row, column = (
        f"least(floor({num_splits} * coalesce(try_divide({axis} - min_{axis}, max_{axis} - min_{axis}), 0)), {num_splits} - 1)"
        for axis in COORDINATES
    )
    return F.expr(f"if(size IS NULL, NULL, concat(leaf, '/', {row}, {column}))")


def build_tile_tree(points: DataFrame, max_leaf_size: int) -> TileTree:
    """Partition ``aggregate_distinct_points`` output into tiles and split until no leaf exceeds ``max_leaf_size`` points."""
    node_struct = F.struct(
        F.col("leaf").alias("name"),
        "tile",
        F.min("square").alias("square"),
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        (F.count("*") <= max_leaf_size).alias("is_leaf"),
        F.struct(*_extent_aggregates(*"xyz")).alias("box"),
    )
    node_aggs = [
        node_struct.alias("part"),
        F.count("*").alias("size"),
        *_extent_aggregates(*COORDINATES),
    ]

    tile_size = CELLS_PER_TILE_SIDE
    tile_id = F.expr(
        f"shiftleft(shiftright(square, 32) div {tile_size}, 32) + (square & 4294967295) div {tile_size}"
    )
    points = points.withColumns(
        {"tile": tile_id, "parent": F.lit(""), "leaf": tile_id.cast("string")}
    )
    levels, assigned_dfs = [], []
    while True:
        level = points.groupBy("tile", "parent", "leaf").agg(*node_aggs)
        checkpointed = checkpoint(level, crowded=F.expr("count_if(NOT part.is_leaf)"))
        levels.append(checkpointed.frame.select("parent", "part"))
        if not checkpointed.measured["crowded"]:
            return TileTree(
                levels, union_by_name([*assigned_dfs, points]).drop("tile", "parent")
            )

        oversized_nodes = checkpointed.frame.filter("NOT part.is_leaf").drop(
            "tile", "parent", "part"
        )
        with_child_ids = join_lookup(points, oversized_nodes, ["leaf"]).select(
            *points.columns, _child_cell_id(max_leaf_size).alias("child")
        )
        with_child_ids = checkpoint_as_table(with_child_ids).frame
        assigned_dfs.append(with_child_ids.filter("child IS NULL").drop("child"))
        points_to_reassign = with_child_ids.filter("child IS NOT NULL")
        points = points_to_reassign.withColumns(
            {"parent": F.col("leaf"), "leaf": F.col("child")}
        ).drop("child")


def _neighbor_tiles(tree: TileTree) -> DataFrame:
    """Pair each leaf (``own``) with the tiles (``part``) in its 3x3 neighborhood."""
    neighbor_ids_sql = ", ".join(
        f"part.tile + {(lat_offset << 32) + lon_offset}"
        for lat_offset in (-1, 0, 1)
        for lon_offset in (-1, 0, 1)
    )
    leaves = union_by_name(tree.levels).filter("part.is_leaf")
    query_leaves = leaves.selectExpr(
        "part AS own", f"explode(array({neighbor_ids_sql})) AS tile"
    )
    return join_lookup(
        query_leaves, tree.levels[0].select("part", "part.tile"), ["tile"], "inner"
    )


def find_neighbor_candidates(
    tree: TileTree, radius_m: float, min_weight: int
) -> NeighborCandidates:
    """Pair each leaf with the collapsible nodes and remaining leaves within the radius, in task-sized batches.

    A node is collapsible (``whole``) if its weight is at least ``min_weight`` and its points are within
    the radius of each other and of every point in the leaf. It is replaced by a single representative
    point that has the node's total weight and is assigned to one of its grid cells.
    """
    min_distance = "greatest(own.box.min_{0} - part.box.max_{0}, part.box.min_{0} - own.box.max_{0}, 0)"
    max_distance = "greatest(own.box.max_{0} - part.box.min_{0}, part.box.max_{0} - own.box.min_{0})"
    node_extent = "part.box.max_{0} - part.box.min_{0}"
    collapsible_sql = f"{_within_radius_sql(max_distance, radius_m)} AND {_within_radius_sql(node_extent, radius_m)} AND part.weight >= {min_weight} AS whole"

    pairs, candidate_dfs = _neighbor_tiles(tree), []
    for children in [*tree.levels[1:], None]:
        nearby_pairs = checkpoint(
            pairs.filter(_within_radius_sql(min_distance, radius_m)).selectExpr(
                "own", "part", collapsible_sql
            )
        ).frame
        candidate_dfs.append(
            nearby_pairs.filter("whole OR part.is_leaf").withColumn(
                "leaf", F.col("own.name")
            )
        )
        if children is not None:
            pairs_to_expand = nearby_pairs.filter(
                "NOT (whole OR part.is_leaf)"
            ).selectExpr("own", "part.name AS parent")
            pairs = join_lookup(pairs_to_expand, children, ["parent"], "inner")

    row_count = F.expr("if(whole, 1, part.size)")
    row_offset = (
        F.sum(row_count).over(Window.partitionBy("leaf").orderBy("part.name"))
        - row_count
    )
    pairs = union_by_name(candidate_dfs).withColumn(
        "batch", F.floor(row_offset / get_max_task_rows(pairs.sparkSession))
    )
    pairs = checkpoint(pairs).frame
    min_corner_exprs = [f"part.box.min_{axis} AS {axis}" for axis in "xyz"]
    return NeighborCandidates(
        lookup_table(pairs.select("leaf", "batch").distinct()),
        lookup_table(
            pairs.filter("NOT whole").selectExpr(
                "leaf", "batch", "own.box", "part.name AS other"
            )
        ),
        pairs.filter("whole").selectExpr(
            "leaf", "batch", "part.square", "part.weight", *min_corner_exprs
        ),
    )


def summarize_neighbor_batches(
    candidates: NeighborCandidates,
    query_points: DataFrame,
    reference_points: DataFrame,
    radius_m: float,
    summarize_batch: Callable[[pa.Table, float], pa.Table],
    schema: str,
) -> DataFrame:
    """Expand the result of ``find_neighbor_candidates`` to points and apply ``summarize_batch`` to each batch.

    ``summarize_batch`` receives an Arrow table and the squared radius. The table holds a leaf's
    ``query_points`` (with ``is_seeker`` true), the batch's representative points, and the batch's
    ``reference_points`` that are within the radius of the leaf's bounding box.
    """
    near_bbox_sql = _within_radius_sql(
        "greatest({0} - box.max_{0}, box.min_{0} - {0}, 0)", radius_m
    )
    boundary_points = join_lookup(
        reference_points.withColumnRenamed("leaf", "other"),
        candidates.rim,
        ["other"],
        "inner",
    ).filter(near_bbox_sql)
    candidate_df = candidates.stand_ins.union(
        boundary_points.select(candidates.stand_ins.columns)
    ).withColumn("is_seeker", F.lit(False))
    query_df = join_lookup(
        query_points.drop(*COORDINATES), candidates.batches, ["leaf"], "inner"
    ).withColumn("is_seeker", F.lit(True))
    batches = union_by_name([query_df, candidate_df]).groupBy("leaf", "batch")
    squared_radius = geo.chord_m(radius_m) ** 2
    return batches.applyInArrow(
        lambda points: summarize_batch(points, squared_radius), schema
    )
