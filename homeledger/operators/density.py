"""Exact density-based clustering (DBSCAN) of sales by location.

All points in a grid cell are neighbours, so its core points always share a cluster. Clusters are
therefore connected components of the cell graph, which is far smaller than the point graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.kernels.reach import link_to_cores, weigh_neighbours
from homeledger.operators import radius
from homeledger.operators.components import add_component_labels
from homeledger.operators.joins import join_lookup
from homeledger.runtime import checkpoint, get_max_task_rows

LEAF_POINTS = 32_768


def _link_core_cells(
    candidates: radius.NeighborCandidates, points: DataFrame, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    """Return edges between cells with neighbouring core points, and one cell per nearby cluster for border points.

    A fully covered tile contains only core points of one cluster, so one representative point is enough.
    """
    schema = "is_core boolean, seeker bigint, square bigint"
    links = radius.summarize_neighbor_batches(
        candidates, points, points.filter("is_core"), radius_m, link_to_cores, schema
    )
    links = checkpoint(links).frame
    edges = links.filter("is_core").selectExpr("seeker AS a", "square AS b")
    return edges, links.filter("NOT is_core").selectExpr("seeker AS point", "square")


def _label_cell_clusters(core_points: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each cell containing core points with its ``cluster``, the minimum connected core point ID."""
    core_cells = core_points.groupBy("square").agg(F.min("point").alias("point"))
    components = checkpoint(
        add_component_labels(core_cells, "square", edges, "component")
    ).frame
    cluster_ids = components.groupBy("component").agg(F.min("point").alias("cluster"))
    return join_lookup(components, cluster_ids, ["component"]).select(
        "square", "cluster"
    )


def density_clusters(
    sales: DataFrame,
    radius_m: float,
    min_neighbours: int,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Compute ``neighbours``, ``is_core`` and ``cluster`` for each ``listingkey`` with coordinates in the region.

    A sale is a core point if at least ``min_neighbours`` sales, including itself, lie within the radius.
    Core sales within the radius of each other form a cluster, identified by its minimum core key. Non-core
    sales are assigned the lowest cluster ID within their radius, if any.
    """
    sales = checkpoint(sales.select("listingkey", *radius.COORDINATES)).frame
    distinct_points = checkpoint(
        radius.aggregate_distinct_points(sales, radius_m)
    ).frame
    tree = radius.build_tile_tree(
        distinct_points, min(leaf_points, get_max_task_rows(sales.sparkSession))
    )
    candidates = radius.find_neighbor_candidates(tree, radius_m, min_neighbours)

    schema = "point bigint, weight bigint"
    weights = radius.summarize_neighbor_batches(
        candidates, tree.points, tree.points, radius_m, weigh_neighbours, schema
    )
    with_counts = tree.points.join(
        weights.groupBy("point").agg(F.sum("weight").alias("neighbours")), "point"
    )
    points = checkpoint(
        with_counts.withColumn("is_core", F.col("neighbours") >= min_neighbours)
    ).frame
    core_points = points.filter("is_core").select("point", "square")

    edges, border_points = _link_core_cells(candidates, points, radius_m)
    memberships = join_lookup(
        core_points.union(border_points),
        _label_cell_clusters(core_points, edges),
        ["square"],
    )
    clusters = memberships.groupBy("point").agg(F.min("cluster").alias("cluster"))

    results = points.join(clusters, "point", "left").select(
        *radius.COORDINATES, "neighbours", "is_core", "cluster"
    )
    return join_lookup(sales, results, radius.COORDINATES).drop(*radius.COORDINATES)
