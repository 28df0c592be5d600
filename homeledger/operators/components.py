"""Connected components of graphs of any size and diameter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.kernels.graphs import label_components
from homeledger.operators.joins import join_lookup, lookup_table
from homeledger.runtime import (
    Checkpoint,
    checkpoint,
    checkpoint_as_table,
    get_max_task_rows,
)


def link_sharers(rows: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Build edges ``a``-``b`` connecting nodes with the same ``keys``. Nulls never match.

    Each node links to its group's minimum node, so a group of n needs n - 1 edges rather than all pairs.
    """
    keyed = rows.select(node, *keys).dropna()
    groups = keyed.groupBy(*keys).agg(
        F.min(node).alias("_first"), F.max(node).alias("_last")
    )
    shared_keys = groups.filter("_first != _last").drop("_last")
    return join_lookup(keyed, shared_keys, keys, "inner").selectExpr(
        f"{node} AS a", "_first AS b"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_graph(edges: DataFrame, iteration: int) -> tuple[Checkpoint, Checkpoint]:
    """Merge each node into the lowest-ranked of itself and its neighbours; return the mapping and remaining edges.

    The first iteration ranks by node ID, which collapses the star graphs from ``link_sharers`` in one pass.
    Later iterations rank by hash, so that even a long chain shrinks by a constant fraction each time.
    """
    adjacency = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
    adjacency = adjacency.selectExpr("node", "explode(array(a, b)) AS other")
    sort_key = F.xxhash64("other", F.lit(iteration)) if iteration else F.col("other")
    mapping = lookup_table(
        adjacency.groupBy("node").agg(F.min_by("other", sort_key).alias("into"))
    )
    for endpoint in ("a", "b"):
        remapped = join_lookup(
            edges.withColumnRenamed(endpoint, "node"), mapping, ["node"]
        )
        edges = remapped.drop("node").withColumnRenamed("into", endpoint)
    return mapping, checkpoint_as_table(_normalize_edges(edges))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in the bigint edges ``a``-``b`` with the minimum node ID of its ``component``.

    The graph is contracted with joins until the remaining edges can be labelled in a single task. Labels
    are then propagated back through the contractions. Every iteration is checkpointed.
    """
    remaining = checkpoint(_normalize_edges(edges))
    mappings = []
    while remaining.rows > get_max_task_rows(edges.sparkSession):
        mapping, remaining = _contract_graph(remaining.frame, len(mappings))
        mappings.append(mapping.frame)

    labels = remaining.frame.groupBy().applyInArrow(
        label_components, "node bigint, component bigint"
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        propagated = join_lookup(
            mapping, labels.withColumnRenamed("node", "into"), ["into"]
        )
        labels = propagated.selectExpr("node", "coalesce(component, into) AS component")
    labels = checkpoint(labels).frame
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return join_lookup(labels, min_nodes, ["component"]).selectExpr(
        "node", "smallest AS component"
    )


def add_component_labels(
    nodes: DataFrame, node: str, edges: DataFrame, output_column: str
) -> DataFrame:
    """Add the minimum node ID of each row's component as ``output_column``. Rows must be unique by ``node``."""
    labels = connected_components(edges).toDF(node, output_column)
    return nodes.join(labels, node, "left").withColumn(
        output_column, F.coalesce(output_column, node)
    )
