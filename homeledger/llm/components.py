"""Join-based connected components for graphs of any size.

Each iteration runs the connect, shortcut and alter steps of algorithm A in Liu and Tarjan, "Simple Concurrent
Labeling Algorithms for Connected Components" (2019). Near-duplicate clusters converge in two to four iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.frames import ScratchTables, aggregate_by_key, estimate_task_count
from homeledger.runtime import get_max_task_rows


def find_component_roots(edges_df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return each non-root ``node`` of the edges (``a``, ``b``) with its smallest reachable node as ``component``.

    A node's parent is its smallest neighbour. Parent edges are redirected to the grandparent, and all other
    edges to the parents of their endpoints, until convergence. High-degree nodes cost no more than others:
    parents are pre-aggregated, and adaptive query execution splits skewed joins.
    """
    oriented_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS component"
    )
    state = scratch.save(oriented_df.distinct(), moved=F.count("*"))
    while state.measured["moved"]:
        current_df = state.frame.select("node", "component")
        parents_df = aggregate_by_key(
            current_df, ["node"], F.min("component").alias("parent")
        )
        joined_df = current_df.join(parents_df, "node").join(
            parents_df.toDF("component", "above"), "component", "left"
        )
        endpoints_df = joined_df.selectExpr(
            "if(component = parent, node, parent) AS a",
            "coalesce(above, component) AS b",
            "component != parent OR above IS NOT NULL AS moved",
        )
        grouped = endpoints_df.groupBy(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
        )
        updated_df = grouped.agg(F.max("moved").alias("moved")).filter(
            "node != component"
        )
        num_tasks = estimate_task_count(
            edges_df.sparkSession, state.rows, get_max_task_rows(edges_df.sparkSession)
        )
        state = scratch.save(updated_df.coalesce(num_tasks), moved=F.count_if("moved"))
    return state.frame.select("node", "component")
