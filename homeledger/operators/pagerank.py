"""Weighted PageRank with a guaranteed error bound.

Because teleportation and dangling nodes both distribute rank uniformly, the scores are proportional
to the solution of ``visits = 1 + damping * inflow(visits)``. Each node tracks its accumulated visits
and its residual: rank received but not yet propagated. The maximum residual bounds every node's
relative error, so the convergence criterion guarantees the tolerance.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators.joins import join_lookup, broadcast_if_small, lookup_table
from homeledger.operators.ordering import with_row_ids
from homeledger.runtime import Checkpoint, checkpoint, get_max_task_rows

STEPS_PER_CHECKPOINT = 8


def _propagate_residual(
    state: DataFrame, transitions: DataFrame, step: int, salted: bool
) -> DataFrame:
    """Propagate each node's residual ``r<step>`` along its edges and add the result as ``r<step + 1>``.

    Self-loops carry the other columns forward, so the query plan reads ``state`` only once.
    """
    passthrough_aggs = [
        F.expr(f"max(if(node = target, {name}, NULL)) AS {name}")
        for name in state.columns[1:]
    ]
    if salted:
        contributions = state.withColumn(
            "lane", F.expr("explode(sequence(0, lanes - 1))")
        ).join(transitions, ["node", "lane"])
    else:
        contributions = state.join(transitions, "node")
    next_state = contributions.groupBy("target").agg(
        *passthrough_aggs, F.expr(f"sum(r{step} * share) AS r{step + 1}")
    )
    return next_state.withColumnRenamed("target", "node")


def _combine_residuals(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"r{step} * {float(weight)!r}D" for step, weight in enumerate(weights)
        )
    )


def _apply_residuals(state: Checkpoint) -> tuple[DataFrame, float]:
    """Accumulate a batch of residuals into ``visits``; return the new state and its maximum residual.

    Any affine combination of the iterates (weights summing to 1) is a valid state. The least-squares
    extrapolation is usually much closer to convergence than the last iterate, but is used only if
    its residual is smaller.
    """
    steps = range(STEPS_PER_CHECKPOINT + 1)
    gram_matrix = np.array(
        [[state.measured[f"r{min(i, j)}_r{max(i, j)}"] for j in steps] for i in steps]
    )
    last_weights = np.eye(len(steps))[-1]
    diff_matrix = np.diff(np.eye(len(steps)), axis=0)
    coefficients = np.linalg.lstsq(
        diff_matrix @ gram_matrix @ diff_matrix.T,
        -diff_matrix @ gram_matrix @ last_weights,
        rcond=1e-14,
    )[0]
    candidates = [last_weights, last_weights + coefficients @ diff_matrix]

    norms = [
        F.struct(
            F.sum(F.abs(_combine_residuals(weights))),
            F.max(F.abs(_combine_residuals(weights))),
        )
        for weights in candidates
    ]
    (_, max_residual), weights = min(
        zip(state.frame.agg(*norms).first(), candidates),
        key=lambda candidate: candidate[0],
    )
    visits = F.col("visits") + _combine_residuals(1 - np.cumsum(weights))
    return (
        state.frame.select(
            "node",
            "lanes",
            visits.alias("visits"),
            _combine_residuals(weights).alias("r0"),
        ),
        max_residual,
    )


def _build_transitions(
    edges: DataFrame, nodes: Checkpoint, damping: float
) -> DataFrame:
    """Return each edge's damped transition probability (``share``) by node ID, plus a zero-weight self-loop per node."""
    with_target_ids = join_lookup(
        edges.withColumnRenamed("target", "name"), nodes, ["name"], "inner"
    )
    indexed_edges = join_lookup(
        with_target_ids.selectExpr("source AS name", "node AS target", "weight"),
        nodes,
        ["name"],
        "inner",
    )
    share_sql = f"{damping}D * weight / out_weight AS share"
    transitions = indexed_edges.selectExpr(
        "node", "pmod(hash(target), lanes) AS lane", "target", share_sql
    )
    return transitions.union(nodes.frame.selectExpr("node", "0", "node", "0D"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank from edges with ``source``, ``target`` and ``weight`` columns.

    Returns ``name``, ``in_weight``, ``out_weight`` and ``score`` for each node. Scores sum to 1 and have
    a relative error of at most twice ``tolerance``. To avoid skew from high-degree nodes, their
    outgoing edges are salted (``lane`` is the salt) and contributions are summed before the shuffle.
    """
    max_task_rows = get_max_task_rows(edges.sparkSession)
    edges = checkpoint(edges).frame
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (name, leaves)", "weight"
    )
    node_totals = endpoints.groupBy("name").agg(
        F.expr("sum(if(leaves, 0, weight)) AS in_weight"),
        F.expr("sum(if(leaves, weight, 0)) AS out_weight"),
        F.expr(f"int(count_if(leaves) div {max_task_rows}) + 1 AS lanes"),
    )
    nodes = lookup_table(with_row_ids(node_totals, "name", "node"))
    if not nodes.rows:
        return nodes.frame.selectExpr(
            "name", "in_weight", "out_weight", "double(NULL) AS score"
        )

    transitions = lookup_table(_build_transitions(edges, nodes, damping))
    salted = (
        transitions.rows > max_task_rows
        and not nodes.frame.filter("lanes > 1").isEmpty()
    )
    state = nodes.frame.selectExpr("node", "lanes", "0D AS visits", "1D AS r0")
    max_residual = 1.0
    steps = range(STEPS_PER_CHECKPOINT + 1)
    dot_products = {
        f"r{i}_r{j}": F.expr(f"sum(r{i} * r{j})") for i in steps for j in steps[i:]
    }
    while max_residual > tolerance:
        for step in steps[:-1]:
            state = _propagate_residual(
                state, broadcast_if_small(transitions), step, salted
            )
        state, max_residual = _apply_residuals(checkpoint(state, **dot_products))

    total_visits = state.agg(F.sum("visits")).first()[0]
    scores = state.select("node", (F.col("visits") / total_visits).alias("score"))
    return nodes.frame.join(scores, "node").select(
        "name", "in_weight", "out_weight", "score"
    )
