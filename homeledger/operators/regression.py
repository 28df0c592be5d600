"""Ridge regression with numeric and categorical features.

Spark aggregates the rows into sparse normal equations, whose size depends on the number of category
levels rather than the row count. A fitted model is a DataFrame of ``term``, ``level`` and ``coefficient``,
so it can be stored, inspected and joined like any other table, regardless of cardinality.
"""

import itertools
import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger import folders
from homeledger.operators.joins import join_lookup, lookup_table
from homeledger.runtime import (
    checkpoint,
    checkpoint_as_table,
    run_concurrently,
    get_checkpoint_folder,
    get_max_task_rows,
)

INTERCEPT = "constant"
RELATIVE_TOLERANCE = 1e-12
MAX_ITERATIONS = 5000

# A matrix entry is only three numbers, so this many entries fit in the memory of one table row.
ENTRIES_PER_TASK_ROW = 8
# Preconditioner block size: how many of the most used coefficients each join-based iteration solves exactly.
CORE_UNKNOWNS = 1400


@dataclass(frozen=True)
class Terms:
    """Feature columns, each mapped to its L2 penalty.

    ``slopes`` are non-null double columns. ``effects`` are categorical columns, where null is treated
    as its own level. An unpenalized intercept is always included.
    """

    slopes: Mapping[str, float]
    effects: Mapping[str, float]


def _unknown(term: str, level: str) -> str:
    """Return a SQL expression that hashes a term and level into a coefficient ID."""
    return f"xxhash64({term}, {level} IS NULL, {level})"


def _feature_specs(terms: Terms) -> list[tuple[str, str, str, float]]:
    """Return each feature's term, level and value as SQL expressions, along with its penalty."""
    return [
        (f"'{INTERCEPT}'", "string(NULL)", "1D", 0.0),
        *(
            (f"'{name}'", "string(NULL)", name, penalty)
            for name, penalty in terms.slopes.items()
        ),
        *(
            (f"'{name}'", f"string({name})", "1D", penalty)
            for name, penalty in terms.effects.items()
        ),
    ]


def fit(df: DataFrame, target_col: str, terms: Terms) -> DataFrame:
    """Fit a model that minimizes the squared errors plus the L2 penalties. ``df`` is scanned twice."""
    features = ", ".join(
        f"struct({_unknown(term, level)} AS unknown, {value} AS value,"
        f" {term} AS term, {level} AS level, {penalty}D AS penalty)"
        for term, level, value, penalty in _feature_specs(terms)
    )
    exploded = df.selectExpr(target_col, f"array({features}) AS features").selectExpr(
        "*", "inline_outer(features)"
    )
    unknowns = exploded.groupBy("unknown", "term", "level", "penalty").agg(
        F.expr("greatest(sum(value * value) + penalty, 1e-300) AS diagonal"),
        F.expr(f"sum(value * {target_col}) AS goal"),
    )
    feature_pairs = exploded.selectExpr(
        "unknown", "value", "explode_outer(features) AS other"
    )
    entries = (
        feature_pairs.filter("unknown < other.unknown")
        .groupBy("unknown", F.col("other.unknown").alias("partner"))
        .agg(F.expr("sum(value * other.value) AS entry"))
    )
    unknowns, entries = run_concurrently(
        df.sparkSession, partial(checkpoint, unknowns), partial(checkpoint, entries)
    )

    spark = df.sparkSession
    if entries.rows <= ENTRIES_PER_TASK_ROW * get_max_task_rows(spark):
        solution = _solve_in_memory(
            unknowns.frame.select("unknown", "diagonal", "goal"), entries.frame
        )
    else:
        with folders.temporary_subfolder(
            spark, get_checkpoint_folder(spark)
        ) as temp_dir:
            solution = checkpoint(
                _solve_with_joins(unknowns.frame, entries.frame, temp_dir)
            ).frame
    return unknowns.frame.join(solution, "unknown").select(
        "term", "level", "coefficient"
    )


def _solve_in_memory(unknowns: DataFrame, entries: DataFrame) -> DataFrame:
    """Solve a system known to fit in driver memory using preconditioned conjugate gradients."""
    ids, diagonal, residual = (
        column.to_numpy() for column in unknowns.toArrow().sort_by("unknown").columns
    )
    row_ids, col_ids, values = (
        column.to_numpy() for column in entries.toArrow().columns
    )
    row_idx, col_idx = np.searchsorted(
        ids, [np.append(row_ids, col_ids), np.append(col_ids, row_ids)]
    )
    values = np.tile(values, 2)

    solution = np.zeros(len(ids))
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(MAX_ITERATIONS):
        if norm_sq <= RELATIVE_TOLERANCE**2 * initial_norm_sq:
            return unknowns.sparkSession.createDataFrame(
                pa.table({"unknown": ids, "coefficient": solution})
            )
        matvec = diagonal * direction + np.bincount(
            row_idx, values * direction[col_idx], len(ids)
        )
        step_size = norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    raise ArithmeticError("The regression did not converge.")


def _build_block_preconditioner(
    unknowns: DataFrame, entries: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """Return the least regularized unknowns, indexed by ``place``, and the inverse of their matrix block.

    These are the intercept, the slopes and the frequent levels. When such terms are collinear, only a small
    penalty distinguishes them, which slows convergence without this preconditioner.
    """
    ranked = unknowns.orderBy(F.expr("penalty / diagonal"), "unknown").select(
        "unknown", "diagonal"
    )
    least_regularized = ranked.limit(CORE_UNKNOWNS).toArrow().sort_by("unknown")
    ids = least_regularized["unknown"].to_numpy()
    scale = least_regularized["diagonal"].to_numpy() ** -0.5
    block_index = F.broadcast(
        unknowns.sparkSession.createDataFrame(
            pa.table({"unknown": ids, "place": range(len(ids))})
        )
    )
    partner_index = block_index.withColumnRenamed("unknown", "partner")
    block_entries = (
        entries.join(block_index, "unknown", "left_semi")
        .join(partner_index, "partner", "left_semi")
        .toArrow()
    )
    row_idx, col_idx = (
        np.searchsorted(ids, block_entries[id_col].to_numpy())
        for id_col in ("unknown", "partner")
    )
    # Add jitter to the diagonal so the block stays invertible when unpenalized terms are collinear.
    block = (1 + 1e-6) * np.eye(len(ids))
    block[row_idx, col_idx] = block[col_idx, row_idx] = (
        block_entries["entry"].to_numpy() * scale[row_idx] * scale[col_idx]
    )
    # Avoid linalg.inv, which hangs with some OpenBLAS builds after the process has forked to start the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(block)
    return (
        block_index,
        scale[:, None] * (eigenvectors / eigenvalues @ eigenvectors.T) * scale,
    )


def _solve_with_joins(
    unknowns: DataFrame, entries: DataFrame, temp_dir: str
) -> DataFrame:
    """Solve the system with distributed conjugate gradients, using ``_build_block_preconditioner``.

    The vectors and matrix are DataFrames. The matrix is not shuffled as long as a vector can be broadcast.
    """
    matrix = entries.union(entries.select("partner", "unknown", "entry"))
    block_index, block_inverse = _build_block_preconditioner(unknowns, entries)
    paths = (f"{temp_dir}/{i}" for i in itertools.count())

    def checkpoint_and_precondition(state: DataFrame) -> tuple[DataFrame, float]:
        """Checkpoint the state, add the preconditioned residual ``descent``, and also return dot(residual, descent)."""
        checkpointed = checkpoint_as_table(
            state,
            next(paths),
            core=F.expr(
                "to_json(sort_array(collect_list(if(place >= 0, struct(place, residual), NULL))).residual)"
            ),
            rest=F.expr("sum(if(place >= 0, 0, residual * residual / diagonal))"),
        )
        residual = np.array(json.loads(checkpointed.measured["core"]))
        preconditioned = block_inverse @ residual
        preconditioned_array = F.from_json(
            F.lit(json.dumps(preconditioned.tolist())), "array<double>"
        )
        descent = F.coalesce(
            preconditioned_array[F.col("place")], F.col("residual") / F.col("diagonal")
        )
        return (
            checkpointed.frame.withColumn("descent", descent),
            float(residual @ preconditioned) + checkpointed.measured["rest"],
        )

    static_cols = "unknown", "diagonal", "place"
    initial_exprs = "0D AS coefficient", "goal AS residual", "0D AS direction"
    state, norm_sq = checkpoint_and_precondition(
        unknowns.join(block_index, "unknown", "left").selectExpr(
            *static_cols, *initial_exprs
        )
    )
    prev_norm_sq = initial_norm_sq = norm_sq
    for _ in range(MAX_ITERATIONS):
        if norm_sq <= RELATIVE_TOLERANCE**2 * initial_norm_sq:
            return state.select("unknown", "coefficient")
        with_direction = state.withColumn(
            "direction", F.expr(f"descent + {norm_sq / prev_norm_sq!r}D * direction")
        )
        off_diagonal = join_lookup(
            matrix,
            with_direction.selectExpr("unknown AS partner", "direction"),
            ["partner"],
            "inner",
        )
        diagonal = with_direction.drop("descent").withColumn(
            "image", F.expr("diagonal * direction")
        )
        products = diagonal.unionByName(
            off_diagonal.selectExpr("unknown", "entry * direction AS image"),
            allowMissingColumns=True,
        )
        matvec = products.groupBy("unknown").agg(
            *(F.sum(name).alias(name) for name in diagonal.columns[1:])
        )
        matvec = checkpoint(matvec, curvature=F.expr("sum(direction * image)"))
        step_size = f"{norm_sq / matvec.measured['curvature']!r}D"
        update_exprs = (
            f"coefficient + {step_size} * direction AS coefficient",
            f"residual - {step_size} * image AS residual",
        )
        prev_norm_sq, (state, norm_sq) = norm_sq, checkpoint_and_precondition(
            matvec.frame.selectExpr(*static_cols, *update_exprs, "direction")
        )
    raise ArithmeticError("The regression did not converge.")


def predict(
    df: DataFrame, model: DataFrame, terms: Terms, output_col: str
) -> DataFrame:
    """Add the prediction as ``output_col``. Unseen levels contribute zero; an empty model predicts null."""
    numeric_terms = model.filter(F.col("term").isin(INTERCEPT, *terms.slopes))
    coefficients = dict(numeric_terms.select("term", "coefficient").collect())
    if not coefficients:
        return df.withColumn(output_col, F.lit(None).cast("double"))

    prediction = sum(
        (coefficients[slope] * F.col(slope) for slope in terms.slopes),
        F.lit(coefficients[INTERCEPT]),
    )
    df = df.withColumn(output_col, prediction)
    effects = model.selectExpr("term", "level AS _level", "coefficient AS _effect")
    lookup_tasks = (
        partial(lookup_table, effects.filter(F.col("term") == term).drop("term"))
        for term in terms.effects
    )
    for term, lookup in zip(
        terms.effects, run_concurrently(df.sparkSession, *lookup_tasks)
    ):
        df = join_lookup(
            df.withColumn("_level", F.col(term).cast("string")), lookup, ["_level"]
        )
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + coalesce(_effect, 0)")
        ).drop("_level", "_effect")
    return df
