"""Shared Spark helpers for the operators: row keys, intermediate tables and per-worker caching."""

import gc
import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import folders
from homeledger.functions.quoting import identifier
from homeledger.runtime import Checkpoint, checkpoint_as_table, get_checkpoint_folder
from homeledger.session import temporary_settings

ROW_KEY = ["row_id", "row_tag"]
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def row_key(id_column: str, *content_columns: str) -> list[Column]:
    """Build the two non-null ``ROW_KEY`` columns, which distinguish different rows with duplicate or null IDs."""
    row_id = F.col(id_column).cast("bigint")
    return [
        F.coalesce(row_id, F.lit(0)).alias("row_id"),
        F.xxhash64(row_id, *content_columns).alias("row_tag"),
    ]


def join_results(
    df: DataFrame, join_key: list[Column], results_df: DataFrame
) -> DataFrame:
    """Left-join ``results_df``, unique on ``ROW_KEY``, to its source rows, replacing columns of the same name."""
    result_columns = [name for name in results_df.columns if name not in ROW_KEY]
    df = df.drop(*result_columns)
    aliased = [
        F.col(identifier(name)).alias(f"own_{index}")
        for index, name in enumerate(df.columns)
    ]
    return (
        df.select(*join_key, *aliased)
        .join(results_df, ROW_KEY, "left")
        .drop(*ROW_KEY)
        .toDF(*df.columns, *result_columns)
    )


def aggregate_by_key(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` by the numeric ``keys``, in a form that can be joined back to skewed data.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The keys
    are therefore returned as aggregates too, which forces Spark to reshuffle this small side.
    """
    grouped = df.groupBy(*(F.col(key).alias(f"_{key}") for key in keys))
    return grouped.agg(*(F.min(key).alias(key) for key in keys), *aggregates).drop(
        *(f"_{key}" for key in keys)
    )


def estimate_task_count(
    spark: SparkSession, total_work: int, work_per_task: int
) -> int:
    """Return a task count that targets ``work_per_task`` and is at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )


class ScratchTables:
    """Intermediate tables for a single operator run.

    A saved table survives executor loss, so its upstream shuffle files are deleted immediately.
    """

    def __init__(self, folder: str):
        self._paths = (f"{folder}/{index}" for index in itertools.count())

    def save(self, df: DataFrame, **metrics: Column) -> Checkpoint:
        """Checkpoint ``df`` as a table, computing the aggregate ``metrics`` in the same pass."""
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return checkpoint_as_table(df, next(self._paths), **metrics)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchTables]:
    """Yield temporary ``ScratchTables`` in the shared folder. Results used after the block must be checkpointed."""
    with folders.temporary_subfolder(spark, get_checkpoint_folder(spark)) as folder:
        yield ScratchTables(folder)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Return a getter for ``factory(*args)``, which is built once per Python worker and reused across tasks.

    ``args`` is broadcast, so its size must not depend on the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"model": args})

    def get_or_create() -> Any:
        state = broadcast.value
        if "built" not in state:
            # Reference cycles may still hold objects that an earlier job built on this worker.
            gc.collect()
            state["built"] = factory(*state["model"])
        return state["built"]

    return get_or_create
