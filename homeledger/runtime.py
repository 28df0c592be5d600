"""Spark runtime helpers: shared storage, reliable checkpoints and size limits."""

import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homeledger import folders

TASK_ROWS_CONF = "spark.homeledger.taskRows"
BROADCAST_BYTES_CONF = "spark.homeledger.broadcastBytes"
LOCAL_FOLDER_ENV_VAR = "HOMELEDGER_LOCAL_FOLDER"
OWNER_MARKER = "_HOMELEDGER"
# Below this row count, a separate task or file is not worth the overhead.
MIN_TASK_ROWS = 2500


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may hold. Larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_CONF, "250000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 << 20)))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then uses ``HOMELEDGER_LOCAL_FOLDER``, or else its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = (
            os.environ.get(LOCAL_FOLDER_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new path under the checkpoint folder.

    A rerun overwrites the job's previous output. To protect unrelated data, ``output_dir`` must be
    new, empty or already marked as owned by these jobs.
    """
    if output_dir is None:
        return (
            f"{get_checkpoint_folder(spark)}/homeledger/{job_name}-{uuid.uuid4().hex}"
        )
    folder = str(output_dir).rstrip("/")
    if not folders.exists(spark, f"{folder}/{OWNER_MARKER}"):
        if folders.glob_paths(spark, folder, "*") not in ([], [OWNER_MARKER]):
            raise FileExistsError(
                f"{output_dir} holds files that these jobs did not write. Name another folder."
            )
        folders.touch(spark, f"{folder}/{OWNER_MARKER}")
    return folder


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame materialized to shared storage, with the row count and metrics observed during the write."""

    frame: DataFrame
    rows: int
    measured: Mapping[str, Any]


def _save_with_metrics(
    frame: DataFrame,
    save: Callable[[DataFrame], DataFrame],
    measures: Mapping[str, Column],
) -> Checkpoint:
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    saved_df = save(
        frame.observe(observation, F.count("*").alias("rows"), *metric_exprs)
    )
    metrics = observation.get
    return Checkpoint(saved_df, metrics["rows"], metrics)


def checkpoint(frame: DataFrame, **measures: Column) -> Checkpoint:
    """Materialize ``frame`` and truncate its lineage with a reliable checkpoint, which survives executor loss.

    The row count and the aggregates in ``measures`` are computed in the same pass.
    """
    get_checkpoint_folder(frame.sparkSession)
    return _save_with_metrics(frame, lambda df: df.checkpoint(), measures)


def checkpoint_as_table(
    frame: DataFrame, path: str | None = None, /, **measures: Column
) -> Checkpoint:
    """Like ``checkpoint``, but backed by a Parquet table, for iterative self-joins.

    A regular checkpoint inherits its plan's size estimate. Each self-join squares that estimate, and after
    about twenty iterations Spark spends all its time computing it. A table reports its actual size.
    """
    spark = frame.sparkSession
    path = path or resolve_output_folder(spark, None, "step")

    def save(df: DataFrame) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return _save_with_metrics(frame, save, measures)


def checkpoint_if_reads_from(frame: DataFrame, path: str) -> DataFrame:
    """Return ``frame``, checkpointed first if it reads from ``path``, so that ``path`` is safe to overwrite."""
    spark = frame.sparkSession
    files = map(unquote, frame.inputFiles()) if folders.exists(spark, path) else ()
    return (
        checkpoint(frame).frame
        if any(folders.is_within(spark, file, path) for file in files)
        else frame
    )


def write_and_total(
    frame: DataFrame, write: Callable[[DataFrame], DataFrame], *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return ``write(frame)`` and a single-row DataFrame of the named ``aggregates``, computed in the same pass."""
    result = _save_with_metrics(
        frame, write, {"totals": F.to_json(F.struct(*aggregates))}
    )
    totals = F.from_json(
        F.lit(result.measured["totals"]), frame.agg(*aggregates).schema
    )
    return result.frame, frame.sparkSession.range(0, 1, 1, 1).select(
        totals.alias("totals")
    ).select("totals.*")


def choose_partition_count(
    spark: SparkSession, row_count: int, tasks: int, rows_per_task: int = MIN_TASK_ROWS
) -> int | None:
    """Return the target partition count for ``row_count`` rows, or None if it is at most twice the current ``tasks``."""
    num_partitions = min(
        spark.sparkContext.defaultParallelism, row_count // rows_per_task
    )
    return num_partitions if num_partitions > 2 * tasks else None


def repartition_if_needed(
    df: DataFrame, *partition_columns: str, rows_per_task: int = MIN_TASK_ROWS
) -> DataFrame:
    """Repartition a freshly read table if its scan would leave most of the cluster idle.

    A Parquet row group is read by a single task, which also does all the downstream parsing and writing.
    A table that already has enough partitions, as every large one does, is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    if partition_ids_df.rdd.getNumPartitions() > 2 * parallelism:
        return df
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    num_partitions = choose_partition_count(
        df.sparkSession, sum(partition_sizes), len(partition_sizes), rows_per_task
    )
    return df.repartition(num_partitions, *partition_columns) if num_partitions else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small ones use the task slots a large one leaves idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
