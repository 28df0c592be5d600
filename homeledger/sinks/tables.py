"""Read and write Parquet tables, optionally partitioned by source month."""

import hashlib
import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from homeledger import folders
from homeledger.runtime import (
    choose_partition_count,
    run_concurrently,
    repartition_if_needed,
)

MONTH_FOLDER = "month_folder"


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return the stored copy."""
    spark = frame.sparkSession
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    if partition_by and not folders.glob_paths(spark, path, f"{partition_by}=*"):
        # An empty partitioned write produces no data files, so add one from which readers can infer the schema.
        frame.drop(partition_by).limit(0).write.parquet(f"{path}/{partition_by}=none")
    folders.write_success_marker(spark, path)
    stored_df = spark.read.schema(frame.schema).parquet(path)
    return (
        stored_df.to(frame.schema.toNullable())
        if stored_df.columns != frame.columns
        else stored_df
    )


def _month_folder() -> Column:
    """Return the partition value for ``source_month``. Non-YYYYMM values are hashed, as they may not be path-safe."""
    month = F.col("source_month")
    return F.when(month.rlike(r"^[0-9]{6}\z"), month).otherwise(
        F.concat(F.lit("other-"), F.sha2(month, 256))
    )


def _folder_of(month: str) -> str:
    return (
        month
        if re.fullmatch("[0-9]{6}", month)
        else "other-" + hashlib.sha256(month.encode()).hexdigest()
    )


def repartition_by_month(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table for ``write_by_month``, where each task writes one file per month it holds.

    Shuffles only if parallelism is too low or months are scattered across partitions.
    """
    if "source_month" not in df.columns:
        return repartition_if_needed(df)
    rows_per_file_df = df.groupBy(
        F.spark_partition_id().alias("task"), "source_month"
    ).count()
    file_count, task_count, month_count, row_count = rows_per_file_df.selectExpr(
        "count(*)",
        "size(collect_set(task))",
        "size(collect_set(source_month))",
        "coalesce(sum(count), 0)",
    ).first()
    if num_partitions := choose_partition_count(df.sparkSession, row_count, task_count):
        return df.repartition(num_partitions, "source_month")
    return (
        df.hint("rebalance", "source_month")
        if file_count > 2 * (task_count + month_count)
        else df
    )


def write_by_month(frame: DataFrame, path: str) -> DataFrame:
    """Write a full table partitioned by source month and return the stored copy.

    Unlike the closing month, the source month is never null, and it is the unit in which the
    feed is re-ingested. A table without that column is written unpartitioned.
    """
    if "source_month" not in frame.columns:
        return write_table(frame, path)
    return write_table(
        frame.withColumn(MONTH_FOLDER, _month_folder()), path, MONTH_FOLDER
    ).drop(MONTH_FOLDER)


def read_months(
    spark: SparkSession, path: str, months: Iterable[str] | None = None
) -> DataFrame:
    """Read a month-partitioned table with the merged schema of all partitions, scanning only ``months`` if given."""
    stored_df = spark.read.option("mergeSchema", True).parquet(path).drop(MONTH_FOLDER)
    if months is None:
        return stored_df
    partitioned_df = spark.read.schema(
        stored_df.schema.toNullable().add(MONTH_FOLDER, "string")
    ).parquet(path)
    return partitioned_df.filter(
        F.col(MONTH_FOLDER).isin([*map(_folder_of, months)])
    ).drop(MONTH_FOLDER)


def source_months(frame: DataFrame) -> list[str]:
    """Return the distinct source months in ascending order."""
    return sorted(
        row.source_month for row in frame.select("source_month").distinct().collect()
    )


def replace_months(
    frame: DataFrame,
    path: str,
    months: Iterable[str] = (),
    writer: Callable[[DataFrame], DataFrameWriter] = lambda df: df.write.format(
        "parquet"
    ),
) -> None:
    """Overwrite the month partitions present in ``frame`` and leave all others untouched.

    Dynamic partition overwrite stages all new files before swapping any partition, so rerunning
    after an interruption is idempotent. Any of ``months`` with no rows in ``frame`` is overwritten
    with an empty partition, as it would otherwise keep its stale rows.
    """
    observation = Observation()
    output_df = frame.withColumn(MONTH_FOLDER, _month_folder())
    observed_df = output_df.observe(
        observation, F.collect_set(MONTH_FOLDER).alias("folders")
    )
    writer(observed_df).save(
        path,
        mode="overwrite",
        partitionBy=MONTH_FOLDER,
        partitionOverwriteMode="dynamic",
    )

    def write_empty_partition(name: str) -> None:
        writer(frame.limit(0)).save(f"{path}/{MONTH_FOLDER}={name}", mode="overwrite")

    empty_partitions = set(map(_folder_of, months)) - set(observation.get["folders"])
    run_concurrently(
        frame.sparkSession,
        *(partial(write_empty_partition, name) for name in empty_partitions),
    )
