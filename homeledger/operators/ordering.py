"""Row numbering and lag/lead for large or skewed groups.

A window function sorts each group in a single task. Oversized groups are range-partitioned into blocks,
each block is windowed separately, and the results are combined using one summary row per block.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.joins import join_lookup, find_skewed_keys
from homeledger.runtime import Checkpoint, checkpoint, get_max_task_rows


def with_row_ids(grouped: DataFrame, key: str, output_column: str) -> DataFrame:
    """Assign unique IDs to aggregated rows, in no particular order. Checkpoint the result before use.

    Sorting by the grouping ``key`` first keeps the IDs deterministic if a partition is recomputed.
    """
    return grouped.sortWithinPartitions(key).withColumn(
        output_column, F.monotonically_increasing_id()
    )


def assign_range_blocks(
    frame: DataFrame, order_by: Sequence[Column | str], block_count: int
) -> DataFrame:
    """Range-partition rows by ``order_by`` into roughly equal blocks and add the partition ID as ``block``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    """
    partitioned = frame.repartitionByRange(max(block_count, 1), *order_by)
    return checkpoint(partitioned.withColumn("block", F.spark_partition_id())).frame


def add_row_numbers(
    source: Checkpoint, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``, as ``output_column``."""
    block_count = math.ceil(source.rows / get_max_task_rows(source.frame.sparkSession))
    blocks = assign_range_blocks(source.frame, order_by, block_count)
    local_row_number = (
        F.row_number()
        .over(Window.partitionBy("block").orderBy(*order_by))
        .cast("bigint")
    )
    if block_count <= 1:
        return blocks.withColumn(output_column, local_row_number).drop("block")
    rows_before = F.sum("count").over(Window.orderBy("block")) - F.col("count")
    offsets = (
        blocks.groupBy("block").count().select("block", rows_before.alias("_offset"))
    )
    numbered = join_lookup(
        blocks.withColumn(output_column, local_row_number), offsets, ["block"]
    )
    return numbered.withColumn(
        output_column, F.col(output_column) + F.col("_offset")
    ).drop("block", "_offset")


def _add_window_columns(
    frame: DataFrame, keys: Sequence[str], order_by: str, value: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return frame.withColumns(
        {
            "rows_from_here": F.count("*").over(unbounded_window)
            - F.row_number().over(window)
            + 1,
            "previous": F.lag(value).over(window),
            "following": F.lead(value).over(window),
        }
    )


def add_sequence_columns(
    source: Checkpoint, keys: Sequence[str], order_by: str, value: str
) -> DataFrame:
    """Add lag, lead and remaining-row columns per group. ``order_by`` must be unique within each group.

    ``previous`` and ``following`` are the lag and lead of the ``value`` column, which must be non-null.
    ``rows_from_here`` counts the rows from the current row to the end of the group, inclusive.
    """
    skewed_keys = find_skewed_keys(source.frame, keys, source.rows)
    if skewed_keys is None:
        return _add_window_columns(source.frame, keys, order_by, value)

    non_skewed = _add_window_columns(
        join_lookup(source.frame, skewed_keys, keys, "left_anti"), keys, order_by, value
    )
    skewed_row_count = skewed_keys.frame.agg(F.sum("group_rows")).first()[0]
    block_count = math.ceil(
        skewed_row_count / get_max_task_rows(source.frame.sparkSession)
    )
    blocks = assign_range_blocks(
        join_lookup(source.frame, skewed_keys, keys, "left_semi"),
        [*keys, order_by],
        block_count,
    )

    block_keys = [*keys, "block"]
    block_stats = blocks.groupBy(*block_keys).agg(
        F.count("*").alias("size"),
        F.min_by(value, order_by).alias("first"),
        F.max_by(value, order_by).alias("last"),
    )
    reverse_window = Window.partitionBy(*keys).orderBy(F.desc("block"))
    boundaries = block_stats.select(
        *block_keys,
        (F.sum("size").over(reverse_window) - F.col("size")).alias("_rows_after"),
        F.lead("last").over(reverse_window).alias("_before"),
        F.lag("first").over(reverse_window).alias("_after"),
    )
    skewed = join_lookup(
        _add_window_columns(blocks, block_keys, order_by, value), boundaries, block_keys
    ).withColumns(
        {
            "rows_from_here": F.col("rows_from_here") + F.col("_rows_after"),
            "previous": F.coalesce("previous", "_before"),
            "following": F.coalesce("following", "_after"),
        }
    )
    return non_skewed.unionByName(skewed.select(*non_skewed.columns))
