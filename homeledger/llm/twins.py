"""Skew-aware handling of duplicate keys, where a single key may account for a large share of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.joins import join_lookup, lookup_table
from homeledger.runtime import checkpoint, get_max_task_rows


class DuplicateKeys:
    """Tracks the values of ``keys`` that occur in more than one row of ``df``.

    Keys are counted once, on a narrow projection. The methods then accept the same rows with any other
    columns and spread hot keys across many tasks. Tables without duplicate keys skip that overhead.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._repeated = lookup_table(
            df.groupBy(*keys).count().filter("count > 1"), largest=F.max("count")
        )
        self._largest = self._repeated.measured["largest"]

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, a 1-based row number within each key, in arbitrary order."""
        first_row_number = F.lit(1).cast("bigint")
        if not self._repeated.rows:
            return df.withColumn(output_col, first_row_number)
        unique_df, duplicates_df = (
            join_lookup(df, self._repeated, self._keys, how, self._largest)
            for how in ("anti", "semi")
        )

        # Checkpoint the chunk ids, because a recomputed task could assign its rows to different chunks.
        chunk_id = F.expr(
            f"monotonically_increasing_id() div {get_max_task_rows(df.sparkSession)}"
        )
        chunked_df = checkpoint(duplicates_df.withColumn("_lot", chunk_id)).frame
        chunk_keys = [*self._keys, "_lot"]
        chunk_offset = F.sum("count").over(
            Window.partitionBy(*self._keys).orderBy("_lot")
        ) - F.col("count")
        offsets_df = (
            chunked_df.groupBy(*chunk_keys)
            .count()
            .select(*chunk_keys, chunk_offset.alias(output_col))
        )
        joined_df = join_lookup(
            chunked_df,
            offsets_df,
            chunk_keys,
            largest=get_max_task_rows(df.sparkSession),
        )
        chunk_row_number = F.row_number().over(
            Window.partitionBy(*chunk_keys).orderBy("_lot")
        )
        return unique_df.withColumn(output_col, first_row_number).unionByName(
            joined_df.withColumn(output_col, F.col(output_col) + chunk_row_number).drop(
                "_lot"
            )
        )

    def one_each(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return one row per key in ``keys_df``, which must not contain null keys.

        Duplicates are partially aggregated before being shuffled to the same task.
        """
        if not self._repeated.rows:
            return df.join(keys_df, self._keys, "semi")
        unique_df, duplicates_df = (
            join_lookup(
                df,
                keys_df.join(self._repeated.frame, self._keys, how),
                self._keys,
                "semi",
                self._largest,
            )
            for how in ("anti", "semi")
        )
        return unique_df.unionByName(duplicates_df.dropDuplicates(self._keys))
