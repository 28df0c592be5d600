"""A copy-on-write table, range-partitioned by key so that an update rewrites only the affected ranges.

Each range is one Parquet file. Each table version is a manifest that lists its files, most of them
inherited from the previous version. A version is committed once its manifest has a success marker, so an
interrupted write leaves either the old version or the new one.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger import folders
from homeledger.runtime import choose_partition_count, get_max_task_rows
from homeledger.sinks.commits import CommitLog


class KeyRange(NamedTuple):
    """A file covering keys from ``lowest`` to the next range's ``lowest`` (exclusive), and the version that wrote it."""

    lowest: int
    rows: int
    version: int
    file: str


@dataclass(frozen=True)
class RangePartitionedTable:
    """One version of a table partitioned by an integer ``key``, which may have duplicates but no nulls."""

    spark: SparkSession
    path: str
    key: str
    version: int
    schema: StructType
    ranges: tuple[KeyRange, ...]

    @classmethod
    def create(cls, df: DataFrame, path: str, key: str, estimated_rows: int) -> Self:
        """Write ``df`` as version 0, using ``estimated_rows`` to choose the partition count."""
        return cls(df.sparkSession, path, key, -1, df.schema, ())._replace_ranges(
            (), df, estimated_rows
        )

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> Self | None:
        """Open a committed version, by default the latest. Return None if it does not exist."""
        committed_versions = CommitLog(spark, f"{path}/manifests").numbers()
        version = max(committed_versions, default=0) if version is None else version
        if version not in committed_versions:
            return None
        manifest = json.loads(
            folders.read_text_file(
                spark, f"{path}/manifests/step={version}/manifest.json"
            )
        )
        ranges = tuple(KeyRange(*entry) for entry in manifest["ranges"])
        return cls(
            spark,
            path,
            manifest["key"],
            version,
            StructType.fromJson(manifest["schema"]),
            ranges,
        )

    def read(self) -> DataFrame:
        """Read the rows in this version's ranges."""
        files = [
            folders.glob_escape(f"{self.path}/ranges/step={entry.version}/{entry.file}")
            for entry in self.ranges
        ]
        return self.spark.read.schema(self.schema).parquet(*files)

    def only(self, predicate: Callable[[KeyRange], bool]) -> Self:
        """Return a view pruned to the ranges that match ``predicate``. Use it only for reading."""
        return replace(self, ranges=tuple(filter(predicate, self.ranges)))

    def holding(self, keys: DataFrame) -> Self:
        """Return a view pruned to the ranges that ``keys`` map to, found by binary search. Use it only for reading."""
        if not self.ranges:
            return self
        bounds_sql = f"cast(split('{' '.join(str(entry.lowest) for entry in self.ranges)}', ' ') AS array<bigint>)"
        strides = ", ".join(
            str(1 << power) for power in reversed(range(len(self.ranges).bit_length()))
        )
        search_step_sql = f"(place, stride) -> if(get({bounds_sql}, place + stride) <= {self.key}, place + stride, place)"
        range_indices = keys.selectExpr(
            f"collect_set(aggregate(array({strides}), 0, {search_step_sql}))"
        ).first()[0]
        return replace(
            self, ranges=tuple(self.ranges[index] for index in sorted(range_indices))
        )

    def rework(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        estimated_new_rows: int,
    ) -> Self:
        """Commit the next version, rewriting the ranges selected by ``holding(keys)`` with ``transform``.

        The transform may add columns, and about ``estimated_new_rows`` rows with those keys.
        """
        affected = self.holding(keys)
        estimated_rows = (
            sum(entry.rows for entry in affected.ranges) + estimated_new_rows
        )
        return self._replace_ranges(
            affected.ranges, transform(affected.read()), estimated_rows
        )

    def _replace_ranges(
        self, old_ranges: tuple[KeyRange, ...], df: DataFrame, estimated_rows: int
    ) -> Self:
        spark, version = self.spark, self.version + 1
        num_partitions = max(
            choose_partition_count(spark, estimated_rows, tasks=1) or 1,
            math.ceil(estimated_rows / get_max_task_rows(spark)),
        )
        sorted_df = df.repartitionByRange(
            num_partitions, self.key
        ).sortWithinPartitions(self.key)
        folder = f"{self.path}/ranges/step={version}"
        sorted_df.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(folder)

        grouped_by_file = (
            spark.read.schema(df.schema)
            .parquet(folders.glob_escape(folder))
            .groupBy("_metadata.file_name")
        )
        file_stats = grouped_by_file.agg(F.min(self.key), F.count("*")).collect()
        new_ranges = {
            KeyRange(min_key, row_count, version, file)
            for file, min_key, row_count in file_stats
        }
        ranges = tuple(sorted(set(self.ranges) - set(old_ranges) | new_ranges))
        manifest = {"key": self.key, "schema": df.schema.jsonValue(), "ranges": ranges}
        folders.write_text_file(
            spark,
            f"{self.path}/manifests/step={version}/manifest.json",
            json.dumps(manifest),
        )
        folders.write_success_marker(spark, f"{self.path}/manifests/step={version}")
        return replace(self, version=version, schema=df.schema, ranges=ranges)
