"""Incrementally updated tables on plain Parquet.

Each step is written to its own folder and is committed only once that folder has a success marker.
Steps are therefore atomic for readers and idempotent on retry. Superseded folders are left for
the operator's retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import folders
from homeledger.operators.columns import union_by_name
from homeledger.operators.versions import latest
from homeledger.sinks.tables import MONTH_FOLDER, write_table

# Name of the load that holds the baseline history, before any appends.
INITIAL_LOAD = "initial"


def _list_committed(spark: SparkSession, path: str, partition_column: str) -> list[str]:
    markers = folders.glob_paths(
        spark, path, f"{partition_column}=*/{folders.SUCCESS_MARKER}"
    )
    return [
        marker.split("/")[0].removeprefix(f"{partition_column}=") for marker in markers
    ]


@dataclass(frozen=True)
class Loads:
    """An append-only history of named loads, whose schemas may differ."""

    spark: SparkSession
    path: str

    def folder(self, name: str) -> str:
        """Return the storage path of a load."""
        return f"{self.path}/load={name}"

    def names(self) -> list[str]:
        """Return the names of the committed loads."""
        return _list_committed(self.spark, self.path, "load")

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` as a new load, unless a load with this name is already committed."""
        if not folders.has_success_marker(self.spark, self.folder(name)):
            write_table(df, self.folder(name))

    def read(self) -> DataFrame:
        """Read all committed loads and union them by column name."""
        return union_by_name(
            self.spark.read.parquet(self.folder(name)).drop(MONTH_FOLDER)
            for name in self.names()
        )


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered commits that share a schema: either table snapshots or appended batches."""

    spark: SparkSession
    path: str

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed step numbers in ascending order, optionally only those below ``before``."""
        steps = sorted(map(int, _list_committed(self.spark, self.path, "step")))
        return [step for step in steps if before is None or step < before]

    def write(self, df: DataFrame, step: int | None = None) -> DataFrame:
        """Write a step, by default the next one, and return the stored copy."""
        if step is None:
            step = max(self.numbers(), default=-1) + 1
        return write_table(df, f"{self.path}/step={step}")

    def read(self, steps: Sequence[int]) -> DataFrame:
        """Read the given steps, with each row's step number in the ``step`` column."""
        if not steps:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        paths = (f"{self.path}/step={step}" for step in steps)
        return self.spark.read.option("basePath", self.path).parquet(*paths)

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read all committed steps."""
        return self.read(self.numbers(before)).drop("step")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest committed step."""
        return self.read(self.numbers(before)[-1:]).drop("step")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by writing only the changed rows.

    The current row for a key is the one with the highest ``precedence`` values, with ties broken by the latest
    write. Each step is stored as a separate run. Once ``merge_width`` or more of the newest runs total at least
    twice the size of the oldest among them, they are compacted into one. Write and read amplification therefore
    grow roughly logarithmically with table size.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    merge_width: int = 6

    def _folder(self, run: range) -> str:
        return f"{self.path}/steps={run[0]}-{run[-1]}"

    def _runs(self) -> list[range]:
        """Return the committed runs not superseded by compaction, oldest first."""
        bounds = [
            tuple(map(int, name.split("-")))
            for name in _list_committed(self.spark, self.path, "steps")
        ]
        runs: list[range] = []
        for first, last in sorted(bounds, key=lambda bound: (bound[0], -bound[1])):
            if not runs or first >= runs[-1].stop:
                runs.append(range(first, last + 1))
        return runs

    def _merged(self, runs: Sequence[range]) -> DataFrame:
        if not runs:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        run_dfs = [self.spark.read.parquet(self._folder(run)) for run in runs]
        if len(run_dfs) == 1:
            return run_dfs[0]
        combined_df = union_by_name(
            df.withColumn("step", F.lit(run[-1])) for run, df in zip(runs, run_dfs)
        )
        return latest(combined_df, self.keys, (*self.precedence, "step")).drop("step")

    def upsert(self, updates_df: DataFrame, step: int) -> None:
        """Commit ``updates_df`` as ``step`` and compact if needed. The input must have at most one row per key."""
        write_table(updates_df, self._folder(range(step, step + 1)))
        runs = self._runs()
        sizes = [folders.get_size_bytes(self.spark, self._folder(run)) for run in runs]
        for start in range(len(runs) - self.merge_width + 1):
            if sum(sizes[start:]) >= 2 * sizes[start]:
                write_table(
                    self._merged(runs[start:]),
                    self._folder(range(runs[start].start, runs[-1].stop)),
                )
                return

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._runs())
