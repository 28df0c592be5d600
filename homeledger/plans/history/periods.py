"""Validity periods (SCD Type 2) for each listing's status and asking price."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators.joins import join_lookup, lookup_table
from homeledger.operators.timelines import (
    VERSION_KEY,
    select_listing_states,
    build_status_periods,
)
from homeledger.runtime import resolve_output_folder, run_concurrently
from homeledger.sinks.key_ranges import RangePartitionedTable
from homeledger.sources.tables import Tables, load_versions


def listing_status_periods(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Merge pulled listings into the stored status and price validity periods, and return the updated table.

    A late-arriving version can split an existing period, so distinct versions are also stored, in
    ``listing_versions`` alongside ``status_periods``. Only pulled listings are recomputed, and only their
    key ranges are rewritten. A pulled row replaces any stored row with the same version key.
    """
    folder = resolve_output_folder(spark, output_dir, "periods")
    versions_path = f"{folder}/listing_versions"
    periods_path = f"{folder}/status_periods"

    def open_or_create_tables() -> tuple[RangePartitionedTable, RangePartitionedTable]:
        if stored_periods := RangePartitionedTable.open(spark, periods_path):
            return (
                RangePartitionedTable.open(
                    spark, versions_path, stored_periods.version
                ),
                stored_periods,
            )
        history = load_versions(spark, tables, "listing_history")
        row_count = history.count()
        initial_versions = RangePartitionedTable.create(
            select_listing_states(history).distinct(),
            versions_path,
            "listingkey",
            row_count,
        )
        return initial_versions, RangePartitionedTable.create(
            build_status_periods(initial_versions.read()),
            periods_path,
            "listingkey",
            row_count,
        )

    pulls = select_listing_states(load_versions(spark, tables, "listing_pulls"))
    (versions, periods), pulled_versions, pulled_keys = run_concurrently(
        spark,
        open_or_create_tables,
        partial(lookup_table, pulls.distinct()),
        partial(lookup_table, pulls.select("listingkey").distinct()),
    )

    def merge_versions(stored: DataFrame) -> DataFrame:
        return join_lookup(
            stored, pulled_versions, VERSION_KEY, "left_anti", largest=1
        ).union(pulled_versions.frame)

    rewritten_partitions = versions.rework(
        pulled_keys.frame, merge_versions, pulled_versions.rows
    ).only(lambda partition: partition.version > versions.version)
    recomputed_periods = build_status_periods(
        join_lookup(
            rewritten_partitions.read(), pulled_keys, ["listingkey"], "left_semi"
        )
    )

    def merge_periods(stored: DataFrame) -> DataFrame:
        return join_lookup(stored, pulled_keys, ["listingkey"], "left_anti").union(
            recomputed_periods
        )

    return periods.rework(pulled_keys.frame, merge_periods, pulled_versions.rows).read()
