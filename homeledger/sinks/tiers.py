"""The published quality tiers: three tables in one folder, each partitioned by source month."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from homeledger import schema
from homeledger.operators.profile import build_count_aggregates
from homeledger.operators.tiers import Tiers, derive_tiers
from homeledger.runtime import run_concurrently, write_and_total
from homeledger.sinks.tables import read_months, replace_months, write_by_month


def write_flagged_tier(
    flagged_df: DataFrame, folder: str, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Write flagged sales before any row or column is dropped; return the stored copy and its ``aggregates``."""
    return write_and_total(
        flagged_df, partial(write_by_month, path=f"{folder}/flagged"), *aggregates
    )


def write_cleaned_tiers(
    stored_flagged_df: DataFrame, dropped_columns: Sequence[str], folder: str
) -> DataFrame:
    """Derive and write both cleaned tiers; return the analysis-ready tier's ``build_count_aggregates`` totals."""
    _, analysis_ready_df, geo_valid_df = derive_tiers(
        stored_flagged_df, dropped_columns
    )
    write_analysis_ready = partial(write_by_month, path=f"{folder}/analysis_ready")
    (_, totals_df), _ = run_concurrently(
        stored_flagged_df.sparkSession,
        partial(
            write_and_total,
            analysis_ready_df,
            write_analysis_ready,
            *build_count_aggregates(
                analysis_ready_df, schema.get_data_fields(analysis_ready_df.columns)
            ),
        ),
        partial(write_by_month, geo_valid_df, f"{folder}/geo_valid"),
    )
    return totals_df


def replace_tier_months(
    flagged_df: DataFrame,
    months: Sequence[str],
    dropped_columns: Sequence[str],
    folder: str,
) -> None:
    """Overwrite ``months`` in all three tiers from ``flagged_df``, emptying partitions with no qualifying rows."""
    spark = flagged_df.sparkSession
    replace_months(flagged_df, f"{folder}/flagged", months)
    tiers = derive_tiers(
        read_months(spark, f"{folder}/flagged", months), dropped_columns
    )
    run_concurrently(
        spark,
        partial(
            replace_months, tiers.analysis_ready, f"{folder}/analysis_ready", months
        ),
        partial(replace_months, tiers.geo_valid, f"{folder}/geo_valid", months),
    )


def read_tiers(spark: SparkSession, folder: str) -> Tiers:
    """Read all three tiers from ``folder``."""
    return Tiers(
        *run_concurrently(
            spark,
            *(
                partial(read_months, spark, f"{folder}/{name}")
                for name in Tiers._fields
            ),
        )
    )
