"""Build the flagged, analysis-ready and geo-valid tiers from raw sales."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.config import DEFAULT_CONFIG, CleaningConfig
from homeledger.operators import quality
from homeledger.operators.columns import normalize_headers
from homeledger.operators.normalize import normalize, cast_remaining_fields


class Tiers(NamedTuple):
    """The three published tables, each containing a subset of the previous tier's rows."""

    flagged: DataFrame
    analysis_ready: DataFrame
    geo_valid: DataFrame


def flag_sales(sales: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Normalize sales and add all quality flags, keeping every row and column."""
    return quality.add_flags(normalize(normalize_headers(sales), config), config)


def derive_tiers(flagged: DataFrame, dropped_columns: Sequence[str]) -> Tiers:
    """Derive the tiers from flagged sales. Both cleaned tiers omit ``dropped_columns`` and are fully typed."""
    ready = cast_remaining_fields(
        quality.analysis_ready(flagged.drop(*dropped_columns))
    )
    return Tiers(flagged, ready, quality.geo_valid(ready))


def tier_counts_by_month(tiers: Tiers) -> DataFrame:
    """Count each tier's rows, Residential rows and rows without a rate, by source month."""
    flagged = tiers.flagged.select(
        "source_month",
        F.lit(True).alias("flagged_rows"),
        (F.col("propertytype") == schema.RESIDENTIAL).alias("residential_rows"),
        F.col(schema.RATE_COLUMN).isNull().alias("rows_without_rate"),
    )
    ready = tiers.analysis_ready.selectExpr("source_month", "true AS ready_rows")
    geo_valid = tiers.geo_valid.selectExpr("source_month", "true AS geo_valid_rows")
    indicators = flagged.unionByName(ready, True).unionByName(geo_valid, True)
    return indicators.groupBy("source_month").agg(
        *(F.count_if(name).alias(name) for name in indicators.columns[1:])
    )
