"""Clean the listing history using the quality rules that apply before a sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.config import DEFAULT_CONFIG, CleaningConfig
from homeledger.operators.enrich import enrich_with_rates
from homeledger.operators.normalize import normalize
from homeledger.operators.quality import any_flag
from homeledger.operators.versions import latest
from homeledger.runtime import resolve_output_folder
from homeledger.sinks.tables import write_table
from homeledger.sources.rates import load_rate_series
from homeledger.sources.tables import Tables, load_table

SHARED_FLAGS = (
    "invalid_living_area_flag",
    "negative_timeline_flag",
    "invalid_coordinates_flag",
)


def flag_listings(
    listings: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Normalize listings and add quality flags and ``usable``. A listing need not have closed to be usable."""
    normalized = normalize(listings, config)
    flags = {
        "invalid_list_price_flag": F.expr("coalesce(listprice <= 0, true)"),
        **{flag: any_flag(normalized, [flag], config) for flag in SHARED_FLAGS},
    }
    invalid_condition = (
        "invalid_list_price_flag OR invalid_living_area_flag OR negative_timeline_flag"
    )
    is_usable = F.expr(f"listingcontractdate IS NOT NULL AND NOT ({invalid_condition})")
    return normalized.withColumns(flags).withColumn("usable", is_usable)


def clean_listings(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Flag the latest record of every listing, including open or failed ones, and add its listing month's rate.

    Writes ``flagged_listings`` and ``usable_listings``; the latter excludes the private fields.
    """
    folder = resolve_output_folder(spark, output_dir, "listings")
    current = latest(load_table(spark, tables, "listing_history"))
    enriched = enrich_with_rates(
        current,
        load_rate_series(spark, tables),
        "listingcontractdate",
        config.date_formats,
    )
    flagged = write_table(flag_listings(enriched, config), f"{folder}/flagged_listings")
    write_table(
        flagged.filter("usable").drop(*config.private), f"{folder}/usable_listings"
    )
    return flagged.select(
        "listingkey",
        "mlsstatus",
        "countyorparish",
        "listingcontractdate",
        "listprice",
        "livingarea",
        "listagentfullname",
        "year_month",
        schema.RATE_COLUMN,
        "invalid_list_price_flag",
        *SHARED_FLAGS,
        "usable",
    )
