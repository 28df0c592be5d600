"""Cleaning stages for the sold history. Duplicates and older versions are retained at every stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.config import DEFAULT_CONFIG, CleaningConfig
from homeledger.operators import pruning, quality
from homeledger.operators.enrich import enrich_with_rates
from homeledger.operators.filters import filter_without_pushdown
from homeledger.operators.normalize import nullify_missing, coerce_dates, normalize
from homeledger.operators.quality import RULE_FIELDS
from homeledger.operators.tiers import derive_tiers, flag_sales
from homeledger.runtime import resolve_output_folder, repartition_if_needed
from homeledger.sinks.tables import write_table
from homeledger.sources.rates import load_rate_series
from homeledger.sources.tables import Tables, load_table

ROW_KEY = ("listingkey", "pulled_at")


def flag_history(sold: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply the full job's quality flags to a sold history, keeping only the rule fields and ``extra_columns``.

    In the full job, enrichment parses the closing date first, so an invalid closing date is flagged as
    missing rather than as a parse failure.
    """
    required_columns = {*RULE_FIELDS, *extra_columns}
    projected = sold.select(
        *(name for name in sold.columns if name in required_columns)
    )
    return flag_sales(coerce_dates(projected, ["closedate"]))


def build_analysis_ready_tier(
    spark: SparkSession, tables: Tables, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the full analysis-ready tier of the sold history without writing any output."""
    sold = load_table(spark, tables, "sold_history")
    columns_to_drop = pruning.planned_columns(
        pruning.build_drop_plan_from_raw(sold, config)
    )
    enriched = enrich_with_rates(
        repartition_if_needed(sold),
        load_rate_series(spark, tables),
        formats=config.date_formats,
    )
    return derive_tiers(flag_sales(enriched, config), columns_to_drop).analysis_ready


def normalize_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse dates and numbers, label missing categories and build agents' full names. No values are imputed."""
    fields = (*ROW_KEY, *schema.DATE_FIELDS, *schema.MEASURES, *schema.CATEGORIES)
    sold = repartition_if_needed(load_table(spark, tables, "sold_history")).selectExpr(
        *fields
    )
    return normalize(sold).selectExpr(*fields, *schema.AGENT_NAMES)


def sales_flagged(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the 21 quality flags for each sold row, covering parsing, values, timeline, coordinates and status."""
    flagged = flag_history(load_table(spark, tables, "sold_history"), *ROW_KEY)
    return flagged.selectExpr(*ROW_KEY, *quality.flag_columns(flagged))


def sales_analysis_ready(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write only the analysis-ready tier to ``ready_sales`` and return its core columns.

    The tier contains typed, enriched rows that pass all blocking checks. Sparse and private columns are dropped.
    """
    tier = write_table(
        build_analysis_ready_tier(spark, tables),
        f"{resolve_output_folder(spark, output_dir, 'ready')}/ready_sales",
    )
    return tier.selectExpr(*ROW_KEY, *schema.CORE_COLUMNS[1:])


def sales_geo_valid(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the map columns for analysis-ready sales whose coordinates are valid without correction."""
    output_columns = "propertytype countyorparish city closedate closeprice livingarea latitude longitude".split()
    flagged = flag_history(
        load_table(spark, tables, "sold_history"), *ROW_KEY, *output_columns
    )
    return filter_without_pushdown(
        flagged, quality.is_analysis_ready() & quality.has_valid_coordinates()
    ).select(*ROW_KEY, *output_columns)


def rejected_sales(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows rejected by cleaning, with their raw values and all rejection reasons.

    The rows are written to ``rejected_sales`` so that they can be corrected at the source.
    """
    sold = load_table(spark, tables, "sold_history")
    backup_to_original = {
        f"_raw_{name}": name for name in sold.columns if name in RULE_FIELDS
    }
    with_ready_flag = quality.add_ready_flag(
        sold.withColumns(
            {backup: F.col(name) for backup, name in backup_to_original.items()}
        )
    )
    flagged = quality.add_flags(
        filter_without_pushdown(with_ready_flag, ~F.col("ready")).drop(
            *quality.COORDINATES
        )
    )
    with_reasons = flagged.withColumn("reasons", quality.rejection_reasons()).drop(
        *backup_to_original.values()
    )
    rejected = with_reasons.withColumnsRenamed(backup_to_original).select(
        *sold.columns, "reasons"
    )

    stored = write_table(
        rejected,
        f"{resolve_output_folder(spark, output_dir, 'rejected')}/rejected_sales",
    )
    output_columns = ["closedate", "closeprice", "livingarea"]
    return nullify_missing(
        stored.select(
            "listingkey", *schema.LINEAGE_COLUMNS, *output_columns, "reasons"
        ),
        output_columns,
    )
