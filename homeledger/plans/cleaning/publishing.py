"""Publish the three quality tiers as a full refresh or incrementally by month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import folders, schema
from homeledger.config import DEFAULT_CONFIG, CleaningConfig
from homeledger.operators import pruning, quality, reports
from homeledger.operators.columns import project
from homeledger.operators.enrich import enrich_with_rates
from homeledger.operators.profile import column_types_from_totals
from homeledger.operators.tiers import Tiers, flag_sales, tier_counts_by_month
from homeledger.runtime import resolve_output_folder, run_concurrently
from homeledger.sinks.csv_files import write_report, write_reports, write_text
from homeledger.sinks.tables import repartition_by_month, read_months, source_months
from homeledger.sinks.tiers import (
    read_tiers,
    replace_tier_months,
    write_cleaned_tiers,
    write_flagged_tier,
)
from homeledger.sources.rates import load_rate_series
from homeledger.sources.tables import Tables, load_table, read_table

DROP_PLAN_PATH = "reports/dropped_columns"
DROP_PLAN_SCHEMA = "column_name string, reason string, missing_pct double"


def publish_cleaned_sales(
    enriched: DataFrame, folder: str, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Clean enriched sales, write ``tiers`` and all five ``reports`` under ``folder``, and return the summary.

    All statistics are collected while the tiers are written, so they need no extra scan and describe
    exactly what was published.
    """
    spark = enriched.sparkSession
    flagged = flag_sales(enriched, config)
    aggregates = *pruning.missing_value_aggregates(
        flagged, config
    ), *reports.flag_totals(flagged)
    flagged_tier, totals = write_flagged_tier(flagged, f"{folder}/tiers", *aggregates)
    drop_plan = pruning.build_drop_plan_from_totals(totals, flagged.columns, config)
    flag_report = reports.flag_counts_from_totals(totals)
    dropped_columns = pruning.planned_columns(drop_plan)
    summary = reports.cleaning_summary(
        totals, enriched.columns, flagged.columns, dropped_columns
    )

    def save_cleaned_tiers() -> None:
        ready_totals = write_cleaned_tiers(
            flagged_tier, dropped_columns, f"{folder}/tiers"
        )
        write_report(
            column_types_from_totals(ready_totals), f"{folder}/reports/column_types"
        )

    report_tables = {
        "dropped_columns": drop_plan,
        "flag_counts": flag_report,
        "geo_quality": reports.geo_quality_report_from_totals(totals),
    }
    run_concurrently(
        spark,
        save_cleaned_tiers,
        partial(write_reports, report_tables, f"{folder}/reports"),
        lambda: write_text(
            spark,
            reports.format_summary(summary, flag_report),
            f"{folder}/reports/summary",
        ),
    )
    return summary


def clean_sales(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    sales_path: str | None = None,
    config: CleaningConfig = DEFAULT_CONFIG,
    encoding: str | None = None,
) -> DataFrame:
    """Run the full cleaning job: normalize, flag, prune columns, and publish three tiers and five reports.

    Reads the ``sold_history`` table, or the Parquet or CSV table at ``sales_path``, in which any column
    may be missing. ``encoding`` applies to CSV input. The input is enriched with rates if it has none.
    Returns the row and column counts before and after cleaning. A rerun overwrites all outputs.
    """
    if sales_path:
        sales = repartition_by_month(read_table(spark, sales_path, encoding))
    else:
        sales = repartition_by_month(
            load_table(spark, tables, "sold_history", encoding)
        )
    if schema.RATE_COLUMN not in sales.columns:
        sales = enrich_with_rates(
            sales, load_rate_series(spark, tables), formats=config.date_formats
        )
    return publish_cleaned_sales(
        sales, resolve_output_folder(spark, output_dir, "clean"), config
    )


def refresh_published_tiers(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Overwrite the pulled months' partitions in the published tiers and return monthly row counts per tier.

    If ``output_dir`` has no tiers yet, the full history is published first. After that, only pulled rows
    are cleaned, using the saved drop plan so the published schema stays stable from month to month.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh")
    tier_folder = f"{folder}/tiers"
    enrich = partial(
        enrich_with_rates,
        series=load_rate_series(spark, tables),
        formats=config.date_formats,
    )
    required_paths = [DROP_PLAN_PATH, *(f"tiers/{name}" for name in Tiers._fields)]
    if not all(
        folders.has_success_marker(spark, f"{folder}/{path}") for path in required_paths
    ):
        publish_cleaned_sales(
            enrich(repartition_by_month(load_table(spark, tables, "sold_history"))),
            folder,
            config,
        )
    published = read_months(spark, f"{tier_folder}/flagged")

    pulls = load_table(spark, tables, "sold_pulls")
    drop_plan = spark.read.csv(
        f"{folder}/{DROP_PLAN_PATH}",
        DROP_PLAN_SCHEMA,
        header=True,
        escape='"',
        multiLine=True,
    )
    pulled_months, dropped_columns = run_concurrently(
        spark,
        partial(source_months, pulls),
        partial(pruning.planned_columns, drop_plan),
    )
    conformed = project(pulls, published.drop(*quality.flag_columns(published)).columns)
    flagged = project(flag_sales(enrich(conformed), config), published.columns)
    replace_tier_months(flagged, pulled_months, dropped_columns, tier_folder)

    return tier_counts_by_month(read_tiers(spark, tier_folder)).select(
        "source_month",
        F.col("source_month").isin(pulled_months).alias("refreshed"),
        "flagged_rows",
        "ready_rows",
        "geo_valid_rows",
        "rows_without_rate",
    )
