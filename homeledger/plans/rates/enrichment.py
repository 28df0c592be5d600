"""Enrich each sale with the mean mortgage rate for its closing month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.config import DEFAULT_CONFIG, CleaningConfig
from homeledger.functions import cells, months
from homeledger.operators.columns import append_month, project
from homeledger.operators.enrich import (
    enrich_with_rates,
    join_monthly_rates,
    monthly_mean,
    unmatched_rate_count,
)
from homeledger.operators.normalize import nullify_missing
from homeledger.runtime import resolve_output_folder, repartition_if_needed
from homeledger.sinks.csv_files import write_report
from homeledger.sinks.tables import write_table
from homeledger.sources.rates import load_rate_series
from homeledger.sources.tables import Tables, load_table


def monthly_mortgage_rates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate the weekly rate series to monthly means; the mean is null for months with no parseable rate."""
    return monthly_mean(load_rate_series(spark, tables))


def write_enriched_sales(
    sold: DataFrame,
    series: DataFrame,
    folder: str,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write ``enriched_sales`` and the count ``sales_without_rate`` below ``folder``; return the former."""
    with_rates = enrich_with_rates(
        repartition_if_needed(sold), series, formats=config.date_formats
    )
    enriched = write_table(with_rates, f"{folder}/enriched_sales")
    write_report(unmatched_rate_count(enriched), f"{folder}/sales_without_rate")
    return enriched


def enrich_sales_with_rates(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Write the sold history with each row's closing month and that month's mean 30-year rate.

    Every row is kept exactly once, with a null rate if it has no parseable closing date or its month
    has no rate. All input columns are optional, and CSV input is read using ``encoding``.
    """
    sold = load_table(spark, tables, "sold_history", encoding)
    series = load_rate_series(spark, tables)
    enriched = write_enriched_sales(
        sold, series, resolve_output_folder(spark, output_dir, "enrich")
    )
    columns = [
        "listingkey",
        "pulled_at",
        "propertytype",
        "closeprice",
        "closedate",
        "year_month",
        schema.RATE_COLUMN,
    ]
    return nullify_missing(project(enriched, columns))


def rate_coverage_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report rate coverage per source month for historical and newly pulled sales.

    Unmatched sales are counted by reason: the closing date is missing, the month is not in the rate
    series, or the month is present but has no parseable rate.
    """
    sales = append_month(
        *(load_table(spark, tables, name) for name in ("sold_history", "sold_pulls"))
    )
    sale_months = sales.select(
        "source_month", months.year_month(cells.date("closedate")).alias("year_month")
    )
    with_rates = join_monthly_rates(
        sale_months,
        monthly_mortgage_rates(spark, tables).withColumn("covered", F.lit(True)),
    )
    return with_rates.groupBy("source_month").agg(
        F.count("*").alias("sale_rows"),
        F.expr("count_if(year_month IS NULL) AS no_close_date_rows"),
        F.expr(
            "count_if(year_month IS NOT NULL AND covered IS NULL) AS uncovered_rows"
        ),
        F.expr(f"count_if(covered AND {schema.RATE_COLUMN} IS NULL) AS valueless_rows"),
        F.count(schema.RATE_COLUMN).alias("matched_rows"),
        F.avg(schema.RATE_COLUMN).alias("mean_rate"),
    )
