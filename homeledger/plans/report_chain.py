"""Chain jobs to build the monthly market report from delivered files and a new feed pull."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.operators.columns import project
from homeledger.plans.cleaning.publishing import clean_sales
from homeledger.plans.history.loads import append_new_extracts
from homeledger.plans.ingest.consolidation import consolidate_sold_history
from homeledger.plans.ingest.extraction import extract_sold_months
from homeledger.plans.market.prices import summarize_months
from homeledger.plans.profiling.exact import profile_sold_history
from homeledger.plans.rates.enrichment import enrich_sales_with_rates
from homeledger.runtime import resolve_output_folder, run_concurrently
from homeledger.sources.tables import Tables, load_table


def market_report_from_sources(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Consolidate, extract, append, profile, enrich and clean the sales, and return the monthly market report.

    Each stage is a standalone job that reads an upstream output folder and writes its own under
    ``output_dir``. Only the declared columns of the appended history are passed downstream. ``appended_sales``
    counts the sales whose latest version came from the feed rather than a file. The append is idempotent.
    """
    folder = resolve_output_folder(spark, output_dir, "market-report")
    rates = load_table(spark, tables, "mortgage_rates")
    (
        consolidated_dir,
        extracted_dir,
        appended_dir,
        profiled_dir,
        enriched_dir,
        cleaned_dir,
    ) = (
        f"{folder}/{stage}"
        for stage in (
            "consolidated",
            "extracted",
            "appended",
            "profiled",
            "enriched",
            "cleaned",
        )
    )
    run_concurrently(
        spark,
        partial(consolidate_sold_history, spark, tables, consolidated_dir),
        partial(extract_sold_months, spark, tables, extracted_dir),
    )
    append_new_extracts(spark, [consolidated_dir, extracted_dir], appended_dir)
    columns = [*schema.ORIGIN_COLUMNS, *schema.LINEAGE_COLUMNS, *schema.HISTORY_FIELDS]
    raw_tables = {
        "sold_history": project(
            load_table(spark, appended_dir, "sold_history"), columns
        ),
        "mortgage_rates": rates,
    }

    def enrich_and_clean() -> None:
        enrich_sales_with_rates(spark, raw_tables, enriched_dir)
        clean_sales(spark, enriched_dir, cleaned_dir)

    run_concurrently(
        spark,
        partial(profile_sold_history, spark, raw_tables, profiled_dir),
        enrich_and_clean,
    )
    flagged_tables = {
        "sold_history": load_table(spark, cleaned_dir, "sold_history"),
        "mortgage_rates": rates,
    }
    return summarize_months(
        spark, flagged_tables, appended_sales=F.col("page_id").isNotNull()
    )
