"""Standalone cleaning reports. Each reads only the columns it needs and writes no output."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import pruning, reports
from homeledger.operators.profile import column_type_report
from homeledger.plans.cleaning.sales import build_analysis_ready_tier, flag_history
from homeledger.sources.tables import Tables, load_table


def dropped_columns_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the sparse and private columns dropped from the cleaned tiers, with the reason for each."""
    return pruning.build_drop_plan_from_raw(load_table(spark, tables, "sold_history"))


def flag_counts_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each quality flag's row count and summary line, most frequent first."""
    return reports.flag_counts(flag_history(load_table(spark, tables, "sold_history")))


def geo_quality_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the sold rows with missing, zero, unsigned or implausible coordinates."""
    return reports.geo_quality_report(
        flag_history(load_table(spark, tables, "sold_history"))
    )


def cleaned_column_types(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the columns of the analysis-ready tier with their data types and non-null counts."""
    return column_type_report(build_analysis_ready_tier(spark, tables))
