"""Exact profiles of the raw history tables, including duplicates and superseded versions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.operators import profile
from homeledger.operators.filters import filter_property_type
from homeledger.runtime import (
    checkpoint,
    resolve_output_folder,
    run_concurrently,
    repartition_if_needed,
)
from homeledger.sinks.csv_files import write_csv_table, write_report
from homeledger.sources.tables import Tables, load_table


def residential_row_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the rows of both history tables before and after the Residential filter."""
    histories = {
        kind: load_table(spark, tables, name)
        for kind, name in schema.HISTORY_TABLES.items()
    }
    counts = profile.filter_row_counts(
        histories, F.col("propertytype") == schema.RESIDENTIAL
    )
    return counts.toDF("feed_kind", "unfiltered_rows", "residential_rows")


def _infer_column_types(history: DataFrame) -> DataFrame:
    """Return each column's type, inferred from the values for string columns and taken from the schema otherwise."""
    typed_cols = [
        (name, dtype)
        for name, dtype in history.drop(*schema.LINEAGE_COLUMNS).dtypes
        if dtype != "string"
    ]
    type_structs = (F.struct(F.lit(name), F.lit(dtype)) for name, dtype in typed_cols)
    inferred_types = profile.infer_column_types(repartition_if_needed(history)).select(
        "column_name", "inferred_type"
    )
    single_row = history.sparkSession.range(0, 1, 1, 1)
    return (
        inferred_types.union(single_row.select(F.inline(F.array(*type_structs))))
        if typed_cols
        else inferred_types
    )


def profile_history(history: DataFrame, folder: str) -> DataFrame:
    """Write a history table's profile as CSV reports under ``folder`` and return the missing-value report.

    The shape, column type and property type reports cover all rows. The missing-value report and numeric
    summary cover only Residential rows, since rents and land prices would distort them.
    """
    residential = filter_property_type(history)

    def write_missing_report() -> DataFrame:
        report = checkpoint(profile.missing_report(residential)).frame
        write_report(report, f"{folder}/missing_report")
        return report

    def write_property_type_counts() -> None:
        counts = profile.value_counts(history, "propertytype")
        write_csv_table(counts, f"{folder}/property_type_counts", overwrite=True)

    missing_report, *_ = run_concurrently(
        history.sparkSession,
        write_missing_report,
        lambda: write_report(
            profile.numeric_summary(residential), f"{folder}/numeric_summary"
        ),
        write_property_type_counts,
        lambda: write_report(
            _infer_column_types(history), f"{folder}/column_types", "column_name"
        ),
        partial(write_report, profile.table_shape(history), f"{folder}/shape"),
    )
    return missing_report


def profile_sold_history(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write the five profile reports for the sold history and return the missing-value report."""
    folder = f"{resolve_output_folder(spark, output_dir, 'profile')}/sold_profile"
    return profile_history(load_table(spark, tables, "sold_history"), folder)


def profile_listing_history(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write the five profile reports for the listing history and return the missing-value report."""
    folder = f"{resolve_output_folder(spark, output_dir, 'profile')}/listing_profile"
    return profile_history(load_table(spark, tables, "listing_history"), folder)


def numeric_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute exact statistics for price, living area and days on market over Residential sold rows.

    Values are parsed as plain numbers. Zeros, negatives and outliers are included so that the profile exposes them.
    """
    return profile.numeric_summary(
        filter_property_type(load_table(spark, tables, "sold_history"))
    )


def property_type_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count sold rows by raw property type, including missing values, in descending order of count."""
    return profile.value_counts(
        load_table(spark, tables, "sold_history"), "propertytype"
    )


def raw_column_types(spark: SparkSession, tables: Tables) -> DataFrame:
    """Infer each sold column's type from all its values, and count the values of each type."""
    return profile.infer_column_types(
        repartition_if_needed(load_table(spark, tables, "sold_history"))
    )


def missing_share_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Track each sold column's missing-value rate by source month, flagging changes to or from fully missing."""
    sold = load_table(spark, tables, "sold_history")
    counts = profile.count_values(
        sold, schema.get_text_fields(sold.columns), raw=True, by=["source_month"]
    )
    previous_pct = F.lag("missing_pct").over(
        Window.partitionBy("column_name").orderBy("source_month")
    )
    drift = """
        CASE
            WHEN missing_pct = 1 AND previous_pct < 1 THEN 'vanished'
            WHEN missing_pct < 1 AND previous_pct = 1 THEN 'appeared'
        END AS drift
    """
    stats = profile.add_missing_stats(counts).withColumn("previous_pct", previous_pct)
    return stats.selectExpr(
        "source_month",
        "column_name",
        "missing_count",
        "missing_pct",
        "previous_pct",
        drift,
    )
