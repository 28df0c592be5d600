"""Audits that reconcile the history tables with the pulls and with each other."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions import cells, months
from homeledger.operators.columns import field_name, union_by_name
from homeledger.operators.homes import get_latest_records
from homeledger.operators.joins import join_lookup
from homeledger.operators.versions import latest
from homeledger.runtime import checkpoint
from homeledger.sources.tables import Tables, load_table


def month_coverage_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """List every month in each feed's range to identify gaps and duplicate loads.

    Each month's row count is broken down into distinct listings, additional versions and exact duplicates.
    """

    def load_version_keys(kind: str, table_name: str, is_pull: bool) -> DataFrame:
        df = load_table(spark, tables, table_name).withColumn(
            "month", months.month_number(months.source_month_start())
        )
        return df.selectExpr(
            f"'{kind}' AS feed_kind",
            "month",
            "listingkey",
            "pulled_at",
            f"{is_pull} AS pulled",
        )

    histories = [
        load_version_keys(kind, table_name, is_pull=False)
        for kind, table_name in schema.HISTORY_TABLES.items()
    ]
    combined = union_by_name(
        histories
        + [
            load_version_keys(kind, table_name, is_pull=True)
            for kind, table_name in schema.PULL_TABLES.items()
        ]
    )
    version_counts = combined.groupBy(
        "feed_kind", "month", "listingkey", "pulled_at"
    ).agg(
        F.expr("count_if(NOT pulled) AS stored_rows"),
        F.expr("count_if(pulled) AS pulled_rows"),
    )
    monthly_counts = version_counts.groupBy("feed_kind", "month").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("pulled_rows").alias("pulled_rows"),
        F.count_distinct("listingkey").alias("listings"),
        F.count("*").alias("versions"),
    )
    loaded_months = checkpoint(monthly_counts).frame.filter("month IS NOT NULL")
    month_ranges = loaded_months.groupBy("feed_kind").agg(
        F.sequence(F.min("month"), F.max("month")).alias("months")
    )
    calendar = month_ranges.select("feed_kind", F.explode("months").alias("month"))
    return (
        calendar.join(loaded_months, ["feed_kind", "month"], "left")
        .fillna(0)
        .withColumn(
            "source_month", months.source_month(months.month_start_date("month"))
        )
        .selectExpr(
            "feed_kind",
            "source_month",
            "stored_rows",
            "pulled_rows",
            "listings",
            "versions - listings AS extra_versions",
            "stored_rows + pulled_rows - versions AS repeated_rows",
            "versions = 0 AS gap",
        )
    )


def _typed_values_equal() -> Column:
    """Check whether ``old_value`` equals ``new_value`` when parsed as the type of the field in ``column_name``."""

    def equal_after_parsing(parse: Callable[[str], Column]) -> Column:
        return parse("old_value").eqNullSafe(parse("new_value"))

    column_name = F.col("column_name")
    return (
        F.when(
            column_name.isin(*schema.NUMERIC_FIELDS), equal_after_parsing(cells.amount)
        )
        .when(
            column_name.isin(*schema.BOOLEAN_FIELDS), equal_after_parsing(cells.boolean)
        )
        .when(column_name.isin(*schema.DATE_FIELDS), equal_after_parsing(cells.date))
        .otherwise(equal_after_parsing(cells.trimmed))
    )


def pull_field_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return field-level changes between stored sales and their more recently pulled versions.

    Values are compared after parsing, so formatting differences in the same price or date are ignored.
    """
    history, pulls = (
        load_table(spark, tables, name) for name in ("sold_history", "sold_pulls")
    )
    fields = [
        name
        for name in schema.get_text_fields(pulls.columns)
        if name in history.columns
    ]

    def get_latest_values(df: DataFrame, prefix: str) -> DataFrame:
        packed = df.selectExpr(
            "listingkey", "pulled_at", f"array({', '.join(fields)}) AS {prefix}_value"
        )
        return latest(packed).withColumnRenamed("pulled_at", f"{prefix}_time")

    matched_history = join_lookup(
        history, pulls.select("listingkey").distinct(), ["listingkey"], "left_semi"
    )
    version_pairs = get_latest_values(matched_history, "old").join(
        get_latest_values(pulls, "new"), "listingkey"
    )
    field_pairs = (
        version_pairs.filter("new_time > old_time")
        .selectExpr(
            "listingkey",
            "posexplode(arrays_zip(old_value, new_value)) AS (field, pair)",
        )
        .select("listingkey", field_name(fields), "pair.*")
    )
    changes = field_pairs.filter("NOT old_value <=> new_value").filter(
        ~_typed_values_equal()
    )
    return changes.withColumns(
        {name: cells.cell(name) for name in ("old_value", "new_value")}
    )


def reconcile_sold_with_listings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare the latest sold and listing records for each closing and report the first mismatch."""

    def load_closing_fields(table_name: str, prefix: str) -> DataFrame:
        is_closed = cells.status().isin(*schema.CLOSED_STATUSES)
        latest_records = get_latest_records(
            load_table(spark, tables, table_name),
            "price",
            "closedate",
            closed=is_closed,
        )
        return latest_records.toDF(
            "listingkey", f"{prefix}_price", f"{prefix}_date", f"{prefix}_closed"
        )

    verdict_sql = """
        CASE
            WHEN listing_closed IS NULL THEN 'no_listing_row'
            WHEN sold_closed IS NULL THEN 'no_sold_row'
            WHEN sold_closed != listing_closed THEN 'status_differs'
            WHEN sold_price != listing_price THEN 'price_differs'
            WHEN sold_date != listing_date THEN 'date_differs'
            WHEN sold_price = listing_price AND sold_date = listing_date THEN 'agree'
            ELSE 'unverified'
        END AS verdict
    """
    return (
        load_closing_fields("sold_history", "sold")
        .join(load_closing_fields("listing_history", "listing"), "listingkey", "full")
        .filter("sold_closed IS NOT NULL OR listing_closed")
        .selectExpr(
            "listingkey",
            verdict_sql,
            "sold_price",
            "listing_price",
            "sold_date",
            "listing_date",
        )
    )
