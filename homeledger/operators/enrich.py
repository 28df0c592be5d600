"""Enrich records with mortgage rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.config import ISO_DATE
from homeledger.functions.months import year_month
from homeledger.operators.normalize import add_year_month, coerce_dates
from homeledger.schema import RATE_COLUMN


def monthly_mean(
    series: DataFrame, date_column: str = "date", value_column: str = RATE_COLUMN
) -> DataFrame:
    """Compute the unweighted mean of a series per ``year_month``. Months with only null values have a null mean."""
    dated = series.filter(F.col(date_column).isNotNull())
    min_value = F.min(value_column)
    mean = F.when(min_value == F.max(value_column), min_value).otherwise(
        F.avg(value_column)
    )
    return dated.groupBy(year_month(date_column).alias("year_month")).agg(
        mean.alias(value_column)
    )


def join_monthly_rates(records: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Left join rates on ``year_month`` without dropping, duplicating or shuffling records.

    Four-digit years allow fewer than 120,000 months, so ``monthly_rates`` is always safe to broadcast.
    """
    rates = F.broadcast(monthly_rates.withColumnRenamed("year_month", "_rate_month"))
    return records.join(
        rates, F.col("year_month") == F.col("_rate_month"), "left"
    ).drop("_rate_month")


def enrich_with_rates(
    records: DataFrame,
    series: DataFrame,
    date_field: str = "closedate",
    formats: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Parse ``date_field`` in place, then add its ``year_month`` and that month's mean rate."""
    records = records.drop("year_month", RATE_COLUMN)
    if date_field in records.columns:
        with_month = add_year_month(
            coerce_dates(records, [date_field], formats), date_field
        )
    else:
        with_month = records.withColumn("year_month", F.lit(None).cast("string"))
    return join_monthly_rates(with_month, monthly_mean(series))


def unmatched_rate_count(enriched: DataFrame) -> DataFrame:
    """Return a single row with the total record count and the count of records without a rate."""
    unmatched_count = F.count_if(F.col(RATE_COLUMN).isNull())
    return enriched.agg(
        F.count("*").alias("row_count"), unmatched_count.alias("rows_without_rate")
    )
