"""Read the weekly 30-year mortgage rate series."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.functions import cells
from homeledger.operators.columns import rename_columns
from homeledger.schema import RATE_COLUMN
from homeledger.sources.tables import Tables, load_table, read_table


def _to_rate_series(df: DataFrame) -> DataFrame:
    """Parse the date and rate columns by position, since publishers name the value column after the series."""
    rates_df = rename_columns(df, ["date", RATE_COLUMN])
    return rates_df.select(
        cells.date("date").alias("date"), cells.number(RATE_COLUMN).alias(RATE_COLUMN)
    )


def read_rate_series(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-column file as ``date`` and ``rate_30yr_fixed``; unparseable values become null."""
    return _to_rate_series(read_table(spark, path))


def load_rate_series(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load the ``mortgage_rates`` input table, parsed as in ``read_rate_series``."""
    return _to_rate_series(load_table(spark, tables, "mortgage_rates"))
