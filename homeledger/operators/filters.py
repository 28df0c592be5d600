"""Row filters."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions import cells

Day = datetime.date | Column


def filter_without_pushdown(frame: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Spark pushes a regular filter below the projection that parses its columns, then parses them once
    per reference and again for the output. Using a generator prevents this, as Spark does not move it.
    """
    return frame.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def filter_property_type(
    frame: DataFrame, property_type: str = schema.RESIDENTIAL
) -> DataFrame:
    """Keep rows that match ``property_type`` exactly, including case and whitespace."""
    return frame.filter(F.col("propertytype") == property_type)


def _in_period(field: str, start: Day, end: Day) -> Column:
    parsed_date = cells.date(field)
    return (parsed_date >= start) & (parsed_date < end)


def closed_in_period(start: Day, end: Day) -> Column:
    """Check whether a record has status ``Closed`` and a close date in ``[start, end)``."""
    return (F.col("mlsstatus") == "Closed") & _in_period("closedate", start, end)


def listed_in_period(start: Day, end: Day) -> Column:
    """Check whether a record has a listing date in ``[start, end)``, regardless of status."""
    return _in_period("listingcontractdate", start, end)
