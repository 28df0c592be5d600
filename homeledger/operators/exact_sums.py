"""Exact sums of positive doubles that support retraction without rounding error.

The ``sums`` column stores an integer count of ``units`` for each measure and power of two.
Integer addition is exact, so small terms are never lost to rounding when combined with large ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS_PER_POWER = 2.0**54
_INFINITY_EXPONENT = 1024


def to_sum_terms(measures: Mapping[str, Column], sign: Column) -> Column:
    """Encode a row's measures as ``sums``. Use a ``sign`` of 1 to add them or -1 to retract them."""

    def encode_term(name: str, value: Column) -> Column:
        power = F.least(F.floor(F.log2(value)), F.lit(_INFINITY_EXPONENT - 1)) + (
            value == float("inf")
        ).cast("int")
        units = (
            F.nanvl(value / F.pow(2.0, power), F.lit(1.0)) * _UNITS_PER_POWER
        ).cast("bigint") * sign
        return F.struct(
            F.lit(name).alias("measure"),
            power.alias("power"),
            units.cast("decimal(38, 0)").alias("units"),
        )

    return F.array(
        *(encode_term(name, value) for name, value in measures.items())
    ).alias("sums")


def aggregate_sums(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``sums`` by ``keys``, dropping groups whose terms all cancel out."""
    totals = (
        frame.select(*keys, F.inline("sums"))
        .groupBy(*keys, "measure", "power")
        .agg(F.sum("units").alias("units"))
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("measure", "power", "units")))
    return totals.filter("units != 0").groupBy(*keys).agg(sorted_terms.alias("sums"))


def sum_as_double(measure: str) -> Column:
    """Return the sum of one measure as a double."""

    def add_term(acc: Column, term: Column) -> Column:
        return acc + term["units"].cast("double") / _UNITS_PER_POWER * F.pow(
            2.0, term["power"]
        )

    return F.aggregate(
        F.filter("sums", lambda term: term["measure"] == measure), F.lit(0.0), add_term
    )
