"""Calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    date_col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.substring(date_col.cast("string"), 1, 7)


def source_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyyMM``, the format used in extract names."""
    return F.replace(year_month(date_col), F.lit("-"))


def source_month_start() -> Column:
    """Return the first day of ``source_month``, or null unless it is exactly a valid ``yyyyMM``."""
    text = F.col("source_month")
    is_valid = text.rlike(r"^(?!0000)[0-9]{4}(0[1-9]|1[0-2])\z")
    return F.when(
        is_valid,
        F.make_date(
            text.substr(1, 4).cast("int"), text.substr(5, 2).cast("int"), F.lit(1)
        ),
    )


def month_number(date_col: Column | str) -> Column:
    """Convert a date to a month index, where consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start_date(month_index: Column | str) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return F.add_months(F.expr("DATE '0000-01-01'"), month_index)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))
