"""Normalize raw values into dates, numbers, labels and names.

Each transformation updates columns in place, skips missing columns and requires no shuffle.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.config import DEFAULT_CONFIG, ISO_DATE, CleaningConfig
from homeledger.functions import cells
from homeledger.functions.months import year_month

PARSE_FAILED = "_parse_failed_flag"


def _convert_columns(
    frame: DataFrame, names: Iterable[str], convert: Callable[[str], Column]
) -> DataFrame:
    existing_columns = set(frame.columns)
    conversions = {name: convert(name) for name in names if name in existing_columns}
    return frame.withColumns(conversions) if conversions else frame


def _columns_of_type(frame: DataFrame, *types: str) -> list[str]:
    return [name for name, dtype in frame.dtypes if dtype in types]


def _date_reader(frame: DataFrame, formats: Sequence[str]) -> Callable[[str], Column]:
    temporal_columns = _columns_of_type(frame, "date", "timestamp", "timestamp_ntz")
    return lambda name: (
        F.col(name).cast("date")
        if name in temporal_columns
        else cells.date(name, formats)
    )


def nullify_missing(frame: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings and missing-value tokens with null, by default in all string data fields."""
    string_columns = schema.get_data_fields(_columns_of_type(frame, "string"))
    return _convert_columns(
        frame,
        (
            string_columns
            if names is None
            else [name for name in names if name in string_columns]
        ),
        cells.cell,
    )


def coerce_dates(
    frame: DataFrame,
    names: Sequence[str] = schema.DATE_FIELDS,
    formats: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Parse columns as dates. Values that match none of ``formats`` become null."""
    return _convert_columns(frame, names, _date_reader(frame, formats))


def flag_parse_failures(
    frame: DataFrame,
    names: Sequence[str] = schema.DATE_FIELDS,
    formats: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Add ``<column>_parse_failed_flag`` to mark non-missing values that cannot be parsed as dates."""
    parse_date = _date_reader(frame, formats)
    date_columns = [name for name in names if name in frame.columns]
    flags = {
        name + PARSE_FAILED: parse_date(name).isNull() & cells.cell(name).isNotNull()
        for name in date_columns
    }
    return frame.withColumns(flags)


def coerce_numeric(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse columns as plain numbers. Formatted values such as ``$1,000`` become null."""
    return _convert_columns(frame, names, cells.number)


def coerce_currency(
    frame: DataFrame, names: Sequence[str] = schema.MEASURES
) -> DataFrame:
    """Parse columns as numbers, allowing dollar signs and thousands separators."""
    double_columns = _columns_of_type(frame, "double")

    def parse_amount(name: str) -> Column:
        return (
            F.when(F.abs(name) < float("inf"), F.col(name))
            if name in double_columns
            else cells.amount(name)
        )

    return _convert_columns(frame, names, parse_amount)


def fill_categories(
    frame: DataFrame,
    names: Sequence[str] = schema.CATEGORIES,
    fill: str = schema.UNKNOWN,
) -> DataFrame:
    """Trim category labels and fill missing values so that no rows are lost when grouping."""
    return _convert_columns(frame, names, lambda name: cells.label(name, fill))


def add_full_names(frame: DataFrame) -> DataFrame:
    """Derive each agent's full name from the first and last name columns, if both exist."""
    existing_columns = set(frame.columns)
    full_names = {
        name: cells.agent(*parts)
        for name, parts in schema.AGENT_NAMES.items()
        if existing_columns >= set(parts)
    }
    return frame.withColumns(full_names)


def add_year_month(frame: DataFrame, date_column: str) -> DataFrame:
    """Add the calendar month of a date column as ``year_month``."""
    return frame.withColumn("year_month", year_month(date_column))


def normalize(frame: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parse dates and measures, fill categories, derive agent names and nullify missing values in other columns.

    Date parse failures are flagged first, before the raw values are overwritten.
    """
    configured_fields = {*config.date_fields, *config.amount_fields, *config.categories}
    return (
        nullify_missing(
            frame, [name for name in frame.columns if name not in configured_fields]
        )
        .transform(flag_parse_failures, config.date_fields, config.date_formats)
        .transform(coerce_dates, config.date_fields, config.date_formats)
        .transform(coerce_currency, config.amount_fields)
        .transform(add_full_names)
        .transform(fill_categories, config.categories)
    )


def cast_remaining_fields(frame: DataFrame) -> DataFrame:
    """Cast key, numeric and boolean fields that are still strings to their declared types."""
    typed_fields = {*schema.KEY_FIELDS, *schema.NUMERIC_FIELDS, *schema.BOOLEAN_FIELDS}
    return _convert_columns(
        frame, typed_fields.intersection(_columns_of_type(frame, "string")), cells.typed
    )
