"""Data quality rules and quality tiers for normalized sales.

The flagged tier contains every row. Rows that pass all blocking rules are analysis-ready, and
analysis-ready rows with valid coordinates are geo-valid.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.config import DEFAULT_CONFIG, CleaningConfig
from homeledger.functions.quoting import literals
from homeledger.operators.filters import filter_without_pushdown
from homeledger.operators.normalize import (
    coerce_currency,
    coerce_dates,
    fill_categories,
)
from homeledger.schema import DATE_FIELDS

FLAG_SUFFIX = "_flag"

# Candidate status columns, in order of preference.
STATUS_COLUMNS = ("standardstatus", "mlsstatus")

# Columns that determine whether a row is analysis-ready.
READINESS_NUMERIC_FIELDS = (
    "closeprice",
    "livingarea",
    "daysonmarket",
    "bedroomstotal",
    "bathroomstotalinteger",
)
READINESS_DATE_FIELDS = ("listingcontractdate", "purchasecontractdate", "closedate")

COORDINATES = ("latitude", "longitude")
RULE_FIELDS = (*DATE_FIELDS, *READINESS_NUMERIC_FIELDS, *COORDINATES, *STATUS_COLUMNS)

TIMELINE_FLAGS = (
    "listing_after_close_flag",
    "purchase_after_close_flag",
    "purchase_before_listing_flag",
)
COORDINATE_FLAGS = (
    "missing_coordinates_flag",
    "zero_coordinates_flag",
    "longitude_positive_flag",
    "implausible_ca_coordinates_flag",
)
BLOCKING_FLAGS = (
    "invalid_close_price_flag",
    "invalid_living_area_flag",
    "invalid_days_on_market_flag",
    "invalid_bedrooms_flag",
    "invalid_bathrooms_flag",
    "missing_close_date_flag",
    "missing_listing_contract_date_flag",
    "negative_timeline_flag",
    "sold_status_not_closed_flag",
)


@dataclass(frozen=True)
class Rule:
    """A data quality rule, violated when the SQL predicate ``defect`` on the columns in ``needs`` is true.

    ``if_unknown`` is the flag's value when the predicate evaluates to null or a required column is missing.
    """

    flag: str
    needs: tuple[str, ...]
    defect: str
    if_unknown: bool = False


@dataclass(frozen=True)
class AnyOf:
    """A composite flag that is true if any of the previously defined flags in ``parts`` is true."""

    flag: str
    parts: tuple[str, ...]


def build_quality_rules(
    columns: Collection[str], config: CleaningConfig = DEFAULT_CONFIG
) -> list[Rule | AnyOf]:
    """Build the rules for a table with the given columns. The first available status column is used for all rows."""
    listing_date, purchase_date, close_date = READINESS_DATE_FIELDS
    bbox = config.region
    outside_region_sql = (
        f"NOT (latitude BETWEEN {bbox.south} AND {bbox.north} AND longitude BETWEEN {bbox.west} AND {bbox.east})"
        " AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    status_col = next(
        (name for name in STATUS_COLUMNS if name in columns), STATUS_COLUMNS[-1]
    )
    not_closed_sql = f"{status_col} IS NULL OR lower({status_col}) NOT IN ({literals(config.closed_statuses)})"
    return [
        Rule(
            "invalid_close_price_flag",
            ("closeprice",),
            "closeprice <= 0",
            if_unknown=True,
        ),
        Rule(
            "invalid_living_area_flag",
            ("livingarea",),
            "livingarea <= 0",
            if_unknown=True,
        ),
        Rule(
            "invalid_days_on_market_flag",
            ("daysonmarket",),
            "daysonmarket < 0",
            if_unknown=True,
        ),
        Rule("invalid_bedrooms_flag", ("bedroomstotal",), "bedroomstotal < 0"),
        Rule(
            "invalid_bathrooms_flag",
            ("bathroomstotalinteger",),
            "bathroomstotalinteger < 0",
        ),
        Rule(
            "missing_close_date_flag",
            (close_date,),
            f"{close_date} IS NULL",
            if_unknown=True,
        ),
        Rule(
            "missing_listing_contract_date_flag",
            (listing_date,),
            f"{listing_date} IS NULL",
            if_unknown=True,
        ),
        Rule(
            "listing_after_close_flag",
            (listing_date, close_date),
            f"{listing_date} > {close_date}",
        ),
        Rule(
            "purchase_after_close_flag",
            (purchase_date, close_date),
            f"{purchase_date} > {close_date}",
        ),
        Rule(
            "purchase_before_listing_flag",
            (purchase_date, listing_date),
            f"{purchase_date} < {listing_date}",
        ),
        AnyOf("negative_timeline_flag", TIMELINE_FLAGS),
        Rule(
            "missing_coordinates_flag",
            COORDINATES,
            "latitude IS NULL OR longitude IS NULL",
            if_unknown=True,
        ),
        Rule("zero_coordinates_flag", COORDINATES, "latitude = 0 OR longitude = 0"),
        Rule("longitude_positive_flag", COORDINATES, "longitude > 0"),
        Rule("implausible_ca_coordinates_flag", COORDINATES, outside_region_sql),
        AnyOf("invalid_coordinates_flag", COORDINATE_FLAGS),
        Rule("sold_status_not_closed_flag", (status_col,), not_closed_sql),
    ]


def _build_flag_conditions(
    columns: Collection[str], rules: Sequence[Rule | AnyOf]
) -> dict[str, str]:
    conditions: dict[str, str] = {}
    for rule in rules:
        if isinstance(rule, AnyOf):
            conditions[rule.flag] = (
                "(" + " OR ".join(conditions[flag] for flag in rule.parts) + ")"
            )
        else:
            predicate = (
                rule.defect if all(name in columns for name in rule.needs) else "NULL"
            )
            conditions[rule.flag] = f"coalesce({predicate}, {rule.if_unknown})"
    return conditions


def any_flag(
    normalized_df: DataFrame,
    flags: Sequence[str],
    config: CleaningConfig = DEFAULT_CONFIG,
) -> Column:
    """Return a non-null predicate for rows that violate any of the named rules, without adding flag columns."""
    conditions = _build_flag_conditions(
        normalized_df.columns, build_quality_rules(normalized_df.columns, config)
    )
    return F.expr(" OR ".join(conditions[flag] for flag in flags))


def add_flags(
    normalized_df: DataFrame,
    config: CleaningConfig = DEFAULT_CONFIG,
    rules: Sequence[Rule | AnyOf] | None = None,
) -> DataFrame:
    """Add one boolean column per rule. Flags are never null."""
    rules = (
        build_quality_rules(normalized_df.columns, config) if rules is None else rules
    )
    conditions = _build_flag_conditions(normalized_df.columns, rules)
    return normalized_df.withColumns(
        {flag: F.expr(condition) for flag, condition in conditions.items()}
    )


def flag_columns(flagged_df: DataFrame) -> list[str]:
    """Return the names of the flag columns."""
    return [name for name in flagged_df.columns if name.endswith(FLAG_SUFFIX)]


def is_analysis_ready() -> Column:
    """Return a predicate for flagged rows that pass all blocking rules."""
    return F.expr(f"NOT ({' OR '.join(BLOCKING_FLAGS)})")


def has_valid_coordinates() -> Column:
    """Return a predicate for flagged rows with valid coordinates."""
    return ~F.col("invalid_coordinates_flag")


def rejection_reasons() -> Column:
    """Return an array column with the names of the blocking flags set on each row, in ascending order."""
    reasons_sql = ", ".join(
        f"if({flag}, '{flag}', NULL)" for flag in sorted(BLOCKING_FLAGS)
    )
    return F.expr(f"array_compact(array({reasons_sql}))")


def analysis_ready(flagged_df: DataFrame) -> DataFrame:
    """Filter to rows suitable for price analysis. Invalid coordinates and outliers do not exclude a row."""
    return filter_without_pushdown(flagged_df, is_analysis_ready())


def geo_valid(ready_df: DataFrame) -> DataFrame:
    """Filter analysis-ready rows to those with valid coordinates."""
    return ready_df.filter(has_valid_coordinates())


def add_ready_flag(
    raw_df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add a ``ready`` column to raw rows, parsing in place only the columns it depends on."""
    parsed_df = (
        coerce_dates(raw_df, READINESS_DATE_FIELDS, config.date_formats)
        .transform(coerce_currency, READINESS_NUMERIC_FIELDS)
        .transform(fill_categories, STATUS_COLUMNS)
    )
    return parsed_df.withColumn("ready", ~any_flag(parsed_df, BLOCKING_FLAGS, config))
