"""Home sales and home listings, the base datasets for market analysis.

Both deduplicate to the latest row per listing key before filtering. If the latest version does not
qualify, the key is dropped rather than falling back to an older version.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions import cells, geo, months
from homeledger.operators import quality
from homeledger.operators.normalize import coerce_dates
from homeledger.operators.versions import latest


def _address_key() -> Column:
    """Concatenate the zip code and normalized street address, returning null if either is missing."""
    return F.concat(cells.zip_code(), F.lit(" "), cells.folded("unparsedaddress"))


ATTRIBUTES: Mapping[str, Callable[[], Column]] = {
    "county": lambda: cells.label("countyorparish"),
    "city": lambda: cells.label("city"),
    "subtype": lambda: cells.label("propertysubtype"),
    "zip": cells.zip_code,
    "address": _address_key,
    "status": cells.status,
    "listing_agent": lambda: cells.agent(*schema.AGENT_NAMES["listagentfullname"]),
    "buyer_agent": lambda: cells.agent(*schema.AGENT_NAMES["buyeragentfullname"]),
    "listing_office": lambda: cells.label("listofficename"),
    "buyer_office": lambda: cells.label("buyerofficename"),
}
FIELD_ALIASES = {"price": "closeprice", "area": "livingarea"}


def resolve_attributes(
    frame: DataFrame, names: Sequence[str], extra_columns: Mapping[str, Column]
) -> list[Column]:
    """Resolve names to columns via ``ATTRIBUTES`` or ``FIELD_ALIASES``, or as fields cast to their declared types."""
    dtypes = dict(frame.dtypes)

    def resolve(name: str) -> Column:
        field = FIELD_ALIASES.get(name, name)
        if name in ATTRIBUTES:
            return ATTRIBUTES[name]()
        if dtypes[field] != "string":
            return F.col(field)
        return cells.date(field) if field in schema.DATE_FIELDS else cells.typed(field)

    return [
        column.alias(name)
        for name, column in (
            {name: resolve(name) for name in names} | extra_columns
        ).items()
    ]


def _select_versions(history: DataFrame, *columns: Column) -> DataFrame:
    """Select the listing key, version ordering columns and ``columns``, dropping rows with a null key."""
    keyed = history.filter("listingkey IS NOT NULL")
    return keyed.select(
        "listingkey", *schema.get_version_order_columns(history.columns), *columns
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest(versions).drop(*schema.get_version_order_columns(versions.columns))


def _mask_non_residential(history: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Null out ``fields`` in non-Residential rows to skip parsing; these rows only supersede earlier versions."""
    mask_sql = f"if(propertytype = '{schema.RESIDENTIAL}', {{}}, NULL)"
    return history.withColumns(
        {
            name: F.expr(mask_sql.format(name))
            for name in fields
            if name in history.columns
        }
    )


def _attributes_where(
    condition: Column,
    frame: DataFrame,
    names: Sequence[str],
    extra_columns: Mapping[str, Column],
) -> list[Column]:
    columns = zip(
        dict.fromkeys([*names, *extra_columns]),
        resolve_attributes(frame, names, extra_columns),
    )
    return [F.when(condition, column).alias(name) for name, column in columns]


def get_latest_records(
    history: DataFrame, *names: str, **extra_columns: Column
) -> DataFrame:
    """Return ``listingkey`` and the named attributes of each key's latest row, regardless of type or status."""
    return _get_latest_versions(
        _select_versions(history, *resolve_attributes(history, names, extra_columns))
    )


def get_sale_versions(
    sold: DataFrame, *names: str, **extra_columns: Column
) -> DataFrame:
    """Return each version's key and timestamp, setting ``is_home_sale`` and attributes on ready Residential rows."""
    flagged = quality.add_ready_flag(
        _mask_non_residential(
            sold, (*quality.READINESS_NUMERIC_FIELDS, *quality.READINESS_DATE_FIELDS)
        )
    )
    is_ready = F.col("ready")
    return _select_versions(
        flagged,
        *_attributes_where(is_ready, flagged, names, extra_columns),
        is_ready.alias("is_home_sale"),
    )


def get_home_sales(sold: DataFrame, *names: str, **extra_columns: Column) -> DataFrame:
    """Return ``listingkey`` and the named attributes of the latest sold rows that are ready and Residential."""
    return (
        _get_latest_versions(get_sale_versions(sold, *names, **extra_columns))
        .filter("is_home_sale")
        .drop("is_home_sale")
    )


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` fall within the region."""
    return geo.is_in_region(F.col("latitude"), F.col("longitude"))


def get_geolocated_home_sales(
    sold: DataFrame, *names: str, **extra_columns: Column
) -> DataFrame:
    """Return home sales with valid coordinates, including ``latitude``, ``longitude`` and the named attributes."""
    return get_home_sales(sold, *quality.COORDINATES, *names, **extra_columns).filter(
        has_valid_coordinates()
    )


def get_home_listings(
    listings: DataFrame, *names: str, **extra_columns: Column
) -> DataFrame:
    """Return the latest Residential listings with a valid on-market interval from ``start`` to ``end``.

    ``end`` is the offer acceptance date, falling back to the last status change date. If there is no offer
    and the listing is still active or has no status change date, the extraction date (``pulled_at``) is used.
    """
    parsed = coerce_dates(_mask_non_residential(listings, schema.DATE_FIELDS))
    withdrawn_on = F.when(cells.status() != "active", F.col("contractstatuschangedate"))
    start = F.col("listingcontractdate")
    end = F.coalesce(
        "purchasecontractdate", withdrawn_on, months.to_utc_date("pulled_at")
    )
    columns = _attributes_where(
        start.isNotNull(), parsed, names, {**extra_columns, "start": start, "end": end}
    )
    return _get_latest_versions(_select_versions(parsed, *columns)).filter(
        F.col("start") <= F.col("end")
    )


def price_per_sqft() -> Column:
    """Return a sale's ``price`` divided by its ``area``."""
    return F.try_divide("price", "area")
