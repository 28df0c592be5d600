"""Configuration for the cleaning rules."""

from dataclasses import dataclass

from homeledger import schema

ISO_DATE = "yyyy-M-d"
US_DATE = "M/d/yyyy"


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive bounds in degrees. Coordinates outside them are treated as invalid."""

    south: float
    north: float
    west: float
    east: float


CALIFORNIA = BoundingBox(south=32.0, north=42.5, west=-124.5, east=-114.0)


@dataclass(frozen=True)
class CleaningConfig:
    """Settings for what to parse, fill, flag and drop. Configured columns missing from a table are skipped.

    Date formats are explicit rather than inferred, so parsing a value never depends on
    row order.
    """

    date_fields: tuple[str, ...] = schema.DATE_FIELDS
    date_formats: tuple[str, ...] = (ISO_DATE,)
    amount_fields: tuple[str, ...] = (*schema.MEASURES, schema.RATE_COLUMN)
    categories: tuple[str, ...] = (*schema.CATEGORIES, "standardstatus")
    closed_statuses: tuple[str, ...] = schema.CLOSED_STATUSES
    region: BoundingBox = CALIFORNIA
    sparse_share: float = 0.90
    protected: tuple[str, ...] = (*schema.CORE_COLUMNS, "standardstatus")
    private: tuple[str, ...] = schema.PRIVATE_FIELDS


DEFAULT_CONFIG = CleaningConfig()
