"""Home features for the models. Missing and implausible values form a separate category."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.functions import cells, geo

TYPICAL_AREA = 1700.0
PLAUSIBLE_AREAS = (200.0, 20_000.0)
GRID_CELLS_PER_DEGREE = 64


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_relative_area(area: Column) -> Column:
    """Return the log ratio of the clamped living area to ``TYPICAL_AREA``, or 0 if the area is unknown."""
    return F.coalesce(
        F.log(clamp(F.when(area > 0, area), *PLAUSIBLE_AREAS) / TYPICAL_AREA),
        F.lit(0.0),
    )


def neighbourhood_cell() -> Column:
    """Return the ID of the grid cell (about 1.5 km wide) for the ``latitude`` and ``longitude`` columns."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    cell_id = F.concat_ws(
        "/",
        F.floor(latitude * GRID_CELLS_PER_DEGREE),
        F.floor(longitude * GRID_CELLS_PER_DEGREE),
    )
    return F.when(geo.is_in_region(latitude, longitude), cell_id)


def lot_size_bucket() -> Column:
    """Bucket the lot size on a log2 scale."""
    return F.floor(F.log2(cells.amount("lotsizesquarefeet")))


def decade_built() -> Column:
    """Return the decade in which the home was built."""
    return F.floor(cells.amount("yearbuilt") / 10)
