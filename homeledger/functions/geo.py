"""Coordinates and great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.config import CALIFORNIA, BoundingBox

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def is_in_region(
    latitude: Column, longitude: Column, region: BoundingBox = CALIFORNIA
) -> Column:
    """Return whether both coordinates are non-null and within the region. The result is never null."""
    in_bounds = latitude.between(region.south, region.north) & longitude.between(
        region.west, region.east
    )
    return F.coalesce(in_bounds, F.lit(False))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in metres between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    Euclidean distance increases monotonically with great-circle distance, so searches can
    compare distances and prune bounding boxes without trigonometry.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def chord_m(distance: float) -> float:
    """Convert a great-circle distance to its chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance / (2 * EARTH_RADIUS_M))


def metres_to_degree_spans(
    metres: float, region: BoundingBox = CALIFORNIA
) -> tuple[float, float]:
    """Return latitude and longitude spans that cover at least ``metres`` everywhere in the region."""
    latitude_span = 1.001 * metres / METRES_PER_DEGREE
    max_abs_latitude = max(abs(region.south), abs(region.north))
    return latitude_span, latitude_span / math.cos(math.radians(max_abs_latitude))
