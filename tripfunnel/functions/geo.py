"""Column expressions for coordinates and distances on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, lit, nanvl, radians, sin, sqrt

# Earth radius used for all distance calculations. Saved models depend on this value.
EARTH_RADIUS_KM = 6373.0

Degrees = Column | str


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Return whether latitude and longitude are both within their valid ranges."""
    return col(lat).between(-90, 90) & col(lon).between(-180, 180)


def haversine_km(
    lat_a: Degrees, lon_a: Degrees, lat_b: Degrees, lon_b: Degrees
) -> Column:
    """Return the great-circle distance between two points; null if any coordinate is null."""
    lat_a_rad = radians(lat_a)
    lat_b_rad = radians(lat_b)
    lat_term = sin((lat_b_rad - lat_a_rad) / 2) ** 2
    lon_term = sin((radians(lon_b) - radians(lon_a)) / 2) ** 2
    half_chord = sqrt(lat_term + cos(lat_a_rad) * cos(lat_b_rad) * lon_term)
    # For antipodal points, rounding can push the half chord just above 1, where asin returns NaN.
    return nanvl(asin(half_chord), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def cartesian_km(lat: Degrees, lon: Degrees) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z), avoiding discontinuities at the antimeridian and poles."""
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_KM
    return (
        axis_distance * cos(radians(lon)),
        axis_distance * sin(radians(lon)),
        sin(radians(lat)) * EARTH_RADIUS_KM,
    )
