"""Geometry on a spherical Earth. Angles are in degrees and distances are in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, floor, hypot, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180

Vector = tuple[Column, Column, Column]


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two positions, or null if any coordinate is null."""
    hav_lat = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    hav_lon = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = hav_lat + cos(radians(lat_a)) * cos(radians(lat_b)) * hav_lon
    return 2 * EARTH_RADIUS_M * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def distance_between(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two structs with ``lat`` and ``lon`` fields."""
    return great_circle_m(a["lat"], a["lon"], b["lat"], b["lon"])


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude into [-180, 180). Values already in range are preserved exactly."""
    in_range = (degrees >= -180) & (degrees < 180)
    return when(in_range, degrees).otherwise(
        degrees - 360 * floor((degrees + 180) / 360)
    )


def to_cartesian(lat: Column, lon: Column) -> Vector:
    """Convert a position to Earth-centred Cartesian coordinates in metres.

    This frame has no discontinuity at the antimeridian or the poles.
    """
    phi, lam = radians(lat), radians(lon)
    xy_radius = EARTH_RADIUS_M * cos(phi)
    return xy_radius * cos(lam), xy_radius * sin(lam), EARTH_RADIUS_M * sin(phi)


def to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Project a point in the ``to_cartesian`` frame onto the surface as latitude and longitude."""
    return F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x))


def in_box(
    lat: Column,
    lon: Column,
    lat_min: Column,
    lat_max: Column,
    lon_min: Column,
    lon_max: Column,
) -> Column:
    """Check whether a bounding box contains a position, edges included.

    A box whose ``lon_min`` exceeds its ``lon_max`` crosses the antimeridian.
    """
    east_of_min = lon >= lon_min
    west_of_max = lon <= lon_max
    in_lon_range = when(lon_min > lon_max, east_of_min | west_of_max).otherwise(
        east_of_min & west_of_max
    )
    return lat.between(lat_min, lat_max) & in_lon_range
