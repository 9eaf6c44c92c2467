"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether latitude and longitude are both within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian_km(
    latitude: Column, longitude: Column
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) coordinates, which have no discontinuity at the date line or the poles."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = EARTH_RADIUS_KM * cos(lat_rad)
    return (
        axis_distance * cos(lon_rad),
        axis_distance * sin(lon_rad),
        EARTH_RADIUS_KM * sin(lat_rad),
    )


def great_circle_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula, which is accurate for nearby points."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(latitude_a)) * cos(radians(latitude_b))
    hav_central_angle = haversine(
        latitude_b - latitude_a
    ) + cos_lat_product * haversine(longitude_b - longitude_a)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(hav_central_angle, lit(1.0))))
