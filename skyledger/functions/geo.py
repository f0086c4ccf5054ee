"""Distances and bearings on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.sin(F.radians(to_lat - from_lat) / 2) ** 2
    lon_term = F.sin(F.radians(to_lon - from_lon) / 2) ** 2
    haversine = (
        lat_term + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * lon_term
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def heading(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Compute the initial great-circle bearing from one point to another, in 0..360 degrees."""
    from_lat_rad = F.radians(from_lat)
    to_lat_rad = F.radians(to_lat)
    delta_lon_rad = F.radians(to_lon - from_lon)
    east = F.sin(delta_lon_rad) * F.cos(to_lat_rad)
    north = F.cos(from_lat_rad) * F.sin(to_lat_rad) - F.sin(from_lat_rad) * F.cos(
        to_lat_rad
    ) * F.cos(delta_lon_rad)
    return F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z`` on the unit sphere, avoiding special cases at the poles and the date line."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
