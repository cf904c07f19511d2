"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    return lat.between(-90, 90) & lng.between(-180, 180)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Return the haversine distance between two points in km."""
    lat_term = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    lng_term = F.sin(F.radians(lng2 - lng1) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lng_term
    # Clamp the haversine, since rounding error can push it just above 1 for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
