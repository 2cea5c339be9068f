"""Distances between places given as latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def known_place(latitude: Column, longitude: Column) -> Column:
    """Whether a place is known: no coordinate is missing, nor are both 0, as devices without a signal report."""
    return F.coalesce((latitude != 0) | (longitude != 0), F.lit(False)) & latitude.isNotNull() & longitude.isNotNull()


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance on a sphere; missing if a coordinate is. Equal places are 0 apart."""
    half_chord = (F.pow(F.sin(F.radians(other_latitude - latitude) / 2), F.lit(2))
                  + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
                  * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), F.lit(2)))
    # Rounding may leave it just above 1 for opposite places.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half_chord > 1, 1.0).otherwise(half_chord)))
