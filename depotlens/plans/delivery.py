"""Plan delivery trips: who is due, which terminal supplies them, in which trip and order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from depotlens.functions.places import EARTH_RADIUS_KM, distance_km, known_place
from depotlens.plans.logistics import terminal_places, with_nearest_terminal

STOPS_PER_TRIP = 20
# Customers are put in order within slices of the circle around a terminal, so
# many to a degree, as a terminal may have too many for one task.
SLICES = 100
# Stops are no longer put in another order for less than this.
LEAST_GAIN_KM = 0.0005


def due_customers(frequency: DataFrame, outlet: DataFrame, terminal: DataFrame) -> DataFrame:
    """Customers whose last visit is at least their mean gap ago, with their place and ``nearest`` terminal.

    ``frequency`` is the visit frequency of customers. Those visited on one day
    only have no gap and are never due. Unknown places are missing.
    """
    place = known_place(F.col("latitude"), F.col("longitude"))
    places = outlet.select("customer_id", F.when(place, F.col("latitude")).alias("lat"), F.when(place, F.col("longitude")).alias("lon"))
    due = frequency.filter("days_since_last >= mean_gap_days").select("customer_id").join(places, "customer_id")
    return with_nearest_terminal(due, terminal_places(terminal), F.col("lat"), F.col("lon"))


def bearing(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Direction in which the way to the other place starts, in degrees clockwise from north."""
    here, there, turn = F.radians(latitude), F.radians(other_latitude), F.radians(other_longitude - longitude)
    east = F.sin(turn) * F.cos(there)
    north = F.cos(here) * F.sin(there) - F.sin(here) * F.cos(there) * F.cos(turn)
    return F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))


def _shorten(latitudes: np.ndarray, longitudes: np.ndarray) -> np.ndarray:
    """An order of places from the first on, in which turning round no part of the way makes it shorter."""
    lat, lon = np.radians(latitudes), np.radians(longitudes)
    chord = (np.sin((lat[:, None] - lat) / 2) ** 2
             + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2)
    apart = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(chord, 1)))
    order = np.arange(len(lat))
    while True:
        # The way ends at the last stop, so what follows it is 0 away from everywhere.
        km = np.pad(apart[np.ix_(order, order)], ((0, 0), (0, 1)))
        legs = np.diagonal(km, 1)
        gains = np.triu(legs[:-1, None] + legs[1:] - km[:-1, 1:-1] - km[1:, 2:], 1)
        first, last = np.unravel_index(np.argmax(gains), gains.shape)
        if gains[first, last] < LEAST_GAIN_KM:
            return order
        order[first + 1:last + 2] = order[first + 1:last + 2][::-1]


@F.pandas_udf(ArrayType(IntegerType()))
def _short_order(latitudes: pd.Series, longitudes: pd.Series) -> pd.Series:
    return pd.Series([_shorten(lat, lon) for lat, lon in zip(latitudes, longitudes)])


def plan_trips(due: DataFrame, stops: int = STOPS_PER_TRIP) -> DataFrame:
    """Deal the customers of each terminal to trips and put each trip's stops in a short order.

    A terminal's customers are taken by their bearing from it, then id, ``stops``
    to a trip; the last trip gets the rest. Parts of a trip are turned round while
    that makes it shorter, the way back not counted. Customers without a known
    place, or all if no terminal has one, keep a row without a trip.
    """
    located = due.filter("nearest is not null").select(
        "customer_id", "lat", "lon", "nearest", F.col("nearest.id").alias("terminal_id"),
        bearing(F.col("nearest.lat"), F.col("nearest.lon"), F.col("lat"), F.col("lon")).alias("bearing"))
    located = located.withColumn("slice", F.floor(F.col("bearing") * SLICES))
    earlier = Window.partitionBy("terminal_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = located.groupBy("terminal_id", "slice").agg(F.count("*").alias("n")).select(
        "terminal_id", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("terminal_id", "slice").orderBy("bearing", "customer_id"))
    dealt = located.withColumn("place", place).join(slices, ["terminal_id", "slice"]).withColumn(
        "trip_number", F.floor((F.col("before") + F.col("place") - 1) / stops) + 1)
    trips = dealt.groupBy("terminal_id", "trip_number").agg(
        F.first("nearest").alias("start"), F.sort_array(F.collect_list(F.struct("bearing", "customer_id", "lat", "lon"))).alias("stops"))
    # The terminal comes first, then the stops in their new order.
    place_of = lambda p: F.struct(p["customer_id"].alias("customer_id"), p["lat"].alias("lat"), p["lon"].alias("lon"))
    start = F.struct(F.lit(None).cast("long").alias("customer_id"), F.col("start.lat").alias("lat"), F.col("start.lon").alias("lon"))
    ways = trips.withColumn("way", F.concat(F.array(start), F.transform("stops", place_of))).withColumn(
        "order", _short_order("way.lat", "way.lon")).withColumn("way", F.transform("order", lambda k: F.get("way", k)))
    legs = F.transform(F.sequence(F.lit(1), F.size("way") - 1), lambda k: F.struct(
        F.get("way", k)["customer_id"].alias("customer_id"), k.cast("long").alias("stop_number"),
        distance_km(F.get("way", k - 1)["lat"], F.get("way", k - 1)["lon"], F.get("way", k)["lat"], F.get("way", k)["lon"]).alias("leg_km")))
    planned = ways.select("terminal_id", "trip_number", F.inline(legs)).select(
        "customer_id", "terminal_id", "trip_number", "stop_number", "leg_km")
    return planned.unionByName(due.filter("nearest is null").select("customer_id"), allowMissingColumns=True)
