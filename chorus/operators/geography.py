"""Detections by the place of their station: dawn, and arrivals at neighbouring stations.

``stations`` has one row per station with ``lat`` and ``lon`` (degrees, east
positive). Stations without both are left out everywhere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: 2000-01-01T12:00Z, from which days are counted in the sun's position, in seconds.
NOON_2000 = 946_728_000
DAY = 86_400


def placed_stations(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates, as doubles."""
    return stations.where("lat is not null and lon is not null").select(
        "stationId", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))


def _sin(degrees: Column) -> Column:
    return F.sin(F.radians(degrees))


def _cos(degrees: Column) -> Column:
    return F.cos(F.radians(degrees))


def with_sunrise(days: DataFrame) -> DataFrame:
    """Add ``sunrise`` (seconds since 1970) to rows of day (number since 1970), lat and lon.

    The usual low-precision solar position, right to about a minute: mean
    anomaly, ecliptic longitude, declination, hour angle with refraction. Days
    without a sunrise are dropped.
    """
    angles = days.withColumn("j", F.col("day") - NOON_2000 // DAY - F.col("lon") / 360) \
        .withColumn("anomaly", 357.5291 + 0.98560028 * F.col("j"))
    m = F.col("anomaly")
    angles = angles.withColumn("longitude", m + 282.9372 + 1.9148 * _sin(m) + 0.02 * _sin(2 * m) + 0.0003 * _sin(3 * m)) \
        .withColumn("declination", F.asin(_sin(F.col("longitude")) * math.sin(math.radians(23.4397))))
    height = math.sin(math.radians(-0.833)) - _sin(F.col("lat")) * F.sin("declination")
    angles = angles.withColumn("cosine", F.try_divide(height, _cos(F.col("lat")) * F.cos("declination"))) \
        .where("abs(cosine) <= 1")
    transit = F.col("j") + 0.0053 * _sin(m) - 0.0069 * _sin(2 * F.col("longitude"))
    return angles.select(*days.columns, (NOON_2000 + DAY * (transit - F.degrees(F.acos("cosine")) / 360)).alias("sunrise"))


def dawn_chorus(detections: DataFrame, stations: DataFrame, step_minutes: int = 15) -> DataFrame:
    """Detections per station and species by minutes from the sunrise of their local day.

    Minutes are rounded down to multiples of ``step_minutes``, so they are
    negative before sunrise.
    """
    heard = detections.select("stationId", "speciesId", F.unix_micros("timestamp").alias("at"))
    local = heard.join(placed_stations(stations), "stationId").withColumn(
        "day", F.floor((F.col("at") / 1e6 + F.col("lon") * 240) / DAY))
    late = F.floor((F.col("at") / 1e6 - F.col("sunrise")) / (60 * step_minutes)) * step_minutes
    return with_sunrise(local).groupBy("stationId", "speciesId", late.cast("int").alias("minutesFromSunrise")).agg(
        F.count("*").alias("detections"))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance; 0 for equal coordinates."""
    half = F.pow(_sin((other_lat - lat) / 2), 2) + _cos(lat) * _cos(other_lat) * F.pow(_sin((other_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cells(side_km: float) -> list[Column]:
    """The cube of space, ``side_km`` wide, in which a point of the sphere lies.

    Cubes have no seam at the 180th meridian and no narrow cells at the poles.
    """
    axes = (_cos(F.col("lat")) * _cos(F.col("lon")), _cos(F.col("lat")) * _sin(F.col("lon")), _sin(F.col("lat")))
    return [F.floor(EARTH_KM * axis / side_km) for axis in axes]


def with_cell(points: DataFrame, side_km: float, reach: int = 0) -> DataFrame:
    """Add ``cell`` to points with lat and lon: their cube, and with ``reach`` a row for each cube so many steps around.

    Points within ``reach * side_km`` of each other lie that close, as no chord is longer than its arc.
    """
    x, y, z = _cells(side_km * 1.000001 + 1e-6)  # the margin covers rounding
    steps = range(-reach, reach + 1)
    cells = [F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")) for i in steps for j in steps for k in steps]
    return points.withColumn("cell", F.explode(F.array(*cells)) if reach else cells[0])


def neighbours(stations: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of different stations within ``radius_km`` of each other, both ways, with their distance."""
    own = with_cell(placed_stations(stations), radius_km, reach=1)
    other = with_cell(placed_stations(stations), radius_km).select(
        F.col("stationId").alias("neighbour"), F.col("lat").alias("otherLat"), F.col("lon").alias("otherLon"), "cell")
    km = distance_km(F.col("lat"), F.col("lon"), F.col("otherLat"), F.col("otherLon"))
    return own.join(other, "cell").where("stationId <> neighbour").select("stationId", "neighbour", km.alias("km")) \
        .where(F.col("km") <= radius_km)


def neighbour_arrivals(detections: DataFrame, stations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Each station's first detection of a species in a year beside those of its neighbours.

    ``leader`` is the neighbour that heard it first. Detections are reduced to
    first sightings before stations meet.
    """
    key = ["speciesId", "year"]
    first = detections.where("speciesId is not null").groupBy("stationId", "speciesId", F.year("timestamp").alias("year")) \
        .agg(F.min("timestamp").alias("firstSeen")).join(placed_stations(stations).select("stationId"), "stationId")
    others = first.withColumnRenamed("stationId", "neighbour").withColumnRenamed("firstSeen", "theirs")
    met = first.join(neighbours(stations, radius_km), "stationId").join(others, ["neighbour", *key]).groupBy("stationId", *key).agg(
        F.count("*").alias("neighbours"), F.count_if(F.col("theirs") < F.col("firstSeen")).alias("earlier"),
        F.min(F.struct("theirs", "neighbour", "km")).alias("leader"))
    return first.join(met, ["stationId", *key], "left").select(
        "stationId", *key, "firstSeen", F.coalesce("neighbours", F.lit(0).cast("long")).alias("neighbours"),
        F.coalesce("earlier", F.lit(0).cast("long")).alias("earlier"), F.col("leader.neighbour").alias("leader"),
        F.col("leader.theirs").alias("leaderFirstSeen"), F.col("leader.km").alias("leaderKm"))
