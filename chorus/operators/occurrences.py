"""Species occurrence records as map points with popup text and a legend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import text_or_na
from chorus.operators.geography import distance_km, with_cell

#: A date, a date-time (its day counts), a month or a year.
_DATE = r"^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:[T ]([01]\d|2[0-3])(?::[0-5]\d){1,2}(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})?)?)?)?$"


def detected_occurrences(detections: DataFrame, stations: DataFrame) -> DataFrame:
    """Stored detections as occurrence records: one per station, scientific name and UTC date.

    ``stations`` has one row per station with ``lat`` and ``lon``; stations
    without both, and detections without a scientific name, are left out.
    """
    records = detections.filter(F.col("scientificName").isNotNull()).groupBy(
        "stationId", F.col("scientificName").alias("species"), F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("detections"), F.max("probability").alias("maxProbability"))
    placed = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("stationId", "lat", "lon")
    return records.join(placed, "stationId").select(
        "stationId", F.substring_index("species", " ", 1).alias("genus"), "species",
        F.date_format("date", "yyyy-MM-dd").alias("eventDate"),
        F.col("lon").cast("double").alias("decimalLongitude"), F.col("lat").cast("double").alias("decimalLatitude"),
        F.lit("MACHINE_OBSERVATION").alias("basisOfRecord"), "detections", "maxProbability")


def most_recorded_genus(occurrences: DataFrame) -> DataFrame:
    """One row: the genusKey with most records (ties: the smallest key)."""
    counts = occurrences.filter(F.col("genusKey").isNotNull()) \
        .groupBy("genusKey").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("genusKey").asc()).limit(1).select("genusKey")


def occurrence_points(occurrences: DataFrame, genus_key: int | DataFrame | None = None,
                      limit: int | None = 100) -> DataFrame:
    """Records of one genus with both coordinates, the first ``limit`` by gbifID,
    as WGS84 points with popup text.

    ``genus_key`` is a key, a one-row DataFrame of keys, or None for the genus
    with most records; a DataFrame key is applied with a semi join.
    """
    rows = occurrences.filter(F.col("decimalLongitude").isNotNull()
                              & F.col("decimalLatitude").isNotNull())
    if genus_key is None:
        genus_key = most_recorded_genus(occurrences)
    if isinstance(genus_key, DataFrame):
        rows = rows.join(genus_key.select("genusKey"), "genusKey", "left_semi")
    else:
        rows = rows.filter(F.col("genusKey") == F.lit(genus_key))
    if limit is not None:
        rows = rows.orderBy("gbifID").limit(limit)
    popup = F.concat(
        F.lit("Family: "), text_or_na(F.col("family")), F.lit(" <br> Species: "),
        text_or_na(F.col("species")), F.lit(" <br> Date Collected: "),
        text_or_na(F.col("eventDate")))
    return rows.select(
        "gbifID", "genus", "species", "family", "eventDate", "decimalLongitude",
        "decimalLatitude",
        F.struct(F.col("decimalLongitude").alias("lon"), F.col("decimalLatitude").alias("lat"))
        .alias("point"), popup.alias("popup"))


def occurrence_legend(points: DataFrame) -> DataFrame:
    """Each species among the plotted points with its colour position and count.

    ``points`` is bounded by the point limit, so the numbering window is small.
    """
    counts = points.filter(F.col("species").isNotNull()).groupBy("species") \
        .agg(F.count(F.lit(1)).alias("points"))
    return counts.select("species", F.row_number().over(Window.orderBy("species")).alias("position"),
                         "points")


def _days_covered(text: Column) -> tuple[Column, Column]:
    """First and last day of a date, month or year; null for other text."""
    year, month, day = (F.regexp_extract(text, _DATE, i) for i in (1, 2, 3))
    first = F.try_to_date(F.concat(year, F.lit("-"), F.when(month == "", "01").otherwise(month), F.lit("-"),
                                   F.when(day == "", "01").otherwise(day)), "yyyy-MM-dd")
    last = F.when(day != "", first).when(month != "", F.last_day(first)).otherwise(F.add_months(first, 12) - 1)
    return first, last


def isolated_places(records: DataFrame, apart_km: float) -> DataFrame:
    """Places (species, lat, lon) whose species was recorded elsewhere, but only more than ``apart_km`` away.

    ``records`` all have the three columns. Any two points of a small enough cube
    are close, so only records alone in theirs are compared with those around.
    """
    places = records.groupBy("species", "lat", "lon").agg(F.count("*").alias("n"))
    side = apart_km / 1.8  # more than the square root of three: the longest line in a cube, with room for the arc
    cells = with_cell(places, side)
    alone = cells.groupBy("species", "cell").agg(F.sum("n").alias("n"), F.first("lat").alias("lat"), F.first("lon").alias("lon")) \
        .where("n = 1").select("species", "lat", "lon")
    around = with_cell(alone, side, reach=2).withColumnsRenamed({"lat": "ownLat", "lon": "ownLon"})
    near = around.join(cells, ["species", "cell"]).where("lat <> ownLat or lon <> ownLon").where(
        distance_km(F.col("ownLat"), F.col("ownLon"), F.col("lat"), F.col("lon")) <= apart_km) \
        .select("species", F.col("ownLat").alias("lat"), F.col("ownLon").alias("lon")).distinct()
    several = places.groupBy("species").agg(F.sum("n").alias("n")).where("n > 1").select("species")
    return alone.join(several, "species", "left_semi").join(near, ["species", "lat", "lon"], "left_anti")


def clean_occurrences(occurrences: DataFrame, apart_km: float = 1000.0) -> DataFrame:
    """Every record with the days it covers and the first problem that keeps it off a map.

    Problems, in order: no ``species``; no usable ``coordinates``; ``isolated``,
    see :func:`isolated_places`; no readable ``date``. An interval covers all
    days from its first to its last.
    """
    ends = F.split("eventDate", "/")
    (first, _), (_, last) = _days_covered(ends[0]), _days_covered(F.element_at(ends, -1))
    single = F.when(F.size(ends) <= 2, first)
    lat, lon = F.col("decimalLatitude"), F.col("decimalLongitude")
    placed = F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))
    read = occurrences.select("gbifID", "species", single.alias("dateFrom"), F.when(single.isNotNull(), last).alias("dateTo"),
                              "decimalLongitude", "decimalLatitude", placed.alias("placed"))
    known = read.where("placed and species is not null").select("species", lat.alias("lat"), lon.alias("lon"))
    far = isolated_places(known, apart_km).select(F.col("species").alias("farSpecies"), "lat", "lon", F.lit(True).alias("far"))
    right = F.col("dateFrom") <= F.col("dateTo")
    problem = F.when(F.col("species").isNull(), "species").when(~F.col("placed"), "coordinates") \
        .when(F.col("far"), "isolated").when(F.col("dateFrom").isNull(), "date")
    return (read.withColumns({c: F.when(right, F.col(c)) for c in ("dateFrom", "dateTo")})
            .join(far, (F.col("species") == F.col("farSpecies")) & (lat == far.lat) & (lon == far.lon), "left")
            .select("gbifID", "species", "dateFrom", "dateTo", "decimalLongitude", "decimalLatitude", problem.alias("problem")))
