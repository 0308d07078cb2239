"""Declared schemas, one fixed StructType per dataset.

A declared schema keeps an empty input typed like a full one, and lets old
files that lack later columns read as nulls instead of failing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, D, L, T = StringType(), DoubleType(), LongType(), TimestampType()

# Species attributes carried by a detection, in stored column order.
SPECIES_FIELDS = [
    "commonName", "scientificName", "ebirdUrl", "imageUrl", "thumbnailUrl",
    "color", "wikipediaSummary",
]
# Metadata column order of the species catalogue.
META_FIELDS = [
    "commonName", "scientificName", "imageUrl", "thumbnailUrl", "color",
    "ebirdUrl", "wikipediaSummary",
]
SENSOR_MEASURES = [
    "temperature", "humidity", "barometricPressure", "soundPressureLevel",
    "aqi", "eco2", "voc",
]

DETECTIONS = _struct(
    [("id", S), ("stationId", S), ("timestamp", T), ("speciesId", S)]
    + [(f, S) for f in SPECIES_FIELDS]
    + [("confidence", D), ("probability", D), ("score", D), ("certainty", S)]
)
DETECTION_COLUMNS = DETECTIONS.fieldNames()

ENVIRONMENT = _struct(
    [("stationId", S), ("timestamp", T)] + [(m, D) for m in SENSOR_MEASURES])
ENVIRONMENT_COLUMNS = ENVIRONMENT.fieldNames()

SPECIES_META = _struct([("speciesId", S)] + [(f, S) for f in META_FIELDS])
SPECIES_META_COLUMNS = SPECIES_META.fieldNames()

SPECIES_PROBABILITIES = _struct([
    ("stationId", S), ("speciesId", S), ("commonName", S), ("week", L),
    ("probability", D), ("fetchedAt", T)])
PROBABILITY_COLUMNS = SPECIES_PROBABILITIES.fieldNames()

LANDED = _struct([
    ("stationId", S), ("fetchedAt", T), ("request", S), ("variables", S),
    ("body", S)])

OCCURRENCES = _struct([
    ("gbifID", L), ("genusKey", L), ("genus", S), ("species", S), ("family", S),
    ("eventDate", S), ("decimalLongitude", D), ("decimalLatitude", D),
    ("basisOfRecord", S), ("countryCode", S)])

TABLES = {
    "detections": DETECTIONS,
    "detection_pages": LANDED,
    "environment": ENVIRONMENT,
    "environment_pages": LANDED,
    "api_responses": LANDED,
    "species_meta": SPECIES_META,
    "species_probabilities": SPECIES_PROBABILITIES,
    "occurrences": OCCURRENCES,
}

# Element types used to read nested response payloads.
_SPECIES_OBJ = "struct<" + ",".join(f"{f}:string" for f in SPECIES_FIELDS) + ">"
DETECTION_NODE = (
    "array<struct<id:string,timestamp:string,speciesId:string,"
    f"species:{_SPECIES_OBJ},confidence:double,probability:double,"
    "score:double,certainty:string>>")
SENSOR_READING = (
    "struct<timestamp:string,"
    + ",".join(f"{m}:double" for m in SENSOR_MEASURES) + ">")
ENVIRONMENT_NODE = f"array<{SENSOR_READING}>"
SPECIES_NODE = (
    "array<struct<id:string,"
    + ",".join(f"{f}:string" for f in SPECIES_FIELDS) + ">>")
TOP_SPECIES_NODE = (
    "array<struct<speciesId:string,count:bigint,averageProbability:double,"
    "breakdown:struct<almostCertain:bigint,veryLikely:bigint,uncertain:bigint,"
    f"unlikely:bigint>,species:{_SPECIES_OBJ}>>")
DAILY_COUNT_NODE = (
    "array<struct<date:string,dayOfYear:bigint,total:bigint,"
    "counts:array<struct<speciesId:string,count:bigint,"
    "species:struct<commonName:string>>>>>")
TIME_OF_DAY_NODE = (
    "array<struct<speciesId:string,count:bigint,species:struct<commonName:string>,"
    "bins:array<struct<key:double,count:bigint>>>>")
PROBABILITY_NODE = (
    "array<struct<speciesId:string,species:struct<commonName:string>,"
    "weeks:array<double>>>")
WEATHER = (
    "struct<temp:double,feelsLike:double,humidity:double,pressure:double,"
    "description:string,windSpeed:double,cloudiness:double,sunrise:string,"
    "sunset:string>")
STATION_OVERVIEW = (
    "struct<name:string,location:string,timezone:string,type:string,"
    "coords:struct<lat:double,lon:double>,"
    "counts:struct<detections:bigint,species:bigint>,"
    "earliestDetectionAt:string,latestDetectionAt:string,"
    f"weather:{WEATHER},sensors:struct<environment:{SENSOR_READING}>>")
