"""Station overview reports: summary counts, current conditions and the
drift between the server's stated counts and local history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.aggregates import distinct_with_null
from chorus.functions.text import fixed, title_case
from chorus.operators.environment import celsius_to_fahrenheit
from chorus.sources import landed


def _local_counts(detections: DataFrame) -> DataFrame:
    return detections.groupBy("stationId").agg(
        F.count(F.lit(1)).alias("localDetections"),
        distinct_with_null(F.col("speciesId")).alias("localSpecies"))


def _calendar_day(raw) -> object:
    """'MMMM dd, yyyy' of the text's own calendar day; 'N/A' when null."""
    day = F.to_date(F.substring(raw, 1, 10), "yyyy-MM-dd")
    return F.coalesce(F.date_format(day, "MMMM dd, yyyy"), F.lit("N/A"))


def station_summary(overview: DataFrame, detections: DataFrame) -> DataFrame:
    """Totals from local history (server counts when there is none) and the
    first and last detection dates of the overview."""
    local = _local_counts(detections)
    joined = overview.join(local, "stationId", "left")
    has_local = F.col("localDetections").isNotNull()
    return joined.select(
        "stationId", "name", "location",
        F.when(has_local, F.col("localDetections")).otherwise(F.col("detectionCount"))
        .cast("bigint").alias("totalDetections"),
        F.when(has_local, F.col("localSpecies")).otherwise(F.col("speciesCount"))
        .cast("bigint").alias("totalSpecies"),
        _calendar_day(F.col("earliestDetectionAt")).alias("firstDate"),
        _calendar_day(F.col("latestDetectionAt")).alias("lastDate"))


def _number_text(owner: str, path: str):
    """The humidity of the object named ``owner`` in ``body`` as it is written there.

    JSON functions rewrite numbers (71.50 becomes 71.5), so the text is cut out;
    they only tell whether there is a value, and read one that is no number.
    """
    member = r'(?:[^{}"]|"(?:[^"\\]|\\.)*+")*?'
    written = F.regexp_extract("body", rf'"{owner}"\s*:\s*\{{{member}"humidity"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    value = F.get_json_object("body", path)
    return F.when(value.isNotNull() & (written != ""), written).otherwise(value)


def current_conditions(overview: DataFrame) -> DataFrame:
    """A weather line from the server weather (Kelvin), else from the station
    sensor (°C), else 'Unavailable'; plus a sensor line when both exist.

    Humidity values are shown as their JSON text, read from the ``body``
    that the overview carries.
    """
    k = F.col("weather.temp")
    e = F.col("sensor.temperature")
    h = F.col("sensor.humidity")
    weather_humidity = _number_text("weather", "$.data.station.weather.humidity")
    sensor_humidity = _number_text("environment", "$.data.station.sensors.environment.humidity")
    c_k = k - 273.15
    weather_line = F.concat(
        fixed(c_k * 9 / 5 + 32, 0), F.lit("°F ("), fixed(c_k, 0), F.lit("°C) · "),
        F.coalesce(title_case(F.col("weather.description")), F.lit("")), F.lit(" · "),
        F.coalesce(weather_humidity, F.lit("")), F.lit("% humidity"))
    sensor_only = F.concat(
        fixed(celsius_to_fahrenheit(e), 0), F.lit("°F ("), fixed(e, 0), F.lit("°C)"),
        F.when(h.isNotNull(), F.concat(F.lit(" · "), fixed(h, 0), F.lit("% humidity")))
        .otherwise(F.lit("")),
        F.lit(" (from PUC sensor)"))
    line = (F.when(k.isNotNull(), weather_line)
            .when(e.isNotNull(), sensor_only)
            .otherwise(F.lit("Unavailable")))
    sensor_line = F.when(k.isNotNull() & e.isNotNull(), F.concat(
        fixed(celsius_to_fahrenheit(e), 1), F.lit("°F ("), fixed(e, 1), F.lit("°C) · "),
        F.coalesce(sensor_humidity, F.lit("")), F.lit("% humidity at sensor")))
    return overview.select("stationId", line.alias("weatherLine"), sensor_line.alias("sensorLine"))


def overview_count_drift(overview: DataFrame, detections: DataFrame) -> DataFrame:
    """The server's stated counts beside the counts from stored detections."""
    local = _local_counts(detections)
    return overview.join(local, "stationId", "left").select(
        "stationId", F.col("detectionCount").alias("apiDetections"),
        F.coalesce("localDetections", F.lit(0)).cast("bigint").alias("localDetections"),
        F.col("speciesCount").alias("apiSpecies"),
        F.coalesce("localSpecies", F.lit(0)).cast("bigint").alias("localSpecies"))


def top_species_drift(responses: DataFrame, detections: DataFrame, limit: int = 100) -> DataFrame:
    """Per species of the station's latest all-time top list (of ``limit``),
    the server count beside the count in stored detections."""
    period, asked = landed.top_list_request()
    latest = landed.latest_accepted(responses, "TopSpecies",
                                    period.isNull() & (asked == limit)).drop("v")
    chosen = landed.top_species_nodes(latest)
    first = chosen.groupBy("stationId", "speciesId").agg(
        F.min(F.struct("position", "count")).alias("_e"))
    local = detections.filter(F.col("speciesId").isNotNull()) \
        .groupBy("stationId", "speciesId").agg(F.count(F.lit(1)).alias("localCount"))
    return first.join(local, ["stationId", "speciesId"], "left").select(
        "stationId", "speciesId", F.col("_e.count").alias("apiCount"),
        F.coalesce("localCount", F.lit(0)).cast("bigint").alias("localCount"))
