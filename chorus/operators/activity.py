"""Daily, hourly and monthly activity of each station.

Counts are rows as stored (a repeated id counts each time). Days and hours
are UTC unless a station time zone is given. Partition totals (the day's
total, the species' total) are window sums over already aggregated rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.aggregates import distinct_with_null, top_k
from chorus.functions.timefmt import hour_label, local_hour, lookback, year_month


def daily_detection_counts(detections: DataFrame, as_of: str | datetime | None = None,
                           period_days: int | None = 365) -> DataFrame:
    """Detections per station, UTC date, species id and name, with the day's
    total and day of year; silent days have no rows."""
    rows = lookback(detections, as_of, period_days)
    counts = rows.groupBy("stationId", F.to_date("timestamp").alias("date"),
                          "speciesId", "commonName").agg(F.count(F.lit(1)).alias("count"))
    day = Window.partitionBy("stationId", "date")
    return counts.select(
        "stationId", "date", F.dayofyear("date").cast("bigint").alias("dayOfYear"),
        F.sum("count").over(day).cast("bigint").alias("dailyTotal"),
        "speciesId", "commonName", "count")


def time_of_day_counts(detections: DataFrame) -> DataFrame:
    """Detections per station, species id and name and UTC hour, with the
    species' total over all names and hours."""
    counts = detections.groupBy(
        "stationId", "speciesId", "commonName",
        F.hour("timestamp").cast("double").alias("hour")).agg(F.count(F.lit(1)).alias("count"))
    species = Window.partitionBy("stationId", "speciesId")
    return counts.select(
        "stationId", "speciesId", "commonName",
        F.sum("count").over(species).cast("bigint").alias("totalCount"), "hour", "count")


def daily_detection_trend(detections: DataFrame, as_of: str | datetime,
                          period_days: int = 30) -> DataFrame:
    """Detections per station and UTC date over the look-back."""
    rows = lookback(detections, as_of, period_days)
    return rows.groupBy("stationId", F.to_date("timestamp").alias("date")) \
        .agg(F.count(F.lit(1)).alias("detections"))


def daily_species_richness(detections: DataFrame, as_of: str | datetime | None = None,
                           period_days: int | None = 30) -> DataFrame:
    """Distinct species (null counting as one) per station and UTC date."""
    rows = lookback(detections, as_of, period_days)
    return rows.groupBy("stationId", F.to_date("timestamp").alias("date")) \
        .agg(distinct_with_null(F.col("speciesId")).alias("species"))


def hourly_activity(detections: DataFrame) -> DataFrame:
    """Detections per station and UTC hour of day, with a 12-hour label."""
    counts = detections.groupBy("stationId", F.hour("timestamp").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("detections"))
    return counts.select("stationId", "hour", "detections",
                         hour_label(F.col("hour")).alias("hourLabel"))


def species_hour_heatmap(tod_counts: DataFrame, limit: int = 15) -> DataFrame:
    """The hour counts of the common names with most detections, in long form."""
    named = tod_counts.filter(F.col("commonName").isNotNull())
    totals = named.groupBy("stationId", "commonName").agg(F.sum("count").alias("total"))
    keep = top_k(totals, ["stationId"], [F.col("total").desc(), F.col("commonName").asc()], limit)
    return named.join(keep.select("stationId", "commonName"),
                      ["stationId", "commonName"], "left_semi") \
        .select("stationId", "speciesId", "commonName", "totalCount", "hour", "count")


def monthly_trend(detections: DataFrame, as_of: str | datetime | None = None,
                  period_days: int | None = 365) -> DataFrame:
    """Detections and distinct species (null as one) per station and month."""
    rows = lookback(detections, as_of, period_days)
    return rows.groupBy("stationId", year_month(F.col("timestamp")).alias("yearMonth")).agg(
        F.count(F.lit(1)).alias("detections"),
        distinct_with_null(F.col("speciesId")).alias("species"))


def _hourly_by_station_zone(detections: DataFrame, zones: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per ``keys`` and local hour.

    Rows are first reduced to counts per key and UTC quarter hour (every
    zone offset in use is a multiple of 15 minutes), so the join to the
    station zones and the DST-aware conversion run on small buckets, not on
    raw detections.
    """
    quarter = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 900) * 900)
    per_hour = detections.groupBy(*keys, quarter.alias("utcQuarter")) \
        .agg(F.count(F.lit(1)).alias("n"))
    tz = zones.filter(F.col("timezone").isNotNull()).select("stationId", "timezone")
    joined = per_hour.join(tz, "stationId")
    return joined.groupBy(*keys, "timezone",
                          local_hour(F.col("utcQuarter"), F.col("timezone")).alias("hour")) \
        .agg(F.sum("n").cast("bigint").alias("detections"))


def local_hourly_activity(detections: DataFrame, zones: DataFrame) -> DataFrame:
    """Detections per station and local hour of day in the station's zone.

    ``zones`` has one row per station with its IANA ``timezone``; stations
    without a zone are left out.
    """
    counts = _hourly_by_station_zone(detections, zones, ["stationId"])
    return counts.select("stationId", "timezone", "hour", "detections",
                         hour_label(F.col("hour")).alias("hourLabel"))


def species_peak_hour(detections: DataFrame, zones: DataFrame) -> DataFrame:
    """Per station and species, the local hour with most detections (ties to
    the smallest hour) and its share of the species' detections."""
    rows = detections.filter(F.col("speciesId").isNotNull())
    counts = _hourly_by_station_zone(rows, zones, ["stationId", "speciesId"])
    best = counts.groupBy("stationId", "speciesId").agg(
        F.sum("detections").cast("bigint").alias("totalCount"),
        F.max(F.struct(F.col("detections"), (-F.col("hour")).alias("negHour"))).alias("_peak"))
    return best.select(
        "stationId", "speciesId", (-F.col("_peak.negHour")).alias("peakHour"),
        F.col("_peak.detections").alias("peakCount"), "totalCount",
        (F.col("_peak.detections") / F.col("totalCount")).alias("share"))
