"""Incremental-maintenance operators: marks, windows and what is new.

Marks are one row per station (an aggregate of the store); incoming nodes
meet them with an equi-join on ``stationId``, which adaptive execution turns
into a broadcast when the mark table is small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.timefmt import ISO_SECONDS, as_instant, days_before, whole_seconds_between


def align_union(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append ``incoming`` to ``existing`` by column name.

    A column one side lacks becomes a typed null on that side (history
    written before a column existed, or incoming rows without a stored
    column); the existing column order wins and incoming-only columns follow.
    """
    return existing.unionByName(incoming, allowMissingColumns=True)


def station_marks(stored: DataFrame) -> DataFrame:
    """Latest stored timestamp and stored row count per station."""
    return stored.groupBy("stationId").agg(
        F.max("timestamp").alias("latest"), F.count(F.lit(1)).alias("rowCount"))


def high_water_mark(detections: DataFrame, environment: DataFrame) -> DataFrame:
    """Marks of both stores, labelled by source."""
    return station_marks(detections).select(F.lit("detections").alias("source"), "*") \
        .unionByName(station_marks(environment).select(F.lit("environment").alias("source"), "*"))


def earliest_bounds(overview: DataFrame) -> DataFrame:
    """Each station's first detection instant from its current overview (may be null)."""
    return overview.select(
        "stationId", F.try_to_timestamp(F.col("earliestDetectionAt")).alias("earliest"))


def new_detections(nodes: DataFrame, stored: DataFrame, overview: DataFrame,
                   lateness_seconds: int | None = 0) -> DataFrame:
    """Nodes newer than the station's stored mark (less ``lateness_seconds``; None
    lets in any age) and not before its first detection date; either bound may be absent."""
    return nodes_after(nodes, station_marks(stored).select("stationId", "latest"),
                       earliest_bounds(overview), lateness_seconds)


def nodes_after(nodes: DataFrame, marks: DataFrame, bounds: DataFrame,
                lateness_seconds: int | None = 0) -> DataFrame:
    """The rule of :func:`new_detections` for given marks (stationId, latest)
    and bounds (stationId, earliest)."""
    after_first = F.col("earliest").isNull() | (F.col("timestamp") >= F.col("earliest"))
    possible = nodes.join(bounds, "stationId", "left").filter(after_first).select(*nodes.columns)
    if lateness_seconds is None:
        return possible
    floor = F.col("latest") - F.make_dt_interval(secs=F.lit(lateness_seconds))
    after_mark = F.col("latest").isNull() | (F.col("timestamp") > floor)
    return possible.join(marks, "stationId", "left").filter(after_mark).select(*nodes.columns)


def late_detections(nodes: DataFrame, stored: DataFrame) -> DataFrame:
    """Nodes at or before the station's stored mark whose id the store does not
    know: the rows a strict sync loses."""
    marks = station_marks(stored).select("stationId", F.col("latest").alias("storedMax"))
    late = nodes.join(marks, "stationId").filter(F.col("timestamp") <= F.col("storedMax"))
    keys = late.select("stationId", "id").distinct()
    known = stored.select("stationId", "id").join(keys, ["stationId", "id"], "left_semi")
    unknown = late.join(known, ["stationId", "id"], "left_anti")
    best = unknown.groupBy("stationId", "id").agg(
        F.max(F.struct("fetchedAt", "position", "timestamp", "speciesId", "storedMax")).alias("_b"))
    return best.select(
        "stationId", "id", F.col("_b.timestamp").alias("timestamp"),
        F.col("_b.speciesId").alias("speciesId"), F.col("_b.storedMax").alias("storedMax"),
        whole_seconds_between(F.col("_b.timestamp"), F.col("_b.storedMax")).alias("behindSeconds"))


def sensor_sync_window(environment: DataFrame, as_of: str | datetime) -> DataFrame:
    """The next sensor request window per station, as whole-second UTC text."""
    latest = environment.groupBy("stationId").agg(F.max("timestamp").alias("latest"))
    start = F.date_trunc("second", F.col("latest") + F.make_dt_interval(secs=F.lit(1)))
    return latest.select(
        "stationId", F.date_format(start, ISO_SECONDS).alias("fromTs"),
        F.date_format(F.date_trunc("second", as_instant(as_of)), ISO_SECONDS).alias("toTs"))


def stale_probability_snapshots(probabilities: DataFrame, stations: DataFrame,
                                as_of: str | datetime, max_age_days: int = 7) -> DataFrame:
    """Stations whose seasonal snapshot is missing or at least ``max_age_days`` old."""
    snap = probabilities.groupBy("stationId").agg(F.max("fetchedAt").alias("fetchedAt"))
    all_stations = stations.select("stationId").distinct()
    joined = all_stations.join(snap, "stationId", "left")
    age = (F.unix_micros(as_instant(as_of)) - F.unix_micros(F.col("fetchedAt"))) / F.lit(86_400e6)
    stale = F.col("fetchedAt").isNull() | (F.col("fetchedAt") <= days_before(as_of, max_age_days))
    return joined.select("stationId", "fetchedAt", age.alias("ageDays"), stale.alias("stale"))
