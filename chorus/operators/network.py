"""Reports across the whole network of stations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.aggregates import top_k
from chorus.functions.timefmt import lookback, year_month

# Relative standard deviation of the HyperLogLog++ sketches behind the
# approximate distinct counts. 2% gives 4,096 registers (about 3 KB per group
# in every partial aggregate): below a few thousand distinct values the
# estimate is within about one value, and above it within 5% at three
# standard deviations.
APPROX_RSD = 0.02


def network_top_species(detections: DataFrame, limit: int = 100) -> DataFrame:
    """The most detected species over all stations, with the stations that heard each.

    The cut is a global top-k (``TakeOrderedAndProject``: each task keeps its
    own best ``limit`` rows), so only ``limit`` rows per task meet in the final
    merge; the rank is then numbered over those ``limit`` rows.
    """
    rows = detections.filter(F.col("speciesId").isNotNull())
    agg = rows.groupBy("speciesId").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("stationId").alias("stations"),
        F.max(F.struct("timestamp", "id", "commonName")).alias("_last"))
    order = [F.col("detections").desc(), F.col("speciesId").asc()]
    head = agg.orderBy(*order).limit(limit)
    return head.select(
        "speciesId", F.col("_last.commonName").alias("commonName"), "detections", "stations",
        F.row_number().over(Window.orderBy(*order)).alias("rank"))


def station_leaderboard(detections: DataFrame, as_of: str | datetime,
                        period_days: int = 30) -> DataFrame:
    """Stations ranked by detections over the look-back, with species counts.

    The rank numbers one aggregated row per station; the station list is
    bounded by the size of the network, not by the number of detections.
    """
    rows = lookback(detections, as_of, period_days)
    agg = rows.groupBy("stationId").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("speciesId").alias("species"))
    w = Window.orderBy(F.col("detections").desc(), F.col("stationId").asc())
    return agg.select("stationId", "detections", "species", F.row_number().over(w).alias("rank"))


def species_station_spread(detections: DataFrame) -> DataFrame:
    """Per species: stations, detections, first and last detection in the network."""
    return detections.filter(F.col("speciesId").isNotNull()).groupBy("speciesId").agg(
        F.count_distinct("stationId").alias("stations"),
        F.count(F.lit(1)).alias("detections"),
        F.min("timestamp").alias("firstSeen"), F.max("timestamp").alias("lastSeen"))


def station_species_first_seen(detections: DataFrame) -> DataFrame:
    """Each station's first detection of each species, by (timestamp, id)."""
    first = detections.filter(F.col("speciesId").isNotNull()) \
        .groupBy("stationId", "speciesId") \
        .agg(F.min(F.struct("timestamp", "id", "commonName")).alias("_f"))
    return first.select("stationId", "speciesId", F.col("_f.timestamp").alias("firstTimestamp"),
                        F.col("_f.id").alias("firstId"), F.col("_f.commonName").alias("commonName"))


def monthly_top_species(detections: DataFrame, as_of: str | datetime,
                        period_days: int = 365, limit: int = 5) -> DataFrame:
    """The most detected species per station and calendar month."""
    rows = lookback(detections, as_of, period_days).filter(F.col("speciesId").isNotNull())
    counts = rows.groupBy("stationId", year_month(F.col("timestamp")).alias("yearMonth"),
                          "speciesId").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, ["stationId", "yearMonth"],
                   [F.col("count").desc(), F.col("speciesId").asc()], limit)
    return ranked.select("stationId", "yearMonth", "rank", "speciesId", "count")


def network_daily_activity(detections: DataFrame) -> DataFrame:
    """Per UTC date: stations reporting, detections and distinct species."""
    # Distinct counts repeat their input, so it is reduced to one row per station and species first.
    heard = detections.groupBy(F.to_date("timestamp").alias("date"), "stationId", "speciesId").agg(
        F.count(F.lit(1)).alias("detections"))
    return heard.groupBy("date").agg(
        F.count_distinct("stationId").alias("stations"),
        F.sum("detections").alias("detections"),
        F.count_distinct("speciesId").alias("species"))


def approx_daily_richness(detections: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per station and day: exact detections and a sketch estimate of distinct species."""
    return detections.groupBy("stationId", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("detections"),
        F.approx_count_distinct("speciesId", rsd).cast("bigint").alias("speciesApprox"))


def approx_network_richness(detections: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per calendar month: exact detections, estimated distinct species and stations."""
    return detections.groupBy(year_month(F.col("timestamp")).alias("yearMonth")).agg(
        F.count(F.lit(1)).alias("detections"),
        F.approx_count_distinct("speciesId", rsd).cast("bigint").alias("speciesApprox"),
        F.approx_count_distinct("stationId", rsd).cast("bigint").alias("stationsApprox"))
