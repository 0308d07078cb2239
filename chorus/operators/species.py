"""Species rankings and species-level reports for each station.

All rankings aggregate first (one row per station and species) and rank the
aggregate, so a species holding a large share of the detections is reduced
map-side before any shuffle, and the window that ranks runs over at most a
few thousand rows per station.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions.aggregates import count_where, greatest_row, top_k
from chorus.functions.text import ellipsize, first_non_empty
from chorus.functions.timefmt import days_before, lookback, since

# Certainty values as stored, with the count column and display label of each.
CERTAINTIES = [
    ("almost_certain", "almostCertain", "Almost Certain"),
    ("very_likely", "veryLikely", "Very Likely"),
    ("uncertain", "uncertain", "Uncertain"),
    ("unlikely", "unlikely", "Unlikely"),
]
CERTAINTY_COLUMNS = [c for _, c, _ in CERTAINTIES]

TOP_SPECIES_COLUMNS = [
    "stationId", "rank", "speciesId", "commonName", "scientificName", "imageUrl",
    "thumbnailUrl", "color", "ebirdUrl", "wikipediaSummary", "count",
    *CERTAINTY_COLUMNS, "averageProbability",
]


def latest_species_meta(species_meta: DataFrame) -> DataFrame:
    """One metadata row per speciesId: of several, the greatest in the remaining
    columns in table order (nulls lowest)."""
    return greatest_row(species_meta, ["speciesId"], [], schemas.SPECIES_META_COLUMNS)


def species_stats(detections: DataFrame, as_of: str | datetime | None = None,
                  period_days: int | None = None) -> DataFrame:
    """Per station and speciesId (null is one group): count, certainty counts,
    mean probability and the names of the earliest row by (timestamp, id)."""
    rows = lookback(detections, as_of, period_days)
    first = F.min(F.struct("timestamp", "id", "commonName", "scientificName")).alias("_first")
    agg = rows.groupBy("stationId", "speciesId").agg(
        F.count(F.lit(1)).alias("count"),
        *[count_where(F.col("certainty") == value).alias(col) for value, col, _ in CERTAINTIES],
        F.avg("probability").alias("averageProbability"),
        first)
    return agg.select(
        "stationId", "speciesId", F.col("_first.commonName").alias("commonName"),
        F.col("_first.scientificName").alias("scientificName"), "count",
        *CERTAINTY_COLUMNS, "averageProbability")


def rank_by_count(stats: DataFrame, limit: int | None) -> DataFrame:
    """Rank species within each station by count descending, speciesId ascending
    (null last), keeping rank <= limit."""
    return top_k(stats, ["stationId"],
                 [F.col("count").desc(), F.col("speciesId").asc_nulls_last()], limit)


def with_metadata(ranked: DataFrame, species_meta: DataFrame) -> DataFrame:
    meta = latest_species_meta(species_meta).select(
        "speciesId", "imageUrl", "thumbnailUrl", "color", "ebirdUrl", "wikipediaSummary")
    return ranked.join(meta, "speciesId", "left")


def top_species(detections: DataFrame, species_meta: DataFrame,
                as_of: str | datetime | None = None, period_days: int | None = None,
                limit: int | None = 100) -> DataFrame:
    """The most detected species per station with counts, mean probability,
    certainty counts and species metadata (optionally over a look-back)."""
    ranked = rank_by_count(species_stats(detections, as_of, period_days), limit)
    return with_metadata(ranked, species_meta).select(*TOP_SPECIES_COLUMNS)


def new_arrivals(detections: DataFrame, as_of: str | datetime,
                 week_days: int = 7, month_days: int = 30) -> DataFrame:
    """Species heard in the last week with no detection in the rest of the month.

    One pass over the month's rows counts both windows per species, so no
    ranked list of either window is needed and no species is cut off.
    """
    in_week = since(F.col("timestamp"), as_of, week_days)
    rows = lookback(detections, as_of, month_days).filter(F.col("speciesId").isNotNull())
    agg = rows.groupBy("stationId", "speciesId").agg(
        count_where(in_week).alias("weekCount"),
        F.count(F.lit(1)).alias("monthCount"),
        F.min(F.when(in_week, F.struct("timestamp", "id", "commonName", "scientificName")))
        .alias("_first"))
    return agg.filter((F.col("weekCount") > 0) & (F.col("weekCount") == F.col("monthCount"))) \
        .select("stationId", "speciesId", F.col("_first.commonName").alias("commonName"),
                F.col("_first.scientificName").alias("scientificName"),
                "weekCount", "monthCount")


def rarest_species(detections: DataFrame, species_meta: DataFrame) -> DataFrame:
    """Species detected exactly once at a station, with certainty counts and links."""
    once = species_stats(detections).filter(F.col("count") == 1)
    return with_metadata(once, species_meta).select(
        "stationId", "speciesId", "commonName", "scientificName", "thumbnailUrl",
        *CERTAINTY_COLUMNS, "ebirdUrl")


def certainty_breakdown(top: DataFrame, limit: int = 15) -> DataFrame:
    """The four certainty counts of the top species as rows, zeros kept, labelled."""
    head = top.filter(F.col("rank") <= limit)
    long = head.unpivot(
        ["stationId", "speciesId", "commonName", "count"], CERTAINTY_COLUMNS,
        "certainty", "bucket")
    labels = F.create_map(*[x for _, c, label in CERTAINTIES for x in (F.lit(c), F.lit(label))])
    return long.select(
        "stationId", "speciesId", "commonName", "certainty",
        F.col("bucket").alias("count"), F.col("count").alias("total"),
        F.element_at(labels, F.col("certainty")).alias("certaintyLabel"))


def species_gallery(top: DataFrame, limit: int = 20, summary_width: int = 150) -> DataFrame:
    """Display cards of the top species: one image, a cut summary and a link."""
    return top.filter(F.col("rank") <= limit).select(
        "stationId", "rank", "speciesId", "commonName", "scientificName", "count",
        first_non_empty(F.col("imageUrl"), F.col("thumbnailUrl")).alias("image"),
        ellipsize(F.col("wikipediaSummary"), summary_width).alias("summary"),
        F.coalesce(F.col("ebirdUrl"), F.lit("")).alias("ebirdLink"))


# Week index at which each month label is shown on the seasonal chart.
MONTH_LABEL_WEEKS = [
    (0, "Jan"), (4, "Feb"), (8, "Mar"), (13, "Apr"), (17, "May"), (21, "Jun"),
    (26, "Jul"), (30, "Aug"), (34, "Sep"), (39, "Oct"), (43, "Nov"), (47, "Dec"),
]


def seasonal_probability(probabilities: DataFrame, limit: int = 20) -> DataFrame:
    """Every stored week of the common names with the highest peak probability."""
    named = probabilities.filter(F.col("commonName").isNotNull())
    peaks = named.groupBy("stationId", "commonName").agg(F.max("probability").alias("peak"))
    keep = top_k(peaks, ["stationId"],
                 [F.col("peak").desc_nulls_last(), F.col("commonName").asc()], limit)
    rows = named.join(keep.select("stationId", "commonName"),
                      ["stationId", "commonName"], "left_semi")
    labels = F.create_map(*[x for w, m in MONTH_LABEL_WEEKS for x in (F.lit(w).cast("bigint"), F.lit(m))])
    return rows.select(
        "stationId", "speciesId", "commonName", "week", "probability",
        F.try_element_at(labels, F.col("week")).alias("monthLabel"))


def species_trend(detections: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """Detections per station and species in the last ``days`` against the ``days`` before.

    Species seen in either period are listed, under the name of their earliest
    row in the two (a null name last).
    """
    recent = F.col("timestamp") >= days_before(as_of, days)
    name = F.struct("timestamp", "id", F.col("commonName").isNull().alias("_unnamed"), "commonName")
    return detections.filter(F.col("speciesId").isNotNull() & (F.col("timestamp") >= days_before(as_of, 2 * days))) \
        .groupBy("stationId", "speciesId").agg(
            F.min(name).alias("_first"), F.count_if(recent).alias("recentCount"),
            F.count_if(~recent).alias("previousCount")) \
        .select("stationId", "speciesId", F.col("_first.commonName").alias("commonName"), "recentCount",
                "previousCount", (F.col("recentCount") - F.col("previousCount")).alias("change"))
