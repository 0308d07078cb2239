"""Distributions: value histograms and observed versus expected activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.timefmt import lookback, week_of_year_index


def value_histogram(df: DataFrame, value: str, group: list[str], bins: int = 20) -> DataFrame:
    """Counts of positive values in ``bins`` equal-width bins over each group's range.

    Bin b covers [lo + (b-1)w, lo + b*w); the last bin also holds the maximum.
    Empty bins are kept; a group whose values are all equal has one bin.
    """
    vals = df.filter(F.col(value) > 0).select(*group, F.col(value).alias("x"))
    ranges = vals.groupBy(*group).agg(F.min("x").alias("lo"), F.max("x").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = vals.join(ranges, group).select(
        *group, F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.lit(bins), (F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1).cast("int")))
        .alias("bin"))
    counts = binned.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("count"))
    n = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    grid = ranges.select(*group, "lo", "hi", "w", F.explode(F.sequence(F.lit(1), n)).alias("bin"))
    single = F.col("hi") == F.col("lo")
    return grid.join(counts, [*group, "bin"], "left").select(
        *group, "bin",
        F.when(single, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w"))
        .alias("lowerBound"),
        F.when(single, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w"))
        .alias("upperBound"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def observed_vs_expected_weekly(probabilities: DataFrame, detections: DataFrame,
                                as_of: str | datetime, period_days: int = 365) -> DataFrame:
    """Each stored seasonal-model row beside the detections seen in that week of the year."""
    rows = lookback(detections, as_of, period_days).filter(F.col("speciesId").isNotNull())
    weekly = rows.groupBy("stationId", "speciesId",
                          week_of_year_index(F.to_date("timestamp")).alias("week")) \
        .agg(F.count(F.lit(1)).alias("detections"))
    return probabilities.join(weekly, ["stationId", "speciesId", "week"], "left").select(
        "stationId", "speciesId", "week", "commonName", "probability", "fetchedAt",
        F.coalesce("detections", F.lit(0)).cast("bigint").alias("detections"))
