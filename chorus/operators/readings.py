"""Sensor readings at other instants than their own: beside detections, and on a regular grid.

Both joins are by time, not by equal keys. Rows of both sides meet in (station,
time bucket) partitions; a reading is also sent to the neighbouring bucket that
it can still matter to. So no window holds more than a few hours of a station,
and neither side is ever compared with all rows of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions.aggregates import greatest_row
from chorus.functions.timefmt import whole_seconds_between

MEASURES = [c for c in schemas.ENVIRONMENT_COLUMNS if c not in ("stationId", "timestamp")]


def one_reading_per_instant(environment: DataFrame) -> DataFrame:
    """Of several stored versions of a reading, the greatest in its measures."""
    return greatest_row(environment, ["stationId", "timestamp"], MEASURES, schemas.ENVIRONMENT_COLUMNS)


def _bucket(micros: Column, seconds: int) -> Column:
    return F.floor(micros / (seconds * 1_000_000))


def detection_conditions(detections: DataFrame, environment: DataFrame, max_age_seconds: int = 600) -> DataFrame:
    """Every stored detection with the last reading of its station, at most ``max_age_seconds`` old.

    A reading of the same instant counts. It is taken whole, so its nulls stay
    null. Detections without such a reading have nulls.
    """
    width = max(3600, max_age_seconds)
    at = F.unix_micros("timestamp")
    readings = one_reading_per_instant(environment).select(
        "stationId", "timestamp", F.struct(F.col("timestamp").alias("readingAt"), *MEASURES).alias("reading"),
        F.explode(F.array_distinct(F.array(
            _bucket(at, width), _bucket(at + max_age_seconds * 1_000_000, width)))).alias("bucket"))
    rows = detections.select("id", "stationId", "timestamp", "speciesId", _bucket(at, width).alias("bucket"), F.lit(True).alias("heard"))
    # At one instant, readings (heard is null) stand first.
    so_far = Window.partitionBy("stationId", "bucket").orderBy("timestamp", F.col("heard").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = rows.unionByName(readings, allowMissingColumns=True) \
        .withColumn("reading", F.last("reading", ignorenulls=True).over(so_far)).where("heard")
    recent = at - F.unix_micros("reading.readingAt") <= max_age_seconds * 1_000_000
    return last.withColumn("reading", F.when(recent, F.col("reading"))).select(
        "id", "stationId", "timestamp", "speciesId", "reading.readingAt",
        whole_seconds_between(F.col("reading.readingAt"), F.col("timestamp")).alias("ageSeconds"),
        *[f"reading.{m}" for m in MEASURES])


def regular_series(environment: DataFrame, step_seconds: int = 600, max_gap_seconds: int = 3600) -> DataFrame:
    """Readings on a grid of ``step_seconds``, from each station's first to its last.

    A measure is interpolated between the readings around an instant that have
    it, unless these are more than ``max_gap_seconds`` apart; then it is null.
    """
    width = 6 * max(3600, max_gap_seconds, step_seconds)
    step, reach = step_seconds * 1_000_000, max_gap_seconds * 1_000_000
    known = one_reading_per_instant(environment).withColumn("at", F.unix_micros("timestamp"))
    buckets = F.sequence(_bucket(F.col("at") - reach, width), _bucket(F.col("at") + reach, width))
    readings = known.select("stationId", "at", F.explode(buckets).alias("bucket"), *MEASURES)
    # The grid is unfolded bucket by bucket, so no list grows with a station's history.
    spans = environment.groupBy("stationId").agg(
        F.ceil(F.unix_micros(F.min("timestamp")) / step).alias("first"), F.floor(F.unix_micros(F.max("timestamp")) / step).alias("last")) \
        .where("first <= last")
    grid = spans.select("stationId", "first", "last", F.explode(F.sequence(
        _bucket(F.col("first") * step, width), _bucket(F.col("last") * step, width))).alias("bucket"))
    begin, end = (F.ceil((F.col("bucket") + i) * (width * 1_000_000) / step) for i in (0, 1))
    grid = grid.withColumns({"first": F.greatest("first", begin), "last": F.least("last", end - 1)}).where("first <= last").select(
        "stationId", "bucket", F.explode(F.sequence(F.col("first") * step, F.col("last") * step, F.lit(step))).alias("at"),
        F.lit(True).alias("instant"))
    rows = grid.unionByName(readings, allowMissingColumns=True)
    within = Window.partitionBy("stationId", "bucket")
    # Range frames take in all rows of the current instant, so a reading there is found from both sides.
    sides = {"before": within.orderBy("at"), "after": within.orderBy(F.col("at").desc())}
    for name, order in sides.items():
        frame = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumns({f"{name}_{m}": F.last(F.when(F.col(m).isNotNull(), F.struct("at", F.col(m).alias("v"))), ignorenulls=True)
                                 .over(frame) for m in MEASURES})

    def filled(measure: str) -> Column:
        low, high = F.col(f"before_{measure}"), F.col(f"after_{measure}")
        gap = high["at"] - low["at"]
        share = (F.col("at") - low["at"]) / gap
        return F.when(gap == 0, low["v"]).when(gap <= reach, low["v"] + (high["v"] - low["v"]) * share).alias(measure)

    return rows.where("instant").select("stationId", F.timestamp_micros("at").alias("timestamp"), *map(filled, MEASURES))
