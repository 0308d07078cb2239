"""Sensor rollups and how activity relates to the environment.

Sensor readings meet detections only through the calendar day or clock
hour: both sides are aggregated to (station, day) or (station, hour) before
they are joined, so the join is between two small aggregates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.aggregates import count_where, distinct_with_null
from chorus.functions.timefmt import since, whole_seconds_between


def celsius_to_fahrenheit(c):
    """°F from °C, evaluated as c * 9 / 5 + 32."""
    return c * 9 / 5 + 32


def environment_daily(environment: DataFrame) -> DataFrame:
    """Daily means of temperature, humidity, pressure and sound level."""
    return environment.groupBy("stationId", F.to_date("timestamp").alias("date")).agg(
        F.avg("temperature").alias("avgTemperature"),
        F.avg("humidity").alias("avgHumidity"),
        F.avg("barometricPressure").alias("avgPressure"),
        F.avg("soundPressureLevel").alias("avgSPL"))


def environment_activity(environment: DataFrame, detections: DataFrame,
                         as_of: str | datetime, period_days: int | None = 365,
                         min_days: int = 3) -> DataFrame:
    """Daily sensor means beside the day's detections (within the look-back)
    and species richness (over all history), for days with a temperature.

    A station appears only when it has a detection in the look-back and at
    least ``min_days`` remaining days.
    """
    in_period = since(F.col("timestamp"), as_of, period_days)
    per_day = detections.groupBy("stationId", F.to_date("timestamp").alias("date")).agg(
        count_where(in_period).alias("detections"),
        distinct_with_null(F.col("speciesId")).alias("speciesRichness"))
    active = per_day.groupBy("stationId").agg(F.sum("detections").alias("_n")) \
        .filter(F.col("_n") > 0).select("stationId")
    days = environment_daily(environment).filter(F.col("avgTemperature").isNotNull()) \
        .join(active, "stationId", "left_semi") \
        .join(per_day, ["stationId", "date"], "left")
    station = Window.partitionBy("stationId")
    out = days.select(
        "stationId", "date", "avgTemperature", "avgHumidity", "avgPressure", "avgSPL",
        F.coalesce("detections", F.lit(0)).cast("bigint").alias("detections"),
        F.coalesce("speciesRichness", F.lit(0)).cast("bigint").alias("speciesRichness"),
        celsius_to_fahrenheit(F.col("avgTemperature")).alias("avgTempF"),
        F.date_format(F.min("date").over(station), "MMM dd, yyyy").alias("dateFrom"),
        F.date_format(F.max("date").over(station), "MMM dd, yyyy").alias("dateTo"),
        F.count(F.lit(1)).over(station).alias("_days"))
    return out.filter(F.col("_days") >= min_days).drop("_days")


# Trend-line pairs: each x measure against each y count, and the least number
# of days a pair needs before a line is drawn.
TREND_X = [("avgTempF", 1), ("avgHumidity", 1), ("avgPressure", 3)]
TREND_Y = ["detections", "speciesRichness"]


def environment_trend_fit(activity: DataFrame) -> DataFrame:
    """Least-squares lines of each count against each sensor measure.

    Returns slope, intercept, r², n and the fitted end points. A constant x
    gives a null line; a constant y gives a null r².
    """
    pairs = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                      F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv"),
                      F.lit(min_n).alias("minN"))
             for x, min_n in TREND_X for y in TREND_Y]
    long = activity.select("stationId", F.explode(F.array(*pairs)).alias("p")) \
        .select("stationId", "p.*").filter(F.col("xv").isNotNull())
    fit = long.groupBy("stationId", "x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.first("minN").alias("minN"),
        F.var_pop("xv").alias("vx"), F.var_pop("yv").alias("vy"),
        F.covar_pop("xv", "yv").alias("cxy"),
        F.avg("xv").alias("mx"), F.avg("yv").alias("my"),
        F.min("xv").alias("xMin"), F.max("xv").alias("xMax"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    intercept = F.col("my") - F.col("slope") * F.col("mx")
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return fit.filter(F.col("n") >= F.col("minN")) \
        .withColumn("slope", slope).withColumn("intercept", intercept) \
        .select("stationId", "x", "y", F.col("n").cast("bigint").alias("n"), "slope",
                "intercept", r2.alias("r2"), "xMin", "xMax",
                (F.col("intercept") + F.col("slope") * F.col("xMin")).alias("yAtMin"),
                (F.col("intercept") + F.col("slope") * F.col("xMax")).alias("yAtMax"))


#: Coefficient names of the joint fit, by measure.
JOINT_X = {"avgTempF": "perDegreeF", "avgHumidity": "perHumidity", "avgPressure": "perPressure"}


def environment_joint_fit(activity: DataFrame, least_days: int = 5) -> DataFrame:
    """Each count fitted on temperature, humidity and pressure together, per station.

    The normal equations are solved in closed form from variances and
    covariances, which combine before the shuffle. Measures are scaled to unit
    variance; if their correlation matrix has no inverse, or with fewer than
    ``least_days``, there is no single best fit and the results are null.
    """
    x = list(JOINT_X)
    counts = F.explode(F.array(*[F.struct(F.lit(y).alias("y"), F.col(y).cast("double").alias("v")) for y in TREND_Y]))
    rows = activity.dropna(subset=x).select("stationId", *x, counts.alias("count")).select("stationId", *x, "count.*")
    pairs = [(0, 1), (0, 2), (1, 2)]
    sums = rows.groupBy("stationId", "y").agg(
        F.count("*").alias("n"), F.avg("v").alias("mean"), F.var_pop("v").alias("variance"),
        *[F.avg(m).alias(f"m{i}") for i, m in enumerate(x)], *[F.stddev_pop(m).alias(f"s{i}") for i, m in enumerate(x)],
        *[F.covar_pop(m, "v").alias(f"c{i}") for i, m in enumerate(x)],
        *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i, j in pairs])
    scaled = sums.select("*", *[F.try_divide(f"c{i}", f"s{i}").alias(f"b{i}") for i in range(3)],
                         *[F.try_divide(f"c{i}{j}", F.col(f"s{i}") * F.col(f"s{j}")).alias(f"r{i}{j}") for i, j in pairs])
    r = {(i, j): F.col(f"r{min(i, j)}{max(i, j)}") if i != j else F.lit(1.0) for i in range(3) for j in range(3)}

    def cofactor(i: int, j: int):
        a, b = [k for k in range(3) if k != i], [k for k in range(3) if k != j]
        return (-1) ** (i + j) * (r[a[0], b[0]] * r[a[1], b[1]] - r[a[0], b[1]] * r[a[1], b[0]])

    determinant = sum((r[0, j] * cofactor(0, j) for j in range(3)), F.lit(0.0))
    solvable = (F.col("n") >= least_days) & (F.col("determinant") > 1e-10)
    solved = scaled.withColumn("determinant", determinant).select(
        "*", *[F.when(solvable, sum((cofactor(i, j) * F.col(f"b{j}") for j in range(3)), F.lit(0.0)) / F.col("determinant")).alias(f"w{i}")
               for i in range(3)])
    slopes = [F.try_divide(f"w{i}", f"s{i}") for i in range(3)]
    explained = sum((F.col(f"w{i}") * F.col(f"b{i}") for i in range(3)), F.lit(0.0))
    share = F.when(explained.isNotNull() & (F.col("variance") > 0), F.greatest(F.lit(0.0), F.least(F.lit(1.0), explained / F.col("variance"))))
    return solved.select(
        "stationId", "y", "n", (F.col("mean") - sum((s * F.col(f"m{i}") for i, s in enumerate(slopes)), F.lit(0.0))).alias("intercept"),
        *[s.alias(name) for s, name in zip(slopes, JOINT_X.values())], share.alias("r2"))


def sensor_hourly(environment: DataFrame) -> DataFrame:
    """Hourly mean temperature in °F and humidity; hours without readings have no row."""
    return environment.groupBy("stationId", F.date_trunc("hour", "timestamp").alias("hour")) \
        .agg(F.avg("temperature").alias("_t"), F.avg("humidity").alias("humidity")) \
        .select("stationId", "hour", celsius_to_fahrenheit(F.col("_t")).alias("tempF"), "humidity")


def environment_hourly_activity(environment: DataFrame, detections: DataFrame) -> DataFrame:
    """Per station and clock hour with readings: sensor means beside the hour's
    detections and distinct species."""
    env = environment.groupBy("stationId", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avgTemperature"),
        F.avg("soundPressureLevel").alias("avgSPL"))
    det = detections.groupBy("stationId", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("speciesId").alias("species"))
    return env.join(det, ["stationId", "hour"], "left").select(
        "stationId", "hour", "readings", "avgTemperature", "avgSPL",
        F.coalesce("detections", F.lit(0)).cast("bigint").alias("detections"),
        F.coalesce("species", F.lit(0)).cast("bigint").alias("species"))


def sensor_gaps(environment: DataFrame, threshold_seconds: int = 1800) -> DataFrame:
    """Intervals between consecutive distinct readings longer than the threshold."""
    return time_gaps(environment, threshold_seconds)


def time_gaps(events: DataFrame, threshold_seconds: int) -> DataFrame:
    """Per station, intervals between consecutive distinct timestamps longer
    than the threshold.

    Consecutive pairs are found inside each (station, UTC clock hour) with a
    window, and across hour boundaries from a per-hour summary (first and last
    timestamp), so no window holds more than one hour of one station's rows,
    however busy the station.
    """
    ts = events.select("stationId", "timestamp").distinct() \
        .withColumn("bucket", F.date_trunc("hour", "timestamp"))
    in_bucket = Window.partitionBy("stationId", "bucket").orderBy("timestamp")
    inner = ts.select("stationId", F.lag("timestamp").over(in_bucket).alias("gapStart"),
                      F.col("timestamp").alias("gapEnd"))
    buckets = ts.groupBy("stationId", "bucket").agg(F.min("timestamp").alias("first"),
                                                      F.max("timestamp").alias("last"))
    across = Window.partitionBy("stationId").orderBy("bucket")
    boundary = buckets.select("stationId", F.lag("last").over(across).alias("gapStart"),
                              F.col("first").alias("gapEnd"))
    pairs = inner.unionByName(boundary).filter(F.col("gapStart").isNotNull())
    limit = F.lit(threshold_seconds * 1_000_000)
    gaps = pairs.filter(F.unix_micros("gapEnd") - F.unix_micros("gapStart") > limit)
    return gaps.select("stationId", "gapStart", "gapEnd",
                       whole_seconds_between(F.col("gapStart"), F.col("gapEnd")).alias("gapSeconds"))
