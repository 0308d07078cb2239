"""Ecological summaries of the stored detections: singing bouts, seasons and diversity.

All history counts, and days, weeks and months are UTC. Raw rows are always
reduced to counts first; windows run over those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.timefmt import week_of_year_index, whole_seconds_between, year_month


def _numbered_bouts(stretches: DataFrame, within: list[str], gap_seconds: int) -> DataFrame:
    """Number the stretches (first, last) of each group, in order of time, by the
    bout they belong to: one more than ``gap_seconds`` after the last starts a new one."""
    ordered = Window.partitionBy(*within).orderBy("first")
    since_last = F.unix_micros("first") - F.unix_micros(F.lag("last").over(ordered))
    return stretches.withColumn("_new", (since_last > gap_seconds * 1_000_000).cast("int")) \
        .withColumn("bout", F.coalesce(F.sum("_new").over(ordered), F.lit(0))).drop("_new")


def detection_bouts(detections: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each station's detections of a species as bouts at most ``gap_seconds`` apart inside.

    Bouts are first formed inside each UTC clock hour, then joined across hours,
    so no window holds a common species' whole history row by row.
    """
    species = ["stationId", "speciesId"]
    instants = detections.filter(F.col("speciesId").isNotNull()).groupBy(*species, "timestamp").agg(
        F.count(F.lit(1)).alias("n"))
    stretches = instants.select(*species, F.date_trunc("hour", "timestamp").alias("hour"),
                                F.col("timestamp").alias("first"), F.col("timestamp").alias("last"), "n")
    for within in ([*species, "hour"], species):
        stretches = _numbered_bouts(stretches, within, gap_seconds).groupBy(*within, "bout").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    return stretches.select(
        *species, F.col("first").alias("boutStart"), F.col("last").alias("boutEnd"),
        whole_seconds_between(F.col("first"), F.col("last")).alias("durationSeconds"),
        F.col("n").alias("detections"))


def seasonal_model(detections: DataFrame) -> DataFrame:
    """Share of a station's active days on which each species was heard, by week of the year.

    The same week of all years is pooled. Weeks in which the station recorded
    nothing have no rows; weeks in which only the species was silent have 0.
    """
    days = detections.select("stationId", "speciesId", F.to_date("timestamp").alias("date")).distinct()
    week = week_of_year_index(F.col("date")).alias("week")
    active = days.select("stationId", "date").distinct().groupBy("stationId", week).agg(
        F.count(F.lit(1)).alias("activeDays"))
    known = detections.filter(F.col("speciesId").isNotNull())
    earliest = F.struct("timestamp", "id", F.col("commonName").isNull().alias("unnamed"), "commonName")
    names = known.groupBy("stationId", "speciesId").agg(F.min(earliest).getField("commonName").alias("commonName"))
    heard = days.filter(F.col("speciesId").isNotNull()).groupBy("stationId", "speciesId", week).agg(
        F.count(F.lit(1)).alias("daysDetected"))
    detected = F.coalesce("daysDetected", F.lit(0).cast("bigint"))
    return names.join(active, "stationId").join(heard, ["stationId", "speciesId", "week"], "left").select(
        "stationId", "speciesId", "commonName", "week", "activeDays", detected.alias("daysDetected"),
        (detected / F.col("activeDays")).alias("probability"))


def species_phenology(detections: DataFrame) -> DataFrame:
    """First, 5%, median, 95% and last detection dates per station, species and year.

    The three inner dates are the first by whose end that share of the year's
    detections has occurred, in whole numbers.
    """
    season = ["stationId", "speciesId", "year"]
    daily = detections.filter(F.col("speciesId").isNotNull()).groupBy(
        "stationId", "speciesId", F.to_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("year", F.year("date"))
    whole = Window.partitionBy(*season)
    counted = daily.withColumn("total", F.sum("n").over(whole)) \
        .withColumn("sofar", F.sum("n").over(whole.orderBy("date")))

    def reached(twentieths: int):
        return F.min(F.when(F.col("sofar") * 20 >= F.col("total") * twentieths, F.col("date")))

    return counted.groupBy(*season).agg(
        F.sum("n").alias("detections"), F.min("date").alias("firstDate"), reached(1).alias("arrivalDate"),
        reached(10).alias("medianDate"), reached(19).alias("departureDate"), F.max("date").alias("lastDate"))


def station_diversity(detections: DataFrame) -> DataFrame:
    """Species number, Shannon and Simpson index and Chao1 estimate per station and month.

    Distinct detection ids count, so copies and corrected versions count once.
    """
    month = ["stationId", "yearMonth"]
    counts = detections.filter(F.col("speciesId").isNotNull()).select(
        "stationId", year_month(F.col("timestamp")).alias("yearMonth"), "speciesId", "id").distinct() \
        .groupBy(*month, "speciesId").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*month))
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    return counts.withColumn("p", share).groupBy(*month).agg(
        F.sum("n").alias("detections"), F.count(F.lit(1)).alias("species"),
        (F.lit(0.0) - F.sum(F.col("p") * F.ln("p"))).alias("shannon"),
        (F.lit(1.0) - F.sum(F.col("p") * F.col("p"))).alias("simpson"),
        (F.count(F.lit(1)) + once * (once - 1) / (2 * (twice + 1))).alias("chao1"))


def species_associations(detections: DataFrame, minutes: int = 15) -> DataFrame:
    """Pairs of species heard at a station within the same quarter of an hour.

    ``lift`` is how much more often they meet than if they came and went
    independently. The species of a quarter hour are collected once, equal lists
    are counted, and pairs are formed from the counted lists.
    """
    quarter = F.floor(F.unix_micros("timestamp") / (minutes * 60_000_000)).alias("quarter")
    lists = detections.where("speciesId is not null").groupBy("stationId", quarter).agg(
        F.array_sort(F.collect_set("speciesId")).alias("species")).groupBy("stationId", "species").agg(F.count("*").alias("n"))
    totals = lists.groupBy("stationId").agg(F.sum("n").alias("quarters"))
    # A species paired with itself gives its own number of quarter hours.
    first = lists.select("stationId", "n", "species", F.posexplode("species").alias("at", "speciesA"))
    pairs = first.select("stationId", "speciesA", "n", F.explode(F.expr("slice(species, at + 1, size(species))")).alias("speciesB")) \
        .groupBy("stationId", "speciesA", "speciesB").agg(F.sum("n").alias("together"))
    alone = pairs.where("speciesA = speciesB")
    a, b = (alone.select("stationId", F.col("speciesA").alias(f"species{x}"), F.col("together").alias(f"quarters{x}")) for x in "AB")
    return pairs.where("speciesA < speciesB").join(a, ["stationId", "speciesA"]).join(b, ["stationId", "speciesB"]) \
        .join(totals, "stationId").select(
            "stationId", "speciesA", "speciesB", "together", "quartersA", "quartersB", "quarters",
            (F.col("together") / F.col("quarters")).alias("support"),
            (F.col("together") * F.col("quarters") / (F.col("quartersA") * F.col("quartersB"))).alias("lift"))


def species_list_audit(detections: DataFrame, probabilities: DataFrame) -> DataFrame:
    """What each entry of a station's species list rests on, and its best recording.

    Copies and corrected versions of a detection count once. Each detection is
    reduced to one row first, so the counts need no distinct aggregates.
    """
    key = ["stationId", "speciesId"]
    days = detections.where("speciesId is not null").groupBy(*key, "id", F.to_date("timestamp").alias("date")).agg(
        F.max(F.coalesce(F.col("certainty") == "almost_certain", F.lit(False))).alias("certain"), F.max("confidence").alias("confidence"))
    per_id = days.groupBy(*key, "id").agg(F.max("certain").alias("certain"), F.max("confidence").alias("confidence"))
    dates = days.select(*key, "date").distinct().groupBy(*key).agg(F.count("*").alias("days"))
    # Greatest confidence, nulls last, then the smallest id.
    best = F.min(F.struct(F.col("confidence").isNull().alias("none"), (-F.col("confidence")).alias("low"), "id", "confidence"))
    found = per_id.groupBy(*key).agg(F.count("*").alias("detections"), F.count_if("certain").alias("certainDetections"), best.alias("best"))
    peak = probabilities.groupBy(*key).agg(F.max("probability").alias("peakProbability"))
    return found.join(dates, key).join(peak, key, "left").select(
        *key, "detections", "days", "certainDetections", (F.col("certainDetections") > 0).alias("confirmed"),
        F.col("best.id").alias("bestId"), F.col("best.confidence").alias("bestConfidence"), "peakProbability")
