"""Data-quality reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions.text import row_digest


def duplicate_detections(detections: DataFrame) -> DataFrame:
    """Ids stored more than once per station, with copies and distinct versions."""
    # Rows meet by key with a digest of their columns, which takes the place of long texts.
    repeated = detections.groupBy("stationId", "id").agg(
        F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1) \
        .withColumnsRenamed({"stationId": "_station", "id": "_id"})
    same = F.col("stationId").eqNullSafe(F.col("_station")) & F.col("id").eqNullSafe(F.col("_id"))
    rows = detections.select("stationId", "id", row_digest(detections, schemas.DETECTION_COLUMNS).alias("_row"))
    return rows.join(repeated, same).groupBy("stationId", "id").agg(
        F.first("copies").alias("copies"), F.count_distinct("_row").alias("versions"))


def species_meta_gaps(detections: DataFrame, species_meta: DataFrame) -> DataFrame:
    """Species ids whose metadata must be fetched: missing, or lacking an eBird link."""
    detected = detections.filter(F.col("speciesId").isNotNull()).select("speciesId").distinct()
    missing = detected.join(species_meta.select("speciesId"), "speciesId", "left_anti") \
        .withColumn("reason", F.lit("missing"))
    no_link = species_meta.filter(F.col("ebirdUrl").isNull()).select("speciesId").distinct() \
        .withColumn("reason", F.lit("no_ebird_url"))
    return missing.unionByName(no_link)


def species_meta_coverage(detections: DataFrame, species_meta: DataFrame) -> DataFrame:
    """Per station: detected species, those with metadata, those with an eBird link."""
    detected = detections.select("stationId", "speciesId").distinct()
    meta = species_meta.groupBy("speciesId").agg(
        F.max((F.col("ebirdUrl").isNotNull() & (F.col("ebirdUrl") != "")).cast("int"))
        .alias("hasLink"))
    joined = detected.join(meta, "speciesId", "left")
    return joined.groupBy("stationId").agg(
        F.count("speciesId").alias("detectedSpecies"),
        F.count_if(F.col("speciesId").isNotNull() & F.col("hasLink").isNotNull())
        .cast("bigint").alias("withMeta"),
        F.count_if(F.col("hasLink") == 1).cast("bigint").alias("withEbirdUrl"))


def species_name_conflicts(detections: DataFrame) -> DataFrame:
    """Ids with several common names and names shared by several ids."""
    pairs = detections.filter(F.col("speciesId").isNotNull() & F.col("commonName").isNotNull()) \
        .groupBy("speciesId", "commonName").agg(F.count(F.lit(1)).alias("n"))

    def conflicts(kind: str, key: str, variant: str) -> DataFrame:
        return pairs.groupBy(key).agg(
            F.sort_array(F.collect_list(variant)).alias("variants"),
            F.sum("n").cast("bigint").alias("rows")) \
            .filter(F.size("variants") > 1) \
            .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "variants", "rows")

    return conflicts("id", "speciesId", "commonName").unionByName(
        conflicts("name", "commonName", "speciesId"))


def landing_health(decoded: DataFrame) -> DataFrame:
    """Per landed table, request type and UTC landing day: responses by status.

    ``decoded`` is the output of ``decode_responses``; a rising share of
    errors or malformed bodies points at an API or landing problem.
    """
    return decoded.groupBy("source", "request", F.to_date("fetchedAt").alias("date")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") == "ok").cast("bigint").alias("ok"),
        F.count_if(F.col("status") == "error").cast("bigint").alias("errors"),
        F.count_if(F.col("status") == "malformed").cast("bigint").alias("malformed"))


def station_health(detections: DataFrame, environment: DataFrame, responses: DataFrame) -> DataFrame:
    """Per station and UTC day: detections, sensor readings and rejected responses.

    ``responses`` are classified landed rows. A day is silent when sensors
    reported but nothing was detected; days with none of the three have no row.
    """
    counted = ("detections", "readings", "rejected")

    def days(rows: DataFrame, instant: str, name: str) -> DataFrame:
        return rows.groupBy("stationId", F.to_date(instant).alias("date")).agg(
            *[(F.count(F.lit(1)) if c == name else F.lit(0).cast("bigint")).alias(c) for c in counted])

    rejected = responses.filter(F.col("status") != "ok")
    both = days(detections, "timestamp", "detections") \
        .unionByName(days(environment, "timestamp", "readings")) \
        .unionByName(days(rejected, "fetchedAt", "rejected"))
    return both.groupBy("stationId", "date").agg(*[F.sum(c).alias(c) for c in counted]) \
        .withColumn("silent", (F.col("readings") > 0) & (F.col("detections") == 0))
