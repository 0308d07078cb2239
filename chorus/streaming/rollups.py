"""Streaming rollups: keyed state updated per micro-batch.

Aggregates run in ``update`` mode: every micro-batch emits the new value of
each key it changed. The emissions are appended to a changelog table (one
partition per micro-batch, so a write never rewrites earlier output), and
the current table is the latest emission of each key. Without a watermark
the state keeps every key, so a row that lands late still counts; pass
``watermark`` (e.g. '2 days') to bound the state when lateness is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions.aggregates import top_k
from chorus.session import checkpoint_root
from chorus.sources import landed
from chorus.streaming.io import append_changes, file_stream, read_changelog, run_available


def _changelog_writer(agg: DataFrame, path: str, project=None):
    """Append each batch's changed rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(project(batch) if project else batch, path, batch_id)
    return agg.writeStream.outputMode("update").foreachBatch(write)


def _watermarked(df: DataFrame, watermark: str | None) -> DataFrame:
    return df.withWatermark("timestamp", watermark) if watermark else df


def dedup_nodes(nodes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """First landed version of each (stationId, id): least (fetchedAt, position).

    It carries the columns ``extra``, with their least values if equal versions differ in them.
    """
    fields = ["fetchedAt", "position"] + [c for c in schemas.DETECTION_COLUMNS
                                          if c not in ("stationId", "id")] + list(extra)
    return nodes.groupBy("stationId", "id").agg(F.min(F.struct(*fields)).alias("_f"))


def stream_dedup(spark: SparkSession, pages_path: str, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Let each detection id through once per station, keeping its first landed version.

    The state of an id holds the time of the micro-batch that brought its version.
    Only versions of the running batch are appended, so later copies of an id cost
    neither a row of the log nor a look into it.
    """
    checkpoint_root(spark)
    nodes = landed.detection_nodes(file_stream(spark, pages_path, schemas.LANDED,
                                               max_files_per_trigger))
    # In a stream, the current time is that of the micro-batch, also when the batch is run again.
    agg = dedup_nodes(nodes.withColumn("arrived", F.current_timestamp()), ["arrived"]) \
        .where(F.col("_f.arrived") == F.current_timestamp())
    cols = [c for c in schemas.DETECTION_COLUMNS if c not in ("stationId", "id")]
    project = (lambda b: b.select("id", "stationId", *[F.col(f"_f.{c}").alias(c) for c in cols]))
    run_available(_changelog_writer(agg, out, project), checkpoint)
    return read_changelog(spark, out, ["stationId", "id"], project(agg).schema).select(*schemas.DETECTION_COLUMNS)


def stream_daily_counts(spark: SparkSession, detections_path: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        watermark: str | None = None) -> DataFrame:
    """Tumbling one-day windows: detections and distinct species per station."""
    checkpoint_root(spark)
    rows = _watermarked(file_stream(spark, detections_path, schemas.DETECTIONS,
                                    max_files_per_trigger), watermark)
    agg = rows.groupBy("stationId", F.window("timestamp", "1 day")).agg(
        F.count(F.lit(1)).alias("detections"), F.collect_set("speciesId").alias("_species"))
    project = (lambda b: b.select(
        "stationId", F.col("window.start").alias("windowStart"),
        F.col("window.end").alias("windowEnd"), "detections",
        F.size("_species").cast("bigint").alias("species")))
    run_available(_changelog_writer(agg, out, project), checkpoint)
    return read_changelog(spark, out, ["stationId", "windowStart"], project(agg).schema)


def stream_sensor_hourly(spark: SparkSession, environment_path: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         watermark: str | None = None) -> DataFrame:
    """Tumbling one-hour windows: readings, mean temperature and humidity."""
    checkpoint_root(spark)
    rows = _watermarked(file_stream(spark, environment_path, schemas.ENVIRONMENT,
                                    max_files_per_trigger), watermark)
    agg = rows.groupBy("stationId", F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avgTemperature"),
        F.avg("humidity").alias("avgHumidity"))
    project = (lambda b: b.select(
        "stationId", F.col("window.start").alias("windowStart"),
        F.col("window.end").alias("windowEnd"), "readings", "avgTemperature", "avgHumidity"))
    run_available(_changelog_writer(agg, out, project), checkpoint)
    return read_changelog(spark, out, ["stationId", "windowStart"], project(agg).schema)


def stream_environment_daily(spark: SparkSession, environment_path: str, out: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             watermark: str | None = None) -> DataFrame:
    """Daily sensor means maintained from streamed readings."""
    checkpoint_root(spark)
    rows = _watermarked(file_stream(spark, environment_path, schemas.ENVIRONMENT,
                                    max_files_per_trigger), watermark)
    agg = rows.groupBy("stationId", F.to_date("timestamp").alias("date")).agg(
        F.avg("temperature").alias("avgTemperature"), F.avg("humidity").alias("avgHumidity"),
        F.avg("barometricPressure").alias("avgPressure"),
        F.avg("soundPressureLevel").alias("avgSPL"))
    run_available(_changelog_writer(agg, out), checkpoint)
    return read_changelog(spark, out, ["stationId", "date"], agg.schema)


def stream_first_seen(spark: SparkSession, detections_path: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each station's first detection of each species; a late, earlier row replaces it."""
    checkpoint_root(spark)
    rows = file_stream(spark, detections_path, schemas.DETECTIONS, max_files_per_trigger) \
        .filter(F.col("speciesId").isNotNull())
    agg = rows.groupBy("stationId", "speciesId").agg(
        F.min(F.struct("timestamp", "id", "commonName")).alias("_f"))
    project = (lambda b: b.select(
        "stationId", "speciesId", F.col("_f.timestamp").alias("firstTimestamp"),
        F.col("_f.id").alias("firstId"), F.col("_f.commonName").alias("commonName")))
    run_available(_changelog_writer(agg, out, project), checkpoint)
    return read_changelog(spark, out, ["stationId", "speciesId"], project(agg).schema)


def stream_top_species(spark: SparkSession, detections_path: str, out: str, checkpoint: str,
                       limit: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """A running top-``limit`` species ranking per station.

    Each micro-batch appends the counts it changed; they are ranked when read.
    """
    checkpoint_root(spark)
    rows = file_stream(spark, detections_path, schemas.DETECTIONS, max_files_per_trigger)
    agg = rows.groupBy("stationId", "speciesId").agg(F.count(F.lit(1)).alias("count"))
    run_available(_changelog_writer(agg, out), checkpoint)
    counts = read_changelog(spark, out, ["stationId", "speciesId"], agg.schema)
    return top_k(counts, ["stationId"], [F.col("count").desc(), F.col("speciesId").asc_nulls_last()], limit)
