"""Stored summaries of the detection history that answer without reading it.

* Daily counts follow every merge by its signed changes: a removed or replaced
  row counts -1, an added one +1. Only parts of the
  store with a change are rewritten.
* Daily richness keeps one sketch of species per station and day. Sketches of
  any days merge into one, so distinct species of a period need no detections.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from chorus import schemas
from chorus.session import checkpoint_root
from chorus.sources import store

DAILY_COUNTS = StructType([StructField("stationId", StringType()), StructField("date", DateType()),
                           StructField("speciesId", StringType()), StructField("detections", LongType())])
COUNT_KEY = ["stationId", "date", "speciesId"]
#: Registers of a species sketch, as a power of two: an error of about 1.6%, none for small counts.
SKETCH_SIZE = 12


def _write_days(rows: DataFrame, path: str, overwrite: str) -> None:
    store.write_parts(rows, path, ts_col="date", order=("stationId", "date"), overwrite=overwrite)


def write_daily_counts(detections: DataFrame, path: str) -> None:
    """Count all detections per station, UTC date and species into a new table."""
    counts = detections.groupBy("stationId", F.to_date("timestamp").alias("date"), "speciesId").agg(
        F.count("*").alias("detections"))
    _write_days(counts, path, "static")


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    return store.read_store(spark, path, DAILY_COUNTS).select(*DAILY_COUNTS.names)


def update_daily_counts(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Apply signed detection rows (stationId, timestamp, speciesId, change) to the counts.

    Rows that were replaced by equal ones cancel out. Counts that reach 0 go.
    If a run stops between a merge and this update, write the counts anew.
    """
    checkpoint_root(spark)
    net = changes.groupBy("stationId", F.to_date("timestamp").alias("date"), "speciesId").agg(
        F.sum("change").alias("detections")).where("detections <> 0").checkpoint(eager=True)
    parts = store.parts_of(net, "date")
    if not parts:
        return
    current = store.read_store(spark, path, DAILY_COUNTS).where(store.in_parts(parts)).select(*DAILY_COUNTS.names)
    counts = current.unionByName(net).groupBy(*COUNT_KEY).agg(F.sum("detections").alias("detections")) \
        .where("detections > 0").checkpoint(eager=True)
    left = store.parts_of(counts, "date")
    _write_days(counts, path, "dynamic")
    store.clear_parts(spark, path, DAILY_COUNTS, parts - left)


def write_daily_richness(detections: DataFrame, path: str) -> None:
    """Store the number of detections and a sketch of species per station and UTC date."""
    days = detections.groupBy("stationId", F.to_date("timestamp").alias("date")).agg(
        F.count("*").alias("detections"), F.hll_sketch_agg("speciesId", SKETCH_SIZE).alias("species"))
    _write_days(days, path, "static")


def richness_of_periods(days: DataFrame, periods: Sequence[tuple[date, date]]) -> DataFrame:
    """Detections and estimated distinct species per station and period, from daily summaries.

    Periods are pairs of first and last date, both included; they may overlap.
    Stations without detections in a period have no row for it.
    """
    if not periods:
        raise ValueError("at least one period is needed")
    spans = F.array(*[F.struct(F.lit(a).alias("dateFrom"), F.lit(b).alias("dateTo")) for a, b in dict.fromkeys(periods)])
    held = F.filter(spans, lambda p: F.col("date").between(p["dateFrom"], p["dateTo"]))
    first, last = min(a for a, _ in periods), max(b for _, b in periods)
    within = days.where(F.col("date").between(first, last))
    if store.MONTH in days.columns:
        within = within.where(F.col(store.MONTH).between(first.strftime("%Y-%m"), last.strftime("%Y-%m")))
    return within.select("stationId", "detections", "species", F.inline(held)).groupBy("stationId", "dateFrom", "dateTo").agg(
        F.sum("detections").alias("detections"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("species")), F.lit(0)).cast("long").alias("speciesApprox"))


def current_species_attributes(detections: DataFrame, species_meta: DataFrame) -> DataFrame:
    """The current value of every species attribute: speciesId and :data:`schemas.META_FIELDS`.

    Each is that of the latest detection that has one (neither null nor empty;
    ties: the greatest text), else the greatest in the metadata. Attributes are
    found separately, since rows of old files lack some.
    """
    def given(name: str):
        return F.col(name).isNotNull() & (F.col(name) != "")

    heard = detections.where("speciesId is not null").groupBy("speciesId").agg(*[
        F.max(F.when(given(a), F.struct("timestamp", a)))[a].alias(a) for a in schemas.META_FIELDS])
    known = species_meta.groupBy(F.col("speciesId").alias("metaId")).agg(*[
        F.max(F.when(given(a), F.col(a))).alias(f"meta_{a}") for a in schemas.META_FIELDS])
    return heard.join(known, F.col("speciesId") == F.col("metaId"), "left").select(
        "speciesId", *[F.coalesce(a, f"meta_{a}").alias(a) for a in schemas.META_FIELDS])


def repair_species(spark: SparkSession, path: str, species_meta: DataFrame) -> DataFrame:
    """Give the detections of the store at ``path`` the current attributes of their species.

    Parts of the store in which nothing changes keep their files, so a second run writes
    nothing. Returns the store.
    """
    checkpoint_root(spark)
    current = store.read_store(spark, path, schemas.DETECTIONS)
    values = current_species_attributes(current, species_meta).checkpoint(eager=True)
    new = values.select("speciesId", F.struct(*schemas.META_FIELDS).alias("new"))
    joined = current.join(new, "speciesId", "left")
    same = F.struct(*schemas.META_FIELDS).eqNullSafe(F.col("new"))
    parts = store.parts_of(joined.where(F.col("new").isNotNull() & ~same))
    if parts:
        repaired = joined.where(store.in_parts(parts)).withColumns({
            a: F.when(F.col("new").isNull(), F.col(a)).otherwise(F.col(f"new.{a}")) for a in schemas.META_FIELDS})
        store.write_parts(repaired.select(*schemas.DETECTION_COLUMNS).checkpoint(eager=True), path)
    return store.read_store(spark, path, schemas.DETECTIONS)
