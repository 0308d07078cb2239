"""Properties that hold for any input: counts partition the rows, results do not
depend on partitioning, and one station's data never changes another's reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import compare
from chorus import schemas
from chorus.operators import activity, network, species
from chorus.sources.tables import read_table
from conftest import data_dir


@pytest.fixture(scope="module")
def det(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, data_dir("odd"), "detections")


@pytest.fixture(scope="module")
def meta(spark):
    return read_table(spark, data_dir("odd"), "species_meta")


def test_counts_sum_to_rows(det):
    rows = det.count()
    assert activity.daily_detection_counts(det, None, None).agg(F.sum("count")).first()[0] == rows
    assert activity.hourly_activity(det).agg(F.sum("detections")).first()[0] == rows
    assert activity.time_of_day_counts(det).agg(F.sum("count")).first()[0] == rows
    stats = species.species_stats(det)
    assert stats.agg(F.sum("count")).first()[0] == rows
    assert network.network_daily_activity(det).agg(F.sum("detections")).first()[0] == rows


def test_results_do_not_depend_on_partitioning(spark, det, meta):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        narrow = compare.spark_rows(species.top_species(det.coalesce(1), meta))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        wide = compare.spark_rows(species.top_species(det.repartition(17), meta))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert narrow == wide


def test_another_station_leaves_reports_unchanged(spark, det, meta):
    # A made-up station whose rows reuse the species of the real ones.
    extra = det.limit(500).withColumn("stationId", F.lit("added-station")) \
        .withColumn("id", F.concat(F.lit("x"), F.col("id")))
    both = det.unionByName(extra)
    as_of = dt.datetime(2027, 1, 1)
    for op in (lambda d: species.top_species(d, meta),
               lambda d: activity.daily_detection_counts(d, as_of, 365),
               lambda d: species.new_arrivals(d, as_of),
               lambda d: activity.monthly_trend(d, as_of, 365)):
        alone = compare.spark_rows(op(det))
        joined = compare.spark_rows(op(both).filter(F.col("stationId") != "added-station"))
        assert alone == joined


def test_empty_input_keeps_the_schema(spark, meta):
    empty = spark.createDataFrame([], schemas.DETECTIONS)
    out = species.top_species(empty, meta)
    assert out.count() == 0
    assert out.columns == species.TOP_SPECIES_COLUMNS
