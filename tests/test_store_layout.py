"""Reports read month-partitioned stores the same as flat tables, pruning months."""

import os

import pytest

import compare
from chorus import jobs
from chorus.sources import store
from chorus.sources.tables import read_table
from conftest import data_dir

REPORTS = ["top_species", "recent_top_species", "top_species_30d", "new_arrivals",
           "daily_detection_counts", "daily_detection_trend", "monthly_trend",
           "monthly_top_species", "station_leaderboard", "environment_daily",
           "environment_activity", "sensor_hourly", "sensor_gaps", "high_water_mark"]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    flat = data_dir("sf0.01")
    folder = str(tmp_path_factory.mktemp("stores"))
    for table in ("detections", "environment"):
        store.write_parts(read_table(spark, flat, table), f"{folder}/{table}.parquet",
                           overwrite="static")
    for table in ("species_meta", "species_probabilities", "api_responses"):
        os.symlink(f"{flat}/{table}.parquet", f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_over_store(spark, stored, name):
    flat = getattr(jobs, name)(spark, data_dir("sf0.01"))
    over_store = getattr(jobs, name)(spark, stored)
    assert over_store.columns == flat.columns
    assert compare.spark_rows(over_store) == compare.spark_rows(flat)


def test_lookback_prunes_months(spark, stored):
    plan = jobs.recent_top_species(spark, stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "month#" in plan
