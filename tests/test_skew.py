"""Reports stay exact when one station, one species and one id dominate the rows."""

import datetime as dt
import os

import duckdb
import pytest

import compare
from chorus import jobs, schemas
from chorus.oracles import oracle_queries
from conftest import data_dir

SKEWED_REPORTS = ["top_species", "rarest_species", "daily_detection_counts", "time_of_day_counts",
                  "duplicate_detections", "monthly_top_species", "species_station_spread",
                  "network_top_species", "station_species_first_seen", "new_arrivals",
                  "detection_gaps"]


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """A made-up history: station 'hot' has about nine rows in ten, species '1' about half,
    and detection id 'dup' is stored 500 times, in two versions."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(6000):
        station = "hot" if i % 10 else f"s{i % 7}"
        sp = "1" if i % 2 else str(i % 97) if i % 5 else None
        ts = start + dt.timedelta(minutes=97 * i)
        rows.append((f"d{i}", station, ts, sp, None if sp is None else f"Bird {sp}", None,
                     None, None, None, None, None, 0.5, (i % 10) / 10, (i % 13) / 10,
                     ["almost_certain", "very_likely", "uncertain", "unlikely", None][i % 5]))
    for k in range(500):
        rows.append(("dup", "hot", start, "1", "Bird 1", None, None, None, None, None, None,
                     0.5, 0.1 * (k % 2), 0.2, "uncertain"))
    rows.append(("once", "hot", start, "lonely", "Lonely Bird", None, None, None, None, None,
                 None, 0.5, 0.5, 0.5, "unlikely"))
    spark.createDataFrame(rows, schemas.DETECTIONS).write.parquet(os.path.join(folder, "detections.parquet"))
    meta_src = os.path.join(data_dir("sf0.01"), "species_meta.parquet")
    spark.read.parquet(meta_src).write.parquet(os.path.join(folder, "species_meta.parquet"))
    return folder


@pytest.mark.parametrize("name", SKEWED_REPORTS)
def test_skewed_history(spark, skewed, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("detections", "species_meta"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{skewed}/{t}.parquet/*.parquet')")
    df = getattr(jobs, name)(spark, skewed)
    got = compare.spark_rows(df)
    want = compare.duck_rows(con, oracle_queries()[name], df.columns)
    assert got == want, compare.diff(got, want)
    assert sum(want.values()) > 0
