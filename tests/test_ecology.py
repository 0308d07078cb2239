"""Occurrence records of detections, and hand-worked cases of the ecological summaries."""

import datetime as dt
import math
from collections import defaultdict

import pytest

import bruteforce as bf
import compare
from chorus import jobs
from chorus.operators import ecology
from conftest import data_dir

SCHEMA = "stationId string, speciesId string, id string, timestamp timestamp"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_occurrence_export(spark, name):
    folder = data_dir(name)
    coords = {s: bf.dig(o, "data", "station", "coords") or {} for s, o in bf.latest_overviews(folder).items()}
    groups = defaultdict(list)
    for r in bf.rows(folder, "detections"):
        at = coords.get(r["stationId"], {})
        if r["scientificName"] is not None and at.get("lat") is not None and at.get("lon") is not None:
            groups[r["stationId"], r["scientificName"], str(bf.naive_utc(r["timestamp"]).date())].append(r["probability"])
    want = compare.Bag(
        (s, name.split(" ")[0], name, day, float(coords[s]["lon"]), float(coords[s]["lat"]), "MACHINE_OBSERVATION",
         len(found), max((p for p in found if p is not None), default=None))
        for (s, name, day), found in groups.items())
    got = compare.spark_rows(jobs.occurrence_export(spark, folder))
    assert want and got == want, compare.diff(got, want)


def test_bouts_cross_hours_and_end_after_the_gap(spark):
    start = dt.datetime(2026, 5, 31, 23, 40)
    minutes = [0, 0, 30, 60, 91, 400]  # exactly the gap joins, a minute more parts
    rows = [("a", "x", str(i), start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows.append(("a", None, "9", start))
    out = ecology.detection_bouts(spark.createDataFrame(rows, SCHEMA)).orderBy("boutStart").collect()
    assert [(r.durationSeconds, r.detections) for r in out] == [(3600, 4), (0, 1), (0, 1)]


def test_phenology_of_twenty_days(spark):
    rows = [("a", "x", str(d), dt.datetime(2026, 3, d, 12)) for d in range(1, 21)]
    r = ecology.species_phenology(spark.createDataFrame(rows, SCHEMA)).first()
    assert [d.day for d in r[4:]] == [1, 1, 10, 19, 20]


def test_diversity_of_three_species(spark):
    rows = [("a", s, i, dt.datetime(2026, 3, 1)) for s, i in ("x1", "y2", "z3", "z4", "z4")]
    r = ecology.station_diversity(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r.detections, r.species, r.simpson, r.chao1) == (4, 3, 0.625, 3.5)
    assert math.isclose(r.shannon, 1.0397, abs_tol=1e-4)
