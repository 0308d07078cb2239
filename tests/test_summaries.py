"""Summaries that follow the store, equal to working them out anew."""

import datetime as dt
import glob
import os
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
import compare
from chorus import jobs, schemas
from chorus.plans import summaries, sync
from chorus.sources import store
from chorus.sources.tables import read_table
from conftest import data_dir

FOLDERS = pytest.mark.parametrize("name", ["sf0.01", "odd"])


def recount(rows):
    counts = Counter((r["stationId"], r["timestamp"].date(), r["speciesId"]) for r in rows)
    return compare.Bag((*k, n) for k, n in counts.items())


@FOLDERS
def test_daily_counts_equal_a_recount(spark, name):
    folder = data_dir(name)
    got = compare.spark_rows(jobs.incremental_daily_counts(spark, folder))
    want = recount(jobs.detection_backfill(spark, folder).collect())
    assert want and got == want, compare.diff(got, want)


def test_daily_counts_follow_any_order_of_merges(spark, scratch):
    folder, counts = data_dir("odd"), f"{scratch}/counts"
    det, pages, responses = (read_table(spark, folder, t) for t in ("detections", "detection_pages", "api_responses"))
    summaries.write_daily_counts(det, counts)
    paths = sync.SyncPaths(store=f"{scratch}/store", rejects=f"{scratch}/rejects")
    parts = [pages.where("hash(body) % 2 = 0"), pages.where("hash(body) % 2 <> 0")]
    for part, late in ((parts[0], None), (parts[1], 0), (parts[1], None), (parts[0], None)):
        files = set(glob.glob(f"{counts}/*/*.parquet"))
        out = sync.sync_detections(spark, paths, part, responses, seed=det, stored_lineage=True, lateness_seconds=late,
                                   on_change=lambda c: summaries.update_daily_counts(spark, counts, c))
        got, want = compare.spark_rows(summaries.read_daily_counts(spark, counts)), recount(out.collect())
        assert got == want, compare.diff(got, want)
    assert set(glob.glob(f"{counts}/*/*.parquet")) == files  # nothing new: no file is written


def test_a_count_that_reaches_zero_goes(spark, scratch):
    rows = [("a", dt.datetime(2026, m, 1), "x", n) for m, n in ((1, 1), (2, 1), (2, 1))]
    changes = spark.createDataFrame(rows, "stationId string, timestamp timestamp, speciesId string, change int")
    path = f"{scratch}/counts"
    summaries.write_daily_counts(changes, path)
    summaries.update_daily_counts(spark, path, changes.where("month(timestamp) = 1").withColumn("change", -changes.change))
    assert [tuple(r) for r in summaries.read_daily_counts(spark, path).collect()] == [("a", dt.date(2026, 2, 1), "x", 2)]


@FOLDERS
def test_richness_of_any_period(spark, name):
    folder = data_dir(name)
    periods = jobs.YEAR_AND_QUARTERS + [(dt.date(2026, 5, 7), dt.date(2026, 5, 7)), (dt.date(2025, 12, 20), dt.date(2026, 1, 10))]
    rows, species = Counter(), defaultdict(set)
    for d in bf.rows(folder, "detections"):
        for a, b in periods:
            if a <= bf.naive_utc(d["timestamp"]).date() <= b:
                rows[d["stationId"], a, b] += 1
                species[d["stationId"], a, b] |= {d["speciesId"]} - {None}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.richness_any_period(spark, folder, periods).collect()}
    assert {k: n for k, (n, _) in got.items()} == dict(rows)
    off = {k: abs(s - len(species[k])) for k, (_, s) in got.items()}
    assert all(e <= 1 + 0.15 * len(species[k]) for k, e in off.items())
    assert sum(e <= max(1, 0.05 * len(species[k])) for k, e in off.items()) >= 0.95 * len(off)


@FOLDERS
def test_species_repair(spark, name, scratch):
    folder, latest = data_dir(name), {}
    det = bf.rows(folder, "detections")
    for table in (bf.rows(folder, "species_meta"), det):
        for r in table:
            for a in schemas.META_FIELDS:
                if r["speciesId"] is not None and r[a]:
                    at = bf.naive_utc(r["timestamp"]) if "timestamp" in r else dt.datetime.min
                    latest[r["speciesId"], a] = max((at, r[a]), latest.get((r["speciesId"], a), (at, r[a])))
    want = compare.Bag(tuple(
        bf.naive_utc(r[c]) if c == "timestamp" else latest.get((r["speciesId"], c), (None, None))[1]
        if c in schemas.META_FIELDS and r["speciesId"] is not None else r[c] for c in schemas.DETECTION_COLUMNS) for r in det)
    got = compare.spark_rows(jobs.detection_species_repair(spark, folder))
    assert got == want, compare.diff(got, want)


def test_species_repair_leaves_right_months_alone(spark, scratch):
    def row(month, name):
        return {"id": f"{month}{name}", "stationId": "a", "timestamp": dt.datetime(2026, month, 3), "speciesId": "x", "commonName": name}

    fields = [c for c in schemas.DETECTION_COLUMNS]
    rows = [[row(m, n).get(c) for c in fields] for m, n in ((1, "old"), (2, "new"), (3, "new"))]
    path, meta = f"{scratch}/store", spark.createDataFrame([], schemas.SPECIES_META)
    store.write_parts(spark.createDataFrame(rows, schemas.DETECTIONS), path, overwrite="static")

    def files():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*/*.parquet")}

    before = files()
    assert {r.commonName for r in summaries.repair_species(spark, path, meta).collect()} == {"new"}
    after = files()
    assert {f for f in before if "2026-01" not in f} == {f for f in after if "2026-01" not in f} and before != after
    summaries.repair_species(spark, path, meta)
    assert files() == after
