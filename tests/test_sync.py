"""Incremental syncs and station reports against plain-Python rules."""

import datetime as dt
import os
from collections import Counter

import pytest

import bruteforce as bf
import compare
from chorus import jobs, schemas
from chorus.plans import sync
from chorus.sources.tables import read_table
from conftest import data_dir

AS_OF = dt.datetime(2027, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _bag(dicts, columns):
    return compare.Bag(tuple(compare._norm(d[c]) for c in columns) for d in dicts)


def _stored(folder, table):
    out = []
    for r in bf.rows(folder, table):
        r = dict(r)
        r["timestamp"] = bf.naive_utc(r["timestamp"])
        out.append(r)
    return out


def _marks(stored):
    marks = {}
    for r in stored:
        marks[r["stationId"]] = max(marks.get(r["stationId"], r["timestamp"]), r["timestamp"])
    return marks


def _earliest(folder):
    return {s: bf.parse_ts(o["data"]["station"].get("earliestDetectionAt"))
            for s, o in bf.latest_overviews(folder).items()}


def expected_new_detections(folder, lateness=0):
    marks = _marks(_stored(folder, "detections"))
    first = _earliest(folder)
    out = []
    for n in bf.detection_nodes(folder):
        m = marks.get(n["stationId"])
        e = first.get(n["stationId"])
        if (m is None or n["timestamp"] > m - dt.timedelta(seconds=lateness)) and \
                (e is None or n["timestamp"] >= e):
            out.append(n)
    return out


def expected_detection_sync(folder, lateness=0):
    cols = schemas.DETECTION_COLUMNS
    best = {}
    for r in _stored(folder, "detections"):
        key = (0, (False, None), (False, None)) + bf.nulls_low([r[c] for c in cols[1:]])
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r)
    for n in expected_new_detections(folder, lateness):
        key = (1, (True, n["fetchedAt"]), (True, n["position"])) + bf.nulls_low([n[c] for c in cols[1:]])
        if n["id"] not in best or key > best[n["id"]][0]:
            best[n["id"]] = (key, n)
    return [r for _, r in best.values()]


def test_new_detections(spark, folder):
    df = jobs.new_detections(spark, folder)
    got = compare.spark_rows(df)
    want = _bag(expected_new_detections(folder), df.columns)
    assert got == want, compare.diff(got, want)
    late = jobs.new_detections(spark, folder, lateness_seconds=3600)
    assert late.count() == len(expected_new_detections(folder, 3600))


def test_late_detections(spark, folder):
    stored = _stored(folder, "detections")
    marks = _marks(stored)
    known = {(r["stationId"], r["id"]) for r in stored}
    best = {}
    for n in bf.detection_nodes(folder):
        m = marks.get(n["stationId"])
        if m is None or n["timestamp"] > m or (n["stationId"], n["id"]) in known:
            continue
        k = (n["stationId"], n["id"])
        if k not in best or (n["fetchedAt"], n["position"]) > (best[k]["fetchedAt"], best[k]["position"]):
            best[k] = n
    want = [dict(stationId=s, id=i, timestamp=n["timestamp"], speciesId=n["speciesId"],
                 storedMax=marks[s], behindSeconds=int((marks[s] - n["timestamp"]).total_seconds() // 1))
            for (s, i), n in best.items()]
    df = jobs.late_detections(spark, folder)
    got = compare.spark_rows(df)
    assert got == _bag(want, df.columns), compare.diff(got, _bag(want, df.columns))


def test_detection_sync(spark, folder):
    df = jobs.detection_sync(spark, folder)
    want = _bag(expected_detection_sync(folder), df.columns)
    got = compare.spark_rows(df)
    assert got == want, compare.diff(got, want)


def test_detection_backfill(spark, folder, scratch):
    df = jobs.detection_backfill(spark, folder)
    want = _bag(expected_detection_sync(folder, 10**9), df.columns)
    got = compare.spark_rows(df)
    assert got == want, compare.diff(got, want)
    # After the strict sync, and run again, it leaves the same store.
    paths = sync.SyncPaths(f"{scratch}/store", f"{scratch}/rejects")
    landed = [read_table(spark, folder, t) for t in ("detection_pages", "api_responses")]
    sync.sync_detections(spark, paths, *landed, seed=read_table(spark, folder, "detections"))
    for _ in range(2):
        out = sync.sync_detections(spark, paths, *landed, stored_lineage=True, lateness_seconds=None)
        assert compare.spark_rows(out.select(*df.columns)) == want


def test_environment_sync(spark, folder):
    cols = schemas.ENVIRONMENT_COLUMNS
    stored = _stored(folder, "environment")
    marks = _marks(stored)
    best = {}
    for r in stored:
        key = (0, (False, None), (False, None)) + bf.nulls_low([r[c] for c in cols[2:]])
        k = (r["stationId"], r["timestamp"])
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    for n in bf.environment_nodes(folder):
        m = marks.get(n["stationId"])
        if m is not None and not (m + dt.timedelta(seconds=1) <= n["timestamp"] <= AS_OF):
            continue
        key = (1, (True, n["fetchedAt"]), (True, n["position"])) + bf.nulls_low([n[c] for c in cols[2:]])
        k = (n["stationId"], n["timestamp"])
        if k not in best or key > best[k][0]:
            best[k] = (key, n)
    df = jobs.environment_sync(spark, folder)
    want = _bag([r for _, r in best.values()], df.columns)
    got = compare.spark_rows(df)
    assert got == want, compare.diff(got, want)


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet") and "month=" in root:
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_detection_sync_rerun_and_touched_months(spark, scratch):
    base = data_dir("sf0.01")
    paths = sync.SyncPaths(f"{scratch}/store", f"{scratch}/rejects")
    pages = read_table(spark, base, "detection_pages")
    responses = read_table(spark, base, "api_responses")
    seed = read_table(spark, base, "detections")
    # First run: history only (no pages), then a second run with all pages.
    empty_pages = pages.limit(0)
    sync.sync_detections(spark, paths, empty_pages, responses, seed=seed)
    before = _files(paths.store)
    out = sync.sync_detections(spark, paths, pages, responses).select(*schemas.DETECTION_COLUMNS)
    after = _files(paths.store)
    want = _bag(expected_detection_sync(base), out.columns)
    assert compare.spark_rows(out) == want
    new_months = {r.m for r in jobs.new_detections(spark, base)
                  .selectExpr("date_format(timestamp, 'yyyy-MM') AS m").distinct().collect()}
    untouched = {p: t for p, t in before.items() if not any(f"month={m}" in p for m in new_months)}
    assert untouched and all(after.get(p) == t for p, t in untouched.items())
    # Rerun with the same input changes nothing.
    again = sync.sync_detections(spark, paths, pages, responses).select(*schemas.DETECTION_COLUMNS)
    assert compare.spark_rows(again) == want
    assert _files(paths.store) == after
    rejects = spark.read.parquet(paths.rejects)
    assert rejects.count() == sum(1 for r in bf.rows(base, "detection_pages")
                                  if bf.classify(r["body"])[0] != "ok")


def test_current_conditions_and_summary(spark, folder):
    latest = bf.latest_overviews(folder)
    cond = {r.stationId: r for r in jobs.current_conditions(spark, folder).collect()}
    assert set(cond) == set(latest)
    for s, obj in latest.items():
        st = obj["data"]["station"]
        w = st.get("weather") or {}
        env = (st.get("sensors") or {}).get("environment") or {}
        k, e, h = w.get("temp"), env.get("temperature"), env.get("humidity")
        if k is not None:
            line = (f"{(k - 273.15) * 9 / 5 + 32:.0f}°F ({k - 273.15:.0f}°C) · "
                    f"{(w.get('description') or '').title()} · {w.get('humidity')}% humidity")
        elif e is not None:
            line = f"{e * 9 / 5 + 32:.0f}°F ({e:.0f}°C)"
            line += f" · {h:.0f}% humidity" if h is not None else ""
            line += " (from PUC sensor)"
        else:
            line = "Unavailable"
        sensor = (f"{e * 9 / 5 + 32:.1f}°F ({e:.1f}°C) · {h}% humidity at sensor"
                  if k is not None and e is not None else None)
        assert (cond[s].weatherLine, cond[s].sensorLine) == (line, sensor)
    summary = {r.stationId: r for r in jobs.station_summary(spark, folder).collect()}
    counts = Counter(r["stationId"] for r in bf.rows(folder, "detections"))
    for s, obj in latest.items():
        st = obj["data"]["station"]
        assert summary[s].totalDetections == (counts[s] if counts[s] else st["counts"]["detections"])
        raw = st.get("earliestDetectionAt")
        want = dt.date.fromisoformat(raw[:10]).strftime("%B %d, %Y") if raw else "N/A"
        assert summary[s].firstDate == want


def test_probability_sync(spark, folder):
    df = jobs.probability_sync(spark, folder)
    stored = bf.rows(folder, "species_probabilities")
    snap = {}
    for r in stored:
        snap[r["stationId"]] = max(snap.get(r["stationId"], bf.naive_utc(r["fetchedAt"])),
                                   bf.naive_utc(r["fetchedAt"]))
    newest = {}
    for r, obj in bf.accepted(folder, "api_responses", "SpeciesProbabilities"):
        k = (r["fetchedAt"], r["body"])
        if r["stationId"] not in newest or k > newest[r["stationId"]][0]:
            newest[r["stationId"]] = (k, r, obj)
    out = {}
    for r in stored:
        out[(r["stationId"], r["speciesId"], r["week"])] = dict(r, fetchedAt=bf.naive_utc(r["fetchedAt"]))
    for s, (_, r, obj) in newest.items():
        if s in snap and snap[s] > AS_OF - dt.timedelta(days=7):
            continue
        items = bf.dig(obj, "data", "station", "probabilities") or []
        if not items:
            continue
        out = {k: v for k, v in out.items() if k[0] != s}
        for it in items:
            for i, p in enumerate(it.get("weeks") or []):
                out[(s, bf.as_text(it.get("speciesId")), i)] = dict(
                    stationId=s, speciesId=bf.as_text(it.get("speciesId")),
                    commonName=(it.get("species") or {}).get("commonName"), week=i,
                    probability=bf.as_float(p), fetchedAt=bf.naive_utc(r["fetchedAt"]))
    got = compare.spark_rows(df)
    assert got == _bag(out.values(), df.columns), compare.diff(got, _bag(out.values(), df.columns))


def test_probability_sync_rewrites_only_buckets_of_new_snapshots(spark, scratch):
    # Made-up snapshots of 40 stations, and one newer reply of s7.
    old, now = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1)
    seed = spark.createDataFrame([(f"s{i}", "x", "Wren", 0, 0.5, old) for i in range(40)], schemas.SPECIES_PROBABILITIES)
    reply = '{"data":{"station":{"probabilities":[{"speciesId":"y","species":{"commonName":"Robin"},"weeks":[0.25]}]}}}'
    responses = spark.createDataFrame([("s7", now, "SpeciesProbabilities", "{}", reply)], schemas.LANDED)
    path = f"{scratch}/probabilities"

    def files():
        return {os.path.join(d, n) for d, _, names in os.walk(path) for n in names if n.endswith(".parquet")}

    sync.sync_probabilities(spark, path, seed, responses.limit(0), now)
    assert len([n for n in os.listdir(path) if n.startswith("bucket=")]) <= 16
    before = files()
    out = sync.sync_probabilities(spark, path, seed.limit(0), responses, now)
    assert len({os.path.dirname(f) for f in before ^ files()}) == 1
    assert {(r.stationId, r.speciesId, r.probability) for r in out.collect()} == \
        {(f"s{i}", "x", 0.5) for i in range(40) if i != 7} | {("s7", "y", 0.25)}
    before = files()
    sync.sync_probabilities(spark, path, seed, responses, now)
    assert files() == before


def test_species_meta_sync_keeps_one_row_per_id(spark, folder):
    df = jobs.species_meta_sync(spark, folder)
    rows = df.collect()
    ids = [r.speciesId for r in rows]
    assert len(ids) == len(set(ids)) and rows
    detected = {r["speciesId"] for r in bf.rows(folder, "detections") if r["speciesId"]}
    looked_up = {bf.as_text(n.get("id")) for _, o in bf.accepted(folder, "api_responses", "SpeciesByIds")
                 for n in bf.dig(o, "data", "allSpecies", "nodes") or []}
    assert (detected & looked_up) <= set(ids)


def test_store_round_trip_and_aligned_union(spark, folder):
    stored = jobs.store_scan(spark, folder)
    written = jobs.store_write(spark, folder)
    assert compare.spark_rows(written.select(*stored.columns)) == compare.spark_rows(stored)
    union = jobs.align_union(spark, folder)
    assert union.columns == schemas.DETECTION_COLUMNS + ["fetchedAt", "position"]
    assert union.count() == stored.count() + len(bf.detection_nodes(folder))
    assert union.filter("fetchedAt IS NULL").count() == stored.count()


def test_correction_that_empties_a_month(spark, scratch):
    # A made-up store: detection 'a' is the only row of 2026-03; a landed node
    # moves it to April, after the station's mark.
    seed = spark.createDataFrame([
        ("a", "s1", dt.datetime(2026, 3, 10), "sp", None, None, None, None, None, None, None,
         0.5, 0.5, 0.5, "uncertain"),
        ("b", "s1", dt.datetime(2026, 4, 1), "sp", None, None, None, None, None, None, None,
         0.5, 0.5, 0.5, "uncertain")], schemas.DETECTIONS)
    landed = '{"data":{"station":{"detections":{"nodes":[{"id":"a","timestamp":"2026-04-02T00:00:00Z","speciesId":"sp"}]}}}}'
    pages = spark.createDataFrame([("s1", dt.datetime(2026, 4, 3), "Detections", "{}", landed)],
                                  schemas.LANDED)
    responses = spark.createDataFrame([], schemas.LANDED)
    paths = sync.SyncPaths(f"{scratch}/store", f"{scratch}/rejects")
    sync.sync_detections(spark, paths, pages.limit(0), responses, seed=seed)
    assert os.path.isdir(f"{scratch}/store/month=2026-03")
    out = sync.sync_detections(spark, paths, pages, responses)
    rows = out.collect()
    assert sorted((r.id, r.month) for r in rows) == [("a", "2026-04"), ("b", "2026-04")]
    march = f"{scratch}/store/month=2026-03"
    assert not os.path.isdir(march) or not any(n.endswith(".parquet") for n in os.listdir(march))
