"""Reports without DuckDB SQL: drift, sketch estimates, metadata refresh, the daily run."""

import json
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
import compare
from chorus import jobs, schemas
from chorus.operators import species
from chorus.plans import sync
from chorus.sources.tables import read_table
from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _within(approx, exact, rows):
    close = sum(1 for a, e in zip(approx, exact) if abs(a - e) <= max(1, 0.05 * e))
    assert close >= 0.95 * rows
    assert all(abs(a - e) <= 1 + 0.15 * e for a, e in zip(approx, exact))


def test_approx_richness_within_stated_error(spark, folder):
    det = bf.rows(folder, "detections")
    per_day = defaultdict(lambda: [0, set()])
    per_month = defaultdict(lambda: [0, set(), set()])
    for r in det:
        ts = bf.naive_utc(r["timestamp"])
        d = per_day[(r["stationId"], ts.date())]
        m = per_month[ts.strftime("%Y-%m")]
        d[0] += 1
        m[0] += 1
        m[2].add(r["stationId"])
        if r["speciesId"] is not None:
            d[1].add(r["speciesId"])
            m[1].add(r["speciesId"])
    daily = {(r.stationId, r.date): r for r in jobs.approx_daily_richness(spark, folder).collect()}
    assert set(daily) == set(per_day)
    assert all(daily[k].detections == v[0] for k, v in per_day.items())
    keys = list(per_day)
    _within([daily[k].speciesApprox for k in keys], [len(per_day[k][1]) for k in keys], len(keys))
    monthly = {r.yearMonth: r for r in jobs.approx_network_richness(spark, folder).collect()}
    assert set(monthly) == set(per_month)
    keys = list(per_month)
    assert all(monthly[k].detections == per_month[k][0] for k in keys)
    _within([monthly[k].speciesApprox for k in keys], [len(per_month[k][1]) for k in keys], len(keys))
    _within([monthly[k].stationsApprox for k in keys], [len(per_month[k][2]) for k in keys], len(keys))


def test_overview_count_drift(spark, folder):
    det = bf.rows(folder, "detections")
    n = Counter(r["stationId"] for r in det)
    species = defaultdict(set)
    for r in det:
        species[r["stationId"]].add(r["speciesId"])
    want = []
    for s, obj in bf.latest_overviews(folder).items():
        counts = obj["data"]["station"].get("counts") or {}
        want.append(dict(stationId=s, apiDetections=counts.get("detections"),
                         localDetections=n[s], apiSpecies=counts.get("species"),
                         localSpecies=len(species[s])))
    df = jobs.overview_count_drift(spark, folder)
    got = compare.spark_rows(df)
    want_bag = compare.Bag(tuple(compare._norm(w[c]) for c in df.columns) for w in want)
    assert got == want_bag, compare.diff(got, want_bag)


def test_top_species_drift(spark, folder):
    latest = {}
    for r, obj in bf.accepted(folder, "api_responses", "TopSpecies"):
        var = json.loads(r["variables"])
        if var.get("period") is not None or var.get("limit") != 100:
            continue
        k = (r["fetchedAt"], r["body"])
        if r["stationId"] not in latest or k > latest[r["stationId"]][0]:
            latest[r["stationId"]] = (k, obj)
    local = Counter((r["stationId"], r["speciesId"]) for r in bf.rows(folder, "detections"))
    want = []
    for s, (_, obj) in latest.items():
        seen = set()
        for item in bf.dig(obj, "data", "station", "topSpecies") or []:
            sp = bf.as_text(item.get("speciesId"))
            if sp in seen:
                continue
            seen.add(sp)
            want.append((s, sp, item.get("count"), local[(s, sp)] if sp is not None else 0))
    got = Counter(tuple(r) for r in jobs.top_species_drift(spark, folder).collect())
    assert got == Counter(want)
    assert want


def test_species_meta_sync(spark, folder):
    meta = bf.rows(folder, "species_meta")
    det = bf.rows(folder, "detections")
    detected = {r["speciesId"] for r in det if r["speciesId"] is not None}
    meta_ids = {r["speciesId"] for r in meta}
    gaps = (detected - meta_ids) | {r["speciesId"] for r in meta if r["ebirdUrl"] is None}
    cols = schemas.SPECIES_META_COLUMNS
    fields = cols[1:]

    def pick(cands):
        best = {}
        for pri, fetched, row in cands:
            key = (pri, (fetched is not None, fetched)) + bf.nulls_low([row[c] for c in fields])
            if row["speciesId"] not in best or key > best[row["speciesId"]][0]:
                best[row["speciesId"]] = (key, row)
        return [r for _, r in best.values()]

    if not gaps:
        want = pick([(1, None, r) for r in meta])
    else:
        newest = {}
        for r, obj in bf.accepted(folder, "api_responses", "TopSpecies"):
            if json.loads(r["variables"]).get("limit") != 1000:
                continue
            k = (r["fetchedAt"], r["body"])
            if r["stationId"] not in newest or k > newest[r["stationId"]][0]:
                newest[r["stationId"]] = (k, r, obj)
        base = []
        for _, r, obj in newest.values():
            for item in bf.dig(obj, "data", "station", "topSpecies") or []:
                sp = item.get("species") or {}
                base.append((1, bf.naive_utc(r["fetchedAt"]),
                             dict(speciesId=bf.as_text(item.get("speciesId")),
                                  **{f: sp.get(f) for f in fields})))
        if not base:
            base = [(1, None, r) for r in meta]
        base_ids = {row["speciesId"] for _, _, row in base}
        lookups = []
        for r, obj in bf.accepted(folder, "api_responses", "SpeciesByIds"):
            for n in bf.dig(obj, "data", "allSpecies", "nodes") or []:
                sid = bf.as_text(n.get("id"))
                if sid in detected and sid not in base_ids:
                    lookups.append((0, bf.naive_utc(r["fetchedAt"]),
                                    dict(speciesId=sid, **{f: n.get(f) for f in fields})))
        want = pick(base + lookups)
    df = jobs.species_meta_sync(spark, folder)
    got = compare.spark_rows(df)
    want_bag = compare.Bag(tuple(compare._norm(w[c]) for c in df.columns) for w in want)
    assert got == want_bag, compare.diff(got, want_bag)


def test_daily_report_tables_follow_the_synced_stores(spark, scratch):
    base = data_dir("sf0.01")
    listing = {r.report: r for r in jobs.daily_report(spark, base).collect()}
    assert {"top_species", "environment_trend_fit", "station_summary", "seasonal_probability"} <= set(listing)
    # Landed rows are the same before and after the sync.
    for name in ("landing_health", "current_conditions"):
        want = getattr(jobs, name)(spark, base)
        assert compare.spark_rows(spark.read.parquet(listing[name].path).select(*want.columns)) == compare.spark_rows(want)
    for name in ("station_health", "species_trend_30d", "detection_gaps", "late_detections", "detection_bouts",
                 "seasonal_model", "species_phenology", "station_diversity"):
        assert spark.read.parquet(listing[name].path).columns == getattr(jobs, name)(spark, base).columns
    assert all(r.rows >= 0 for r in listing.values())
    synced = jobs.detection_sync(spark, base)
    meta = sync.refresh_species_meta(read_table(spark, base, "species_meta"), synced,
                                     read_table(spark, base, "api_responses"))
    top = spark.read.parquet(listing["top_species"].path)
    want = species.top_species(synced, meta)
    assert compare.spark_rows(top.select(*want.columns)) == compare.spark_rows(want)
    assert listing["top_species"].rows == want.count()
