"""Detections and readings aligned in time and space, against plain-Python statements of the same rules."""

import bisect
import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

import bruteforce as bf
import compare
from chorus import jobs
from chorus.operators import geography, occurrences
from conftest import data_dir

EPOCH = dt.datetime(1970, 1, 1)
FOLDERS = pytest.mark.parametrize("name", ["sf0.01", "odd"])


def micros(t):
    return (bf.naive_utc(t) - EPOCH) // dt.timedelta(microseconds=1)


def check(df, want):
    got = compare.spark_rows(df)
    want = compare.Bag(want)
    assert want and got == want, compare.diff(got, want)


def best_readings(folder):
    """Station -> instant -> measures, the greatest of several versions."""
    out = defaultdict(dict)
    for r in bf.rows(folder, "environment"):
        version = tuple(r[m] for m in bf.MEASURES)
        old = out[r["stationId"]].get(micros(r["timestamp"]))
        out[r["stationId"]][micros(r["timestamp"])] = version if old is None else max(
            old, version, key=lambda v: [(x is not None, x or 0) for x in v])
    return out


def station_places(folder):
    places = {s: bf.dig(o, "data", "station", "coords") or {} for s, o in bf.latest_overviews(folder).items()}
    return {s: (float(p["lat"]), float(p["lon"])) for s, p in places.items() if p.get("lat") is not None and p.get("lon") is not None}


@FOLDERS
def test_detection_conditions(spark, name):
    folder, want = data_dir(name), []
    known = {s: (sorted(r), r) for s, r in best_readings(folder).items()}
    for d in bf.rows(folder, "detections"):
        at, (times, values) = micros(d["timestamp"]), known.get(d["stationId"], ([], {}))
        i = bisect.bisect_right(times, at) - 1
        found = i >= 0 and at - times[i] <= 600_000_000
        want.append((d["id"], d["stationId"], bf.naive_utc(d["timestamp"]), d["speciesId"], *(
            (EPOCH + dt.timedelta(microseconds=times[i]), (at - times[i]) // 1_000_000, *values[times[i]]) if found else [None] * 9)))
    check(jobs.detection_conditions(spark, folder), want)


@FOLDERS
def test_regular_series(spark, name):
    folder, want, step = data_dir(name), [], 600_000_000
    for station, values in best_readings(folder).items():
        times = sorted(values)
        having = [[t for t in times if values[t][m] is not None] for m in range(7)]
        for at in range(-(-times[0] // step) * step, times[-1] + 1, step):
            row = []
            for m, own in enumerate(having):
                i, value = bisect.bisect_left(own, at), None
                if i < len(own) and own[i] == at:
                    value = values[at][m]
                elif 0 < i < len(own) and own[i] - own[i - 1] <= 3_600_000_000:
                    a, b = own[i - 1], own[i]
                    value = values[a][m] + (values[b][m] - values[a][m]) * (at - a) / (b - a)
                row.append(value)
            want.append((station, EPOCH + dt.timedelta(microseconds=at), *row))
    check(jobs.sensor_regular_series(spark, folder), want)


def sunrise(day, lat, lon):
    """Seconds since 1970 at which the sun rises on a day (days since 1970), or None."""
    sin, cos = (lambda x: math.sin(math.radians(x))), (lambda x: math.cos(math.radians(x)))
    j = day - 10957 - lon / 360
    m = 357.5291 + 0.98560028 * j
    s = m + 282.9372 + 1.9148 * sin(m) + 0.02 * sin(2 * m) + 0.0003 * sin(3 * m)
    d = math.degrees(math.asin(sin(s) * sin(23.4397)))
    h = (sin(-0.833) - sin(lat) * sin(d)) / (cos(lat) * cos(d))
    if abs(h) > 1:
        return None
    return 946728000 + 86400 * (j + 0.0053 * sin(m) - 0.0069 * sin(2 * s) - math.degrees(math.acos(h)) / 360)


@FOLDERS
def test_dawn_chorus(spark, name):
    folder, want = data_dir(name), Counter()
    places = station_places(folder)
    for d in bf.rows(folder, "detections"):
        if d["stationId"] in places:
            lat, lon = places[d["stationId"]]
            at = micros(d["timestamp"]) / 1e6
            up = sunrise(math.floor((at + lon * 240) / 86400), lat, lon)
            if up is not None:
                want[d["stationId"], d["speciesId"], math.floor((at - up) / 900) * 15] += 1
    check(jobs.dawn_chorus(spark, folder), [(*k, n) for k, n in want.items()])


def test_known_sunrises(spark):
    # Published times: London at midsummer 03:43 UTC, Quito at the equinox 11:17 UTC, Sydney on 1 January 18:47 UTC
    # the day before; Tromsø has none in December.
    days = [("2026-06-21", 51.5, -0.13, "03:43"), ("2026-03-20", -0.18, -78.47, "11:17"),
            ("2026-01-01", -33.87, 151.21, "18:47"), ("2026-12-21", 69.65, 18.96, None)]
    rows = [((dt.date.fromisoformat(d) - dt.date(1970, 1, 1)).days, lat, lon) for d, lat, lon, _ in days]
    found = {r.lat: r.sunrise for r in geography.with_sunrise(spark.createDataFrame(rows, "day long, lat double, lon double")).collect()}
    for (_, lat, _, clock) in days:
        if clock is None:
            assert lat not in found
        else:
            wanted = int(clock[:2]) * 60 + int(clock[3:])
            assert abs(found[lat] % 86400 / 60 - wanted) < 3


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    x = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(x, 1)))


def arrivals(rows, places, radius=100):
    first = {}
    for d in rows:
        if d["speciesId"] is not None and d["stationId"] in places:
            at = bf.naive_utc(d["timestamp"])
            key = (d["stationId"], d["speciesId"], at.year)
            first[key] = min(at, first.get(key, at))
    for (station, *rest), at in first.items():
        near = [(first[s, *rest], s, km(places[station], places[s])) for s in places
                if s != station and (s, *rest) in first and km(places[station], places[s]) <= radius]
        lead = min(near, default=(None, None, None))
        yield station, *rest, at, len(near), sum(t < at for t, *_ in near), lead[1], lead[0], lead[2]


@FOLDERS
def test_neighbour_arrivals(spark, name):
    folder = data_dir(name)
    for radius in (100, 5000):
        check(jobs.neighbour_arrivals(spark, folder, radius), arrivals(bf.rows(folder, "detections"), station_places(folder), radius))


def test_neighbours_across_the_date_line_and_at_the_pole(spark):
    rng = np.random.default_rng(2)
    points = [(0.0, 179.9), (0.0, -179.9), (0.0, 179.9), (89.9, 0.0), (89.9, 180.0), (-90.0, 5.0)] + [
        (float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for _ in range(150)]
    places = {f"s{i}": p for i, p in enumerate(points)}
    stations = spark.createDataFrame([(s, *p) for s, p in places.items()] + [("none", None, 1.0)], "stationId string, lat double, lon double")
    for radius in (30, 1500, 15000, 25000):
        check(geography.neighbours(stations, radius), [
            (a, b, km(places[a], places[b])) for a in places for b in places if a != b and km(places[a], places[b]) <= radius])


@FOLDERS
def test_species_associations(spark, name):
    folder, heard = data_dir(name), defaultdict(set)
    for d in bf.rows(folder, "detections"):
        if d["speciesId"] is not None:
            heard[d["stationId"], micros(d["timestamp"]) // 900_000_000].add(d["speciesId"])
    quarters, alone, both = Counter(), Counter(), Counter()
    for (station, _), species in heard.items():
        quarters[station] += 1
        alone.update((station, s) for s in species)
        both.update((station, *p) for p in combinations(sorted(species), 2))
    check(jobs.species_associations(spark, folder), [
        (s, a, b, n, alone[s, a], alone[s, b], quarters[s], n / quarters[s], n * quarters[s] / (alone[s, a] * alone[s, b]))
        for (s, a, b), n in both.items()])


@FOLDERS
def test_species_list_audit(spark, name):
    folder, entries, peaks = data_dir(name), defaultdict(list), {}
    for d in bf.rows(folder, "detections"):
        if d["speciesId"] is not None:
            entries[d["stationId"], d["speciesId"]].append(d)
    for p in bf.rows(folder, "species_probabilities"):
        key = p["stationId"], p["speciesId"]
        if p["probability"] is not None:
            peaks[key] = max(p["probability"], peaks.get(key, 0.0))
    want = []
    for key, rows in entries.items():
        best = min(rows, key=lambda r: (r["confidence"] is None, -(r["confidence"] or 0), r["id"]))
        certain = len({r["id"] for r in rows if r["certainty"] == "almost_certain"})
        want.append((*key, len({r["id"] for r in rows}), len({bf.naive_utc(r["timestamp"]).date() for r in rows}), certain,
                     certain > 0, best["id"], best["confidence"], peaks.get(key)))
    check(jobs.species_list_audit(spark, folder), want)


@FOLDERS
def test_environment_joint_fit(spark, name):
    folder = data_dir(name)
    days = defaultdict(list)
    for r in jobs.environment_activity(spark, folder).collect():
        if None not in (r.avgTempF, r.avgHumidity, r.avgPressure):
            days[r.stationId].append(r)
    got = {(r.stationId, r.y): r for r in jobs.environment_joint_fit(spark, folder).collect()}
    assert set(got) == {(s, y) for s in days for y in ("detections", "speciesRichness")}
    for (station, y), r in got.items():
        rows = days[station]
        x = np.array([[1.0, d.avgTempF, d.avgHumidity, d.avgPressure] for d in rows])
        v = np.array([d[y] for d in rows], float)
        assert r.n == len(rows)
        scaled = (x[:, 1:] - x[:, 1:].mean(0)) / np.maximum(x[:, 1:].std(0), 1e-12)
        if len(rows) < 5 or np.linalg.matrix_rank(scaled, tol=1e-6) < 3:
            assert r[3:] == (None,) * 5
            continue
        best = np.linalg.lstsq(x, v, rcond=None)[0]
        assert np.allclose(r[3:7], best, rtol=1e-5, atol=1e-6)
        if v.std() > 0:
            assert math.isclose(r.r2, 1 - ((v - x @ best) ** 2).sum() / ((v - v.mean()) ** 2).sum(), abs_tol=1e-8)
        else:
            assert r.r2 is None


def covered(text):
    """First and last day of an event date, by the written rules."""
    parts = (text or "?").split("/")
    if len(parts) > 2:
        return None, None
    ends = []
    for part in parts:
        try:
            if len(part) == 4:
                ends.append((dt.date(int(part), 1, 1), dt.date(int(part), 12, 31)))
            elif len(part) == 7:
                first = dt.date.fromisoformat(part + "-01")
                ends.append((first, (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)))
            else:
                day = dt.datetime.fromisoformat(part).date()
                ends.append((day, day))
        except ValueError:
            return None, None
    return (ends[0][0], ends[-1][1]) if ends[0][0] <= ends[-1][1] else (None, None)


def cleaned(records, apart=1000):
    def placed(r):
        lat, lon = r["decimalLatitude"], r["decimalLongitude"]
        return None not in (lat, lon) and -90 <= lat <= 90 and -180 <= lon <= 180 and (lat, lon) != (0, 0)

    places = defaultdict(Counter)
    for r in records:
        if placed(r):
            places[r["species"]][r["decimalLatitude"], r["decimalLongitude"]] += 1
    for r in records:
        at, (first, last), problem = (r["decimalLatitude"], r["decimalLongitude"]), covered(r["eventDate"]), None
        own = places[r["species"]]
        if r["species"] is None:
            problem = "species"
        elif not placed(r):
            problem = "coordinates"
        elif own[at] == 1 and len(own) > 1 and all(p == at or km(p, at) > apart for p in own):
            problem = "isolated"
        elif first is None:
            problem = "date"
        yield r["gbifID"], r["species"], first, last, r["decimalLongitude"], r["decimalLatitude"], problem


@FOLDERS
def test_occurrence_cleaning(spark, name):
    folder = data_dir(name)
    check(jobs.occurrence_cleaning(spark, folder), cleaned(bf.rows(folder, "occurrences")))


def test_cleaning_of_odd_dates_and_places(spark):
    rng, dates = np.random.default_rng(4), [
        "2020-02-30", "2020-02", "2020", "2020-05-01T10:00:00Z", "2020-05-01T25:00", "2019/2020", "2020-03/2020-01", "a/b", "", None,
        "2020-01-01/2020-01-02/2020-01-03", "2020-13", "2020-5-1", "2020-01-05/2020-02"]
    rows = [dict(gbifID=i, species=f"s{i % 40}", eventDate=dates[i % len(dates)], decimalLatitude=float(rng.uniform(-90, 90)),
                 decimalLongitude=float(rng.uniform(-180, 180))) for i in range(1500)]
    rows += [dict(gbifID=2000 + i, species="edge", eventDate="2020", decimalLatitude=a, decimalLongitude=b) for i, (a, b) in enumerate(
        [(10.0, 179.0), (10.0, -179.0), (60.0, 10.0), (0.0, 0.0), (91.0, 0.0), (5.0, 181.0)])]
    table = spark.createDataFrame([tuple(r.values()) for r in rows],
                                  "gbifID long, species string, eventDate string, decimalLatitude double, decimalLongitude double")
    got = occurrences.clean_occurrences(table)
    check(got, cleaned(rows))
    assert got.where("problem = 'isolated'").count() > 20
