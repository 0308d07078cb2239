"""Decoding and flattening of landed responses against plain-Python rules."""

from collections import Counter

import pytest

import bruteforce as bf
import compare
from chorus import jobs
from chorus.sources import landed
from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _bag(dicts, columns):
    return compare.Bag(tuple(compare._norm(d[c]) for c in columns) for d in dicts)


def test_decode_responses(spark, folder):
    df = jobs.decode_responses(spark, folder)
    want = []
    for source in ("detection_pages", "environment_pages", "api_responses"):
        for r in bf.rows(folder, source):
            status, msg, _ = bf.classify(r["body"])
            want.append(dict(source=source, stationId=r["stationId"],
                             fetchedAt=bf.naive_utc(r["fetchedAt"]), request=r["request"],
                             status=status, message=msg))
    got = compare.spark_rows(df)
    assert got == _bag(want, df.columns), compare.diff(got, _bag(want, df.columns))
    assert {"ok", "error", "malformed"} <= {r["status"] for r in want}


def test_flatten_detections(spark, folder):
    df = jobs.flatten_detections(spark, folder)
    want = _bag(bf.detection_nodes(folder), df.columns)
    got = compare.spark_rows(df)
    assert got == want, compare.diff(got, want)


def test_flatten_environment(spark, folder):
    df = jobs.flatten_environment(spark, folder)
    want = _bag(bf.environment_nodes(folder), df.columns)
    got = compare.spark_rows(df)
    assert got == want, compare.diff(got, want)


def test_flatten_api_lists(spark, folder):
    species, tops, days, tods, probs = [], [], [], [], []
    for r, obj in bf.accepted(folder, "api_responses"):
        base = dict(stationId=r["stationId"], fetchedAt=bf.naive_utc(r["fetchedAt"]))
        if r["request"] == "SpeciesByIds":
            for n in bf.dig(obj, "data", "allSpecies", "nodes") or []:
                species.append(dict(base, speciesId=bf.as_text(n.get("id")),
                                    **{f: n.get(f) for f in bf.SPECIES}))
        elif r["request"] == "TopSpecies":
            import json
            var = json.loads(r["variables"])
            for n in bf.dig(obj, "data", "station", "topSpecies") or []:
                bd = n.get("breakdown") or {}
                sp = n.get("species") or {}
                tops.append(dict(base, periodDays=(var.get("period") or {}).get("count"),
                                 limit=var.get("limit"), speciesId=bf.as_text(n.get("speciesId")),
                                 **{f: sp.get(f) for f in bf.SPECIES}, count=n.get("count"),
                                 averageProbability=bf.as_float(n.get("averageProbability")),
                                 **{k: bd.get(k) or 0 for k in
                                    ("almostCertain", "veryLikely", "uncertain", "unlikely")}))
        elif r["request"] == "DailyDetectionCounts":
            import datetime as dt
            for d in bf.dig(obj, "data", "dailyDetectionCounts") or []:
                for c in d.get("counts") or []:
                    days.append(dict(base, date=dt.date.fromisoformat(d["date"]),
                                     dayOfYear=d.get("dayOfYear"), dailyTotal=d.get("total"),
                                     speciesId=bf.as_text(c.get("speciesId")),
                                     commonName=(c.get("species") or {}).get("commonName"),
                                     count=c.get("count")))
        elif r["request"] == "TimeOfDayDetectionCounts":
            for s in bf.dig(obj, "data", "station", "timeOfDayDetectionCounts") or []:
                for b in s.get("bins") or []:
                    tods.append(dict(base, speciesId=bf.as_text(s.get("speciesId")),
                                     commonName=(s.get("species") or {}).get("commonName"),
                                     totalCount=s.get("count"), hour=bf.as_float(b.get("key")),
                                     count=b.get("count")))
        elif r["request"] == "SpeciesProbabilities":
            for s in bf.dig(obj, "data", "station", "probabilities") or []:
                for i, p in enumerate(s.get("weeks") or []):
                    probs.append(dict(base, speciesId=bf.as_text(s.get("speciesId")),
                                      commonName=(s.get("species") or {}).get("commonName"),
                                      week=i, probability=bf.as_float(p)))
    for name, want in [("flatten_species", species), ("flatten_top_species", tops),
                       ("flatten_daily_counts", days), ("flatten_time_of_day", tods),
                       ("flatten_probabilities", probs)]:
        df = getattr(jobs, name)(spark, folder)
        got = compare.spark_rows(df)
        assert got == _bag(want, df.columns), (name, compare.diff(got, _bag(want, df.columns)))
        assert want, name


def test_flatten_station_overview(spark, folder):
    df = jobs.flatten_station_overview(spark, folder).collect()
    latest = bf.latest_overviews(folder)
    assert {r.stationId for r in df} == set(latest)
    for r in df:
        st = latest[r.stationId]["data"]["station"]
        assert r.name == st.get("name") and r.timezone == st.get("timezone")
        assert r.earliestDetectionAt == st.get("earliestDetectionAt")
        assert r.detectionCount == (st.get("counts") or {}).get("detections")
        w = st.get("weather")
        assert (r.weather is None) == (w is None)
        if w is not None:
            assert r.weather.temp == pytest.approx(w["temp"])
        env = (st.get("sensors") or {}).get("environment")
        assert (r.sensor is None) == (env is None)
        if env is not None:
            assert r.sensor.timestamp == bf.parse_ts(env.get("timestamp"))


def test_decode_edge_cases(spark):
    # Response bodies made up for the test.
    bodies = [
        ('{"data":{"x":1}}', "ok", None),
        ('  {"data":{"x":1}}', "ok", None),
        ('{"errors":[{"message":"boom"}],"data":null}', "error", "boom"),
        ('{"errors":[{"message":7}],"data":{"x":1}}', "error", None),
        ('{"errors":[],"data":{"x":1}}', "error", None),
        ('{"errors":null,"data":{"x":1}}', "ok", None),
        ('{"data":null}', "malformed", None),
        ('{"data":{"x":[1,2', "malformed", None),
        ('[{"data":1}]', "malformed", None),
        ("", "malformed", None),
        ("null", "malformed", None),
    ]
    df = spark.createDataFrame([("s", None, "R", "{}", b) for b, _, _ in bodies],
                               "stationId string, fetchedAt timestamp, request string, "
                               "variables string, body string")
    got = [(r.status, r.message) for r in landed.parse_landed(df).collect()]
    assert got == [(s, m) for _, s, m in bodies]
    assert [bf.classify(b)[:2] for b, _, _ in bodies] == [(s, m) for _, s, m in bodies]


def test_ids_as_numbers_or_text(spark):
    # A detection page made up for the test: ids as JSON numbers and strings.
    body = ('{"data":{"station":{"detections":{"nodes":['
            '{"id":12010000558,"timestamp":"2026-12-31T23:11:13+10:00","speciesId":154},'
            '{"id":"77","timestamp":"2026-12-28T19:08:46.5Z","speciesId":"9","confidence":1}]}}}}')
    df = spark.createDataFrame([("s", None, "Detections", "{}", body)],
                               "stationId string, fetchedAt timestamp, request string, "
                               "variables string, body string")
    out = landed.detection_nodes(df).collect()
    assert [(r.id, r.speciesId, r.position) for r in out] == [("12010000558", "154", 0), ("77", "9", 1)]
    assert str(out[0].timestamp) == "2026-12-31 13:11:13"
    assert out[1].confidence == 1.0


def test_landing_health_sums_to_decoded(spark, folder):
    health = jobs.landing_health(spark, folder).collect()
    decoded = jobs.decode_responses(spark, folder)
    assert sum(r.responses for r in health) == decoded.count()
    assert all(r.ok + r.errors + r.malformed == r.responses for r in health)
    want = Counter(bf.classify(r["body"])[0] for t in ("detection_pages", "environment_pages",
                                                        "api_responses") for r in bf.rows(folder, t))
    assert (sum(r.ok for r in health), sum(r.errors for r in health),
            sum(r.malformed for r in health)) == (want["ok"], want["error"], want["malformed"])
