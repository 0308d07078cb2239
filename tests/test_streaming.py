"""Streams equal their batch forms, whatever the micro-batch split, across restarts."""

import datetime as dt
import os

import pytest

import compare
from chorus import jobs, schemas
from chorus.operators import environment, network, species
from chorus.sources.tables import read_table
from chorus.streaming import rollups
from chorus.streaming import syncs as stream_syncs
from conftest import data_dir

BASE = "sf0.01"


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files of round-robin rows."""
    df.repartition(parts).write.parquet(folder)
    return sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))


def _stage(src, names, dst):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        os.link(os.path.join(src, n), os.path.join(dst, n))


@pytest.fixture(scope="module")
def base():
    return data_dir(BASE)


def _two_phase(spark, scratch, table_df, parts, run):
    """Run a stream over the first half of the files, stop, add the rest, restart."""
    src, live = f"{scratch}/src", f"{scratch}/live"
    files = _split(spark, table_df, src, parts)
    half = len(files) // 2
    _stage(src, files[:half], live)
    run(live)
    _stage(src, files[half:], live)
    return run(live)


def test_stream_rollups_equal_batch(spark, scratch, base):
    det = read_table(spark, base, "detections")
    env = read_table(spark, base, "environment")
    ck = f"{scratch}/ck"

    def daily(path):
        return rollups.stream_daily_counts(spark, path, f"{scratch}/daily", f"{ck}/daily", 1)
    out = _two_phase(spark, f"{scratch}/d", det, 6, daily)
    got = {(r.stationId, r.windowStart): (r.detections, r.species) for r in out.collect()}
    rows = det.selectExpr("stationId", "date_trunc('day', timestamp) AS d", "speciesId").collect()
    want = {}
    for r in rows:
        n, s = want.get((r.stationId, r.d), (0, set()))
        if r.speciesId is not None:
            s = s | {r.speciesId}
        want[(r.stationId, r.d)] = (n + 1, s)
    assert got == {k: (n, len(s)) for k, (n, s) in want.items()}

    def hourly(path):
        return rollups.stream_sensor_hourly(spark, path, f"{scratch}/hourly", f"{ck}/hourly", 1)
    out = _two_phase(spark, f"{scratch}/h", env, 5, hourly)
    batch = environment.sensor_hourly(env)
    got = compare.spark_rows(out.selectExpr("stationId", "windowStart AS hour",
                                            "avgTemperature * 9 / 5 + 32 AS tempF",
                                            "avgHumidity AS humidity"))
    assert got == compare.spark_rows(batch)

    def env_daily(path):
        return rollups.stream_environment_daily(spark, path, f"{scratch}/ed", f"{ck}/ed", 1)
    out = _two_phase(spark, f"{scratch}/e", env, 5, env_daily)
    assert compare.spark_rows(out.select(*environment.environment_daily(env).columns)) == \
        compare.spark_rows(environment.environment_daily(env))

    def first_seen(path):
        return rollups.stream_first_seen(spark, path, f"{scratch}/fs", f"{ck}/fs", 1)
    out = _two_phase(spark, f"{scratch}/f", det, 6, first_seen)
    batch = network.station_species_first_seen(det)
    assert compare.spark_rows(out.select(*batch.columns)) == compare.spark_rows(batch)

    def top(path):
        return rollups.stream_top_species(spark, path, f"{scratch}/top", f"{ck}/top", 10, 1)
    out = _two_phase(spark, f"{scratch}/t", det, 6, top)
    batch = species.top_species(det, read_table(spark, base, "species_meta"), limit=10) \
        .selectExpr("stationId", "speciesId", "count", "rank")
    assert compare.spark_rows(out.select(*batch.columns)) == compare.spark_rows(batch)


def test_stream_dedup_keeps_first_landed(spark, scratch, base):
    pages = read_table(spark, base, "detection_pages")

    def run(path):
        return rollups.stream_dedup(spark, path, f"{scratch}/out", f"{scratch}/ck", 1)
    out = _two_phase(spark, f"{scratch}/p", pages, 4, run)
    nodes = jobs.flatten_detections(spark, base)
    want = rollups.dedup_nodes(nodes).selectExpr(
        "id", "stationId", *[f"_f.{c} AS {c}" for c in schemas.DETECTION_COLUMNS
                             if c not in ("id", "stationId")])
    assert compare.spark_rows(out) == compare.spark_rows(want)


def test_stream_dedup_appends_an_id_only_with_a_new_first_version(spark, scratch):
    # Made-up pages: the second repeats the first later, the third holds an earlier version of 'a'.
    def page(day, species, ids):
        nodes = ",".join(f'{{"id":"{i}","timestamp":"2026-04-01T00:00:00Z","speciesId":"{species}"}}' for i in ids)
        return spark.createDataFrame([("s1", dt.datetime(2026, 5, day), "Detections", "{}",
                                       f'{{"data":{{"station":{{"detections":{{"nodes":[{nodes}]}}}}}}}}')], schemas.LANDED)

    log = []
    for day, species, ids in ((3, "x", "ab"), (4, "y", "abc"), (2, "z", "a"), (3, "x", "ab")):
        page(day, species, ids).coalesce(1).write.mode("append").parquet(f"{scratch}/pages")
        out = rollups.stream_dedup(spark, f"{scratch}/pages", f"{scratch}/out", f"{scratch}/ck", 1)
        log.append(spark.read.parquet(f"{scratch}/out").count())
    assert log == [2, 3, 4, 4]
    assert {r.id: r.speciesId for r in out.collect()} == {"a": "z", "b": "x", "c": "y"}


def test_detection_stream_sync_equals_batch(spark, scratch, base):
    pages = read_table(spark, base, "detection_pages")
    seed = read_table(spark, base, "detections")
    responses = read_table(spark, base, "api_responses")

    def run(path):
        return stream_syncs.detection_stream_sync(
            spark, path, seed, responses, f"{scratch}/store", f"{scratch}/quarantine",
            f"{scratch}/ck", 1)
    out = _two_phase(spark, f"{scratch}/p", pages, 5, run).select(*schemas.DETECTION_COLUMNS)
    batch = jobs.detection_sync(spark, base)
    assert compare.spark_rows(out) == compare.spark_rows(batch)
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    decoded = jobs.decode_responses(spark, base).filter("source = 'detection_pages' AND status <> 'ok'")
    assert quarantined == decoded.count()


def test_environment_stream_sync_equals_batch(spark, scratch, base):
    pages = read_table(spark, base, "environment_pages")
    seed = read_table(spark, base, "environment")

    def run(path):
        return stream_syncs.environment_stream_sync(
            spark, path, seed, f"{scratch}/store", f"{scratch}/quarantine", f"{scratch}/ck",
            "2027-01-01T00:00:00Z", 1)
    out = _two_phase(spark, f"{scratch}/p", pages, 3, run).select(*schemas.ENVIRONMENT_COLUMNS)
    assert compare.spark_rows(out) == compare.spark_rows(jobs.environment_sync(spark, base))


def test_quarantine_equals_decoded_rejects(spark, scratch, base):
    sources = {}
    for name in ("detection_pages", "environment_pages", "api_responses"):
        src = f"{scratch}/{name}"
        read_table(spark, base, name).repartition(2).write.parquet(src)
        sources[name] = src
    out = stream_syncs.stream_response_quarantine(spark, sources, f"{scratch}/q", f"{scratch}/ck", 1)
    again = stream_syncs.stream_response_quarantine(spark, sources, f"{scratch}/q", f"{scratch}/ck", 1)
    want = jobs.decode_responses(spark, base).filter("status <> 'ok'")
    assert compare.spark_rows(again) == compare.spark_rows(want)
    assert compare.spark_rows(out) == compare.spark_rows(want)
