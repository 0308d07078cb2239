"""Syncs and streams across repeated batches, failed first writes and odd responses."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chorus import schemas
from chorus.operators import quality, species, station
from chorus.plans import sync
from chorus.sources import landed, store
from chorus.streaming import rollups

AT = dt.datetime(2026, 12, 1, 10)


def pages(spark, *bodies):
    return spark.createDataFrame([("s1", AT, "Detections", "{}", b) for b in bodies], schemas.LANDED)


def detection(**values):
    row = dict.fromkeys(schemas.DETECTION_COLUMNS)
    return tuple((row | {"stationId": "s1", "timestamp": AT} | values).values())


def test_rejects_of_one_day_add_up_and_reruns_add_none(spark, scratch):
    path = os.path.join(scratch, "rejects")
    for body in ("{bad", "{worse", "{bad"):  # made up: cut-off responses
        sync.record_rejects(sync.rejected_rows(pages(spark, body), "detection_pages"), path)
    assert sorted(r.body for r in spark.read.parquet(path).collect()) == ["{bad", "{worse"]


def test_failed_first_write_is_no_store(spark, scratch):
    paths = sync.SyncPaths(os.path.join(scratch, "store"), os.path.join(scratch, "rejects"))
    os.makedirs(os.path.join(paths.store, "_temporary"))
    seed = spark.createDataFrame([detection(id="1")], schemas.DETECTIONS)
    responses = spark.createDataFrame([], schemas.LANDED)
    assert sync.sync_detections(spark, paths, pages(spark), responses, seed=seed).count() == 1


def test_merge_reads_touched_months_only(spark, scratch):
    seed = spark.createDataFrame(
        [detection(id=str(m), timestamp=dt.datetime(2026, m, 3)) for m in range(1, 12)], schemas.DETECTIONS)
    paths = sync.SyncPaths(os.path.join(scratch, "store"), os.path.join(scratch, "rejects"))
    current = sync.sync_detections(spark, paths, pages(spark), spark.createDataFrame([], schemas.LANDED), seed=seed)
    new = spark.createDataFrame([detection(id="3", timestamp=AT)], schemas.DETECTIONS).withColumns(
        {"fetchedAt": F.lit(AT), "position": F.lit(0).cast("bigint")})
    merged, parts = sync.merge_touched_parts(current, new, ["id"], sync.merge_detections, False)
    assert sorted(month for month, _ in parts) == ["2026-03", "2026-12"]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("month" in line.split("PartitionFilters")[1].split("PushedFilters")[0] for line in scans)


def test_correction_rewrites_one_bucket(spark, scratch):
    seed = spark.createDataFrame([detection(id=str(i), stationId=f"s{i}") for i in range(40)], schemas.DETECTIONS)
    path = os.path.join(scratch, "store")
    store.write_parts(seed, path, overwrite="static")

    def files():
        return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}

    before, current = files(), store.read_store(spark, path, sync.DETECTION_STORE)
    new = spark.createDataFrame([detection(id="7", stationId="s7", certainty="unlikely")], schemas.DETECTIONS).withColumns(
        {"fetchedAt": F.lit(AT), "position": F.lit(0).cast("bigint")})
    merged, parts = sync.merge_touched_parts(current, new, ["id"], sync.merge_detections, False)
    sync.replace_touched_parts(spark, path, sync.DETECTION_STORE, merged.checkpoint(eager=True), parts)
    changed = {os.path.dirname(f) for f in before ^ files()}
    assert len({os.path.dirname(f) for f in before}) > 8 and len(changed) == len(parts) == 1
    after = {r.id: r.certainty for r in store.read_store(spark, path, schemas.DETECTIONS).collect()}
    assert len(after) == 40 and [i for i, c in after.items() if c == "unlikely"] == ["7"]


@pytest.mark.parametrize("body, status", [
    ('{"data":{"x":1}}', "ok"), ('{"data":{"x":1}} trailing', "malformed"), ('{"data":{"x":1}},{}', "malformed"),
    ('{"data":{"x":1}} {}', "malformed"), (' {"data":1} ', "ok"), ("[1]", "malformed"), (None, "malformed")])
def test_text_after_the_object_is_malformed(spark, body, status):
    assert landed.parse_landed(pages(spark, body)).first().status == status


def test_humidity_keeps_its_json_text(spark):
    body = ('{"data":{"station":{"weather":{"temp":280.0,"humidity":60.0,"description":"rain"},'
            '"sensors":{"environment":{"temperature":5.0,"humidity":71.50}}}}}')
    overview = landed.station_overview(pages(spark, body).withColumn("request", F.lit("StationOverview")))
    row = station.current_conditions(overview).first()
    assert row.weatherLine.endswith("60.0% humidity") and row.sensorLine.endswith(" 71.50% humidity at sensor")


def test_running_ranking_with_unnamed_species(spark, scratch):
    folder = os.path.join(scratch, "in")
    for part in range(3):
        rows = [detection(id=f"{part}{i}", speciesId=None if i % 2 else "a") for i in range(5 + part)]
        spark.createDataFrame(rows, schemas.DETECTIONS).coalesce(1).write.mode("append").parquet(folder)
        out = rollups.stream_top_species(spark, folder, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"),
                                         max_files_per_trigger=1)
    assert sorted((r.speciesId or "", r["count"]) for r in out.collect()) == [("", 8), ("a", 10)]


def test_streams_over_nothing_are_empty(spark, scratch):
    folder = os.path.join(scratch, "in")
    spark.createDataFrame([], schemas.DETECTIONS).write.parquet(folder)
    for name in ("stream_daily_counts", "stream_top_species", "stream_first_seen"):
        out = getattr(rollups, name)(spark, folder, os.path.join(scratch, name), os.path.join(scratch, name + "-checkpoint"))
        assert out.count() == 0 and "stationId" in out.columns


def test_station_health_and_trend(spark):
    det = spark.createDataFrame([
        detection(id="1", speciesId="a", commonName="New"), detection(id="0", speciesId="a", timestamp=AT - dt.timedelta(1), commonName="Old"),
        detection(id="2", speciesId=None)], schemas.DETECTIONS)
    env = spark.createDataFrame([("s1", AT - dt.timedelta(2)), ("s1", AT)], "stationId string, timestamp timestamp")
    health = quality.station_health(det, env, landed.decode_responses(detection_pages=pages(spark, "{bad", '{"data":{}}')))
    assert {(r.date.day, r.detections, r.readings, r.rejected, r.silent) for r in health.collect()} == {
        (1, 2, 1, 1, False), (30, 1, 0, 0, False), (29, 0, 1, 0, True)}
    row = species.species_trend(det, "2026-12-31T10:00:00Z").first()
    assert (row.commonName, row.recentCount, row.previousCount, row.change) == ("Old", 1, 1, 0)
