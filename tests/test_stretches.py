"""Bouts and silences from a stream: any split, order and restart gives the result of the whole table."""

import datetime as dt
from collections import defaultdict

import pytest

import bruteforce as bf
import compare
from chorus import jobs, schemas
from chorus.sources.tables import read_table
from chorus.streaming import stretches
from conftest import data_dir
from test_streaming import _two_phase


def gaps(rows, threshold):
    times = defaultdict(set)
    for r in rows:
        times[r["stationId"]].add(bf.naive_utc(r["timestamp"]))
    now, limit = max(max(t) for t in times.values()), dt.timedelta(seconds=threshold)
    for station, own in times.items():
        own = sorted(own)
        for a, b in zip(own, [*own[1:], None]):
            if (b or now) - a > limit:
                yield station, a, a + limit, b


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_silences_of_the_whole_table(spark, name):
    folder = data_dir(name)
    got, want = compare.spark_rows(jobs.stream_silence_alarm(spark, folder)), compare.Bag(gaps(bf.rows(folder, "detections"), 21600))
    assert want and got == want, compare.diff(got, want)


def test_streams_across_splits_and_a_restart(spark, scratch):
    det = read_table(spark, data_dir("odd"), "detections")

    def bouts(path):
        return stretches.stream_bouts(spark, path, f"{scratch}/bouts", f"{scratch}/ck/bouts", max_files_per_trigger=1)

    got = compare.spark_rows(_two_phase(spark, f"{scratch}/b", det, 5, bouts))
    want = compare.spark_rows(jobs.detection_bouts(spark, data_dir("odd")))
    assert got == want, compare.diff(got, want)

    def silence(path):
        return stretches.stream_silence_alarm(spark, path, f"{scratch}/silence", f"{scratch}/ck/silence", max_files_per_trigger=1)

    got = compare.spark_rows(_two_phase(spark, f"{scratch}/s", det, 5, silence))
    want = compare.Bag(gaps(bf.rows(data_dir("odd"), "detections"), 21600))
    assert got == want, compare.diff(got, want)
    alarms = spark.read.parquet(f"{scratch}/silence/alarms").select("stationId", "silentSince")
    assert alarms.count() == alarms.distinct().count()


def test_alarm_while_silent_once_and_withdrawn(spark, scratch):
    day = dt.datetime(2026, 5, 1)
    parts = [[("a", 0), ("b", 0)], [("b", 5)], [("b", 6)], [("b", 7)], [("b", 9)], [("a", 10), ("a", 4)]]
    alarms = []
    for i, part in enumerate(parts):
        rows = [[{"stationId": s, "id": f"{i}{s}", "timestamp": day + dt.timedelta(hours=h)}.get(c) for c in schemas.DETECTION_COLUMNS]
                for s, h in part]
        spark.createDataFrame(rows, schemas.DETECTIONS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        out = stretches.stream_silence_alarm(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint")
        found = spark.read.schema("stationId string, silentSince timestamp").parquet(f"{scratch}/out/alarms").collect()
        alarms.append([(r.stationId, r.silentSince.hour) for r in found])
        if i == 4:
            assert [(r.stationId, r.silentSince, r.resumedAt) for r in out.collect()] == [("a", day, None)]
    # Exactly six hours are no silence yet; the alarm comes at seven, and once. A late row at four fills the gap.
    assert alarms == [[], [], [], [("a", 0)], [("a", 0)], [("a", 0)]]
    assert out.count() == 0
