"""Stretches of activity from a stream: singing bouts, and silences between them.

The state of a key is its list of stretches, each with first and last instant
and number of rows. A new row extends a stretch, joins two or starts one. What
lies inside a stretch needs no memory, so rows may arrive in any order and as
late as they like, and the result is that of the whole table.

Every micro-batch appends the stretches it changed to a changelog. One that was
joined to another is withdrawn by a row with no detections.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions.timefmt import whole_seconds_between
from chorus.session import checkpoint_root
from chorus.streaming.io import append_changes, file_stream, read_changelog, read_keyed, run_available, upsert

STATE = "first array<long>, last array<long>, detections array<long>"


def changed_stretches(events: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """The stretches that each micro-batch of ``events`` (keys, timestamp) changes.

    Rows of one key at most ``gap_seconds`` apart belong together. Returns the
    keys, ``first``, ``last`` and ``detections``, which is 0 for a stretch that is no more.
    """
    names, gap = [*keys, "first", "last", "detections"], gap_seconds * 1_000_000

    def follow(key: tuple, frames: Iterator, state) -> Iterator:
        import numpy as np
        import pandas as pd

        first, last, count = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [], [])))
        before = dict(zip(first.tolist(), zip(last.tolist(), count.tolist())))
        for frame in frames:
            times, rows = np.unique(frame["at"].to_numpy(), return_counts=True)
            first, last, count = (np.concatenate(x) for x in ((first, times), (last, times), (count, rows)))
            order = np.argsort(first, kind="stable")
            first, last, count = first[order], np.maximum.accumulate(last[order]), count[order]
            heads = np.flatnonzero(np.r_[True, first[1:] - last[:-1] > gap])
            first, last, count = first[heads], np.maximum.reduceat(last, heads), np.add.reduceat(count, heads)
        state.update((first.tolist(), last.tolist(), count.tolist()))
        now = dict(zip(first.tolist(), zip(last.tolist(), count.tolist())))
        changed = [(*key, at, *now.get(at, (at, 0))) for at in before.keys() | now.keys() if before.get(at) != now.get(at)]
        yield pd.DataFrame(changed, columns=names)

    types = {f.name: f.dataType.simpleString() for f in events.schema.fields}
    found = events.select(*keys, F.unix_micros("timestamp").alias("at")).groupBy(*keys).applyInPandasWithState(
        follow, ", ".join(f"{k} {types[k]}" for k in keys) + ", first long, last long, detections long", STATE, "update", "NoTimeout")
    return found.select(*keys, F.timestamp_micros("first").alias("first"), F.timestamp_micros("last").alias("last"), "detections")


def current_stretches(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The stretches of a changelog that hold after its last micro-batch."""
    return read_changelog(spark, path, [*keys, "first"], schema).where("detections > 0")


def stream_bouts(spark: SparkSession, detections_path: str, out: str, checkpoint: str, gap_seconds: int = 1800,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Singing bouts of every station and species, kept current as detections arrive."""
    checkpoint_root(spark)
    keys = ["stationId", "speciesId"]
    rows = file_stream(spark, detections_path, schemas.DETECTIONS, max_files_per_trigger).where("speciesId is not null")
    changes = changed_stretches(rows, keys, gap_seconds)
    run_available(changes.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: append_changes(batch, out, batch_id)), checkpoint)
    return current_stretches(spark, out, keys, changes.schema).select(
        *keys, F.col("first").alias("boutStart"), F.col("last").alias("boutEnd"),
        whole_seconds_between(F.col("first"), F.col("last")).alias("durationSeconds"), "detections")


def raise_alarms(batch: DataFrame, batch_id: int, watch: str, alarms: str, threshold_seconds: int) -> None:
    """Append an alarm for each station that is silent now and has none for this silence yet.

    ``watch`` keeps one row per station: when it was last heard, and whether that
    silence was reported. Time is the latest instant heard at any station, so a
    station without rows in this batch is found, too.
    """
    spark = batch.sparkSession
    heard = batch.where("detections > 0").groupBy("stationId").agg(F.max("last").alias("heard")).withColumn("reported", F.lit(False))
    known = read_keyed(spark, watch, heard.schema)
    # The later instant wins; of equal ones the reported.
    latest = known.unionByName(heard).groupBy("stationId").agg(F.max(F.struct("heard", "reported")).alias("s")) \
        .select("stationId", "s.*").checkpoint(eager=True)
    now = latest.agg(F.max("heard")).first()[0]
    if now is None:
        return
    due = F.col("heard") + F.make_dt_interval(secs=F.lit(threshold_seconds))
    silent = latest.where(~F.col("reported") & (due < F.lit(now)))
    append_changes(silent.select("stationId", F.col("heard").alias("silentSince"), due.alias("alarmAt")), alarms, batch_id)
    news = latest.withColumn("reported", F.col("reported") | (due < F.lit(now)))
    upsert(news.join(known, ["stationId", "heard", "reported"], "left_anti").checkpoint(eager=True), watch, ["stationId"])


def silences(stretches: DataFrame, threshold_seconds: int) -> DataFrame:
    """Silences of more than ``threshold_seconds`` after each stretch of a station.

    The last one ends with the latest instant of all stations; its ``resumedAt`` is null.
    """
    now = stretches.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("stationId").orderBy("first"))
    alarm = F.col("last") + F.make_dt_interval(secs=F.lit(threshold_seconds))
    return stretches.select("stationId", F.col("last").alias("silentSince"), alarm.alias("alarmAt"), following.alias("resumedAt")) \
        .where(F.col("resumedAt").isNotNull() | (F.col("alarmAt") < F.lit(now).cast("timestamp")))


def stream_silence_alarm(spark: SparkSession, detections_path: str, out: str, checkpoint: str, threshold_seconds: int = 21600,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Report stations that fall silent while detections arrive, and return all silences.

    Alarms are appended to ``<out>/alarms`` once per silence, while it lasts. The
    returned table holds what is true of all rows: late ones may have shortened,
    split or filled a silence that was reported.
    """
    checkpoint_root(spark)
    rows = file_stream(spark, detections_path, schemas.DETECTIONS, max_files_per_trigger)
    changes = changed_stretches(rows, ["stationId"], threshold_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_changes(batch, f"{out}/stretches", batch_id)
        raise_alarms(batch, batch_id, f"{out}/watch", f"{out}/alarms", threshold_seconds)
        batch.unpersist()

    run_available(changes.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return silences(current_stretches(spark, f"{out}/stretches", ["stationId"], changes.schema), threshold_seconds)
