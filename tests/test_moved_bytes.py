"""Merges and duplicate counts exchange and sort rows without the texts of their species."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import compare
from chorus import jobs, schemas
from chorus.operators import quality
from chorus.plans import sync
from chorus.sources import store
from chorus.sources.attributes import NUMBER, SpeciesAttributes

AT = dt.datetime(2026, 12, 1, 10)


def detection(**values):
    row = dict.fromkeys(schemas.DETECTION_COLUMNS)
    return tuple((row | {"id": "1", "stationId": "s1", "timestamp": AT} | values).values())


def exchanges(df):
    """The exchanges of the plan with their columns."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [block for block in plan.split("\n\n") if ") Exchange\n" in block]


def test_duplicates_exchange_no_texts(spark):
    rows = [detection(wikipediaSummary="long text", score=s) for s in (0.0, -0.0, 1.0, None, None)]
    rows += [detection(id="2", commonName=a, scientificName=b) for a, b in (("a", None), (None, "a"), ("a", ""), ("a", None))]
    rows += [detection(id="3"), detection(id="4", timestamp=AT), detection(id="4", timestamp=AT + dt.timedelta(microseconds=1))]
    out = quality.duplicate_detections(spark.createDataFrame(rows, schemas.DETECTIONS))
    assert {tuple(r) for r in out.collect()} == {("s1", "1", 5, 3), ("s1", "2", 4, 3), ("s1", "4", 2, 2)}
    moved = exchanges(out)
    assert moved and not any("wikipediaSummary" in block for block in moved)


@pytest.mark.parametrize("largest", [1 << 20, 0])
def test_attributes_return_and_keep_their_order(spark, largest):
    names = [None, "", "a", "ab", "b", "é"]
    rows = [detection(id=f"{i}{j}", commonName=a, wikipediaSummary=b) for i, a in enumerate(names) for j, b in enumerate(names)]
    df = spark.createDataFrame(rows, schemas.DETECTIONS)
    texts = SpeciesAttributes(df, largest=largest)
    short = texts.leave_out(df)
    assert (NUMBER in short.columns) == (largest > 0)
    assert compare.spark_rows(texts.restore(short).select(*df.columns)) == compare.spark_rows(df)
    if largest:
        assert [r.id for r in short.orderBy(NUMBER).collect()] == [r[0] for r in rows]


@pytest.fixture()
def sorted_columns(monkeypatch):
    """The columns of the detections that stores sort and write, one list for every write."""
    seen, write = [], store.write_parts

    def noted(df, *args, **kwargs):
        if {"id", "certainty"} <= set(df.columns):
            seen.append(df.columns)
        write(df, *args, **kwargs)

    monkeypatch.setattr(store, "write_parts", noted)
    return seen


def test_merge_sorts_rows_without_texts(spark, scratch, sorted_columns):
    # Two stored versions of id 1, alike but for their texts: the greater one stays, taken whole.
    seed = spark.createDataFrame([
        detection(commonName="Wren", color="z"), detection(commonName="Wren", ebirdUrl="u"), detection(id="2", commonName="Robin")],
        schemas.DETECTIONS)
    path = os.path.join(scratch, "store")
    sync.create_detection_store(path, seed)
    new = spark.createDataFrame([detection(id="2", commonName="New")], schemas.DETECTIONS).withColumns(
        {"fetchedAt": F.lit(AT), "position": F.lit(0).cast("bigint")})
    sync.update_detection_store(spark, path, new, stored_lineage=True)
    rows = store.read_store(spark, path, schemas.DETECTIONS).collect()
    assert {(r.id, r.commonName, r.ebirdUrl, r.color) for r in rows} == {("1", "Wren", "u", None), ("2", "New", None, None)}
    assert len(sorted_columns) == 2 and not any(set(schemas.SPECIES_FIELDS) & set(c) for c in sorted_columns)


def test_update_exchanges_no_texts(spark):
    # Without small tables to broadcast, as in a large store.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    held = spark.createDataFrame([detection(wikipediaSummary="long text"), detection(id="2", commonName="Robin")], schemas.DETECTIONS) \
        .withColumns({"landedAt": F.lit(None).cast("timestamp"), "landedPosition": F.lit(None).cast("bigint")})
    new = spark.createDataFrame([detection(id="2", commonName="New"), detection(id="3")], schemas.DETECTIONS).withColumns(
        {"fetchedAt": F.lit(AT), "position": F.lit(0).cast("bigint")})
    texts = SpeciesAttributes(held, new)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = sync.merge_into(texts.leave_out(held), texts.leave_out(new), ["id"], sync.merge_detections, True)
        moved = exchanges(out)
        assert {(r.id, r.commonName) for r in texts.restore(out).collect()} == {("1", None), ("2", "New"), ("3", None)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert moved and not any("wikipediaSummary" in block or "_own" in block for block in moved)


@pytest.mark.parametrize("name, writes", [
    ("detection_sync", 1),
    ("detection_backfill", 1),
    ("detection_stream_sync", 2),
    ("incremental_daily_counts", 2),
    ("daily_report", 1),
])
def test_jobs_sort_detections_without_texts(spark, scratch, sorted_columns, name, writes):
    # Made up: one stored detection, and a page with a later and an earlier one.
    nodes = ",".join(f'{{"id":"{i}","timestamp":"2026-12-0{i}T10:00:00Z","speciesId":"a"}}' for i in (2, 1))
    body = f'{{"data":{{"station":{{"detections":{{"nodes":[{nodes}]}}}}}}}}'
    rows = {"detections": [detection(id="0", timestamp=AT + dt.timedelta(hours=1), speciesId="a", commonName="Wren")],
            "detection_pages": [("s1", AT + dt.timedelta(days=3), "Detections", "{}", body)]}
    for table, schema in schemas.TABLES.items():
        spark.createDataFrame(rows.get(table, []), schema).coalesce(1).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    assert getattr(jobs, name)(spark, scratch).count() > 0
    assert len(sorted_columns) == writes and not any(set(schemas.SPECIES_FIELDS) & set(c) for c in sorted_columns)


def test_rows_without_a_time_have_the_folder_of_nulls(spark, scratch):
    path = os.path.join(scratch, "store")
    store.write_parts(spark.createDataFrame([detection(timestamp=None), detection(id="2")], schemas.DETECTIONS), path,
                      overwrite="static")
    assert {(r.id, r.month) for r in store.read_store(spark, path, schemas.DETECTIONS).collect()} == {("1", None), ("2", "2026-12")}
