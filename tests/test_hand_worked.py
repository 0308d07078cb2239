"""A one-station history worked out by hand (as_of 2026-03-01)."""

import datetime as dt

import pytest

from chorus import schemas
from chorus.operators import activity, environment, species

AS_OF = "2026-03-01T00:00:00Z"


def _ts(text):
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def history(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [
        ("1", "2026-01-10T12:00:00+00:00", "a", 0.2, "unlikely"),
        ("2", "2026-02-10T12:00:00+00:00", "b", 0.5, "very_likely"),
        ("3", "2026-02-22T00:00:00+00:00", "a", None, "almost_certain"),
        ("4", "2026-02-24T23:30:00-05:00", "b", 0.7, "other"),
        ("5", "2026-02-25T04:45:00+00:00", "c", 0.9, "uncertain"),
        ("6", "2026-02-25T12:00:00+00:00", "b", 0.9, "almost_certain"),
    ]
    data = [(i, "s1", _ts(t), sp, f"Name {sp}", f"Sci {sp}", None, None, None, None, None,
             0.5, p, 0.5, c) for i, t, sp, p, c in rows]
    return spark.createDataFrame(data, schemas.DETECTIONS)


def test_top_species(spark, history):
    meta = spark.createDataFrame([], schemas.SPECIES_META)
    got = {r.speciesId: r for r in species.top_species(history, meta).collect()}
    assert (got["b"]["count"], got["b"].almostCertain, got["b"].veryLikely,
            got["b"].uncertain, got["b"].unlikely) == (3, 1, 1, 0, 0)
    assert got["b"].averageProbability == pytest.approx(0.7)
    assert (got["a"]["count"], got["a"].almostCertain, got["a"].unlikely) == (2, 1, 1)
    assert got["a"].averageProbability == pytest.approx(0.2)
    assert got["c"]["count"] == 1 and got["c"].averageProbability == pytest.approx(0.9)
    assert [got[s].rank for s in "bac"] == [1, 2, 3]


def test_daily_counts(spark, history):
    out = activity.daily_detection_counts(history, AS_OF, 365).collect()
    day = [r for r in out if str(r.date) == "2026-02-25"]
    assert {r.speciesId: r["count"] for r in day} == {"b": 2, "c": 1}
    assert {r.dailyTotal for r in day} == {3} and {r.dayOfYear for r in day} == {56}
    assert not [r for r in out if str(r.date) == "2026-02-24"]


def test_new_arrivals_and_rarest(spark, history):
    arrivals = {r.speciesId for r in species.new_arrivals(history, AS_OF).collect()}
    assert arrivals == {"a", "c"}
    meta = spark.createDataFrame([], schemas.SPECIES_META)
    assert {r.speciesId for r in species.rarest_species(history, meta).collect()} == {"c"}


def test_hourly_and_monthly(spark, history):
    hours = {r.hourLabel: r.detections for r in activity.hourly_activity(history).collect()}
    assert hours == {"12AM": 1, "4AM": 2, "12PM": 3}
    months = {r.yearMonth: (r.detections, r.species)
              for r in activity.monthly_trend(history, AS_OF, 365).collect()}
    assert months == {"2026-01": (1, 1), "2026-02": (5, 3)}


def test_trend_fit_example(spark):
    act = spark.createDataFrame(
        [("s", 0.0, 50.0, None, 1, 3), ("s", 5.0, 50.0, None, 10, 3), ("s", 10.0, 50.0, None, 19, 3)],
        "stationId string, avgTemperature double, avgHumidity double, avgPressure double, "
        "detections bigint, speciesRichness bigint")
    act = act.withColumn("avgTempF", environment.celsius_to_fahrenheit(act.avgTemperature))
    fit = {(r.x, r.y): r for r in environment.environment_trend_fit(act).collect()}
    line = fit[("avgTempF", "detections")]
    assert line.slope == pytest.approx(1.0) and line.intercept == pytest.approx(-31.0)
    assert line.r2 == pytest.approx(1.0) and line.n == 3
    assert line.yAtMin == pytest.approx(1.0) and line.yAtMax == pytest.approx(19.0)
    # constant x: no line; constant y: no r2; no pressure values: no pair
    assert fit[("avgHumidity", "detections")].slope is None
    assert fit[("avgTempF", "speciesRichness")].r2 is None
    assert ("avgPressure", "detections") not in fit
