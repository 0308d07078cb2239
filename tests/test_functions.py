"""Hand-worked cases for the display and calendar expressions."""

from pyspark.sql import functions as F

from chorus.functions.aggregates import distinct_with_null
from chorus.functions.text import ellipsize, first_non_empty, fixed, title_case
from chorus.functions.timefmt import hour_label, week_of_year_index


def test_hour_label(spark):
    df = spark.range(24).select(hour_label(F.col("id")).alias("l"))
    labels = [r.l for r in df.collect()]
    assert labels[:3] == ["12AM", "1AM", "2AM"]
    assert labels[11:14] == ["11AM", "12PM", "1PM"]
    assert labels[23] == "11PM"


def test_title_case_runs_of_letters(spark):
    df = spark.createDataFrame([("light SNOW",), ("north-west wind",), ("o'neil's 2nd",), (None,)], "s string")
    out = [r.t for r in df.select(title_case(F.col("s")).alias("t")).collect()]
    assert out == ["Light Snow", "North-West Wind", "O'Neil'S 2Nd", None]
    assert out[:3] == [s.title() for s in ["light SNOW", "north-west wind", "o'neil's 2nd"]]


def test_ellipsize_counts_code_points(spark):
    rows = [("a" * 150,), ("b" * 151,), ("é" * 160,), (None,)]
    out = [r.s for r in spark.createDataFrame(rows, "s string")
           .select(ellipsize(F.col("s")).alias("s")).collect()]
    assert out[0] == "a" * 150
    assert out[1] == "b" * 147 + "..."
    assert out[2] == "é" * 147 + "..."
    assert out[3] == ""


def test_first_non_empty(spark):
    df = spark.createDataFrame([("", "t"), (None, None), ("i", "t"), ("", "")], "a string, b string")
    out = [r.x for r in df.select(first_non_empty(F.col("a"), F.col("b")).alias("x")).collect()]
    assert out == ["t", "", "i", ""]


def test_fixed_rounds_half_to_even(spark):
    df = spark.createDataFrame([(72.5,), (73.5,), (-0.4,), (1234.0,), (0.25,)], "x double")
    out = [(r.a, r.b) for r in df.select(fixed(F.col("x"), 0).alias("a"),
                                          fixed(F.col("x"), 1).alias("b")).collect()]
    assert [a for a, _ in out] == [f"{x:.0f}" for x in (72.5, 73.5, -0.4, 1234.0, 0.25)]
    assert [b for _, b in out] == [f"{x:.1f}" for x in (72.5, 73.5, -0.4, 1234.0, 0.25)]


def test_week_index(spark):
    df = spark.createDataFrame([("2026-01-01",), ("2026-01-07",), ("2026-01-08",), ("2026-12-31",)], "d string")
    out = [r.w for r in df.select(week_of_year_index(F.to_date("d")).alias("w")).collect()]
    assert out == [0, 0, 1, 52]


def test_distinct_with_null_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "s string")
    assert df.agg(distinct_with_null(F.col("s")).alias("n")).first().n == 3
