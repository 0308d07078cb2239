"""Decode and flatten landed API responses.

A landed row is ``(stationId, fetchedAt, request, variables, body)`` where
``body`` is the raw JSON text of one response. Each body is parsed once into
a ``VARIANT`` (``try_parse_json`` gives null for malformed text) and then
classified:

* ``malformed``: not a JSON object, or an object without non-null ``data``
  and without non-null ``errors``;
* ``error``: a JSON object with a non-null ``errors`` member;
* ``ok``: anything else. Only ``ok`` bodies are *accepted*.

Flatteners read typed arrays out of accepted bodies with ``from_json``
against a schema of just the needed path, and unnest them with
``explode``/``posexplode``. Ids that arrive as JSON numbers or strings both
read as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions.aggregates import greatest_row

OK, ERROR, MALFORMED = "ok", "error", "malformed"


def _present(v: Column, path: str) -> Column:
    """The member exists and is not JSON null."""
    m = F.try_variant_get(v, path, "variant")
    return m.isNotNull() & ~F.is_variant_null(m)


def parse_landed(landed: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed body), ``status`` and ``message`` to landed rows."""
    # Parsed as the only element of an array: the parser stops at the end of the
    # first value, and would let text after a bare object pass.
    only = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    v = F.when(F.try_variant_get(only, "$[1]", "variant").isNull(), F.try_variant_get(only, "$[0]", "variant"))
    parsed = landed.withColumn("v", v)
    is_object = F.col("v").isNotNull() & F.col("body").rlike(r"^\s*\{") & F.col("body").rlike(r"\}\s*$")
    has_errors = _present(F.col("v"), "$.errors")
    has_data = _present(F.col("v"), "$.data")
    status = (F.when(~is_object, F.lit(MALFORMED))
              .when(has_errors, F.lit(ERROR))
              .when(~has_data, F.lit(MALFORMED))
              .otherwise(F.lit(OK)))
    first_message = F.try_variant_get(F.col("v"), "$.errors[0].message", "variant")
    message = F.when(
        (status == ERROR) & (F.schema_of_variant(first_message) == F.lit("STRING")),
        F.try_variant_get(F.col("v"), "$.errors[0].message", "string"))
    return parsed.withColumn("status", status).withColumn("message", message)


def decode_responses(**landed_tables: DataFrame) -> DataFrame:
    """Classify every landed row of every given table (keyword = source name)."""
    parts = []
    for source, df in landed_tables.items():
        parts.append(parse_landed(df).select(
            F.lit(source).alias("source"), "stationId", "fetchedAt", "request",
            "status", "message"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted(landed: DataFrame, request: str | None = None) -> DataFrame:
    """Parsed rows with an accepted body, optionally of one request type."""
    df = landed if request is None else landed.filter(F.col("request") == request)
    return parse_landed(df).filter(F.col("status") == OK)


def _array(path: str, element_type: str) -> Column:
    """The typed value at a ``$.a.b.c`` path of the body.

    The body is parsed with ``from_json`` against a schema holding only that
    path, so the parser skips every other member instead of materialising it.
    """
    names = path.removeprefix("$.").split(".")
    schema = element_type
    for name in reversed(names):
        schema = f"struct<{name}:{schema}>"
    value = F.from_json(F.col("body"), schema)
    for name in names:
        value = value.getField(name)
    return value


def _species_cols(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}.species.{f}").alias(f) for f in schemas.SPECIES_FIELDS]


def detection_nodes(landed: DataFrame) -> DataFrame:
    """One typed row per detection node of accepted detection pages."""
    pages = accepted(landed)
    nodes = pages.select(
        "stationId", "fetchedAt",
        F.posexplode(_array("$.data.station.detections.nodes", schemas.DETECTION_NODE))
        .alias("position", "n"))
    return nodes.select(
        "fetchedAt", F.col("position").cast("bigint").alias("position"),
        F.col("n.id").alias("id"), "stationId",
        F.try_to_timestamp(F.col("n.timestamp")).alias("timestamp"),
        F.col("n.speciesId").alias("speciesId"), *_species_cols("n"),
        F.col("n.confidence").alias("confidence"),
        F.col("n.probability").alias("probability"),
        F.col("n.score").alias("score"), F.col("n.certainty").alias("certainty"))


def environment_nodes(landed: DataFrame) -> DataFrame:
    """One typed reading per node of accepted sensor pages."""
    pages = accepted(landed)
    nodes = pages.select(
        "stationId", "fetchedAt",
        F.posexplode(_array("$.data.station.sensors.environmentHistory.nodes",
                            schemas.ENVIRONMENT_NODE)).alias("position", "n"))
    return nodes.select(
        "fetchedAt", F.col("position").cast("bigint").alias("position"), "stationId",
        F.try_to_timestamp(F.col("n.timestamp")).alias("timestamp"),
        *[F.col(f"n.{m}").alias(m) for m in schemas.SENSOR_MEASURES])


def species_nodes(responses: DataFrame) -> DataFrame:
    """Species lookup replies as metadata rows keyed by text ``speciesId``."""
    rows = accepted(responses, "SpeciesByIds").select(
        "stationId", "fetchedAt",
        F.explode(_array("$.data.allSpecies.nodes", schemas.SPECIES_NODE)).alias("n"))
    return rows.select(
        "stationId", "fetchedAt", F.col("n.id").alias("speciesId"),
        *[F.col(f"n.{f}").alias(f) for f in schemas.META_FIELDS])


def top_list_request() -> list[Column]:
    """The period (days, null for all time) and limit a top-species request asked for."""
    return [F.get_json_object("variables", "$.period.count").cast("bigint").alias("periodDays"),
            F.get_json_object("variables", "$.limit").cast("bigint").alias("limit")]


def top_species_nodes(responses: DataFrame) -> DataFrame:
    """Top-species replies, one row per listed species, with request period and limit."""
    rows = accepted(responses, "TopSpecies").select(
        "stationId", "fetchedAt",
        *top_list_request(),
        F.posexplode(_array("$.data.station.topSpecies", schemas.TOP_SPECIES_NODE))
        .alias("position", "n"))
    bd = [F.coalesce(F.col(f"n.breakdown.{k}"), F.lit(0)).cast("bigint").alias(k)
          for k in ("almostCertain", "veryLikely", "uncertain", "unlikely")]
    return rows.select(
        "stationId", "fetchedAt", "periodDays", "limit",
        F.col("n.speciesId").alias("speciesId"),
        *[F.col(f"n.species.{f}").alias(f) for f in schemas.META_FIELDS],
        F.col("n.count").alias("count"), *bd,
        F.col("n.averageProbability").alias("averageProbability"),
        F.col("position").cast("bigint").alias("position"))


def daily_count_nodes(responses: DataFrame) -> DataFrame:
    """Daily-count replies, one row per day and species; days without counts vanish."""
    days = accepted(responses, "DailyDetectionCounts").select(
        "stationId", "fetchedAt",
        F.explode(_array("$.data.dailyDetectionCounts", schemas.DAILY_COUNT_NODE)).alias("d"))
    rows = days.select("stationId", "fetchedAt", "d", F.explode("d.counts").alias("c"))
    return rows.select(
        "stationId", "fetchedAt",
        F.to_date(F.col("d.date"), "yyyy-MM-dd").alias("date"),
        F.col("d.dayOfYear").alias("dayOfYear"), F.col("d.total").alias("dailyTotal"),
        F.col("c.speciesId").alias("speciesId"),
        F.col("c.species.commonName").alias("commonName"),
        F.col("c.count").alias("count"))


def time_of_day_nodes(responses: DataFrame) -> DataFrame:
    """Time-of-day replies, one row per species and hour bin."""
    sp = accepted(responses, "TimeOfDayDetectionCounts").select(
        "stationId", "fetchedAt",
        F.explode(_array("$.data.station.timeOfDayDetectionCounts",
                         schemas.TIME_OF_DAY_NODE)).alias("s"))
    rows = sp.select("stationId", "fetchedAt", "s", F.explode("s.bins").alias("b"))
    return rows.select(
        "stationId", "fetchedAt", F.col("s.speciesId").alias("speciesId"),
        F.col("s.species.commonName").alias("commonName"),
        F.col("s.count").alias("totalCount"), F.col("b.key").alias("hour"),
        F.col("b.count").alias("count"))


def probability_nodes(responses: DataFrame) -> DataFrame:
    """Seasonal-probability replies in long form: one row per species and week index."""
    sp = accepted(responses, "SpeciesProbabilities").select(
        "stationId", "fetchedAt",
        F.explode(_array("$.data.station.probabilities", schemas.PROBABILITY_NODE)).alias("s"))
    rows = sp.select("stationId", "fetchedAt", "s",
                     F.posexplode("s.weeks").alias("week", "probability"))
    return rows.select(
        "stationId", "fetchedAt", F.col("s.speciesId").alias("speciesId"),
        F.col("s.species.commonName").alias("commonName"),
        F.col("week").cast("bigint").alias("week"), "probability")


def latest_accepted(responses: DataFrame, request: str, where: Column | None = None) -> DataFrame:
    """Per station, the accepted response of ``request`` (optionally only those
    matching ``where``, a condition on the landed columns) with the greatest
    ``fetchedAt`` (ties: greatest body text), re-parsed into ``v``.

    The choice is an aggregate over whole responses, made before any list in
    them is unnested, so a body is never copied onto its list elements; the
    result keeps the landed columns and feeds the flatteners directly.
    """
    ok = accepted(responses if where is None else responses.filter(where), request) \
        .select("stationId", "fetchedAt", "request", "variables", "body")
    latest = greatest_row(ok, ["stationId"], ["fetchedAt", "body"],
                          ["stationId", "fetchedAt", "body", "request", "variables"])
    return latest.withColumn("v", F.try_parse_json(F.col("body")))


def station_overview(responses: DataFrame) -> DataFrame:
    """The current overview per station, from its newest accepted overview."""
    latest = latest_accepted(responses, "StationOverview")
    st = _array("$.data.station", schemas.STATION_OVERVIEW).alias("s")
    rows = latest.select("stationId", "fetchedAt", "body", st)
    sensor = F.col("s.sensors.environment")
    sensor_struct = F.when(sensor.isNull(), F.lit(None)).otherwise(F.struct(
        *[sensor[m].alias(m) for m in schemas.SENSOR_MEASURES],
        F.try_to_timestamp(sensor["timestamp"]).alias("timestamp")))
    return rows.select(
        "stationId", "fetchedAt",
        F.col("s.name").alias("name"), F.col("s.location").alias("location"),
        F.col("s.timezone").alias("timezone"), F.col("s.type").alias("type"),
        F.col("s.coords.lat").alias("lat"), F.col("s.coords.lon").alias("lon"),
        F.col("s.counts.detections").alias("detectionCount"),
        F.col("s.counts.species").alias("speciesCount"),
        F.col("s.earliestDetectionAt").alias("earliestDetectionAt"),
        F.col("s.latestDetectionAt").alias("latestDetectionAt"),
        F.col("s.weather").alias("weather"), sensor_struct.alias("sensor"), "body")
