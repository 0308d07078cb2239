"""DuckDB SQL stating what the sensor reports return (tests of the Spark operators)."""

from chorus.operators.species_sql import AS_OF

_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', \"timestamp\")))"

ENVIRONMENT_DAILY_SQL = f"""
SELECT stationId, {_DAY} AS date, avg(temperature) AS avgTemperature,
  avg(humidity) AS avgHumidity, avg(barometricPressure) AS avgPressure,
  avg(soundPressureLevel) AS avgSPL
FROM environment GROUP BY ALL"""

ENVIRONMENT_ACTIVITY_SQL = f"""
WITH env AS ({ENVIRONMENT_DAILY_SQL}),
det AS (SELECT stationId, {_DAY} AS date, count(*)::BIGINT AS detections FROM detections
        WHERE "timestamp" >= {AS_OF} - INTERVAL 365 DAY GROUP BY ALL),
rich AS (SELECT stationId, {_DAY} AS date,
           (count(DISTINCT speciesId) + max(CASE WHEN speciesId IS NULL THEN 1 ELSE 0 END))::BIGINT
             AS speciesRichness FROM detections GROUP BY ALL),
active AS (SELECT DISTINCT stationId FROM det),
days AS (
  SELECT e.*, coalesce(d.detections, 0)::BIGINT AS detections,
    coalesce(r.speciesRichness, 0)::BIGINT AS speciesRichness
  FROM env e LEFT JOIN det d USING (stationId, date) LEFT JOIN rich r USING (stationId, date)
  WHERE e.avgTemperature IS NOT NULL AND e.stationId IN (SELECT stationId FROM active)),
ranged AS (SELECT *, count(*) OVER (PARTITION BY stationId) AS n,
                  min(date) OVER (PARTITION BY stationId) AS lo,
                  max(date) OVER (PARTITION BY stationId) AS hi FROM days)
SELECT stationId, date, avgTemperature, avgHumidity, avgPressure, avgSPL, detections,
  speciesRichness, avgTemperature * 9 / 5 + 32 AS avgTempF,
  strftime(lo, '%b %d, %Y') AS dateFrom, strftime(hi, '%b %d, %Y') AS dateTo
FROM ranged WHERE n > 2"""

ENVIRONMENT_TREND_FIT_SQL = f"""
WITH a AS ({ENVIRONMENT_ACTIVITY_SQL}),
long AS (
  SELECT stationId, x, y, xv, yv FROM a,
    (VALUES ('avgTempF'), ('avgHumidity'), ('avgPressure')) xs(x),
    (VALUES ('detections'), ('speciesRichness')) ys(y),
    LATERAL (SELECT CASE x WHEN 'avgTempF' THEN avgTempF WHEN 'avgHumidity' THEN avgHumidity
                      ELSE avgPressure END AS xv,
                    CASE y WHEN 'detections' THEN detections::DOUBLE
                      ELSE speciesRichness::DOUBLE END AS yv)
  WHERE xv IS NOT NULL),
f AS (SELECT stationId, x, y, count(*)::BIGINT AS n, avg(xv) AS mx, avg(yv) AS my,
        var_pop(xv) AS vx, var_pop(yv) AS vy, covar_pop(xv, yv) AS cxy,
        min(xv) AS xMin, max(xv) AS xMax FROM long GROUP BY ALL),
s AS (SELECT *, CASE WHEN vx > 0 THEN cxy / vx END AS slope FROM f
      WHERE (x = 'avgPressure' AND n > 2) OR (x <> 'avgPressure' AND n >= 1))
SELECT stationId, x, y, n, slope, my - slope * mx AS intercept,
  CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2, xMin, xMax,
  my - slope * mx + slope * xMin AS yAtMin, my - slope * mx + slope * xMax AS yAtMax
FROM s"""

SENSOR_HOURLY_SQL = f"""
SELECT stationId, {_HOUR} AS hour, avg(temperature) * 9 / 5 + 32 AS tempF,
  avg(humidity) AS humidity
FROM environment GROUP BY ALL"""

ENVIRONMENT_HOURLY_ACTIVITY_SQL = f"""
WITH e AS (SELECT stationId, {_HOUR} AS hour, count(*)::BIGINT AS readings,
             avg(temperature) AS avgTemperature, avg(soundPressureLevel) AS avgSPL
           FROM environment GROUP BY ALL),
d AS (SELECT stationId, {_HOUR} AS hour, count(*)::BIGINT AS detections,
        count(DISTINCT speciesId)::BIGINT AS species FROM detections GROUP BY ALL)
SELECT e.stationId, e.hour, e.readings, e.avgTemperature, e.avgSPL,
  coalesce(d.detections, 0)::BIGINT AS detections, coalesce(d.species, 0)::BIGINT AS species
FROM e LEFT JOIN d USING (stationId, hour)"""

SENSOR_GAPS_SQL = """
WITH t AS (SELECT DISTINCT stationId, "timestamp" FROM environment),
p AS (SELECT stationId, lag("timestamp") OVER (PARTITION BY stationId ORDER BY "timestamp")
        AS gapStart, "timestamp" AS gapEnd FROM t)
SELECT stationId, gapStart, gapEnd,
  ((epoch_us(gapEnd) - epoch_us(gapStart)) // 1000000)::BIGINT AS gapSeconds
FROM p WHERE gapStart IS NOT NULL AND epoch_us(gapEnd) - epoch_us(gapStart) > 1800 * 1000000::BIGINT"""

DETECTION_GAPS_SQL = """
WITH t AS (SELECT DISTINCT stationId, "timestamp" FROM detections),
p AS (SELECT stationId, lag("timestamp") OVER (PARTITION BY stationId ORDER BY "timestamp")
        AS gapStart, "timestamp" AS gapEnd FROM t)
SELECT stationId, gapStart, gapEnd,
  ((epoch_us(gapEnd) - epoch_us(gapStart)) // 1000000)::BIGINT AS gapSeconds
FROM p WHERE gapStart IS NOT NULL AND epoch_us(gapEnd) - epoch_us(gapStart) > 6 * 3600 * 1000000::BIGINT"""
