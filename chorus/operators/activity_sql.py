"""DuckDB SQL stating what the activity reports return (tests of the Spark operators)."""

from chorus.operators.species_sql import AS_OF

# UTC calendar values of a stored instant.
_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_HOUR = "hour(timezone('UTC', \"timestamp\"))"

DAILY_DETECTION_COUNTS_SQL = f"""
WITH c AS (
  SELECT stationId, {_DAY} AS date, speciesId, commonName, count(*)::BIGINT AS count
  FROM detections WHERE "timestamp" >= {AS_OF} - INTERVAL 365 DAY GROUP BY ALL)
SELECT stationId, date, dayofyear(date)::BIGINT AS dayOfYear,
  (sum(count) OVER (PARTITION BY stationId, date))::BIGINT AS dailyTotal,
  speciesId, commonName, count
FROM c"""

TIME_OF_DAY_COUNTS_SQL = f"""
WITH c AS (
  SELECT stationId, speciesId, commonName, {_HOUR}::DOUBLE AS hour, count(*)::BIGINT AS count
  FROM detections GROUP BY ALL)
SELECT stationId, speciesId, commonName,
  (sum(count) OVER (PARTITION BY stationId, speciesId))::BIGINT AS totalCount, hour, count
FROM c"""

DAILY_DETECTION_TREND_SQL = f"""
SELECT stationId, {_DAY} AS date, count(*)::BIGINT AS detections
FROM detections WHERE "timestamp" >= {AS_OF} - INTERVAL 30 DAY GROUP BY ALL"""

DAILY_SPECIES_RICHNESS_SQL = f"""
SELECT stationId, {_DAY} AS date,
  (count(DISTINCT speciesId) + max(CASE WHEN speciesId IS NULL THEN 1 ELSE 0 END))::BIGINT
    AS species
FROM detections WHERE "timestamp" >= {AS_OF} - INTERVAL 30 DAY GROUP BY ALL"""

_LABEL = ("CAST((hour + 11) % 12 + 1 AS VARCHAR) || CASE WHEN hour < 12 THEN 'AM' ELSE 'PM' END")

HOURLY_ACTIVITY_SQL = f"""
SELECT stationId, hour, detections, {_LABEL} AS hourLabel FROM (
  SELECT stationId, {_HOUR}::INTEGER AS hour, count(*)::BIGINT AS detections
  FROM detections GROUP BY ALL)"""

SPECIES_HOUR_HEATMAP_SQL = f"""
WITH tod AS ({TIME_OF_DAY_COUNTS_SQL}),
totals AS (SELECT stationId, commonName, sum(count) AS total FROM tod
           WHERE commonName IS NOT NULL GROUP BY ALL),
keep AS (SELECT stationId, commonName FROM (
  SELECT *, row_number() OVER (PARTITION BY stationId ORDER BY total DESC, commonName) rn
  FROM totals) WHERE rn <= 15)
SELECT t.* FROM tod t SEMI JOIN keep k USING (stationId, commonName)"""

MONTHLY_TREND_SQL = f"""
SELECT stationId, strftime(timezone('UTC', "timestamp"), '%Y-%m') AS yearMonth,
  count(*)::BIGINT AS detections,
  (count(DISTINCT speciesId) + max(CASE WHEN speciesId IS NULL THEN 1 ELSE 0 END))::BIGINT
    AS species
FROM detections WHERE "timestamp" >= {AS_OF} - INTERVAL 365 DAY GROUP BY ALL"""

_ZONES = """
ok AS (
  SELECT stationId, fetchedAt, body FROM api_responses
  WHERE request = 'StationOverview' AND json_valid(body)
    AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.errors'), 'NULL') = 'NULL'
    AND coalesce(json_type(body, '$.data'), 'NULL') <> 'NULL'),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY stationId ORDER BY fetchedAt DESC, body DESC) rn
  FROM ok) WHERE rn = 1),
zones AS (SELECT stationId, json_extract_string(body, '$.data.station.timezone') AS timezone
          FROM latest WHERE json_extract_string(body, '$.data.station.timezone') IS NOT NULL)"""

LOCAL_HOURLY_ACTIVITY_SQL = "WITH" + _ZONES + f""",
c AS (SELECT d.stationId, z.timezone, hour(timezone(z.timezone, d."timestamp"))::INTEGER AS hour,
             count(*)::BIGINT AS detections
      FROM detections d JOIN zones z USING (stationId) GROUP BY ALL)
SELECT stationId, timezone, hour, detections, {_LABEL} AS hourLabel FROM c"""

SPECIES_PEAK_HOUR_SQL = "WITH" + _ZONES + """,
c AS (SELECT d.stationId, d.speciesId, hour(timezone(z.timezone, d."timestamp"))::INTEGER AS hour,
             count(*)::BIGINT AS n
      FROM detections d JOIN zones z USING (stationId)
      WHERE d.speciesId IS NOT NULL GROUP BY ALL),
t AS (SELECT stationId, speciesId, sum(n)::BIGINT AS totalCount FROM c GROUP BY ALL),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationId, speciesId
                     ORDER BY n DESC, hour) rn FROM c) WHERE rn = 1)
SELECT p.stationId, p.speciesId, p.hour AS peakHour, p.n AS peakCount, t.totalCount,
  p.n / t.totalCount AS share
FROM p JOIN t USING (stationId, speciesId)"""
