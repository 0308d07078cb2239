"""DuckDB SQL stating what the ecological summaries return, over the stored tables
registered as views under their own names. Used to test the Spark operators."""

DETECTION_BOUTS_SQL = """
WITH marked AS (
  SELECT stationId, speciesId, "timestamp" AS t,
    coalesce(epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 1800000000, true)::INT AS fresh
  FROM detections WHERE speciesId IS NOT NULL
  WINDOW w AS (PARTITION BY stationId, speciesId ORDER BY "timestamp")),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY stationId, speciesId ORDER BY t) AS bout FROM marked)
SELECT stationId, speciesId, min(t) AS boutStart, max(t) AS boutEnd,
  ((epoch_us(max(t)) - epoch_us(min(t))) // 1000000)::BIGINT AS durationSeconds, count(*) AS detections
FROM numbered GROUP BY stationId, speciesId, bout"""

SEASONAL_MODEL_SQL = """
WITH d AS (SELECT *, "timestamp"::DATE AS day, (dayofyear("timestamp"::DATE) - 1) // 7 AS week FROM detections),
active AS (SELECT stationId, week, count(DISTINCT day) AS activeDays FROM d GROUP BY 1, 2),
names AS (
  SELECT stationId, speciesId, commonName FROM (
    SELECT *, row_number() OVER (PARTITION BY stationId, speciesId
                                 ORDER BY "timestamp", id, commonName NULLS LAST) rn
    FROM d WHERE speciesId IS NOT NULL) WHERE rn = 1),
heard AS (SELECT stationId, speciesId, week, count(DISTINCT day) AS daysDetected FROM d GROUP BY 1, 2, 3)
SELECT n.stationId, n.speciesId, commonName, a.week::BIGINT AS week, activeDays,
  coalesce(daysDetected, 0) AS daysDetected, coalesce(daysDetected, 0) / activeDays AS probability
FROM names n JOIN active a USING (stationId)
LEFT JOIN heard h ON h.stationId = n.stationId AND h.speciesId = n.speciesId AND h.week = a.week"""

SPECIES_PHENOLOGY_SQL = """
WITH ranked AS (
  SELECT stationId, speciesId, year("timestamp")::INT AS year, "timestamp"::DATE AS day,
    row_number() OVER (PARTITION BY stationId, speciesId, year("timestamp") ORDER BY "timestamp") AS k,
    count(*) OVER (PARTITION BY stationId, speciesId, year("timestamp")) AS n
  FROM detections WHERE speciesId IS NOT NULL)
SELECT stationId, speciesId, year, count(*) AS detections, min(day) AS firstDate,
  min(day) FILTER (WHERE 20 * k >= n) AS arrivalDate, min(day) FILTER (WHERE 2 * k >= n) AS medianDate,
  min(day) FILTER (WHERE 20 * k >= 19 * n) AS departureDate, max(day) AS lastDate
FROM ranked GROUP BY 1, 2, 3"""

STATION_DIVERSITY_SQL = """
WITH c AS (
  SELECT stationId, strftime("timestamp"::DATE, '%Y-%m') AS yearMonth, speciesId, count(DISTINCT id) AS n
  FROM detections WHERE speciesId IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY stationId, yearMonth) AS p FROM c)
SELECT stationId, yearMonth, sum(n)::BIGINT AS detections, count(*) AS species,
  -sum(p * ln(p)) AS shannon, 1 - sum(p * p) AS simpson,
  count(*) + count(*) FILTER (WHERE n = 1) * (count(*) FILTER (WHERE n = 1) - 1)
    / (2 * (count(*) FILTER (WHERE n = 2) + 1)) AS chao1
FROM s GROUP BY 1, 2"""
