"""DuckDB SQL stating what the network and data-quality reports return."""

from chorus.operators.species_sql import AS_OF

_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_MONTH = "strftime(timezone('UTC', \"timestamp\"), '%Y-%m')"

NETWORK_TOP_SPECIES_SQL = """
WITH latest AS (SELECT speciesId, commonName FROM (
  SELECT *, row_number() OVER (PARTITION BY speciesId
                               ORDER BY "timestamp" DESC, id DESC, commonName DESC NULLS LAST) rn
  FROM detections WHERE speciesId IS NOT NULL) WHERE rn = 1),
s AS (SELECT speciesId, count(*)::BIGINT AS detections,
        count(DISTINCT stationId)::BIGINT AS stations
      FROM detections WHERE speciesId IS NOT NULL GROUP BY ALL),
s2 AS (SELECT s.*, l.commonName FROM s JOIN latest l USING (speciesId)),
r AS (SELECT *, row_number() OVER (ORDER BY detections DESC, speciesId)::INTEGER AS rank FROM s2)
SELECT speciesId, commonName, detections, stations, rank FROM r WHERE rank <= 100"""

STATION_LEADERBOARD_SQL = f"""
WITH s AS (SELECT stationId, count(*)::BIGINT AS detections,
             count(DISTINCT speciesId)::BIGINT AS species
           FROM detections WHERE "timestamp" >= {AS_OF} - INTERVAL 30 DAY GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY detections DESC, stationId)::INTEGER AS rank FROM s"""

SPECIES_STATION_SPREAD_SQL = """
SELECT speciesId, count(DISTINCT stationId)::BIGINT AS stations, count(*)::BIGINT AS detections,
  min("timestamp") AS firstSeen, max("timestamp") AS lastSeen
FROM detections WHERE speciesId IS NOT NULL GROUP BY ALL"""

STATION_SPECIES_FIRST_SEEN_SQL = """
SELECT stationId, speciesId, "timestamp" AS firstTimestamp, id AS firstId, commonName FROM (
  SELECT *, row_number() OVER (PARTITION BY stationId, speciesId
                               ORDER BY "timestamp", id, commonName NULLS FIRST) rn
  FROM detections WHERE speciesId IS NOT NULL) WHERE rn = 1"""

MONTHLY_TOP_SPECIES_SQL = f"""
WITH c AS (SELECT stationId, {_MONTH} AS yearMonth, speciesId, count(*)::BIGINT AS count
           FROM detections WHERE speciesId IS NOT NULL
             AND "timestamp" >= {AS_OF} - INTERVAL 365 DAY GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY stationId, yearMonth
                                   ORDER BY count DESC, speciesId)::INTEGER AS rank FROM c)
SELECT stationId, yearMonth, rank, speciesId, count FROM r WHERE rank <= 5"""

NETWORK_DAILY_ACTIVITY_SQL = f"""
SELECT {_DAY} AS date, count(DISTINCT stationId)::BIGINT AS stations,
  count(*)::BIGINT AS detections, count(DISTINCT speciesId)::BIGINT AS species
FROM detections GROUP BY ALL"""

DUPLICATE_DETECTIONS_SQL = """
SELECT stationId, id, count(*)::BIGINT AS copies, count(DISTINCT d)::BIGINT AS versions
FROM (SELECT stationId, id, d FROM detections d) GROUP BY ALL HAVING count(*) > 1"""

SPECIES_META_GAPS_SQL = """
SELECT DISTINCT speciesId, 'missing' AS reason FROM detections d
WHERE speciesId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM species_meta m WHERE m.speciesId = d.speciesId)
UNION ALL
SELECT DISTINCT speciesId, 'no_ebird_url' AS reason FROM species_meta WHERE ebirdUrl IS NULL"""

SPECIES_META_COVERAGE_SQL = """
WITH det AS (SELECT DISTINCT stationId, speciesId FROM detections),
m AS (SELECT speciesId, max(CASE WHEN ebirdUrl IS NOT NULL AND ebirdUrl <> '' THEN 1 ELSE 0 END)
        AS hasLink FROM species_meta GROUP BY ALL)
SELECT d.stationId, count(d.speciesId)::BIGINT AS detectedSpecies,
  count(*) FILTER (WHERE d.speciesId IS NOT NULL AND m.hasLink IS NOT NULL)::BIGINT AS withMeta,
  count(*) FILTER (WHERE m.hasLink = 1)::BIGINT AS withEbirdUrl
FROM det d LEFT JOIN m USING (speciesId) GROUP BY ALL"""

SPECIES_NAME_CONFLICTS_SQL = """
WITH p AS (SELECT speciesId, commonName, count(*) AS n FROM detections
           WHERE speciesId IS NOT NULL AND commonName IS NOT NULL GROUP BY ALL)
SELECT 'id' AS kind, speciesId AS value, list_sort(list(commonName)) AS variants,
  sum(n)::BIGINT AS rows FROM p GROUP BY speciesId HAVING count(*) > 1
UNION ALL
SELECT 'name', commonName, list_sort(list(speciesId)), sum(n)::BIGINT FROM p
GROUP BY commonName HAVING count(*) > 1"""

HIGH_WATER_MARK_SQL = """
SELECT 'detections' AS source, stationId, max("timestamp") AS latest, count(*)::BIGINT AS rowCount
FROM detections GROUP BY ALL
UNION ALL
SELECT 'environment', stationId, max("timestamp"), count(*)::BIGINT FROM environment GROUP BY ALL"""

SENSOR_SYNC_WINDOW_SQL = f"""
SELECT stationId,
  strftime(date_trunc('second', timezone('UTC', max("timestamp"))) + INTERVAL 1 SECOND,
           '%Y-%m-%dT%H:%M:%SZ') AS fromTs,
  strftime(timezone('UTC', {AS_OF}), '%Y-%m-%dT%H:%M:%SZ') AS toTs
FROM environment GROUP BY ALL"""

STALE_PROBABILITY_SNAPSHOTS_SQL = f"""
WITH st AS (SELECT stationId FROM detections UNION SELECT stationId FROM species_probabilities
            UNION SELECT stationId FROM api_responses),
s AS (SELECT stationId, max(fetchedAt) AS fetchedAt FROM species_probabilities GROUP BY ALL)
SELECT st.stationId, s.fetchedAt,
  (epoch_us({AS_OF}) - epoch_us(s.fetchedAt)) / 86400e6 AS ageDays,
  s.fetchedAt IS NULL OR s.fetchedAt <= {AS_OF} - INTERVAL 7 DAY AS stale
FROM st LEFT JOIN s USING (stationId)"""

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT stationId, score AS x FROM detections WHERE score > 0),
r AS (SELECT stationId, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w
      FROM v GROUP BY ALL),
b AS (SELECT v.stationId, CASE WHEN hi = lo THEN 1
        ELSE least(20, floor((x - lo) / w)::INTEGER + 1) END AS bin
      FROM v JOIN r USING (stationId)),
c AS (SELECT stationId, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT r.*, gs.bin FROM r,
      LATERAL (SELECT unnest(range(1, CASE WHEN hi = lo THEN 2 ELSE 21 END))::INTEGER AS bin) gs)
SELECT g.stationId, g.bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * w END AS lowerBound,
  CASE WHEN hi = lo THEN hi ELSE lo + g.bin * w END AS upperBound,
  coalesce(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c USING (stationId, bin)"""

OBSERVED_VS_EXPECTED_WEEKLY_SQL = f"""
WITH w AS (SELECT stationId, speciesId,
             ((dayofyear(CAST(timezone('UTC', "timestamp") AS DATE)) - 1) // 7)::BIGINT AS week,
             count(*)::BIGINT AS n
           FROM detections WHERE speciesId IS NOT NULL
             AND "timestamp" >= {AS_OF} - INTERVAL 365 DAY GROUP BY ALL)
SELECT p.stationId, p.speciesId, p.week, p.commonName, p.probability, p.fetchedAt,
  coalesce(w.n, 0)::BIGINT AS detections
FROM species_probabilities p LEFT JOIN w USING (stationId, speciesId, week)"""

_POINTS = """
WITH g AS (SELECT genusKey FROM occurrences WHERE genusKey IS NOT NULL GROUP BY ALL
           ORDER BY count(*) DESC, genusKey LIMIT 1),
pts AS (SELECT * FROM occurrences WHERE genusKey = (SELECT genusKey FROM g)
          AND decimalLongitude IS NOT NULL AND decimalLatitude IS NOT NULL
        ORDER BY gbifID LIMIT 100)"""

OCCURRENCE_POINTS_SQL = _POINTS + """
SELECT gbifID, genus, species, family, eventDate, decimalLongitude, decimalLatitude,
  {'lon': decimalLongitude, 'lat': decimalLatitude} AS point,
  'Family: ' || coalesce(family, 'NA') || ' <br> Species: ' || coalesce(species, 'NA')
    || ' <br> Date Collected: ' || coalesce(eventDate, 'NA') AS popup
FROM pts"""

OCCURRENCE_LEGEND_SQL = _POINTS + """
SELECT species, row_number() OVER (ORDER BY species)::INTEGER AS position, count(*)::BIGINT AS points
FROM pts WHERE species IS NOT NULL GROUP BY species"""
