"""DuckDB SQL stating what the species reports return, over the stored tables
registered as views under their own names. Used to test the Spark operators."""

# Reporting instant of the test snapshot.
AS_OF = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"

_META = """
meta AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY speciesId ORDER BY
      commonName DESC NULLS LAST, scientificName DESC NULLS LAST, imageUrl DESC NULLS LAST,
      thumbnailUrl DESC NULLS LAST, color DESC NULLS LAST, ebirdUrl DESC NULLS LAST,
      wikipediaSummary DESC NULLS LAST) AS rn
    FROM species_meta) WHERE rn = 1)"""

_STATS = """
rows_in AS (SELECT * FROM detections WHERE {where}),
firsts AS (
  SELECT stationId, speciesId, commonName, scientificName FROM (
    SELECT *, row_number() OVER (PARTITION BY stationId, speciesId ORDER BY
      "timestamp", id, commonName NULLS FIRST, scientificName NULLS FIRST) AS rn
    FROM rows_in) WHERE rn = 1),
stats AS (
  SELECT stationId, speciesId, count(*)::BIGINT AS count,
    count(*) FILTER (WHERE certainty = 'almost_certain')::BIGINT AS almostCertain,
    count(*) FILTER (WHERE certainty = 'very_likely')::BIGINT AS veryLikely,
    count(*) FILTER (WHERE certainty = 'uncertain')::BIGINT AS uncertain,
    count(*) FILTER (WHERE certainty = 'unlikely')::BIGINT AS unlikely,
    avg(probability) AS averageProbability
  FROM rows_in GROUP BY stationId, speciesId),
ranked AS (
  SELECT s.*, f.commonName, f.scientificName,
    row_number() OVER (PARTITION BY s.stationId ORDER BY s.count DESC,
                       s.speciesId ASC NULLS LAST)::INTEGER AS rank
  FROM stats s JOIN firsts f
    ON s.stationId = f.stationId AND s.speciesId IS NOT DISTINCT FROM f.speciesId)"""

_TOP = "WITH" + _META + "," + _STATS + """
SELECT r.stationId, r.rank, r.speciesId, r.commonName, r.scientificName, m.imageUrl,
  m.thumbnailUrl, m.color, m.ebirdUrl, m.wikipediaSummary, r.count, r.almostCertain,
  r.veryLikely, r.uncertain, r.unlikely, r.averageProbability
FROM ranked r LEFT JOIN meta m ON r.speciesId = m.speciesId
WHERE r.rank <= {limit}"""

TOP_SPECIES_SQL = _TOP.format(where="TRUE", limit=100)
RECENT_TOP_SPECIES_SQL = _TOP.format(
    where=f"\"timestamp\" >= {AS_OF} - INTERVAL 7 DAY", limit=10)
TOP_SPECIES_30D_SQL = _TOP.format(
    where=f"\"timestamp\" >= {AS_OF} - INTERVAL 30 DAY", limit=50)

RAREST_SPECIES_SQL = "WITH" + _META + "," + _STATS.format(where="TRUE") + """
SELECT r.stationId, r.speciesId, r.commonName, r.scientificName, m.thumbnailUrl,
  r.almostCertain, r.veryLikely, r.uncertain, r.unlikely, m.ebirdUrl
FROM ranked r LEFT JOIN meta m ON r.speciesId = m.speciesId WHERE r.count = 1"""

CERTAINTY_BREAKDOWN_SQL = "WITH top AS (" + _TOP.format(where="TRUE", limit=15) + """)
SELECT stationId, speciesId, commonName, c.certainty, c.n::BIGINT AS count,
  count AS total, c.label AS certaintyLabel
FROM top, (VALUES ('almostCertain', 'Almost Certain'), ('veryLikely', 'Very Likely'),
                  ('uncertain', 'Uncertain'), ('unlikely', 'Unlikely')) AS l(certainty, label),
  LATERAL (SELECT l.certainty, l.label, CASE l.certainty WHEN 'almostCertain' THEN almostCertain
     WHEN 'veryLikely' THEN veryLikely WHEN 'uncertain' THEN uncertain ELSE unlikely END AS n) c"""

SPECIES_GALLERY_SQL = "WITH top AS (" + _TOP.format(where="TRUE", limit=20) + """)
SELECT stationId, rank, speciesId, commonName, scientificName, count,
  coalesce(nullif(imageUrl, ''), nullif(thumbnailUrl, ''), '') AS image,
  CASE WHEN length(coalesce(wikipediaSummary, '')) > 150
       THEN substr(wikipediaSummary, 1, 147) || '...' ELSE coalesce(wikipediaSummary, '') END
    AS summary,
  coalesce(ebirdUrl, '') AS ebirdLink
FROM top"""

NEW_ARRIVALS_SQL = f"""
WITH m AS (SELECT * FROM detections
           WHERE speciesId IS NOT NULL AND "timestamp" >= {AS_OF} - INTERVAL 30 DAY),
w AS (SELECT * FROM m WHERE "timestamp" >= {AS_OF} - INTERVAL 7 DAY),
counts AS (
  SELECT stationId, speciesId,
    count(*) FILTER (WHERE "timestamp" >= {AS_OF} - INTERVAL 7 DAY)::BIGINT AS weekCount,
    count(*)::BIGINT AS monthCount
  FROM m GROUP BY 1, 2),
names AS (
  SELECT stationId, speciesId, commonName, scientificName FROM (
    SELECT *, row_number() OVER (PARTITION BY stationId, speciesId ORDER BY "timestamp", id,
      commonName NULLS FIRST, scientificName NULLS FIRST) rn FROM w) WHERE rn = 1)
SELECT c.stationId, c.speciesId, n.commonName, n.scientificName, c.weekCount, c.monthCount
FROM counts c JOIN names n USING (stationId, speciesId)
WHERE c.weekCount > 0 AND c.weekCount = c.monthCount"""

SEASONAL_PROBABILITY_SQL = """
WITH peaks AS (
  SELECT stationId, commonName, max(probability) AS peak FROM species_probabilities
  WHERE commonName IS NOT NULL GROUP BY 1, 2),
keep AS (
  SELECT stationId, commonName FROM (
    SELECT *, row_number() OVER (PARTITION BY stationId ORDER BY peak DESC NULLS LAST,
                                 commonName) rn FROM peaks) WHERE rn <= 20)
SELECT p.stationId, p.speciesId, p.commonName, p.week, p.probability,
  CASE p.week WHEN 0 THEN 'Jan' WHEN 4 THEN 'Feb' WHEN 8 THEN 'Mar' WHEN 13 THEN 'Apr'
    WHEN 17 THEN 'May' WHEN 21 THEN 'Jun' WHEN 26 THEN 'Jul' WHEN 30 THEN 'Aug'
    WHEN 34 THEN 'Sep' WHEN 39 THEN 'Oct' WHEN 43 THEN 'Nov' WHEN 47 THEN 'Dec' END AS monthLabel
FROM species_probabilities p SEMI JOIN keep k USING (stationId, commonName)"""
