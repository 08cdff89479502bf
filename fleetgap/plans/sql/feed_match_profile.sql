WITH a AS (SELECT DISTINCT icao FROM sightings WHERE icao IS NOT NULL),
ra AS (SELECT DISTINCT trim(mode_s_code_hex, ' ') AS address FROM registry WHERE mode_s_code_hex IS NOT NULL),
f AS (
  SELECT 'feed_to_registry' AS direction, count(*) AS total,
         count(*) FILTER (WHERE icao IN (SELECT address FROM ra)) AS matched
  FROM a
),
r AS (
  SELECT 'registry_to_feed' AS direction, count(*) AS total,
         count(*) FILTER (WHERE trim(mode_s_code_hex, ' ') IN (SELECT icao FROM a)) AS matched
  FROM registry
)
SELECT direction, total, matched, CAST(matched AS DOUBLE) / nullif(total, 0) AS share
FROM (SELECT * FROM f UNION ALL SELECT * FROM r)
