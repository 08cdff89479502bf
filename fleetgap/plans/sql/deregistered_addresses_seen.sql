WITH g AS (
  SELECT icao, count(*) AS reports FROM sightings
  WHERE bad = false AND icao IS NOT NULL GROUP BY icao
)
SELECT g.icao,
       (SELECT count(*) FROM deregistered d WHERE trim(d.mode_s_code_hex, ' ') = g.icao) AS cancellations,
       g.reports
FROM g
WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE trim(r.mode_s_code_hex, ' ') = g.icao)
  AND EXISTS (SELECT 1 FROM deregistered d WHERE trim(d.mode_s_code_hex, ' ') = g.icao)
