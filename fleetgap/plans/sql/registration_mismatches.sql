WITH pairs AS (
  SELECT icao, reg, count(*) AS reports
  FROM sightings
  WHERE bad = false AND icao IS NOT NULL AND reg IS NOT NULL
  GROUP BY icao, reg
)
SELECT p.icao, p.reg, p.reports,
       (SELECT count(*) FROM registry r WHERE trim(r.mode_s_code_hex, ' ') = p.icao) AS holders
FROM pairs p
WHERE EXISTS (SELECT 1 FROM registry r WHERE trim(r.mode_s_code_hex, ' ') = p.icao)
  AND NOT EXISTS (
    SELECT 1 FROM registry r
    WHERE trim(r.mode_s_code_hex, ' ') = p.icao AND 'N' || trim(r.n_number, ' ') = p.reg
  )
