WITH stage1 AS (
  SELECT r.n_number, r.mfr_mdl_code, trim(r.mode_s_code_hex, ' ') AS mode_s_code_hex, r.type_aircraft
  FROM registry r
  WHERE NOT EXISTS (
    SELECT 1 FROM sightings s
    WHERE s.bad = false AND s.icao = trim(r.mode_s_code_hex, ' ')
  )
),
stage2 AS (
  SELECT DISTINCT f.tailnum, f.uniquecarrier, f.flightdate AS date
  FROM flights f
  WHERE f.tailnum IS NOT NULL AND f.flightdate IS NOT NULL
    AND f.flightdate = (SELECT max(g.flightdate) FROM flights g WHERE g.tailnum = f.tailnum)
),
stage3 AS (
  SELECT s1.n_number, s1.mfr_mdl_code, s1.mode_s_code_hex, s1.type_aircraft, s2.uniquecarrier, s2.tailnum
  FROM stage1 s1 JOIN stage2 s2 ON s2.tailnum = 'N' || trim(s1.n_number, ' ')
  WHERE s2.uniquecarrier IS NOT NULL
)
SELECT s3.*, n.unique_carrier_name
FROM stage3 s3
LEFT JOIN (SELECT DISTINCT unique_carrier, unique_carrier_name FROM carriers) n
  ON n.unique_carrier = s3.uniquecarrier
