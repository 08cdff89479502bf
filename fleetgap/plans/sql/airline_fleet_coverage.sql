WITH stage2 AS (
  SELECT DISTINCT f.tailnum, f.uniquecarrier, f.flightdate AS date
  FROM flights f
  WHERE f.tailnum IS NOT NULL AND f.flightdate IS NOT NULL
    AND f.flightdate = (SELECT max(g.flightdate) FROM flights g WHERE g.tailnum = f.tailnum)
),
covered AS (
  SELECT r.n_number, r.mfr_mdl_code, trim(r.mode_s_code_hex, ' ') AS mode_s_code_hex, r.type_aircraft,
         CASE WHEN EXISTS (
           SELECT 1 FROM sightings s WHERE s.bad = false AND s.icao = trim(r.mode_s_code_hex, ' ')
         ) THEN trim(r.mode_s_code_hex, ' ') END AS icao,
         s2.uniquecarrier, s2.tailnum
  FROM registry r JOIN stage2 s2 ON s2.tailnum = 'N' || trim(r.n_number, ' ')
  WHERE s2.uniquecarrier IS NOT NULL
)
SELECT * FROM covered
