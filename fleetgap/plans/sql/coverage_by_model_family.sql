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
SELECT f.family AS model, count(*) AS fleet, count(c.icao) AS seen,
       CAST(count(c.icao) AS DOUBLE) / count(*) AS seen_share
FROM covered c
JOIN (SELECT code, CASE
      WHEN model IS NULL THEN NULL
      WHEN strpos(model, 'EMB') > 0
        THEN CASE WHEN regexp_matches(model, '^EMB-[0-9]{3}') THEN substr(model, 1, 7) ELSE model END
      WHEN regexp_matches(model, '7[0-9]7')
        THEN CASE WHEN regexp_matches(model, '^7[0-9]7') THEN substr(model, 1, 3) ELSE model END
      WHEN strpos(model, 'DC-9') > 0
        THEN CASE WHEN starts_with(model, 'DC-9') THEN 'DC-9' ELSE model END
      WHEN model = 'DC9-15' THEN 'DC-9'
      WHEN strpos(model, 'DHC-8') > 0
        THEN CASE WHEN starts_with(model, 'DHC-8') THEN 'DHC-8' ELSE model END
      WHEN strpos(model, 'CL-60') > 0
        THEN CASE WHEN regexp_matches(model, '^CL-[0-9]{3}') THEN substr(model, 1, 6) ELSE model END
      ELSE model
    END AS family FROM aircraft_catalog) f
  ON f.code = c.mfr_mdl_code
GROUP BY f.family
