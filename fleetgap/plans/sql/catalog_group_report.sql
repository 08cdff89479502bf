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
),
prefix_counts AS (
  SELECT substr(mfr_mdl_code, 1, 5) AS short_code, count(*) AS cnt FROM stage3 GROUP BY 1
),
top5 AS (
  SELECT short_code FROM prefix_counts WHERE short_code IS NOT NULL
  ORDER BY cnt DESC, short_code LIMIT 5
),
kept AS (
  SELECT code, CASE
      WHEN mfr ILIKE 'BOEING%' THEN 'BOEING'
      WHEN mfr ILIKE '%DOUGLAS%' THEN 'DOUGLAS'
      WHEN mfr ILIKE '%BOMBARDIER%' THEN 'BOMBARDIER'
      WHEN mfr ILIKE '%CESSNA%' THEN 'CESSNA'
      WHEN mfr ILIKE '%EMBRAER%' THEN 'EMBRAER'
      WHEN mfr ILIKE '%CANADAIR%' THEN 'CANADAIR'
      WHEN mfr ILIKE '%AIRBUS%' THEN 'AIRBUS'
      ELSE mfr
    END AS mfr, model
  FROM aircraft_catalog
  WHERE type_acft IN ('4', '5')
    AND EXISTS (SELECT 1 FROM top5 WHERE starts_with(code, top5.short_code))
),
grouped AS (
  SELECT mfr, CASE mfr
      WHEN 'BOEING' THEN substr(model, 1, 3)
      WHEN 'DOUGLAS' THEN substr(model, 1, 4)
      WHEN 'BOMBARDIER' THEN substr(model, 1, 4)
      WHEN 'CESSNA' THEN substr(model, 1, 3)
      WHEN 'EMBRAER' THEN substr(model, 1, 7)
      WHEN 'AIRBUS' THEN substr(model, 1, 4)
    END AS model_group FROM kept
),
group_counts AS (
  SELECT model_group, count(*) AS cnt FROM grouped WHERE model_group IS NOT NULL GROUP BY 1
)
SELECT model_group, mfr, count(*) AS cnt
FROM grouped
WHERE model_group IN (SELECT model_group FROM group_counts ORDER BY cnt DESC, model_group LIMIT 6)
GROUP BY model_group, mfr
