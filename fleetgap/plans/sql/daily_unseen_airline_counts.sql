WITH stage2 AS (
  SELECT DISTINCT f.tailnum, f.uniquecarrier, f.flightdate AS date
  FROM flights f
  WHERE f.tailnum IS NOT NULL AND f.flightdate IS NOT NULL
    AND f.flightdate = (SELECT max(g.flightdate) FROM flights g WHERE g.tailnum = f.tailnum)
),
fleet AS (
  SELECT trim(r.mode_s_code_hex, ' ') AS a
  FROM registry r JOIN stage2 s2 ON s2.tailnum = 'N' || trim(r.n_number, ' ')
  WHERE s2.uniquecarrier IS NOT NULL
),
days AS (SELECT DISTINCT date FROM sightings WHERE bad = false),
seen AS (
  SELECT d.date,
         (SELECT count(*) FROM fleet f
           WHERE f.a IN (SELECT s.icao FROM sightings s WHERE s.bad = false AND s.date = d.date)) AS seen
  FROM days d
)
SELECT date, (SELECT count(*) FROM fleet) AS fleet, seen, (SELECT count(*) FROM fleet) - seen AS unseen
FROM seen
