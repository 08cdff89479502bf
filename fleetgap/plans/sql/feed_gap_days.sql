WITH stage2 AS (
  SELECT DISTINCT f.tailnum, f.uniquecarrier, f.flightdate AS date
  FROM flights f
  WHERE f.tailnum IS NOT NULL AND f.flightdate IS NOT NULL
    AND f.flightdate = (SELECT max(g.flightdate) FROM flights g WHERE g.tailnum = f.tailnum)
),
fleet AS (
  SELECT r.n_number, trim(r.mode_s_code_hex, ' ') AS a, s2.uniquecarrier, s2.tailnum
  FROM registry r JOIN stage2 s2 ON s2.tailnum = 'N' || trim(r.n_number, ' ')
  WHERE s2.uniquecarrier IS NOT NULL
),
pairs AS (SELECT DISTINCT date, icao FROM sightings WHERE bad = false),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS ord FROM (SELECT DISTINCT date FROM sightings)),
per_address AS (
  SELECT icao, min(date) AS first_day, max(date) AS last_day, count(*) AS days_seen
  FROM pairs WHERE icao IS NOT NULL GROUP BY icao
)
SELECT fl.n_number, fl.uniquecarrier, fl.tailnum, p.icao, p.first_day, p.last_day, p.days_seen,
       CAST((SELECT ord FROM days WHERE date = p.last_day) - (SELECT ord FROM days WHERE date = p.first_day)
            + 1 - p.days_seen AS BIGINT) AS missed_days
FROM fleet fl JOIN per_address p ON p.icao = fl.a
