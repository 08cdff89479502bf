WITH d AS (
  SELECT year(flightdate) AS year, count(*) AS n FROM (SELECT DISTINCT * FROM flights) GROUP BY 1
)
SELECT CAST(year(f.flightdate) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE f.tailnum IS NULL) AS null_tail,
       count(*) FILTER (WHERE f.tailnum IS NOT NULL AND NOT regexp_matches(f.tailnum, '^N[0-9]')) AS unusable_tail,
       count(*) FILTER (WHERE f.uniquecarrier IS NULL) AS null_carrier,
       count(*) FILTER (WHERE f.uniquecarrier IS NOT NULL
                          AND NOT EXISTS (SELECT 1 FROM carriers c WHERE c.unique_carrier = f.uniquecarrier)) AS unknown_carrier,
       count(*) - max(d.n) AS repeats
FROM flights f JOIN d ON d.year = year(f.flightdate)
GROUP BY year(f.flightdate)
