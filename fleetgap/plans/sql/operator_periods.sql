WITH f AS (SELECT * FROM flights WHERE tailnum IS NOT NULL AND uniquecarrier IS NOT NULL),
days AS (
  SELECT tailnum, flightdate, lag(flightdate) OVER (PARTITION BY tailnum ORDER BY flightdate) AS previous
  FROM (SELECT DISTINCT tailnum, flightdate FROM f)
),
flown AS (
  SELECT f.tailnum, f.uniquecarrier, f.flightdate, d.previous, count(*) AS n
  FROM f JOIN days d ON d.tailnum = f.tailnum AND d.flightdate = f.flightdate GROUP BY ALL
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY tailnum, uniquecarrier ORDER BY flightdate) AS period
  FROM (
    SELECT *, CASE WHEN previous IS NOT DISTINCT FROM
      lag(flightdate) OVER (PARTITION BY tailnum, uniquecarrier ORDER BY flightdate) THEN 0 ELSE 1 END AS begins
    FROM flown
  )
)
SELECT tailnum, uniquecarrier, min(flightdate) AS first_date, max(flightdate) AS last_date,
       count(*) AS flight_days, CAST(sum(n) AS BIGINT) AS flights
FROM numbered GROUP BY tailnum, uniquecarrier, period
