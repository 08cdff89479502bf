WITH tails AS (
  SELECT 'N' || trim(r.n_number, ' ') AS tail, bool_or(s.icao IS NOT NULL) AS heard
  FROM registry r
  LEFT JOIN (SELECT DISTINCT icao FROM sightings WHERE bad = false) s ON s.icao = trim(r.mode_s_code_hex, ' ')
  GROUP BY ALL
),
ends AS (
  SELECT origin AS airport, year(flightdate) AS year, tailnum FROM flights
  UNION ALL
  SELECT dest, year(flightdate), tailnum FROM flights WHERE dest IS DISTINCT FROM origin
)
SELECT airport, CAST(year AS INT) AS year, count(*) AS flights,
       count(*) FILTER (heard) AS seen,
       count(*) FILTER (NOT heard) AS unseen,
       count(*) FILTER (heard IS NULL) AS unregistered,
       count(*) FILTER (NOT heard) / nullif(count(heard), 0)::DOUBLE AS unseen_share
FROM ends LEFT JOIN tails ON tail = tailnum
GROUP BY ALL
