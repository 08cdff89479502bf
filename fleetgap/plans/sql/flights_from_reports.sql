WITH reports AS (
  SELECT icao, pos_time, call,
         coalesce(pos_time - lag(pos_time) OVER (PARTITION BY icao ORDER BY pos_time) > INTERVAL 30 MINUTE, true) AS starts
  FROM sightings WHERE bad = false AND icao IS NOT NULL
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY icao ORDER BY pos_time ROWS UNBOUNDED PRECEDING) AS flight FROM reports
),
calls AS (
  SELECT icao, flight, first(call ORDER BY n DESC, call) AS call
  FROM (SELECT icao, flight, call, count(*) AS n FROM numbered WHERE call IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT icao, min(pos_time) AS started_at, max(pos_time) AS ended_at, count(*) AS reports, any_value(c.call) AS call
FROM numbered LEFT JOIN calls c USING (icao, flight)
GROUP BY icao, flight
