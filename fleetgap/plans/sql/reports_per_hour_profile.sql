WITH good AS (
  SELECT date, CAST(pos_time AS DATE) AS event_day, CAST(hour(pos_time) AS INT) AS hour, icao
  FROM sightings WHERE bad = false
),
hours AS (
  SELECT date, event_day, hour FROM good
  UNION
  SELECT d.date, TRY_CAST(d.date AS DATE), CAST(h AS INT)
  FROM (SELECT DISTINCT date FROM sightings) d, range(24) AS r(h)
)
SELECT h.date, h.event_day, h.hour, count(g.date) AS reports, count(DISTINCT g.icao) AS addresses
FROM hours h LEFT JOIN good g ON g.date = h.date AND g.event_day = h.event_day AND g.hour = h.hour
GROUP BY ALL
