SELECT icao, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS INTEGER) AS days_seen, count(*) AS reports
FROM sightings
WHERE bad = false AND icao IS NOT NULL
GROUP BY icao
