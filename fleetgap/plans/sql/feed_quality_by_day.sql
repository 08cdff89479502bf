WITH d AS (SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM sightings) GROUP BY date)
SELECT s.date, count(*) AS reports,
       count(*) FILTER (WHERE s.bad) AS bad_true,
       count(*) FILTER (WHERE s.bad IS NULL) AS bad_null,
       count(*) FILTER (WHERE s.icao IS NULL OR NOT regexp_full_match(s.icao, '[0-9A-Fa-f]{6}')) AS invalid_icao,
       count(*) FILTER (WHERE regexp_full_match(s.icao, '[0-9A-Fa-f]{6}') AND regexp_matches(s.icao, '[a-f]')) AS lower_icao,
       count(*) FILTER (WHERE s.pos_time < CAST(CAST(s.date AS DATE) AS TIMESTAMP)) AS late,
       count(*) - max(d.n) AS repeats
FROM sightings s JOIN d ON d.date = s.date
GROUP BY s.date
