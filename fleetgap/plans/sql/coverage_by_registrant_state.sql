SELECT r.state, count(*) AS registrations,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM sightings s WHERE s.bad = false AND s.icao = trim(r.mode_s_code_hex, ' ')
       )) AS seen,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM sightings s WHERE s.bad = false AND s.icao = trim(r.mode_s_code_hex, ' ')
       )) AS DOUBLE) / count(*) AS seen_share
FROM registry r
GROUP BY r.state
