WITH g AS (SELECT DISTINCT date, icao FROM sightings WHERE bad = false)
SELECT d.date,
       (SELECT count(*) FROM g WHERE g.date = d.date AND g.icao IS NOT NULL) AS addresses,
       (SELECT count(*) FROM registry r
         WHERE trim(r.mode_s_code_hex, ' ') IN (
           SELECT icao FROM g WHERE g.date = d.date AND g.icao IS NOT NULL)) AS registry_rows_seen
FROM (SELECT DISTINCT date FROM g) d
