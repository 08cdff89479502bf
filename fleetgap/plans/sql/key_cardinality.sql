SELECT 'registry' AS dataset, (SELECT count(*) FROM (SELECT DISTINCT mode_s_code_hex FROM registry)) AS distinct_values
UNION ALL
SELECT 'sightings', (SELECT count(*) FROM (SELECT DISTINCT icao FROM sightings))
