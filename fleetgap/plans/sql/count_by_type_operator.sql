SELECT type, op_icao, count(*) AS cnt
FROM (SELECT DISTINCT icao, type, op_icao FROM sightings WHERE bad = false)
GROUP BY type, op_icao
ORDER BY cnt DESC, type NULLS LAST, op_icao NULLS LAST
