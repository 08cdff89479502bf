SELECT op_icao, count(*) AS reports,
       count(*) FILTER (WHERE bad) AS bad_reports,
       count(DISTINCT icao) AS addresses,
       CAST(count(*) FILTER (WHERE bad) AS DOUBLE) / count(*) AS bad_share
FROM sightings
GROUP BY op_icao
