WITH r AS (SELECT * FROM sightings WHERE bad = false AND icao IS NOT NULL),
best AS (
  SELECT icao, kind, value FROM (
    SELECT icao, kind, value, row_number() OVER (PARTITION BY icao, kind ORDER BY count(*) DESC, value) AS place
    FROM (
      SELECT icao, 'type' AS kind, type AS value FROM r
      UNION ALL SELECT icao, 'op_icao', op_icao FROM r
      UNION ALL SELECT icao, 'reg', reg FROM r
    )
    WHERE value IS NOT NULL GROUP BY icao, kind, value
  ) WHERE place = 1
),
pairs AS (SELECT icao, count(*) AS variants FROM (SELECT DISTINCT icao, type, op_icao FROM r) GROUP BY icao)
SELECT a.icao,
       (SELECT value FROM best WHERE icao = a.icao AND kind = 'type') AS type,
       (SELECT value FROM best WHERE icao = a.icao AND kind = 'op_icao') AS op_icao,
       (SELECT value FROM best WHERE icao = a.icao AND kind = 'reg') AS reg,
       a.reports, p.variants
FROM (SELECT icao, count(*) AS reports FROM r GROUP BY icao) a JOIN pairs p ON p.icao = a.icao
