SELECT upper(trim(hexid, ' ')) AS address, count(*) AS receiver_rows, CAST(sum(messages) AS BIGINT) AS messages
FROM receiver_log
WHERE hexid IS NOT NULL
  AND upper(trim(hexid, ' ')) NOT IN (
    SELECT upper(trim(icao, ' ')) FROM sightings WHERE bad = false AND icao IS NOT NULL
  )
GROUP BY upper(trim(hexid, ' '))
