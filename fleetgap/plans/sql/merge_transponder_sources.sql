WITH entries AS (
  SELECT unnest(ac_list) AS entry FROM feed_snapshots
),
heard AS (
  SELECT icao AS address, pos_time AS time, 'feed' AS source FROM sightings WHERE bad = false
  UNION ALL
  SELECT json_extract_string(entry, '$.Icao'), make_timestamp(1000 * CAST(json_extract_string(entry, '$.PosTime') AS BIGINT)), 'snapshot'
  FROM (SELECT entry FROM entries WHERE CASE WHEN json_valid(entry) THEN json_type(entry) = 'OBJECT' ELSE false END)
  WHERE CAST(json_extract(entry, '$.Bad') AS VARCHAR) = 'false'
  UNION ALL
  SELECT hexid, seen_at, 'receiver' FROM receiver_log
  UNION ALL
  SELECT mode_s_code_hex, NULL, 'registry' FROM registry
)
SELECT upper(trim(address, ' ')) AS address,
       count(*) FILTER (source = 'feed') AS feed_reports,
       count(*) FILTER (source = 'snapshot') AS snapshot_entries,
       count(*) FILTER (source = 'receiver') AS receiver_rows,
       min(time) AS first_seen, max(time) AS last_seen,
       count(*) FILTER (source = 'registry') AS registrations
FROM heard
WHERE regexp_full_match(upper(trim(address, ' ')), '[0-9A-F]{6}')
GROUP BY 1
