WITH entries AS (
  SELECT s.date, s.stm, e
  FROM feed_snapshots s, unnest(s.ac_list) AS u(e)
  WHERE coalesce(CASE WHEN json_valid(e) THEN json_type(e) = 'OBJECT' END, false)
)
SELECT date, stm,
       TRY_CAST(json_extract(e, '$.Id') AS BIGINT) AS id,
       json_extract_string(e, '$.Icao') AS icao,
       TRY_CAST(json_extract(e, '$.Bad') AS BOOLEAN) AS bad,
       json_extract_string(e, '$.Type') AS type,
       json_extract_string(e, '$.OpIcao') AS op_icao,
       json_extract_string(e, '$.Reg') AS reg,
       make_timestamp(TRY_CAST(json_extract(e, '$.PosTime') AS BIGINT) * 1000) AS pos_time
FROM entries
