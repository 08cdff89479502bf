WITH h AS (SELECT DISTINCT hexid FROM receiver_log WHERE hexid IS NOT NULL),
m AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE hexid IN (
           SELECT rtrim(mode_s_code_hex, ' ') FROM registry WHERE mode_s_code_hex IS NOT NULL
         )) AS matched
  FROM h
)
SELECT total, matched, CAST(matched AS DOUBLE) / nullif(total, 0) AS share FROM m
