WITH held AS (
  SELECT 'N' || trim(n_number, ' ') AS tail, true AS current, cert_issue_date AS a, '99991231' AS b FROM registry
  UNION SELECT 'N' || trim(n_number, ' '), false, cert_issue_date, cancel_date FROM deregistered
),
dated AS (
  SELECT tail, current, TRY_CAST(a[1:4] || '-' || a[5:6] || '-' || a[7:8] AS DATE) AS issued,
         TRY_CAST(b[1:4] || '-' || b[5:6] || '-' || b[7:8] AS DATE) AS ended
  FROM held WHERE regexp_full_match(a, '[0-9]{8}') AND regexp_full_match(b, '[0-9]{8}')
),
days AS (SELECT tailnum, flightdate, count(*) AS n FROM flights WHERE tailnum IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT d.tailnum, d.flightdate, d.n, coalesce(bool_or(h.current), false) AS current, count(h.tail) > 0 AS any_held
  FROM days d LEFT JOIN dated h ON h.tail = d.tailnum AND d.flightdate >= h.issued AND d.flightdate < h.ended
  GROUP BY ALL
)
SELECT tailnum, CAST(sum(n) AS BIGINT) AS flights,
       CAST(coalesce(sum(n) FILTER (current), 0) AS BIGINT) AS current,
       CAST(coalesce(sum(n) FILTER (any_held AND NOT current), 0) AS BIGINT) AS cancelled,
       CAST(coalesce(sum(n) FILTER (NOT any_held), 0) AS BIGINT) AS unmatched
FROM judged GROUP BY tailnum
