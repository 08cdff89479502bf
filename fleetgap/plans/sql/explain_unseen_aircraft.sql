WITH unseen AS (
  SELECT r.n_number, trim(r.mode_s_code_hex, ' ') AS mode_s_code_hex,
         nullif(upper(trim(r.mode_s_code_hex, ' ')), '') AS address, 'N' || upper(trim(r.n_number, ' ')) AS tail
  FROM registry r
  WHERE NOT EXISTS (SELECT 1 FROM sightings s WHERE s.bad = false AND s.icao = trim(r.mode_s_code_hex, ' '))
),
flagged AS (SELECT upper(trim(icao, ' ')) AS k, count(*) AS n FROM sightings WHERE bad IS DISTINCT FROM false GROUP BY 1),
spelled AS (SELECT upper(trim(icao, ' ')) AS k, count(*) AS n FROM sightings WHERE bad = false GROUP BY 1),
tails AS (SELECT upper(trim(reg, ' ')) AS k, count(*) AS n FROM sightings WHERE bad = false GROUP BY 1),
heard AS (SELECT upper(trim(hexid, ' ')) AS k, count(*) AS n FROM receiver_log GROUP BY 1),
flown AS (SELECT upper(trim(tailnum, ' ')) AS k, max(flightdate) AS d FROM flights GROUP BY 1)
SELECT u.n_number, u.mode_s_code_hex,
       coalesce(a.n, 0) AS flagged_reports, coalesce(b.n, 0) AS spelling_reports,
       coalesce(c.n, 0) AS tail_reports, coalesce(h.n, 0) AS receiver_rows,
       coalesce(a.n, b.n, c.n, h.n) IS NULL AS silent, f.d AS last_flight
FROM unseen u
LEFT JOIN flagged a ON a.k = u.address
LEFT JOIN spelled b ON b.k = u.address
LEFT JOIN tails c ON c.k = u.tail
LEFT JOIN heard h ON h.k = u.address
LEFT JOIN flown f ON f.k = u.tail
