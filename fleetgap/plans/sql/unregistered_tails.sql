SELECT tailnum, count(*) AS flights
FROM flights f
WHERE tailnum IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM registry r WHERE 'N' || trim(r.n_number, ' ') = f.tailnum)
GROUP BY tailnum
