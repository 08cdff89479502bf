SELECT tailnum, max(flightdate) AS date, CAST(1 AS INTEGER) AS matched FROM flights GROUP BY tailnum
