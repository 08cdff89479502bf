SELECT tailnum, uniquecarrier, max(flightdate) AS date FROM flights GROUP BY tailnum, uniquecarrier
