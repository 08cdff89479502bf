SELECT f.*, n.unique_carrier_name
FROM flights f
LEFT JOIN (
  SELECT g.uniquecarrier, g.flightdate,
         first(c.unique_carrier_name ORDER BY c.start_date_source DESC, c.unique_carrier_name) AS unique_carrier_name
  FROM (SELECT DISTINCT uniquecarrier, flightdate FROM flights) g
  JOIN carriers c ON c.unique_carrier = g.uniquecarrier AND try_cast(c.start_date_source AS DATE) <= g.flightdate
  WHERE regexp_full_match(c.start_date_source, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  GROUP BY ALL
) n ON n.uniquecarrier = f.uniquecarrier AND n.flightdate = f.flightdate
