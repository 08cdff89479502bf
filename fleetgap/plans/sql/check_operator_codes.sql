WITH latest AS (
  SELECT DISTINCT f.tailnum, f.uniquecarrier FROM flights f
  WHERE f.uniquecarrier IS NOT NULL
    AND f.flightdate = (SELECT max(g.flightdate) FROM flights g WHERE g.tailnum = f.tailnum)
),
fleet AS (
  SELECT r.n_number, trim(r.mode_s_code_hex, ' ') AS address, l.uniquecarrier, l.tailnum
  FROM registry r JOIN latest l ON l.tailnum = 'N' || trim(r.n_number, ' ')
),
codes AS (
  SELECT icao, upper(trim(op_icao, ' ')) AS code, count(*) AS reports
  FROM sightings WHERE bad = false AND trim(op_icao, ' ') <> '' GROUP BY ALL
),
designators AS (
  SELECT DISTINCT unique_carrier, upper(trim(op_icao, ' ')) AS code
  FROM carrier_designators WHERE trim(op_icao, ' ') <> ''
)
SELECT f.n_number, f.uniquecarrier, f.tailnum, c.code AS op_icao, c.reports,
       (SELECT bool_or(d.code = c.code) FROM designators d WHERE d.unique_carrier = f.uniquecarrier) AS agrees
FROM fleet f JOIN codes c ON c.icao = f.address
