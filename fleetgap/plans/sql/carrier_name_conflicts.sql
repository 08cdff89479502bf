SELECT unique_carrier, count(DISTINCT unique_carrier_name) AS names
FROM carriers
GROUP BY unique_carrier
HAVING count(DISTINCT unique_carrier_name) >= 2
