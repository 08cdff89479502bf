SELECT DISTINCT unique_carrier, unique_carrier_name FROM carriers
