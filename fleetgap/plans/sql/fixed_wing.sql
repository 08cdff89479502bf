SELECT * FROM aircraft_catalog WHERE type_acft IN ('4', '5')
