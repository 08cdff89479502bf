SELECT 'registry_copy' AS table_name, (SELECT count(*) FROM registry) AS row_count
UNION ALL SELECT 'catalog_copy', (SELECT count(*) FROM aircraft_catalog)
UNION ALL SELECT 'carriers_copy', (SELECT count(*) FROM carriers)
UNION ALL SELECT 'extract_copy', (SELECT count(*) FROM (SELECT DISTINCT icao, type, op_icao FROM sightings WHERE bad = false))
