SELECT DISTINCT a.icao, r.type_aircraft, r.name, r.n_number
FROM (SELECT DISTINCT icao FROM sightings) a
LEFT JOIN registry r ON rtrim(r.mode_s_code_hex, ' ') = a.icao
